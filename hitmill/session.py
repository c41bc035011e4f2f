"""SparkSession setup for the CLI. Library code uses the caller's session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.app.name": "hitmill",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one with `settings` overriding the defaults."""
    builder = SparkSession.builder.config(map={**DEFAULT_SETTINGS, **(settings or {})})
    return SparkSession.getActiveSession() or builder.getOrCreate()
