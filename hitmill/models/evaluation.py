"""Model predictions with their evaluation metrics."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hitmill.sources import files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """A model's predictions and its evaluation metrics on held-out data."""

    predictions: DataFrame
    quality: dict[str, float | None]

    def report(self, path: str) -> DataFrame:
        """Log the metrics, write them to `path` as JSON, and return the predictions."""
        log.info("quality on held-out data, written to %s: %s", path, self.quality)
        files.write_json(self.predictions.sparkSession, path, self.quality)
        return self.predictions
