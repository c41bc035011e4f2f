"""Structured logging in JSON Lines format, so Spark can read the library's logs as data."""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager


class JsonFormatter(logging.Formatter):
    """Format each record as JSON with its timestamp, level, source, message and any `details`."""

    def format(self, record: logging.LogRecord) -> str:
        entry = {
            "timestamp": self.formatTime(record, "%Y-%m-%dT%H:%M:%S%z"),
            "level": record.levelname.lower(),
            "source": record.name,
            "message": record.getMessage(),
        }
        if hasattr(record, "details"):
            entry["details"] = record.details
        if record.exc_info:
            entry["exception"] = self.formatException(record.exc_info)
        return json.dumps(entry, ensure_ascii=False)


@contextmanager
def json_log(path: str | None = None) -> Iterator[None]:
    """Within the context, append the library's logs to a local file, or to stderr by default."""
    handler = (
        logging.FileHandler(path, encoding="utf-8") if path else logging.StreamHandler()
    )
    handler.setFormatter(JsonFormatter())
    logger = logging.getLogger("hitmill")
    previous_level = logger.level
    logger.setLevel(logging.INFO)
    logger.addHandler(handler)
    try:
        yield
    finally:
        logger.removeHandler(handler)
        logger.setLevel(previous_level)
        handler.close()
