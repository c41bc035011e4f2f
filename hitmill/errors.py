"""Job exceptions and input validation helpers."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame


class HitmillError(Exception):
    """Base class for expected job failures with a self-contained error message."""


class MissingInputError(HitmillError, FileNotFoundError):
    """An input path does not exist."""


class RequiredFieldError(HitmillError, ValueError):
    """A raw field required for parsing is missing or failed screening."""


class MissingColumnError(HitmillError, ValueError):
    """A table is missing columns that a job requires."""


class ArchiveError(HitmillError, ValueError):
    """An input file is an archive, which Spark cannot read as a log."""


class TableConflictError(HitmillError):
    """A write does not fit the table, or another writer got there first."""


def require_columns(df: DataFrame, columns: Iterable[str], operation: str) -> DataFrame:
    """Return `df`, or raise `MissingColumnError` if it lacks a column that `operation` requires."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        available = ", ".join(df.columns)
        raise MissingColumnError(
            f"{operation} needs {', '.join(missing)}, but the table has {available}"
        )
    return df


@contextmanager
def reporting_missing(path: str | list[str]) -> Iterator[None]:
    """Re-raise Spark's `PATH_NOT_FOUND` error as a `MissingInputError`."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingInputError(f"the input does not exist: {path}") from error
