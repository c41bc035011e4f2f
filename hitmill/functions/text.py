"""Column expressions for splitting and matching strings."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches; unlike `$`, do not ignore a trailing newline."""
    return as_column(text).rlike(rf"^(?:{pattern})\z")


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the string is empty or contains only ASCII whitespace."""
    # Whitespace sorts before `!`, so the comparison short-circuits the regex for nearly all lines.
    return (as_column(text) < "!") & full_match(text, r"\s*+")


def ascii_lower(text: ColumnOrName) -> Column:
    """Convert ASCII letters to lowercase.

    Spark's `lower` builds Unicode tables on first use, which stalls each executor for seconds.
    """
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_part(text: ColumnOrName, separator: str, index: int) -> Column:
    """Split the string on a literal separator and return the part at the zero-based `index`.

    Empty parts are preserved. An index past the last part returns null.
    """
    if index == 0:
        return F.substring_index(text, separator, 1)
    return F.get(F.split(text, re.escape(separator), index + 2), index)


def after(text: ColumnOrName, separator: str) -> Column:
    """Return the substring after the first separator, or null if the separator is not found."""
    return F.get(F.split(text, re.escape(separator), 2), 1)


def bracketed(text: ColumnOrName) -> Column:
    """Extract the text after the first `[` up to the next bracket or the end; null if no `[`."""
    return split_part(split_part(text, "[", 1), "]", 0)
