"""Readers for raw access logs: headerless, space-delimited text with a double-quoted request."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.errors import ArchiveError, reporting_missing
from hitmill.functions.text import is_blank
from hitmill.schemas import RAW_FIELDS
from hitmill.sources.tables import ensure_parallelism

# Spark would read these as if they were plain text.
ARCHIVE_EXTENSIONS = (
    ".zip",
    ".7z",
    ".rar",
    ".xz",
    ".tar",
    ".tgz",
    ".tar.gz",
    ".tar.bz2",
)

# Matches a space and the following field. A quoted field is captured with its opening quote only.
_FIELD_PATTERN = r'(?s) ("[^"\\]*(?:\\.?[^"\\]*)*+|[^ ]*)[^ ]*'
# Without an explicit lineSep, Spark also treats a lone carriage return as a line ending.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


def with_raw_fields(lines: DataFrame, fields: Sequence[str] = RAW_FIELDS) -> DataFrame:
    """Tokenize the `line` column and add the raw `fields` as columns.

    Empty and missing fields become null. Extra fields are dropped, as is any text between a
    closing quote and the next space. Each line is parsed independently.
    """
    tokens = F.regexp_extract_all(F.concat(F.lit(" "), "line"), F.lit(_FIELD_PATTERN))
    # Wrap the tokens in a generator so each line is split only once. With a plain projection,
    # Spark would inline the split into every filter that references one of the fields.
    tokenized_df = lines.select("*", F.explode(F.array(tokens)).alias("line_tokens"))
    field_exprs = {
        name: _unquote(F.get("line_tokens", index)) for index, name in enumerate(fields)
    }
    return tokenized_df.withColumns(field_exprs).drop("line_tokens")


def split_lines(
    lines: DataFrame, keep: Sequence[str] = (), fields: Sequence[str] = RAW_FIELDS
) -> DataFrame:
    """Split non-blank lines into the raw `fields`, passing through the columns in `keep`."""
    return with_raw_fields(lines.filter(~is_blank("line")), fields).select(
        *keep, *fields
    )


def list_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list non-empty files as `source_file` rows, without opening them."""
    with reporting_missing(input_dir):
        files_df = spark.read.load(input_dir, "binaryFile", recursiveFileLookup=True)
    _reject_archives(files_df.inputFiles())
    return files_df.select(_source_file_column())


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read plain or compressed files into `source_file` and `line` columns.

    `path` accepts files, directories or globs. Lines end with LF or CRLF.
    """
    with reporting_missing(path):
        text_df = spark.read.text(path, **_TEXT_OPTIONS)
    _reject_archives(text_df.inputFiles())
    return text_df.select(_source_file_column(), _line_column())


def read_raw_log(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read log files into the eight raw fields, regardless of what the first line contains."""
    return split_lines(ensure_parallelism(read_lines(spark, path).select("line")))


def stream_raw_log(
    spark: SparkSession, input_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream the eight raw fields from files arriving in `input_dir`, regardless of file age.

    Archives are skipped because the stream would otherwise fail on the same file at every restart.
    """
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    with reporting_missing(input_dir):
        lines = reader.text(input_dir, **_TEXT_OPTIONS).select(
            _source_file_column(), _line_column()
        )
    for extension in ARCHIVE_EXTENSIONS:
        file_path = F.col("source_file")
        lines = lines.filter(
            ~file_path.endswith(extension) & ~file_path.endswith(extension.upper())
        )
    return split_lines(lines)


def _unquote(token: Column) -> Column:
    content = F.replace(F.substr(token, F.lit(2)), F.lit(r"\""), F.lit('"'))
    return F.when(
        ~token.isin("", '"'), F.when(token.startswith('"'), content).otherwise(token)
    )


def _reject_archives(paths: Iterable[str]) -> None:
    for path in paths:
        if path.lower().endswith(ARCHIVE_EXTENSIONS):
            raise ArchiveError(
                f"{path} is an archive; unpack it or take it out of the input"
            )


def _source_file_column() -> Column:
    return F.col("_metadata.file_path").alias("source_file")


def _line_column() -> Column:
    text = F.col("value")
    trimmed = F.left(text, F.length(text) - 1)
    return F.when(text.endswith("\r"), trimmed).otherwise(text).alias("line")
