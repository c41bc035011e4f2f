"""A versioned Parquet table with atomic commits.

Spark's overwrite mode empties a folder before it writes, so an interrupted job destroys the table.
Instead, each write goes to a new folder under `data/`, and a numbered manifest under `versions/`
then lists the folders that make up the table. Nothing is ever deleted: the folders returned by
`superseded_folders` can be expired once no reader needs them.
"""

import dataclasses
import uuid
from bisect import bisect_left
from collections.abc import Collection
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from hitmill.errors import MissingInputError, TableConflictError
from hitmill.sources import files

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
PARTITION_KEY = "partition_key"


@dataclasses.dataclass(frozen=True)
class Version:
    """A table snapshot. `notes` holds arbitrary metadata committed along with the data."""

    number: int = 0
    schema: dict[str, Any] = dataclasses.field(default_factory=dict)
    partition_by: str | None = None
    sort_by: str | None = None
    folders: list[str] = dataclasses.field(default_factory=list)
    notes: dict[str, Any] = dataclasses.field(default_factory=dict)


class VersionedTable:
    """The table at `path`: its snapshot when opened, plus commits made through this instance."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        latest = self._newest_number()
        self.version = Version(
            **files.read_json(spark, self._document(latest)) if latest else {}
        )

    @property
    def exists(self) -> bool:
        """Whether a write has ever been committed."""
        return self.version.number > 0

    @property
    def partitions(self) -> set[str]:
        """The table's partition names. An unpartitioned table counts as a single partition."""
        return {get_partition_name(folder) for folder in self.version.folders}

    @property
    def partition_key(self) -> Column:
        """The expression that computes a row's partition key."""
        return F.expr(self.version.partition_by or "string(NULL)").alias(PARTITION_KEY)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the partitions that `rows` map to, whether or not they exist yet."""
        if self.version.partition_by is None:
            return {NULL_PARTITION}
        return collect_partition_names(rows.select(self.partition_key))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        if not self.exists:
            raise MissingInputError(f"no table has been written at {self.path}")
        is_full_scan = partitions is None
        return self.read_folders(
            self.version.folders if is_full_scan else self._folders(partitions)
        )

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read the given data folders of the current version."""
        schema = StructType.fromJson(self.version.schema)
        paths = [files.escape_glob(f"{self.path}/data/{folder}") for folder in folders]
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*paths).to(schema)

    def replace(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        sort_by: str | None = None,
        is_grouped: bool = False,
        **notes: Any,
    ) -> None:
        """Overwrite the table's data, schema, layout and commit metadata.

        `partition_by` is a low-cardinality column or SQL expression, such as a date or a bucket
        number. Files are sorted by the column `sort_by`.

        Set `is_grouped` if the rows are already clustered by partition key into reasonably sized
        tasks, so that they are written without a shuffle.
        """
        layout = {"partition_by": partition_by, "sort_by": sort_by}
        folders = self._write(rows, is_grouped=is_grouped, **layout)
        self._commit(
            schema=_nullable_schema_json(rows), folders=folders, notes=notes, **layout
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[str],
        carried_over: DataFrame | None = None,
        is_grouped: bool = False,
        **notes: Any,
    ) -> None:
        """Overwrite the given partitions with `rows`, leaving other partitions' files untouched.

        `carried_over` holds existing rows to retain from those partitions. They are already
        clustered by partition, so they are copied without a shuffle, as are `rows` if `is_grouped`.
        """
        if self.exists:
            new_folders = self.write_folders(rows, carried_over, is_grouped)
            self.swap_folders(self._folders(partitions), new_folders, **notes)
        else:
            self.replace(rows, **notes)

    def write_folders(
        self,
        rows: DataFrame,
        carried_over: DataFrame | None = None,
        is_grouped: bool = False,
    ) -> list[str]:
        """Write rows in the table's layout. Readers see them once `swap_folders` commits them."""
        if _nullable_schema_json(rows) != self.version.schema:
            raise TableConflictError(
                f"{rows.schema.simpleString()} does not fit {self.path}"
            )
        layout = self.version.partition_by, self.version.sort_by
        return self._write(rows, *layout, carried_over, is_grouped)

    def swap_folders(
        self, removed: Collection[str], added: Collection[str], **notes: Any
    ) -> None:
        """Commit a version that replaces the `removed` folders with the `added` ones."""
        folders = sorted(set(self.version.folders).difference(removed).union(added))
        self._commit(folders=folders, notes=self.version.notes | notes)

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append rows, creating the table if it does not exist."""
        self.replace_partitions(rows, (), **notes)

    def annotate(self, **notes: Any) -> None:
        """Update `notes` in a metadata-only commit."""
        self._commit(notes=self.version.notes | notes)

    def superseded_folders(self) -> list[str]:
        """List the paths this version does not reference: replaced data and uncommitted writes."""
        if not self.exists:
            raise MissingInputError(f"no table has been written at {self.path}")
        data_dir = f"{self.path}/data"
        referenced = set(self.version.folders)
        partitioned_dirs = {
            folder.partition("/")[0] for folder in referenced if "/" in folder
        }
        existing = set(files.list_subfolders(self.spark, data_dir)) - partitioned_dirs
        for write_dir in partitioned_dirs:
            existing.update(self._partition_folders(write_dir))
        return [f"{data_dir}/{folder}" for folder in sorted(existing - referenced)]

    def _folders(self, partitions: Collection[str]) -> list[str]:
        return [
            folder
            for folder in self.version.folders
            if get_partition_name(folder) in partitions
        ]

    def _write(
        self,
        rows: DataFrame,
        partition_by: str | None,
        sort_by: str | None,
        carried_over: DataFrame | None = None,
        is_grouped: bool = False,
    ) -> list[str]:
        write_dir = f"write_id=w{uuid.uuid4().hex}"
        partition_cols, derived_cols = _partition_columns(rows, partition_by)
        rows = rows.withColumns(derived_cols)
        if partition_cols and not is_grouped:
            # Rebalancing gives a small partition one file and splits a large one over many tasks.
            rows = rows.hint("rebalance", *partition_cols)
        if carried_over is not None:
            rows = rows.unionByName(carried_over.withColumns(derived_cols))
        if sort_by:
            rows = rows.sortWithinPartitions(*partition_cols, sort_by)
        rows.write.partitionBy(*partition_cols).parquet(f"{self.path}/data/{write_dir}")
        return self._partition_folders(write_dir) if partition_cols else [write_dir]

    def _partition_folders(self, write_dir: str) -> list[str]:
        names = files.list_subfolders(self.spark, f"{self.path}/data/{write_dir}")
        return [f"{write_dir}/{name}" for name in names if "=" in name]

    def _commit(self, **changes: Any) -> None:
        version = dataclasses.replace(
            self.version, number=self.version.number + 1, **changes
        )
        manifest = dataclasses.asdict(version)
        if not files.write_json_if_absent(
            self.spark, self._document(version.number), manifest
        ):
            raise TableConflictError(f"another writer changed {self.path}")
        self.version = version

    def _document(self, version_number: int) -> str:
        return f"{self.path}/versions/{version_number:012d}/version.json"

    def _newest_number(self) -> int:
        """Find the latest version by exponential search. Numbers have no gaps, so skip listing."""

        def is_missing(version_number: int) -> bool:
            return not files.exists(self.spark, self._document(version_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def collect_partition_names(keys_df: DataFrame) -> set[str]:
    """Collect the distinct partition names from the `partition_key` column."""
    names_df = (
        keys_df.select(PARTITION_KEY)
        .distinct()
        .select(F.col(PARTITION_KEY).cast("string"))
    )
    return {name or NULL_PARTITION for (name,) in names_df.collect()}


def _partition_columns(
    rows: DataFrame, partition_by: str | None
) -> tuple[list[str], dict[str, Column]]:
    """Return the partition column names, and expressions for any that must be derived."""
    if partition_by is None:
        return [], {}
    # Partition paths conflate empty strings and nulls, so keep string columns in the files too.
    if dict(rows.dtypes).get(partition_by) in (None, "string"):
        return [PARTITION_KEY], {PARTITION_KEY: F.expr(partition_by)}
    return [partition_by], {}


def _nullable_schema_json(rows: DataFrame) -> dict[str, Any]:
    fields = [StructField(field.name, field.dataType) for field in rows.schema]
    return StructType(fields).toNullable().jsonValue()


def get_partition_name(folder: str) -> str:
    """Parse the partition name from a folder path listed in a manifest."""
    return unquote(folder.partition("/")[2].partition("=")[2]) or NULL_PARTITION
