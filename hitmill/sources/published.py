"""A file-based table that any reader of its format can load directly by path.

Spark's overwrite mode clears the directory before writing. This module instead stages new files
in a sibling work directory and then swaps them with the old ones. An interrupted write leaves
the table unchanged, and an interrupted swap is completed by the next change. The swap itself
is not atomic: readers that need a consistent snapshot should use a `VersionedTable`.

Nothing is deleted. Replaced files are retained in the work directory, outside the table.
"""

import uuid
from collections.abc import Collection
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hitmill.errors import TableConflictError, reporting_missing, require_columns
from hitmill.sources import files


class PublishedTable:
    """A table at `path`, stored as `table_format` (parquet, orc or another file-based format)."""

    def __init__(self, spark: SparkSession, path: str, table_format: str = "parquet"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.table_format = table_format
        parent, separator, name = self.path.rpartition("/")
        self.work_path = f"{parent}{separator}_{name}.work"

    @property
    def exists(self) -> bool:
        """Whether the table directory exists."""
        return files.exists(self.spark, self.path)

    @property
    def notes(self) -> dict[str, Any]:
        """Custom metadata recorded by the table's writers."""
        return self._last_change().get("notes", {})

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the table with the given schema, or let Spark infer one."""
        with reporting_missing(self.path):
            rows = self.spark.read.load(
                files.escape_glob(self.path), self.table_format, schema
            )
        return rows if schema is None else rows.select(*schema.names)

    def entries(self) -> list[str]:
        """List the names of the table's data files or partition directories."""
        return files.list_visible_names(self.spark, self.path)

    def replace(
        self, rows: DataFrame, partition_by: str | None = None, **notes: Any
    ) -> str:
        """Overwrite data, schema, partitioning and metadata; return the backup directory."""
        self.recover()
        old_entries = self.entries()
        unexpected = [
            name
            for name in old_entries
            if not name.startswith("part-") and "=" not in name
        ]
        if unexpected:
            raise TableConflictError(
                f"{self.path} holds {unexpected[0]}, which is no part of a table"
            )
        return self._change(rows, partition_by, old_entries, notes)

    def replace_partitions(
        self, rows: DataFrame, partition_by: str, names: Collection[str]
    ) -> str:
        """Overwrite the named partitions (see `entries`). All `rows` must belong to them."""
        return self._change(rows, partition_by, list(names), self.notes)

    def recover(self) -> None:
        """Complete the last file swap if it was interrupted."""
        change = self._last_change()
        if change and not change["is_done"]:
            self._exchange(change)

    def _change(
        self,
        rows: DataFrame,
        partition_by: str | None,
        old_entries: list[str],
        notes: dict[str, Any],
    ) -> str:
        change = {
            "id": uuid.uuid4().hex,
            "outgoing": old_entries,
            "notes": notes,
            "is_done": False,
        }
        if partition_by:
            require_columns(rows, [partition_by], "dividing the table")
            rows = rows.hint("rebalance", partition_by)
        rows.write.save(
            self._folder("new", change), self.table_format, partitionBy=partition_by
        )
        self._record(change)
        self._exchange(change)
        return self._folder("replaced", change)

    def _exchange(self, change: dict[str, Any]) -> None:
        staging_dir = self._folder("new", change)
        backup_dir = self._folder("replaced", change)
        remaining = set(change["outgoing"]) - set(
            files.list_visible_names(self.spark, backup_dir)
        )
        files.move(self.spark, sorted(remaining), self.path, backup_dir)
        files.move(
            self.spark,
            files.list_visible_names(self.spark, staging_dir),
            staging_dir,
            self.path,
        )
        self._record(change | {"outgoing": [], "is_done": True})

    def _folder(self, subdir: str, change: dict[str, Any]) -> str:
        return f"{self.work_path}/{subdir}/{change['id']}"

    def _last_change(self) -> dict[str, Any]:
        path = f"{self.work_path}/change.json"
        return (
            files.read_json(self.spark, path) if files.exists(self.spark, path) else {}
        )

    def _record(self, change: dict[str, Any]) -> None:
        files.write_json(self.spark, f"{self.work_path}/change.json", change)
