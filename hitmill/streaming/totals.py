"""Merge-on-read running totals per key, where write cost scales with batch size, not table size.

Each batch appends only its own subtotals, which are aggregated per key on read. Tiered compaction
limits the file count: every `FOLD_AT` writes to a partition are compacted into one, every `FOLD_AT`
of those again, and so on. A row is thus rewritten only a few times over a stream's lifetime.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.sources.lookup import rows_near
from hitmill.sources.versioned import PARTITION_KEY, VersionedTable, get_partition_name

FOLD_AT = 16


@dataclass(frozen=True)
class TotalsSpec:
    """Aggregation and partitioning rules for a table of subtotals.

    `figures` maps columns to sum, min or max. `layout` is the SQL expression for a key's
    partition, and files are sorted by the first key. If `vanishes_with` is set, a key is dropped
    when that column aggregates to zero, so a negative subtotal retracts a row.
    """

    keys: Sequence[str]
    figures: Mapping[str, str]
    layout: str | None = None
    vanishes_with: str | None = None

    def fold(self, subtotals: DataFrame) -> DataFrame:
        """Aggregate subtotals to one row per key, keeping the same columns."""
        agg_exprs = [
            F.expr(f"{agg_func}({name}) AS {name}")
            for name, agg_func in self.figures.items()
        ]
        totals = (
            subtotals.groupBy(*self.keys).agg(*agg_exprs).select(*subtotals.columns)
        )
        return (
            totals.filter(F.col(self.vanishes_with) != 0)
            if self.vanishes_with
            else totals
        )

    def add(self, table: VersionedTable, subtotals: DataFrame, **notes: Any) -> None:
        """Append subtotals with `notes` as commit metadata, compacting first if needed."""
        if table.exists:
            self._fold_crowded_folders(table)
            table.append(subtotals, **notes)
        else:
            table.replace(
                subtotals, self.layout, self.keys[0], totals=asdict(self), **notes
            )

    def look_up(self, table: VersionedTable, rows: DataFrame) -> DataFrame:
        """Return the stored totals for the keys in `rows`, reading only their partitions."""
        candidates_df = rows_near(
            table, rows.withColumn(PARTITION_KEY, table.partition_key), self.keys[0]
        )
        return self.fold(
            candidates_df.join(rows, list(self.keys), "left_semi").select(
                *candidates_df.columns
            )
        )

    def _fold_crowded_folders(self, table: VersionedTable) -> None:
        compaction_levels = table.version.notes.get("times_folded", {})
        folder_groups = defaultdict(list)
        for folder in table.version.folders:
            folder_groups[
                compaction_levels.get(folder, 0), get_partition_name(folder)
            ].append(folder)
        compactable = {
            key: folders
            for key, folders in folder_groups.items()
            if len(folders) >= FOLD_AT
        }
        if not compactable:
            return
        max_level, _ = max(compactable)
        old_folders = {
            folder
            for (level, _), folders in compactable.items()
            if level == max_level
            for folder in folders
        }
        new_folders = table.write_folders(self.fold(table.read_folders(old_folders)))
        retained_levels = {
            folder: level
            for folder, level in compaction_levels.items()
            if folder not in old_folders
        }
        table.swap_folders(
            old_folders,
            new_folders,
            times_folded=retained_levels | dict.fromkeys(new_folders, max_level + 1),
        )


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """Read a job's or stream's output table, aggregating its subtotals if it stores any."""
    table = VersionedTable(spark, table_path)
    spec_kwargs = table.version.notes.get("totals")
    return TotalsSpec(**spec_kwargs).fold(table.read()) if spec_kwargs else table.read()
