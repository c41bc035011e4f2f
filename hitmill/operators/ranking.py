"""Top-k ranking that shuffles at most k rows per task and group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions.text import ColumnOrName, as_column


def top_k(
    df: DataFrame,
    k: int,
    score: ColumnOrName,
    tie_breaker: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the `k` highest-scoring rows in each group, with a 1-based `rank`.

    `score` must be numeric. Ties are ordered by `tie_breaker` ascending, nulls last. Spark keeps
    only each task's top `k` rows per group before the shuffle, so no task receives a whole group.
    """
    sort_keys = [-as_column(score), F.isnull(tie_breaker), F.col(tie_breaker)]
    if per:
        rank = F.row_number().over(Window.partitionBy(*per).orderBy(*sort_keys))
        other_cols = [name for name in df.columns if name not in per]
        return df.select(*per, rank.alias("rank"), *other_cols).filter(
            F.col("rank") <= k
        )
    top_rows = F.sort_array(
        F.collect_list(F.struct(*sort_keys, F.struct(*df.columns).alias("row")))
    )
    return (
        df.orderBy(*sort_keys)
        .limit(k)
        .agg(top_rows.alias("leaders"))
        .select(F.posexplode("leaders").alias("place", "leader"))
        .selectExpr("place + 1 AS rank", "leader.row.*")
    )
