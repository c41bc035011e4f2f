"""Tests for scratch storage of intermediate results."""

from unittest.mock import Mock

import pytest

from hitmill.errors import HitmillError
from hitmill.sources import scratch
from tests.support import get_executed_plan


def test_intermediate_tables_are_materialized_in_shared_checkpoint_dir(spark):
    df, row_count = scratch.materialize_counted(spark.range(3, numPartitions=1))
    assert row_count == df.count() == 3
    assert spark.conf.get("spark.checkpoint.dir") in df.inputFiles()[0]


@pytest.mark.parametrize(
    "width, join", [(10, "BroadcastHashJoin"), (10**6, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_if_total_size_is_small(spark, width, join):
    lookup_df = scratch.lookup_table(
        spark.range(70).selectExpr("id", f"repeat('x', {width}) AS text")
    )
    joined_df = spark.range(10**7).join(lookup_df, "id").selectExpr("length(text)")
    assert join in get_executed_plan(joined_df)
    assert joined_df.collect() == [(width,)] * 70


def test_cluster_never_falls_back_to_local_directory():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.conf.get.return_value = None
    with pytest.raises(HitmillError, match="spark.checkpoint.dir"):
        scratch.scratch_path(cluster_session, "table")
