"""Tests for the proportional fairness guarantees of source mixing."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from hitmill.llm import mixing
from hitmill.llm.mixing import (
    mix_sources,
    pfair_cycle,
    schedule_sources,
    collect_tempered_weights,
)
from hitmill.llm.pfair import compute_backlogs, count_scheduled_blocks
from hitmill.llm.queries import source_mixture
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, get_executed_plan, make_df

DOCUMENT_SOURCE_SCHEMA = "doc_id long, source string"


def make_corpus(spark, **counts):
    return make_df(spark, enumerate(Counter(counts).elements()), DOCUMENT_SOURCE_SCHEMA)


def assert_proportional(sequence, weights):
    total_weight = sum(weights.values())
    counts = Counter()
    for prefix_length, source in enumerate(sequence, 1):
        counts[source] += 1
        assert all(
            abs(counts[s] - Fraction(w * prefix_length, total_weight)) < 1
            for s, w in weights.items()
        )


@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_pfair_lag_is_under_one_block_for_every_prefix(weights):
    source_by_slot = {
        slot: source
        for source, slots in enumerate(pfair_cycle(weights))
        for slot in slots
    }
    assert_proportional(
        [source_by_slot[slot] for slot in range(sum(weights))] * 2,
        dict(enumerate(weights)),
    )


@pytest.mark.parametrize("block_rows", [1, 7])
def test_blocks_meet_deadlines_until_a_source_is_exhausted(spark, block_rows):
    weights = {"hot": 5, "mid": 3, "rare": 1}
    docs_df = make_corpus(spark, hot=2_000, mid=210, rare=150)
    rows = schedule_sources(docs_df, weights, block_rows).orderBy("position").collect()
    assert (
        len({row.position for row in rows})
        == len({row.doc_id for row in rows})
        == 2_360
    )
    assert all(row.release <= row.slot < row.deadline for row in rows)

    block_sizes = Counter((row.slot, row.source) for row in rows if row.selected)
    assert set(block_sizes.values()) == {block_rows}
    assert [slot for slot, _ in block_sizes] == list(range(len(block_sizes)))
    assert_proportional([source for _, source in block_sizes], weights)
    assert all(row.selected for row in rows if row.source == "mid")


def test_supports_weighting_by_token_count(spark):
    rng = random.Random(1)
    weights = {"books": 1, "posts": 3}
    block_size = 100
    lengths = [("books", rng.randint(50, 250)) for _ in range(200)]
    lengths += [("posts", rng.choice([None, 0, 5, 30])) for _ in range(3_000)]
    # Each doc_id appears twice, usually with different sizes.
    docs_df = make_df(
        spark,
        [(i // 2, *row) for i, row in enumerate(lengths)],
        f"{DOCUMENT_SOURCE_SCHEMA}, size int",
    )
    rows = (
        schedule_sources(docs_df, weights, block_size, size=F.col("size"))
        .orderBy("position")
        .collect()
    )
    assert len({row.position for row in rows}) == 3_200

    token_counts = Counter()
    for row in rows:
        assert row.block == token_counts[row.source] // block_size
        assert row.release <= row.slot < row.deadline
        token_counts[row.source] += row.size or 1
        if row.selected:
            assert (
                abs(token_counts["books"] - token_counts.total() / 4) < block_size + 250
            )
    assert all(row.selected for row in rows if row.source == "posts")
    assert collect_tempered_weights(docs_df.limit(20), size=F.col("size")) == {
        "books": sum(length for _, length in lengths[:20])
    }


def test_epochs_repeat_small_source_only_after_full_pass(spark):
    mixed_df = mix_sources(
        make_corpus(spark, big=90, small=10), {"big": 0.5, "small": 0.5}, epochs=3
    )
    rows = mixed_df.collect()
    small_doc_ids = [row.doc_id for row in rows if row.source == "small"]
    assert [sorted(small_doc_ids[i : i + 10]) for i in (0, 10, 20)] == [
        list(range(90, 100))
    ] * 3
    assert_proportional([row.source for row in rows], {"big": 1, "small": 1})


def test_order_depends_on_seed_not_input_order_or_partitioning(spark):
    rows = list(enumerate(random.Random(1).choices("abc", k=300)))
    weights = {"a": 1, "b": 1, "c": 2}
    baseline = mix_sources(
        make_df(spark, rows, DOCUMENT_SOURCE_SCHEMA), weights
    ).collect()
    assert (
        mix_sources(
            make_df(spark, rows[::-1], DOCUMENT_SOURCE_SCHEMA).repartition(5), weights
        ).collect()
        == baseline
    )
    assert (
        mix_sources(
            make_df(spark, rows, DOCUMENT_SOURCE_SCHEMA), weights, seed=1
        ).collect()
        != baseline
    )


def test_tempering_downweights_large_sources_and_preserves_small_weights(spark):
    docs_df = make_corpus(spark, hot=900, a=280, b=12, c=8)
    assert collect_tempered_weights(docs_df) == {"hot": 519, "a": 280, "b": 12, "c": 8}
    null_source_df = docs_df.replace(["b", "c"], None, "source")
    assert collect_tempered_weights(null_source_df) == {"hot": 600, "a": 280, None: 20}


def test_many_small_sources_are_fully_included_and_meet_deadlines(spark):
    small_sources = {f"s{i}": 2 + i % 3 for i in range(1_500)}
    mixed_rows = corpus_pipeline.mix(
        spark, make_corpus(spark, hot=2_000, **small_sources), ""
    ).collect()
    assert (
        Counter(row.source for row in mixed_rows if row.source != "hot")
        == small_sources
    )

    weights = small_sources | {"hot": 93}
    counts = Counter()
    period = sum(weights.values())
    for slot, (_, source) in enumerate(mixed_rows):
        share = Fraction(weights[source], period)
        assert share * slot - 1 < counts[source] < share * (slot + 1)
        counts[source] += 1


@given(
    st.lists(st.integers(1, 4) | st.integers(1, 90), min_size=1, max_size=12),
    st.integers(1, 9),
)
def test_block_counts_at_segment_boundaries_match_full_cycle(weights, segment_length):
    cycle, min_backlogs = pfair_cycle(weights), []
    for segment, start in enumerate(range(0, sum(weights), segment_length)):
        expected = [sum(slot < start for slot in slots) for slots in cycle]
        assert count_scheduled_blocks(weights, min_backlogs, segment_length) == expected
        min_backlogs.append(min(compute_backlogs(weights, segment, segment_length)))


def test_rare_sources_in_large_corpus_are_fully_included(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_STRETCH", 1_000)
    source_expr = "CASE WHEN id > 30000 THEN 'a' WHEN id > 31 THEN 'b' WHEN id > 0 THEN 'rare' END"
    docs_df = spark.range(50_000).selectExpr("id AS doc_id", f"{source_expr} AS source")
    weights = collect_tempered_weights(docs_df)
    sources = [row.source for row in mix_sources(docs_df, weights).collect()]
    assert (sources.count(None), sources.count("rare")) == (1, 31)
    assert_proportional(sources, weights)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (2, None),
        (3, "unnamed"),
        (4, ""),
        (5, "muted"),
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows, DOCUMENT_SOURCE_SCHEMA))
    weights = {"a": 1, None: 1, "muted": 0}
    assert_rows_equal(
        mix_sources(docs_df, weights),
        with_conflicting_columns(make_df(spark, rows[:6], DOCUMENT_SOURCE_SCHEMA)),
    )
    schedule_df = schedule_sources(docs_df, {"a": 1}).select("slot", "selected")
    assert_rows_equal(
        schedule_df, [(0, True), (1, True), (2, True), *[(None, False)] * 4]
    )
    assert mix_sources(docs_df, {"a": 1, "absent": 1}).count() == 1


def test_handles_empty_input_and_rejects_negative_weights(spark):
    empty_df = make_corpus(spark)
    assert mix_sources(empty_df, collect_tempered_weights(empty_df)).count() == 0
    with pytest.raises(ValueError, match="negative"):
        mix_sources(empty_df, {"a": -1})


def test_query_schedules_every_document(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    mixture_df = source_mixture(spark, sample_dir)
    assert get_executed_plan(mixture_df).count("Exchange") == 1
    rows = mixture_df.orderBy("slot").collect()
    assert len(rows) == docs_df.count()
    assert_proportional(
        [row.source for row in rows if row.selected], collect_tempered_weights(docs_df)
    )
