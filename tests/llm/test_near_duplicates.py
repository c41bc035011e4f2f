"""Tests for near-duplicate detection and connected components against an all-pairs reference."""

import random
from itertools import combinations, pairwise
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hitmill.llm import components
from hitmill.llm import near_duplicates as module
from hitmill.llm.minhash import (
    Banding,
    CirculantMinHash,
    IntersectionCounter,
    build_shingle_sets,
)
from hitmill.llm.near_duplicates import drop_near_duplicates, near_duplicates
from hitmill.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_sorted_by_id,
    documents,
    generate_text,
    replace_random_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df


def brute_force_deduplicate(texts, width):
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({hash(tuple(words[i : i + width])) for i in starts})
    component_ids = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        sizes = len(left), len(right)
        if (
            left
            and 5 * min(sizes) >= 4 * max(sizes)
            and 9 * len(left & right) >= 4 * sum(sizes)
        ):
            low, high = sorted((component_ids[left_id], component_ids[right_id]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(component_ids)
    ]


def test_minhash_signatures_estimate_jaccard_similarity():
    minhash = CirculantMinHash(Banding(bands=500, rows=4))
    texts = [" ".join(map(str, range(start, start + 900))) for start in (0, 100)]
    left, right = map(minhash.signature, build_shingle_sets(pa.array(texts), 1))
    assert np.mean(left == right) == pytest.approx(0.8, abs=0.03)


def test_intersection_counts_are_exact_for_common_and_rare_shingles():
    rng = np.random.RandomState(0)
    shingle_sets = [
        np.unique(rng.zipf(1.2, size)).astype(np.uint64) for size in range(0, 900, 10)
    ]
    counter = IntersectionCounter(shingle_sets)
    for i, shingles in enumerate(shingle_sets):
        assert counter.of(i).tolist() == [
            len(set(shingles) & set(other)) for other in shingle_sets
        ]


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_banding_meets_target_false_negative_rate(threshold):
    banding = Banding.for_threshold(threshold, 1e-6)
    assert (1 - threshold**banding.rows) ** banding.bands <= 1e-6


@pytest.mark.parametrize("width, most_changes", [(2, 9), (5, 4)])
def test_small_tiles_preserve_large_loosely_connected_component(
    spark, width, most_changes
):
    rng = random.Random(width)
    original = generate_text(rng, 100)
    texts = [
        replace_random_words(rng, original, rng.randint(1, most_changes))
        for _ in range(150)
    ]
    for _ in range(40):
        texts.append(replace_random_words(rng, texts[-1], 2))
    texts += [generate_text(rng, 60) for _ in range(50)] + [texts[7]] * 60
    rng.shuffle(texts)
    with patch.object(module, "_links", wraps=module._links) as links_spy:
        actual = collect_sorted_by_id(
            near_duplicates(documents(spark, texts), width, block_shingles=2_000)
        )
    assert actual == brute_force_deduplicate(texts, width)
    for call in links_spy.call_args_list:
        assert call.args[0].groupBy("tile").count().filter("count > 80").isEmpty()


def test_documents_exceeding_block_size_are_assigned_to_one_tile(spark):
    long_text = generate_text(random.Random(1), 5_000)
    with patch.object(module, "_links", wraps=module._links) as links_spy:
        result_df = near_duplicates(
            documents(spark, [long_text, f"{long_text} more"]), block_shingles=100
        )
    assert result_df.filter("kept").count() == 1
    assert links_spy.call_args_list[0].args[0].count() == 2


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    texts = [
        "a b c d e f",
        "A b\tc  d\ne",
        "p q r s t",
        "p q r s",
        "x",
        "X",
        "x.",
        "É",
        "é",
    ]
    actual = collect_sorted_by_id(
        near_duplicates(documents(spark, texts), shingle_words=2)
    )
    assert [row.component_id for row in actual] == [0, 0, 2, 3, 4, 4, 6, 7, 8]
    assert actual == brute_force_deduplicate(texts, 2)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(1), 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "a b"),
        (5, "a b"),
        (5, "a b"),
        (6, "a b"),
    ]
    rows += [(-(2**63), long_text), (2**63 - 1, long_text + " more")]
    docs_df = with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA))
    result_df = near_duplicates(docs_df).select("doc_id", "component_id", "kept")
    expected = [
        (1, 1, True),
        (2, 2, True),
        (3, 3, True),
        (None, None, True),
        (6, 5, False),
    ]
    expected += [(5, 5, True)] * 2 + [
        (-(2**63), -(2**63), True),
        (2**63 - 1, -(2**63), False),
    ]
    assert_rows_equal(result_df, expected)
    expected_deduped_df = with_conflicting_columns(
        make_df(spark, [*rows[:5], rows[7]], DOCUMENT_SCHEMA)
    )
    assert_rows_equal(drop_near_duplicates(docs_df), expected_deduped_df)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_brute_force_and_reference_sql(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    actual = collect_sorted_by_id(near_duplicate_groups(spark, sample_dir))
    assert actual == brute_force_deduplicate(texts, 2)
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        assert actual == sorted(connection.sql(NEAR_DUPLICATE_GROUPS_SQL).fetchall())


def test_chain_and_star_components_converge_quickly_across_partitions(spark):
    nodes = random.Random(4).sample(range(-(10**12), 10**12), 1_500)
    chain, star = nodes[:1_000], nodes[1_000:]
    edges = [*pairwise(chain), *((max(star), leaf) for leaf in star)]
    original_materialize = components.materialize_counted
    with patch.object(
        components, "materialize_counted", wraps=original_materialize
    ) as materialize_spy:
        edges_df = make_df(spark, edges, "node long, other long").repartition(8)
        roots_df = components.find_component_roots(edges_df, links_per_task=200)
    assert_rows_equal(
        roots_df,
        [
            (n, min(component))
            for component in (chain, star)
            for n in component
            if n > min(component)
        ],
    )
    assert materialize_spy.call_count < 30
