"""Tests for toxic passage detection. The insults are nonsense words made up for the tests."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hitmill.llm.queries import toxicity_scores
from hitmill.llm.segments import ChanceLaw, find_maximal_segments
from hitmill.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_sorted_by_id,
    documents,
    generate_text,
    words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df

INSULTS = ["grox", "blarg", "snivelwort", "snivelworts", "ümpf"]
LABEL_SCHEMA = "doc_id long, label int"


def make_toxic_text(rng):
    first, second, third = rng.choices(INSULTS, k=3)
    return " ".join([first, *words(rng, 4), second, *words(rng, 4), third])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    toxic_texts = [
        f"{generate_text(rng, 60)} {make_toxic_text(rng)} {generate_text(rng, 60)}"
        for _ in range(60)
    ]
    toxic_texts += [f"a harmless teapot and a marmot {make_toxic_text(rng)}"] * 80
    texts = toxic_texts + [generate_text(rng, 130) for _ in range(300)]
    labels = [(i, int(i < len(toxic_texts))) for i in range(len(texts))]
    return fit_toxicity(documents(spark, texts), make_df(spark, labels, LABEL_SCHEMA))


def reference_maximal_segments(scores, start, end):
    """Find the top-scoring segment by brute force (shortest on ties), then recurse on both sides."""
    ranges = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    a, b = max(
        ranges, key=lambda r: (sum(scores[slice(*r)]), r[0] - r[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    best_segment = (a, b - 1, sum(scores[a:b]))
    return [
        *reference_maximal_segments(scores, start, a),
        best_segment,
        *reference_maximal_segments(scores, b, end),
    ]


@settings(max_examples=300)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 3, 5]), max_size=40))
def test_linear_scan_finds_all_maximal_segments(scores):
    positive_scores = [(i, score) for i, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(positive_scores, -2) == reference_maximal_segments(
        scores, 0, len(scores)
    )


def test_null_distribution_predicts_high_scoring_segment_count():
    scores = np.random.RandomState(0).exponential(2, 20_000)
    predicted_count = np.exp(-ChanceLaw.fit(scores, 10**6).surprise(10, 10**6))
    assert predicted_count == pytest.approx((scores >= 10).sum(), rel=0.25)


def test_detects_all_toxic_passages_in_long_text(spark, model):
    rng = random.Random(2)
    toxic_passages = [make_toxic_text(rng), make_toxic_text(rng).upper()]
    text = " ".join(
        [
            generate_text(rng, 100_000),
            toxic_passages[0],
            generate_text(rng, 100_000),
            toxic_passages[1],
        ]
    )
    (row,) = score_toxicity(documents(spark, [text]), model).collect()
    assert [
        text[passage.start : passage.end] for passage in row.passages
    ] == toxic_passages
    assert row.score > 0.5


def test_classifies_unseen_documents_without_bias_from_training_duplicates(
    spark, model
):
    rng = random.Random(3)
    clean_texts = [generate_text(rng, 20 * count) for count in range(1, 50)] + [
        "harmless teapot marmot " * 3
    ]
    toxic_texts = [
        f"{generate_text(rng, 20 * count)} {make_toxic_text(rng)}"
        for count in range(30)
    ]
    rows = collect_sorted_by_id(
        score_toxicity(documents(spark, clean_texts + toxic_texts), model)
    )
    assert [row.score >= 0.5 for row in rows] == [False] * 50 + [True] * 30


def test_handles_edge_case_rows(spark, model):
    rows = [(None, "Grox, blarg, grox!"), (1, None), (2, ""), (3, "?")]
    rows += [(4, "ümpf " * 99_999)] * 2
    scored_rows = collect_sorted_by_id(
        score_toxicity(
            with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA)), model
        )
    )
    assert [(round(row.score), len(row.passages)) for row in scored_rows] == [
        (flag, flag) for flag in (1, 0, 0, 0, 1, 1)
    ]


@pytest.mark.parametrize("texts", [[], ["grox"], ["grox", None], ["grox", "ba"]])
def test_flags_no_documents_with_insufficient_labels(spark, texts):
    docs_df = with_conflicting_columns(documents(spark, texts))
    model = fit_toxicity(docs_df, make_df(spark, [(0, 1), (1, 0)], LABEL_SCHEMA))
    assert [row.score < 0.5 for row in score_toxicity(docs_df, model).collect()] == [
        True
    ] * len(texts)


def test_query_is_accurate_without_held_out_label_leakage(spark, large_dir, tmp_path):
    scores_df = toxicity_scores(spark, large_dir)
    eval_df = scores_df.join(
        spark.read.parquet(f"{large_dir}/labels.parquet"), "doc_id"
    )
    positive_rate_by_label = dict(
        eval_df.filter("held_out").groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] >= 0.9
    assert positive_rate_by_label[0] <= 0.01

    flipped_labels_df = eval_df.selectExpr(
        "doc_id", "if(held_out, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = spark.read.parquet(f"{large_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(toxicity_scores(spark, str(tmp_path)), scores_df)
