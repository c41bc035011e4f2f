"""Tests for the quality ranker on held-out documents. The low-quality texts are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitmill.llm import quality
from hitmill.llm.learning import fit_logistic, sample_per_class, sigmoid
from hitmill.llm.queries import quality_scores
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_sorted_by_id,
    documents,
    generate_text,
    words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_executed_plan, make_df

LABEL_SCHEMA = "doc_id long, label int"


def make_mixed_quality_texts(seed, count):
    """Generate texts where every fourth one follows one of three low-quality patterns."""
    rng = random.Random(seed)
    low_quality_generators = [
        lambda: " ".join(words(rng, 2) * 40),
        lambda: " >> ".join(words(rng, 80)),
        lambda: "?? ".join(words(rng, 80)).upper(),
    ]
    return [
        (
            generate_text(rng, rng.randint(30, 200))
            if i % 4
            else low_quality_generators[i % 3]()
        )
        for i in range(count)
    ]


@pytest.fixture(scope="module")
def ranker(spark):
    labels_df = make_df(spark, [(i, int(i % 4 > 0)) for i in range(120)], LABEL_SCHEMA)
    return quality.fit_ranker_to_labels(
        documents(spark, make_mixed_quality_texts(1, 120)), labels_df
    )


def test_logistic_regression_recovers_true_coefficients():
    features = np.random.RandomState(0).standard_normal((500, 2))
    coefficients = fit_logistic(
        features, sigmoid(features @ [2, -1]), np.ones(500), 1e-9
    )
    assert coefficients == pytest.approx([2, -1], abs=1e-4)


def test_sample_is_capped_per_class_and_excludes_invalid_labels(spark):
    labels = [(i, int(i < 40)) for i in range(42)] + [
        (41, 1),
        (50, None),
        (None, 0),
        (99, 0),
    ]
    sample_df = sample_per_class(
        documents(spark, [""] * 60), make_df(spark, labels, LABEL_SCHEMA), 10
    )
    assert_rows_equal(
        sample_df.groupBy("label", "weight").count(), [(1, 4.0, 10), (0, 1.0, 1)]
    )


def test_ranker_trained_on_pairwise_preferences_ranks_unseen_documents(spark):
    pairs = [(i + offset, i) for i in range(0, 120, 4) for offset in (1, 2)] + [
        (None, 1),
        (5, 999),
    ]
    preferences_df = make_df(spark, pairs, "winner long, loser long")
    ranker = quality.fit_ranker(
        documents(spark, make_mixed_quality_texts(1, 120)), preferences_df
    )
    scored_df = quality.score_quality(
        documents(spark, make_mixed_quality_texts(2, 80)), ranker, reject_share=0.25
    )
    assert [row.kept for row in collect_sorted_by_id(scored_df)] == [
        i % 4 > 0 for i in range(80)
    ]


def test_threshold_adapts_to_low_quality_fraction(spark, ranker):
    texts = make_mixed_quality_texts(3, 80)
    filtered_df = quality.drop_low_quality(documents(spark, texts), ranker)
    assert_rows_equal(filtered_df, [(i, text) for i, text in enumerate(texts) if i % 4])
    assert "Exchange" not in get_executed_plan(filtered_df)
    assert_rows_equal(quality.drop_low_quality(filtered_df, ranker), filtered_df)


@pytest.mark.parametrize("share, kept", [(0, 10), (0.2, 8), (0.5, 8), (1, 0)])
def test_keeps_ties_at_quantile_threshold(spark, ranker, share, kept):
    bad_text, good_text = make_mixed_quality_texts(4, 2)
    scored_df = quality.score_quality(
        documents(spark, [bad_text] * 2 + [good_text] * 8), ranker, share
    )
    assert (
        scored_df.filter("kept").count()
        == scored_df.filter("score >= 0.7").count()
        == kept
    )


def test_handles_edge_case_rows(spark, ranker):
    rng = random.Random(5)
    good_text = generate_text(rng, 100)
    rows = [
        (1, None),
        (2, ""),
        (3, " ?! "),
        (4, "spam " * 300_000),
        (None, good_text),
        *[(5, good_text)] * 2,
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA))
    scored_rows = collect_sorted_by_id(quality.score_quality(docs_df, ranker))
    assert [row.kept for row in scored_rows] == [
        True,
        False,
        False,
        False,
        False,
        True,
        True,
    ]
    assert [row[1:3] for row in scored_rows[1:4]] == [(None, 0)] * 3
    expected_df = with_conflicting_columns(make_df(spark, rows[4:], DOCUMENT_SCHEMA))
    assert_rows_equal(quality.drop_low_quality(docs_df, ranker), expected_df)


@pytest.mark.parametrize("count", [0, 8])
def test_keeps_all_documents_when_a_label_class_is_missing(spark, count):
    docs_df = documents(spark, make_mixed_quality_texts(6, count))
    ranker = quality.fit_ranker_to_labels(
        docs_df, make_df(spark, [(1, 1), (2, 1)], LABEL_SCHEMA)
    )
    assert quality.score_quality(docs_df, ranker).filter("kept").count() == count


def test_query_is_accurate_without_held_out_label_leakage(spark, sample_dir, tmp_path):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scores_df = quality_scores(spark, sample_dir)
    eval_df = scores_df.join(labels_df, "doc_id")
    is_correct = (F.col("predicted") == F.col("quality")).cast("int")
    assert eval_df.filter("held_out").agg(F.avg(is_correct)).first()[0] >= 0.97

    flipped_labels_df = eval_df.selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(quality_scores(spark, str(tmp_path)), scores_df)
