"""End-to-end pipeline tests, from documents to shards, on a corpus with known defects."""

import json
import random
from collections import Counter

import pytest

import corpus_pipeline
from hitmill.sources.scratch import materialize
from tests.llm.corpus import (
    generate_text,
    replace_random_words,
    with_conflicting_columns,
)
from tests.support import Stop, assert_rows_equal, make_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def write_tables(spark, data_dir, rows, labels, benchmark_texts):
    tables = {
        "documents": with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA)),
        "labels": make_df(spark, labels, "doc_id long, quality int"),
        "benchmark": make_df(
            spark, enumerate(benchmark_texts), "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = generate_text(rng, 40)
    texts = [generate_text(rng, rng.randint(150, 300)) for _ in range(300)]
    texts += [f"buy{i} | " * 80 for i in range(30)] + [None, "", "spam " * 200_000]
    texts += [
        texts[0],
        texts[0].replace(" ", "\n", 1),
        replace_random_words(rng, texts[1], 1),
    ]
    texts += [f"{generate_text(rng, 100)} {benchmark_text} {generate_text(rng, 50)}"]
    rows = [
        (i, text, ["hot", "hot", "hot", "a", None][i % 5])
        for i, text in enumerate(texts)
    ]
    labels = [(i, int(i < 300)) for i in range(200, 330)] + [(0, None)]
    edge_case_rows = [rows[3], (None, generate_text(rng, 200), "a")]
    data_dir = write_tables(
        spark, tmp_path, rows + edge_case_rows, labels, [benchmark_text, None]
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, removed_by_stage = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir))
        removed_df = input_df.select("doc_id", "source").exceptAll(
            docs_df.select("doc_id", "source")
        )
        removed_by_stage.append(removed_df.orderBy("doc_id").collect())
    removed_ids = [
        [row.doc_id for row in removed_rows] for removed_rows in removed_by_stage
    ]
    assert removed_ids[:3] + removed_ids[4:] == [
        list(range(300, 333)),
        [3, 333, 334, 335],
        [336],
        [],
    ]
    assert {row.source for row in removed_by_stage[3]} == {"hot"}

    sorted_rows = docs_df.orderBy("shard", "slot").collect()
    assert {row.shard for row in sorted_rows} == set(range(16))
    hot_share = Counter(row.source for row in sorted_rows)["hot"] / len(sorted_rows)
    assert hot_share == pytest.approx(0.525, abs=0.01)
    for prefix_length in range(len(sorted_rows)):
        assert (
            abs(
                sum(row.source == "hot" for row in sorted_rows[:prefix_length])
                - hot_share * prefix_length
            )
            < 2
        )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    calls = []

    def make_drop_stage(doc_id):
        def stage(_spark, docs_df, _data_dir):
            calls.append(doc_id)
            if calls == [0, 1]:
                raise Stop
            return docs_df.filter(f"doc_id != {doc_id}")

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(doc_id) for doc_id in range(3)]
    )
    data_dir = write_tables(
        spark, tmp_path, [(i, "text", "a") for i in range(4)], [], []
    )
    work_dir = tmp_path / "work"
    with pytest.raises(Stop):
        corpus_pipeline.resume_pipeline(spark, data_dir, str(work_dir))
    assert_rows_equal(
        corpus_pipeline.resume_pipeline(spark, data_dir, str(work_dir)).select(
            "doc_id"
        ),
        [(3,)],
    )
    assert calls == [0, 1, 1, 2]
    stage_records = [
        json.loads(file.read_text()) for file in sorted(work_dir.glob("*.json"))
    ]
    assert [record["rows"] for record in stage_records] == [3, 2, 1]

    (work_dir / "without_1.json").unlink()
    corpus_pipeline.resume_pipeline(spark, data_dir, str(work_dir))
    assert calls[4:] == [1, 2]


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).count()
        == 0
    )
