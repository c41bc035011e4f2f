"""Test detection of injected benchmark leaks, and check algorithms against reference versions."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hitmill.llm import latent
from hitmill.llm.alignment import LcsAligner
from hitmill.llm.decontamination import drop_contaminated, find_leaks, flag_contaminated
from hitmill.llm.latent import TERMS, Passages, add_to_rows, fit_latent_space, sum_rows
from hitmill.llm.queries import benchmark_leaks
from hitmill.llm.words import split_normalized_words
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_sorted_by_id,
    documents,
    generate_text,
    replace_random_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df

ITEM_SCHEMA = "item_id long, text string"


def reference_lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for left_token in left:
        prev_row, row = row, [0]
        for i, right_token in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_token == right_token
                else max(prev_row[i + 1], row[i])
            )
    return row[-1]


@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=80))
def test_lcs_aligner_matches_dynamic_programming(item, passage):
    length, start, end = LcsAligner(item).common(passage)
    assert (
        length
        == reference_lcs_length(item, passage)
        <= LcsAligner(item).upper_bound(passage)
    )
    assert length == reference_lcs_length(item, passage[start:end])
    substrings = [item[i:j] for j in range(len(item) + 1) for i in range(j + 1)]
    assert LcsAligner(item).longest_run(passage) == max(
        len(substring) for substring in substrings if substring in passage
    )


def test_sparse_products_match_dense_products():
    rng = np.random.RandomState(0)
    indices = np.minimum(rng.zipf(1.3, (700, 5)) - 1, 299)
    dense = np.array([np.bincount(row, minlength=300) for row in indices])
    right = rng.rand(300, 3)
    left = rng.rand(700, 3)
    product = np.zeros((300, 3))
    assert np.allclose(sum_rows(right, indices), dense @ right)
    add_to_rows(product, indices, left)
    assert np.allclose(product[1:], (dense.T @ left)[1:])


def test_randomized_svd_approximates_exact_singular_values(spark, monkeypatch):
    monkeypatch.setattr(latent, "_FAN_IN", 2)
    monkeypatch.setattr(latent, "_SLABS", 4)
    rng = random.Random(1)
    texts = [generate_text(rng, 16) for _ in range(12)] * 20 + [
        generate_text(rng, 16) for _ in range(60)
    ]
    docs = documents(spark, texts).repartition(3)
    latent_space = fit_latent_space(docs, docs.limit(0), rank=12, passes=3)

    words = split_normalized_words(pa.array(texts))
    matrix = np.zeros((len(texts), TERMS))
    np.put_along_axis(matrix, Passages.cut(words, words.hashes()).terms, 1, axis=1)
    matrix /= np.linalg.norm(matrix * latent_space.idf, axis=1, keepdims=True)
    singular_values = np.linalg.svd(
        (matrix * latent_space.idf)[:, matrix.any(axis=0)], compute_uv=False
    )[:12]
    assert np.linalg.norm(matrix @ latent_space.term_vectors, axis=0) == pytest.approx(
        singular_values, rel=0.01
    )


@pytest.mark.parametrize("portion_bytes", [10**6, 40_000])
def test_finds_copies_paraphrases_and_excerpts_without_false_positives(
    spark, portion_bytes
):
    rng = random.Random(2)
    items = [
        generate_text(rng, rng.randint(8, 150) if i < 100 else 60) for i in range(300)
    ]

    def paraphrase(item):
        question = item.split()[:45]
        answer = item.split()[45:]
        return " ".join([replace_random_words(rng, " ".join(question), 18), *answer])

    injected = [item.upper().replace(".", " —") for item in items[:100]]
    injected += [replace_random_words(rng, item, 9) for item in items[100:120]]
    injected += [paraphrase(item) for item in items[120:140]]
    injected += [" ".join(item.split()[5:27]) for item in items[140:160]]
    injected += [" ".join(rng.sample(item.split(), 60)) for item in items[160:180]]
    injected += [""] * 200
    texts = [
        f"{generate_text(rng, rng.randrange(300))} {snippet} {generate_text(rng, 90)}"
        for snippet in injected
    ]
    benchmark = make_df(spark, enumerate(items), ITEM_SCHEMA)
    leaks = collect_sorted_by_id(
        find_leaks(documents(spark, texts), benchmark, portion_bytes=portion_bytes)
    )
    assert [row[:2] for row in leaks] == [(i, i) for i in range(160)]
    assert [row.kind for row in leaks[:140]] == ["copy"] * 120 + ["paraphrase"] * 20
    assert all(
        texts[row.doc_id][row.start : row.end] in injected[row.doc_id]
        for row in leaks[:100]
    )


def test_finds_min_length_excerpts_at_every_offset_despite_low_cosine_similarity(spark):
    # Synthetic texts: shared words are common and all others are rare, so cosine similarity is low.
    rng = random.Random(5)
    common_words = [f"c{i}" for i in range(20)]

    def generate_rare_words(count):
        return [f"x{rng.randrange(10**9)}" for _ in range(count)]

    cases = [(length, offset) for length in (12, 13, 14, 15) for offset in range(33)]
    items, texts = [], []
    for length, offset in cases:
        shared_words = rng.sample(common_words, length)
        items.append(
            " ".join(
                generate_rare_words(20 + offset * 7 % 16)
                + shared_words
                + generate_rare_words(25)
            )
        )
        texts.append(
            " ".join(
                generate_rare_words(offset)
                + shared_words
                + generate_rare_words(offset % 3 * 20)
            )
        )
    items.append(" ".join(common_words[:6]))
    texts.append(
        " ".join(generate_rare_words(30) + common_words[:6] + generate_rare_words(30))
    )
    excerpt_halves = [" ".join(items[0].split()[:7]), " ".join(items[0].split()[7:14])]
    leaks = find_leaks(
        documents(spark, texts + excerpt_halves),
        make_df(spark, enumerate(items), ITEM_SCHEMA),
    )
    expected_excerpts = [
        (i, i, "excerpt") for i, (length, _) in enumerate(cases) if length >= 13
    ]
    assert [row[:3] for row in collect_sorted_by_id(leaks)] == [
        *expected_excerpts,
        (len(cases), len(cases), "copy"),
    ]


def test_finds_exact_copies_of_long_items_with_few_words(spark):
    # The questions and texts are synthetic.
    items = [
        "小明有三个红苹果，他又买了五个，现在一共有几个？",
        "日本で一番高い山の名前は何ですか",
        "Define photosynthetic phosphorylation.",
        "你好",
        "甲先走,乙后走,丙不走,丁也走,谁最快",
    ]
    texts = [
        "你好。请回答小明有三个红苹果, 他又买了五个。现在一共有几个呢",
        "問題は日本で一番高い山の名前は何ですかという文です",
        "Täsk: DEFINE  photosynthetic-phosphorylation now",
        "Redefine photosynthetic phosphorylation. 日本で一番高い山の",
        "名前は何ですか",
        "已知甲先走,乙后走,丙不走,丁也走,谁最快呢",
    ]
    leaks = find_leaks(
        documents(spark, texts).coalesce(1),
        make_df(spark, enumerate(items), ITEM_SCHEMA),
    )
    assert [
        (*row[:3], texts[row.doc_id][row.start : row.end])
        for row in collect_sorted_by_id(leaks)
    ] == [
        (0, 0, "copy", "小明有三个红苹果, 他又买了五个。现在一共有几个"),
        (1, 1, "copy", items[1]),
        (2, 2, "copy", "DEFINE  photosynthetic-phosphorylation"),
        (5, 4, "copy", items[4]),
    ]


def test_paraphrase_match_requires_answer(spark):
    rng = random.Random(3)
    question = " ".join(f"q{i}" for i in range(20))
    partial_question = " ".join(
        word for i, word in enumerate(question.split()) if i % 3
    )
    texts = [
        f"{generate_text(rng, 50)} {partial_question} {suffix}"
        for suffix in ("Blue Whale!", "no idea")
    ]
    benchmark = make_df(
        spark, [(7, question, "blue whale")], f"{ITEM_SCHEMA}, solution string"
    )
    leaks = find_leaks(documents(spark, texts), benchmark, answer="solution")
    assert_rows_equal(leaks.select("doc_id", "item_id", "kind"), [(0, 7, "paraphrase")])


def test_handles_nulls_duplicates_and_extreme_text_lengths(spark):
    rng = random.Random(4)
    item = generate_text(rng, 30)
    items = [
        (1, item),
        (1, item),
        (2, item),
        (3, None),
        (4, ""),
        (5, "ba de"),
        (None, "zz " * 9),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "ba de"),
        (4, f"{generate_text(rng, 200_000)} {item}"),
    ]
    rows += [(None, item), (5, item), (5, item)]
    docs = with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA))
    leaks = find_leaks(docs, make_df(spark, items, ITEM_SCHEMA))
    clean_rows = [(doc_id, False, [], 0.0) for doc_id in (1, 2, 3)]
    contaminated_rows = [(doc_id, True, [1, 2], 1.0) for doc_id in (4, None, 5, 5)]
    assert_rows_equal(flag_contaminated(docs, leaks), clean_rows + contaminated_rows)
    expected_df = with_conflicting_columns(make_df(spark, rows[:3], DOCUMENT_SCHEMA))
    assert_rows_equal(drop_contaminated(docs, leaks), expected_df)


@pytest.mark.parametrize(
    "texts, items", [([], []), (["a b c d e"], []), ([], ["a b c d e"])]
)
def test_empty_inputs_have_no_leaks(spark, texts, items):
    assert (
        find_leaks(
            documents(spark, texts), make_df(spark, enumerate(items), ITEM_SCHEMA)
        ).count()
        == 0
    )


def test_benchmark_leaks_matches_substring_search(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    items = pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    rows = collect_sorted_by_id(benchmark_leaks(spark, sample_dir))
    assert any(row.contaminated for row in rows)
    for text, row in zip(texts, rows, strict=True):
        assert row.item_ids == sorted(
            item["item_id"] for item in items if item["text"] in text
        )
