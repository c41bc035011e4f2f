"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.functions.text import ascii_lower
from hitmill.llm import mixing, neighbours, quality, toxicity
from hitmill.llm.decontamination import find_leaks, flag_contaminated
from hitmill.llm.license_rules import FAMILY_RULES, RULES
from hitmill.llm.licenses import scan_licenses
from hitmill.llm.near_duplicates import near_duplicates
from hitmill.llm.sharding import assign_shards
from hitmill.llm.token_counts import count_tokens
from hitmill.llm.url_filters import ALLOW, BLOCK, UrlRule, filter_urls
from hitmill.sources.tables import read_table

SHARDS = 16
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
# Words that mark a URL as gambling, adult, pharmacy or advertising spam.
SPAM_WORDS = (
    "casino",
    "poker",
    "bets",
    "porn",
    "xxx",
    "adult",
    "pills",
    "viagra",
    "ads",
    "spam",
)
# Maps each label to (number of folds, index of the fold held out of training).
HELD_OUT_FOLDS = {"quality": (4, 2), "toxic": (5, 0)}


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's licenses and its mentions of the MIT, Apache or GPL families."""
    family_rule_ids = [RULES.index(rule) for rule in FAMILY_RULES]
    family_detections = F.filter(
        "detections", lambda detection: detection.rule.isin(family_rule_ids)
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(family_detections).cast("long").alias("n_base"),
        F.array_min(family_detections["first_word"]).alias("first_word"),
        F.array_max(family_detections["first_word"]).alias("last_word"),
        format_labels(family_detections["label"]).alias("base_labels"),
        format_labels(F.concat(family_detections["label"], "labels")).alias("labels"),
        "score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=2, threshold=0.8
    )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
sets AS MATERIALIZED (
    SELECT doc_id, if(len(words) < 2, words, list_distinct(
        [pair[1] || ' ' || pair[2] FOR pair IN list_zip(words, words[2:], true)])) AS shingles
    FROM split),
members AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM members one JOIN members other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reach.doc_id, other_id FROM reach JOIN links ON reached = links.doc_id)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM (SELECT doc_id, len(shingles) AS n_shingles FROM sets) JOIN reach USING (doc_id)
GROUP BY doc_id, n_shingles"""


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in a data mixture that downweights the largest sources."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.schedule_sources(docs, mixing.build_tempered_weights_table(docs))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. Templates are learned from URLs labeled by rules or spam words."""
    url_words = F.split(ascii_lower("url"), "[^a-z]+")
    is_spam = F.when(F.arrays_overlap(url_words, F.lit(list(SPAM_WORDS))), True)
    return filter_urls(read_table(spark, data_dir, "pages"), is_spam, URL_RULES)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and keeping duplicates adjacent."""
    docs = read_table(spark, data_dir, "documents")
    checksummed_df = docs.withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    )
    return assign_shards(checksummed_df, SHARDS, group=F.xxhash64("text")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a ranker trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score_quality(docs, train_quality_ranker(spark, data_dir)).select(
        "doc_id",
        _is_held_out("quality").alias("held_out"),
        "score",
        F.col("kept").cast("int").alias("predicted"),
        "merit",
    )


def token_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text and token count, with segment trees for incremental updates."""
    return count_tokens(read_table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors)
    return neighbours.nearest_neighbours(
        index, vectors.filter("vec_id % 100 = 0"), k=10
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and report the matching items."""
    docs = read_table(spark, data_dir, "documents")
    return flag_contaminated(
        docs, find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, _load_training_labels(spark, data_dir, "toxic"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        _is_held_out("toxic").alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def train_quality_ranker(spark: SparkSession, data_dir: str) -> quality.QualityRanker:
    """Train a quality ranker on the documents and training labels in `data_dir`."""
    labels = _load_training_labels(spark, data_dir, "quality")
    return quality.fit_ranker_to_labels(
        read_table(spark, data_dir, "documents"), labels
    )


def _is_held_out(label_col: str) -> Column:
    num_folds, held_out_fold = HELD_OUT_FOLDS[label_col]
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
        == held_out_fold
    )


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(label_col))
    return labels.select("doc_id", F.col(label_col).alias("label"))
