"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"
_SYLLABLES = "ba de fi go hu ké la me ni ro su tö va ze".split()
WORDS = [
    "".join(parts) for count in (1, 2, 3) for parts in product(_SYLLABLES, repeat=count)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(WORDS) + 1)))

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = (
    "score merit kept label fold weight size shard slot rank key range offset group block epoch "
    "selected position node root count rows host path rule verdict template leaf cell overlap "
    "n_words n_tokens labels component_id fingerprint is_unwanted shape_id item_id"
).split()


def words(rng: random.Random, num_words: int) -> list[str]:
    return rng.choices(WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words)


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random sentences with `num_words` words in total."""
    tokens = words(rng, num_words)
    return " ".join(
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words with out-of-vocabulary tokens."""
    tokens = text.split()
    for i in rng.sample(range(len(tokens)), num_replacements):
        tokens[i] = f"x{rng.randrange(10**9)}"
    return " ".join(tokens)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, enumerate(texts), DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("own") for name in CONFLICTING_COLUMNS})


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect rows sorted by the first column, nulls first."""
    return df.orderBy(df.columns[0]).collect()
