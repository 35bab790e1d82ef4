"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_dataframe

_SYLLABLES = "an ber co di el fa gor hu in ja ke lo mi nu or pa qui ro su ta".split()

# Names of the operators' output and intermediate columns, including case variants and one with a dot.
CONFLICTING_COLUMNS = (
    "score spans features digest keep_id kept fingerprint component component_id key place length piece "
    "start offset sequence_id token_ids label size count shard Virtual_Slot position host path rule "
    "verdict _digest _KEY _place _frequent _keep_id _group _part _before _rank _run _original a.b "
    "row wins shared copy at record_key _salt _slice _table_doc_id"
).split()


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words, of which a few are common and most are rare."""
    rng, sentences = random.Random(seed), []
    while n_words > 0:
        length = min(rng.randint(5, 14), n_words)
        words = [
            "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 3])))
            for _ in range(length)
        ]
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        n_words -= length
    return "".join(sentences).strip()


LONG_TEXT = generate_text(0, 70_000)

# Covers null, empty, blank and very long texts, a duplicate row, a duplicate ID, duplicate text and null IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, LONG_TEXT),
    (5, generate_text(5)),
    (5, generate_text(5)),
    (6, generate_text(6)),
    (6, generate_text(7)),
    (8, generate_text(6)),
    (None, generate_text(9)),
    (None, generate_text(5)),
    (None, None),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) pairs."""
    return make_dataframe(spark, "doc_id long, text string", rows).repartition(3)


def with_conflicting_columns(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``documents`` DataFrame with all ``CONFLICTING_COLUMNS`` added, each set to its own name."""
    return documents(spark, rows).select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_columns_intact(result_df: DataFrame, input_df: DataFrame) -> None:
    """Assert that transforming ``with_conflicting_columns`` data preserved its schema and extra column values."""
    assert result_df.dtypes == input_df.dtypes
    assert {tuple(row) for row in result_df.drop("doc_id", "text").collect()} == {
        tuple(CONFLICTING_COLUMNS)
    }
