"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result is
checkpointed to shared storage, so losing an executor recomputes at most part of one stage. All stages
except the last preserve their input columns, including any extra ones, and every stage returns an
empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import exact_dedup, packing, quality, simhash
from riskloom.llm.columns import TEXT, unique_column_names
from riskloom.llm.inputs import CorpusInputs
from riskloom.llm.secret_scan import SecretScanner
from riskloom.llm.tokens import TOKEN_IDS, ByteBpe
from riskloom.runtime import checkpoint_to_parquet


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including those with null or blank text.

    The classifier is trained on the documents marked as good in the data directory's ``labels`` table.
    Duplicate rows are either all kept or all dropped.
    """
    return quality.filter_by_quality(docs, CorpusInputs(spark, sf_dir).trusted)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by lowest id."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash fingerprint, keeping the lowest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. Rows without secrets are unchanged."""
    (original_col,) = unique_column_names(docs, "original")
    redacted = SecretScanner().redact(docs.withColumn(original_col, F.col(TEXT)))
    if dtype := dict(docs.dtypes).get("n_chars"):
        new_length = F.when(
            F.col(TEXT) != F.col(original_col), F.length(TEXT).cast(dtype)
        )
        redacted = redacted.withColumn("n_chars", F.coalesce(new_length, "n_chars"))
    return redacted.drop(original_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its tokens, their checksum and their position in a sequence.

    Use ``packing.assemble_sequences`` to concatenate the chunks. Null or empty text produces a single
    chunk containing only the end token.
    """
    chunks = packing.split_documents(docs, ByteBpe(spark)).withColumn(
        "ids_crc32", F.crc32(TOKEN_IDS)
    )
    packed = packing.pack_pieces(chunks)
    return packed.select(*packed.drop(TOKEN_IDS).columns, TOKEN_IDS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the data directory's ``documents`` table and return the packed chunks."""
    docs = CorpusInputs(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
