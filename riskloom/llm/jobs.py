"""Jobs that run each corpus operator on a data directory with production settings.

The directory contains ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``, ``toxic``),
``embeddings`` (``vec_id``, ``embedding``) and ``pages`` (``page_id``, ``url``). Where an operator's output
is large, the job returns checksums instead, which are enough for audits and comparisons between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (
    bpe,
    exact_dedup,
    packing,
    quality,
    sharding,
    simhash,
    url_filter,
    vector_search,
)
from riskloom.llm.columns import DOC_ID, TEXT, text_or_empty
from riskloom.llm.inputs import QUALITY_HOLDOUT, TOXICITY_HOLDOUT, CorpusInputs
from riskloom.llm.secret_scan import ENTROPY, RULES, SecretScanner
from riskloom.llm.tokens import TOKEN_IDS, ByteBpe
from riskloom.llm.toxicity import ToxicityModel
from riskloom.llm.url_filter import ALLOW, BLOCK, UrlRule
from riskloom.runtime import checkpoint_to_parquet
from riskloom.sources.outputs import JobOutput

# The crawl policy.
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    capacity: int = packing.CAPACITY,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack all documents into as few token sequences as possible, returning one row per piece."""
    documents = CorpusInputs(spark, data_dir).documents
    pieces = packing.split_documents(
        documents, ByteBpe(spark, tokenizer_path), capacity
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32(TOKEN_IDS)).drop(TOKEN_IDS), capacity
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets by kind and list their spans as ``kind:start:end``."""
    spans = F.col("spans")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(span_array: Column) -> Column:
        parts = F.transform(
            span_array,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    rule_matches = format_spans(F.filter(spans, lambda span: span["kind"] != ENTROPY))
    scanned = SecretScanner().scan(CorpusInputs(spark, data_dir).documents)
    return scanned.select(
        DOC_ID,
        *(count_spans(rule.kind) for rule in RULES),
        F.sha2(rule_matches, 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        count_spans(ENTROPY),
    )


def mark_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark exact duplicates, ignoring whitespace, and identify the document to keep in each group."""
    return exact_dedup.mark_duplicates(CorpusInputs(spark, data_dir).documents)


def score_quality(
    spark: SparkSession, data_dir: str, good_from: float = quality.QUALITY_THRESHOLD
) -> DataFrame:
    """Score every document's quality with a classifier trained without negative labels."""
    inputs = CorpusInputs(spark, data_dir)
    scored = quality.score_documents(inputs.documents, inputs.trusted)
    return _with_decision(scored, QUALITY_HOLDOUT.holds(), good_from)


def search_nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find each query's exact top ``k`` neighbours by inner product, excluding the query itself.

    The queries are the embeddings whose id is a multiple of ``query_every``.
    """
    vectors = vector_search.quantise_vectors(
        CorpusInputs(spark, data_dir).table("embeddings")
    )
    index = vector_search.ApproximationFile.build(vectors)
    queries = index.rows.filter(F.col(vector_search.VEC_ID) % query_every == 0)
    return index.search(queries, k).drop("n_read")


def judge_page_urls(
    spark: SparkSession, data_dir: str, labels_table: str | None = None
) -> DataFrame:
    """Allow or block every page's URL by the crawl policy, falling back to a tree-based classifier.

    ``labels_table`` names a table in ``data_dir`` with ``url`` and ``label`` (1 means block). Without
    one, the pages get ``weak_labels``. The policy is not used for training labels, because it selects
    site sections rather than identifying bad sites.
    """
    inputs = CorpusInputs(spark, data_dir)
    pages = inputs.table("pages")
    labelled = (
        inputs.table(labels_table) if labels_table else url_filter.weak_labels(pages)
    )
    return url_filter.classify_urls(
        pages, URL_RULES, url_filter.UrlClassifier.fit(labelled)
    )


def score_toxicity(
    spark: SparkSession, data_dir: str, toxic_from: float = 0.5
) -> DataFrame:
    """Score every document's toxicity, with a grammar whose lexicon is learned from the labels."""
    inputs = CorpusInputs(spark, data_dir)
    model = ToxicityModel.untrained().fit(inputs.documents, inputs.toxicity_labels)
    return _with_decision(
        model.score(inputs.documents), TOXICITY_HOLDOUT.holds(), toxic_from
    )


def shard_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_shards: int = 8
) -> DataFrame:
    """Assign every document a shard and a position in it (``slot``), balancing shards by byte size.

    The slot map is persisted in the output directory, and later runs there update it. Assignment
    depends on sizes as well as ids, so ``grown_shard``, the assignment with one extra shard, is null.
    Records are hashed by id, text and row number among duplicates of both, so even a heavily
    duplicated row is spread across all shards.
    """
    text_crc32 = F.crc32(text_or_empty(TEXT).cast("binary")).alias("text_crc32")
    documents = CorpusInputs(spark, data_dir).table("documents")
    doc_sizes = documents.select(
        DOC_ID, sharding.record_size().alias("size"), text_crc32
    )
    records = sharding.with_record_key(doc_sizes, [DOC_ID, "text_crc32"])
    store = sharding.SlotMapStore(spark, JobOutput(spark, output_dir).path("slot_map"))
    slot_map = store.rebalance(
        records, n_shards, F.col("size"), id_col=sharding.RECORD_KEY
    )
    return slot_map.locate(records, sharding.RECORD_KEY).select(
        *doc_sizes.columns,
        F.lit("bytes").alias("law"),
        sharding.SHARD,
        F.col(sharding.POSITION).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        sharding.VIRTUAL_SLOT,
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Round-trip every document through the tokenizer and hash the token ids and decoded text."""
    documents = CorpusInputs(spark, data_dir).documents
    return bpe.encode_documents(
        documents, ByteBpe(spark, tokenizer_path), round_trip=True
    ).select(
        DOC_ID,
        "n_tokens",
        F.sha2(TOKEN_IDS, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "reused_bytes",
    )


def group_near_copies(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    groups = simhash.group_near_duplicates(
        CorpusInputs(spark, data_dir).documents, shingle_words, max_distance
    )
    return groups.withColumn(
        simhash.FINGERPRINT, F.lpad(F.lower(F.hex(simhash.FINGERPRINT)), 16, "0")
    )


def _with_decision(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        DOC_ID, held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
