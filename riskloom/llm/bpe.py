"""BPE encoding and decoding, with a token cache for passages repeated across documents.

1. A rolling hash splits each text into content-defined chunks. Boundaries depend only on the bytes
   just before them, so a passage yields the same chunks wherever it appears.
2. Chunk digests are counted across the corpus. Repeated chunks are encoded once and cached.
3. A document's token ids are assembled from its chunks. A boundary may fall inside a token, so the
   text around it is re-encoded in an expanding window until the old and new ids match.

Only digests and repeated chunks are shuffled. The cache is broadcast, so it has a size limit and
prioritises the most frequent chunks. Uncached chunks are encoded locally, with the same result:
the token ids are always identical to those from encoding the whole text at once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from riskloom.llm.batches import (
    split_at_offsets,
    flatten,
    map_texts,
    sizes_to_offsets,
    concat_parts,
)
from riskloom.llm.columns import DOC_ID, TEXT
from riskloom.llm.tokens import ID_TYPE, TOKEN_IDS, ByteBpe, sanitise_texts
from riskloom.runtime import checkpoint_to_parquet

# The gear hash (Xia et al., 2016): a random number per byte, shifted out after 16 more bytes.
_GEAR = np.array(
    [xxh3_64_intdigest(bytes([byte])) & 0xFFFF for byte in range(256)], np.uint16
)
_WINDOW_BYTES = 16
_BOUNDARY_HASH_THRESHOLD = 2**16 // 256
_MIN_CHUNK_BYTES = 32
_BUCKETS_PER_FREQUENCY = 64


def encode_documents(
    docs: DataFrame,
    tokenizer: ByteBpe,
    table_bytes: int = 32 * 2**20,
    round_trip: bool = False,
    id_col: str = DOC_ID,
    text_col: str = TEXT,
) -> DataFrame:
    """Encode each input row, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``reused_bytes``.

    Null or empty texts have no tokens, and long texts are not truncated. Document ids are passed through,
    so they may be null or duplicated. Empty input returns no rows, and other columns are ignored.

    Args:
        table_bytes: Maximum bytes of text covered by the chunk cache. The cached token ids are usually
            smaller than that text, and at most four times its size.
        round_trip: Also decode the token ids, in the same pass, into the ``decoded`` column.
    """
    texts = sanitise_texts(docs, id_col, text_col)
    cache = build_chunk_cache(texts, tokenizer, table_bytes).toArrow().sort_by("digest")
    narrow_ids = cache["narrow_ids"].cast(pa.large_binary()).combine_chunks()
    broadcast_cache = docs.sparkSession.sparkContext.broadcast(
        (cache["digest"].to_numpy(), narrow_ids)
    )

    def encode_batch(doc_ids: pa.Array, batch: pa.Array) -> dict:
        data, offsets = flatten(batch)
        bounds = find_chunk_boundaries(data, offsets)
        chunk_tokens, is_hit = _encode_chunks(
            tokenizer, split_at_offsets(data, bounds), *broadcast_cache.value
        )
        token_ids = repair_chunk_boundaries(
            tokenizer, batch, np.setdiff1d(bounds, offsets), chunk_tokens
        )
        cumulative_reused_bytes = sizes_to_offsets(np.diff(bounds) * is_hit)
        columns = {
            DOC_ID: doc_ids,
            TOKEN_IDS: token_ids,
            "n_tokens": np.diff(flatten(token_ids)[1]) // ID_TYPE.itemsize,
            "reused_bytes": np.diff(
                cumulative_reused_bytes[np.searchsorted(bounds, offsets)]
            ),
        }
        return (
            columns | {"decoded": tokenizer.decode(token_ids)}
            if round_trip
            else columns
        )

    schema = f"{TOKEN_IDS} binary, n_tokens long, reused_bytes long"
    return map_texts(
        texts, encode_batch, f"{schema}, decoded string" if round_trip else schema
    )


def decode_tokens(token_ids: Column, tokenizer: ByteBpe) -> Column:
    """Decode token ids to text, including special tokens. Null decodes to an empty string."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield tokenizer.decode(batch.cast(pa.large_binary())).cast(pa.string())

    return decode(F.coalesce(token_ids, F.lit(b"")))


def build_chunk_cache(
    texts: DataFrame, tokenizer: ByteBpe, table_bytes: int
) -> DataFrame:
    """Return the ``digest`` and ``narrow_ids`` of repeated chunks, covering up to ``table_bytes`` of text.

    Token ids use the tokenizer's ``narrowest_id_type``. The text is omitted, as it can be decoded from them.
    """
    # One source document per chunk is enough to fetch its text. Hashing the id gives a non-null join key.
    texts = texts.withColumn(DOC_ID, F.xxhash64(DOC_ID))
    repeated_chunks = checkpoint_to_parquet(
        _chunk_texts(texts, with_text=False)
        .groupBy("digest", "size")
        .agg(F.count("*").alias("uses"), F.min(DOC_ID).alias(DOC_ID))
        .filter(F.col("uses") > 1)
    )
    top_chunks = _select_most_frequent_chunks(repeated_chunks, table_bytes)
    source_docs = texts.join(
        F.broadcast(top_chunks.select(DOC_ID)), DOC_ID, "left_semi"
    )
    chunk_keys = F.broadcast(top_chunks.select("digest", "size"))
    matched_chunks = _chunk_texts(source_docs, with_text=True).join(
        chunk_keys, ["digest", "size"], "left_semi"
    )

    def encode_batch(digests: pa.Array, chunks: pa.Array) -> dict:
        narrow_ids = _cast_packed_arrays(
            tokenizer.encode(chunks), ID_TYPE, tokenizer.narrowest_id_type
        )
        return {DOC_ID: digests, "narrow_ids": narrow_ids}

    distinct_chunks = matched_chunks.select(
        F.col("digest").alias(DOC_ID), TEXT
    ).distinct()
    return map_texts(
        distinct_chunks, encode_batch, "narrow_ids binary"
    ).withColumnRenamed(DOC_ID, "digest")


def find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return chunk offsets in flattened texts: text boundaries, and a UTF-8 boundary about every 300 bytes."""
    rolling_hash = _GEAR.take(data)
    for width in (1, 2, 4, 8):
        rolling_hash[width:] += rolling_hash[:-width] << width
    candidates = np.flatnonzero(rolling_hash[:-1] < _BOUNDARY_HASH_THRESHOLD) + 1
    text_starts = offsets[np.searchsorted(offsets, candidates, "right") - 1]
    is_valid = (candidates - text_starts >= _WINDOW_BYTES) & (
        data[candidates] & 0xC0 != 0x80
    )
    bounds = np.union1d(candidates[is_valid], offsets)
    return np.union1d(bounds[1:][np.diff(bounds) >= _MIN_CHUNK_BYTES], offsets)


def repair_chunk_boundaries(
    tokenizer: ByteBpe,
    texts: pa.Array,
    chunk_bounds: np.ndarray,
    chunk_tokens: pa.Array,
) -> pa.Array:
    """Return each text's exact token ids by correcting ``chunk_tokens`` at the offsets ``chunk_bounds``.

    The word at each boundary is re-encoded. If its ids change, the adjacent words are re-encoded too,
    and so on until every changed span is bounded by words on which both encodings agree.
    """
    data, offsets = flatten(texts)
    word_bounds = tokenizer.word_bounds(data, offsets)
    ids = flatten(chunk_tokens)[0].view(ID_TYPE)
    words = split_at_offsets(data, word_bounds)
    word_tokens = split_at_offsets(
        ids, np.searchsorted(sizes_to_offsets(tokenizer.byte_sizes(ids)), word_bounds)
    )
    encodings = [word_tokens]
    latest_indices = np.arange(len(words))
    pending = np.unique(np.searchsorted(word_bounds, chunk_bounds, "right") - 1)
    while len(pending):
        reencoded = tokenizer.encode(words.take(pending))
        latest_indices[pending] = sum(map(len, encodings)) + np.arange(len(pending))
        encodings.append(reencoded)
        changed = pending[
            np.asarray(pc.not_equal(reencoded, word_tokens.take(pending)))
        ]
        neighbours = np.unique(np.clip([changed - 1, changed + 1], 0, len(words) - 1))
        pending = neighbours[latest_indices[neighbours] == neighbours]
    return concat_parts(
        pa.concat_arrays(encodings).take(latest_indices),
        np.searchsorted(word_bounds, offsets),
    )


def _chunk_texts(texts: DataFrame, with_text: bool) -> DataFrame:
    def chunk_batch(doc_ids: pa.Array, batch: pa.Array) -> dict:
        data, offsets = flatten(batch)
        bounds = find_chunk_boundaries(data, offsets)
        chunks = split_at_offsets(data, bounds)
        doc_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
        columns = {
            DOC_ID: doc_ids.take(doc_indices),
            "digest": _hash_chunks(chunks),
            "size": np.diff(bounds),
        }
        return columns | {TEXT: chunks} if with_text else columns

    schema = "digest long, size long"
    return map_texts(
        texts, chunk_batch, f"{schema}, {TEXT} binary" if with_text else schema
    )


def _hash_chunks(chunks: pa.Array) -> np.ndarray:
    digests = map(xxh3_64_intdigest, chunks.to_numpy(zero_copy_only=False))
    return np.fromiter(digests, np.uint64, len(chunks)).view(np.int64)


def _select_most_frequent_chunks(
    repeated_chunks: DataFrame, table_bytes: int
) -> DataFrame:
    """Select the most frequent chunks that fit the cache, using a small histogram to avoid a global sort."""
    bucket = F.pmod("digest", F.lit(_BUCKETS_PER_FREQUENCY))
    priority = F.floor(F.log2("uses")) * _BUCKETS_PER_FREQUENCY + bucket
    cost = F.greatest("size", F.lit(_MIN_CHUNK_BYTES))
    for level, size in sorted(
        repeated_chunks.groupBy(priority).agg(F.sum(cost)).collect(), reverse=True
    ):
        table_bytes -= size
        if table_bytes < 0:
            return repeated_chunks.filter(priority > level)
    return repeated_chunks


def _cast_packed_arrays(
    packed: pa.Array, source_dtype: np.dtype, target_dtype: np.dtype
) -> pa.Array:
    data, offsets = flatten(packed)
    return split_at_offsets(
        data.view(source_dtype).astype(target_dtype), offsets // source_dtype.itemsize
    )


def _encode_chunks(
    tokenizer: ByteBpe,
    chunks: pa.Array,
    cache_digests: np.ndarray,
    narrow_ids: pa.Array,
) -> tuple[pa.Array, np.ndarray]:
    """Return each chunk's token ids and a cache-hit mask. A hit counts only if it decodes to the chunk."""
    if not len(cache_digests):
        return tokenizer.encode(chunks), np.zeros(len(chunks), bool)
    chunk_digests = _hash_chunks(chunks)
    indices = np.searchsorted(cache_digests, chunk_digests).clip(
        max=len(cache_digests) - 1
    )
    is_hit = cache_digests[indices] == chunk_digests
    cached_ids = _cast_packed_arrays(
        narrow_ids.take(indices[is_hit]), tokenizer.narrowest_id_type, ID_TYPE
    )
    is_verified = np.asarray(
        pc.equal(tokenizer.spell(cached_ids), chunks.filter(is_hit)), bool
    )
    is_hit[np.flatnonzero(is_hit)] = is_verified
    token_ids = pa.concat_arrays(
        [cached_ids.filter(is_verified), tokenizer.encode(chunks.filter(~is_hit))]
    )
    return token_ids.take(np.argsort(np.argsort(~is_hit, kind="stable"))), is_hit
