"""Encoding with cached chunks produces the same token IDs as tokenizing the full text."""

import json
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.llm.batches import split_at_offsets, flatten
from riskloom.llm.bpe import (
    find_chunk_boundaries,
    decode_tokens,
    encode_documents,
    repair_chunk_boundaries,
    build_chunk_cache,
)
from riskloom.llm.tokens import ByteBpe
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, make_dataframe

# Fragments that exercise the pre-tokenizer regex: contractions, digits, whitespace variants, a special token.
FRAGMENTS = [
    *"a the Word é 中 😀 ' 's 'll 12 . !? <|endoftext|> <|end oftext|> _ \x00 à 。".split(
        " "
    ),
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        "\u1680",
        "\u2003",
        "\u3000",
        "\ufeff",
    ),
]
edge_case_texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30
).map("".join)


def to_binary_array(texts: list[str]) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.large_binary())


def encode_packed_ids(plain_tokenizer, text: str | None) -> bytes:
    return np.array(
        plain_tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(edge_case_texts, max_size=4), st.randoms(use_true_random=False))
def test_repairs_arbitrary_chunk_boundaries(tokenizer, plain_tokenizer, texts, rng):
    expected = [encode_packed_ids(plain_tokenizer, text) for text in texts]
    batch = to_binary_array(texts)
    assert tokenizer.encode(batch).to_pylist() == expected
    data, offsets = flatten(batch)
    char_boundaries = np.flatnonzero(data & 0xC0 != 0x80)
    chunk_boundaries = char_boundaries[
        np.array([rng.random() < 0.3 for _ in char_boundaries], bool)
    ]
    encoded_chunks = tokenizer.encode(
        split_at_offsets(data, np.union1d(chunk_boundaries, offsets))
    )
    repaired = repair_chunk_boundaries(
        tokenizer, batch, chunk_boundaries, encoded_chunks
    )
    assert repaired.to_pylist() == expected
    assert tokenizer.decode(repaired).to_pylist() == texts


def test_chunking_is_independent_of_passage_offset():
    passage = generate_text(1, 1500)

    def split_into_chunks(text: str) -> list[bytes]:
        data, offsets = flatten(to_binary_array([text]))
        return split_at_offsets(data, find_chunk_boundaries(data, offsets)).to_pylist()

    standalone = split_into_chunks(passage)
    embedded = split_into_chunks(f"{generate_text(2, 77)} {passage} {generate_text(3)}")
    assert len(standalone) > 10 and set(standalone[2:-1]) <= set(embedded)


@pytest.mark.parametrize(
    "table_bytes, least_reused, most_reused",
    [(2**20, 0.5, 1), (2000, 0.05, 0.5), (0, 0, 0)],
)
def test_token_ids_match_reference_for_any_cache_size(
    spark, tokenizer, plain_tokenizer, table_bytes, least_reused, most_reused
):
    rng = random.Random(0)
    passages = [generate_text(seed, 600) for seed in range(3)] + [
        "".join(rng.choices(FRAGMENTS, k=1500))
    ]
    rows = [
        (n, f"{generate_text(n + 10, 30)}{passages[n % 4]}{generate_text(n + 99, 30)}")
        for n in range(24)
    ]
    encoded = encode_documents(documents(spark, rows), tokenizer, table_bytes).toArrow()
    expected = [
        (doc_id, encode_packed_ids(plain_tokenizer, text)) for doc_id, text in rows
    ]
    assert_same_rows(encoded.select(["doc_id", "token_ids"]), expected)
    reuse_ratio = sum(encoded["reused_bytes"].to_pylist()) / sum(
        len(text.encode()) for _, text in rows
    )
    assert least_reused <= reuse_ratio <= most_reused


def test_chunk_cache_is_deduplicated_and_prioritizes_frequent_chunks(
    spark, tokenizer, plain_tokenizer
):
    common = generate_text(1, 300)
    rare = generate_text(2, 3000)
    docs = documents(spark, enumerate([common] * 16 + [rare] * 2))
    cache_rows = build_chunk_cache(docs, tokenizer, table_bytes=4000).collect()
    chunks = [
        plain_tokenizer.decode(np.frombuffer(row.narrow_ids, "<u2").tolist())
        for row in cache_rows
    ]
    assert len(set(chunks)) == len(chunks) and sum(map(len, chunks)) <= 4000
    assert sum(len(chunk) for chunk in chunks if chunk in common) == len(common)


def test_hash_collisions_do_not_affect_token_ids(
    spark, tokenizer, plain_tokenizer, monkeypatch
):
    monkeypatch.setattr(
        "riskloom.llm.bpe.xxh3_64_intdigest", lambda chunk: len(chunk) % 7
    )
    rows = [(n, generate_text(n % 3, 400)) for n in range(6)]
    encoded_df = encode_documents(documents(spark, rows), tokenizer).select(
        "doc_id", "token_ids"
    )
    assert_same_rows(
        encoded_df,
        [(doc_id, encode_packed_ids(plain_tokenizer, text)) for doc_id, text in rows],
    )


def test_edge_case_rows_round_trip(awkward, tokenizer, plain_tokenizer):
    encoded_df = encode_documents(awkward, tokenizer, round_trip=True).drop(
        "reused_bytes"
    )
    packed_ids = [
        encode_packed_ids(plain_tokenizer, text) for _, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, ids, len(ids) // 4, text or "")
        for (doc_id, text), ids in zip(EDGE_CASE_ROWS, packed_ids)
    ]
    assert_same_rows(encoded_df, expected)
    assert encode_documents(awkward.limit(0), tokenizer).isEmpty()


def test_invalid_utf8_decodes_to_replacement_characters(
    spark, tokenizer, plain_tokenizer
):
    # This text is intentionally invalid UTF-8.
    malformed_df = spark.sql(
        "SELECT 1L AS doc_id, CAST(X'6F6B20FF20C3' AS string) AS text"
    )
    assert (
        encode_documents(malformed_df, tokenizer, round_trip=True).first().decoded
        == "ok \ufffd \ufffd"
    )
    truncated_ids = plain_tokenizer.encode("a😀").ids[:-1]
    ids_df = make_dataframe(
        spark, "ids binary", [(np.array(truncated_ids, "<u4").tobytes(),), (None,)]
    )
    expected = [(plain_tokenizer.decode(truncated_ids),), ("",)]
    assert_same_rows(ids_df.select(decode_tokens(F.col("ids"), tokenizer)), expected)


def test_rejects_tokenizer_with_normalizer_or_prefix_space(
    spark, plain_tokenizer, tmp_path
):
    with pytest.raises(ValueError, match="no normalizer"):
        ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    config = json.loads(plain_tokenizer.to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="no prefix space"):
        ByteBpe(spark, str(tmp_path / "spaced.json"))
