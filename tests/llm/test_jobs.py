"""Check the corpus jobs on sample tables against reference SQL, the tokenizer and held-out labels."""

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import jobs, jobs_sql
from tests.llm.test_simhash import fingerprint_by_hand
from tests.support import assert_same_rows, append_to_table, load, run_sql


@pytest.fixture(scope="module")
def texts(tiny_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in load(tiny_dir, "documents").to_pylist()
    }


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "job, sql, table",
    [
        (jobs.mark_exact_copies, jobs_sql.EXACT_DUPLICATE_GROUPS, "documents"),
        (jobs.search_nearest_vectors, jobs_sql.HIGHEST_INNER_PRODUCTS, "embeddings"),
    ],
    ids=["copies", "vectors"],
)
def test_jobs_match_reference_sql(spark, sample_dir, job, sql, table):
    result = job(spark, sample_dir)
    expected = run_sql(sql, sample_dir, **{table: load(sample_dir, table)})
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def test_packed_chunk_checksums_match_token_ids(
    spark, tiny_dir, texts, plain_tokenizer
):
    ids_by_doc = {
        doc_id: np.array([*plain_tokenizer.encode(text).ids, 0], "<u4")
        for doc_id, text in texts.items()
    }
    chunks = jobs.pack_documents(spark, tiny_dir).toPandas()
    assert chunks.groupby("doc_id").length.sum().to_dict() == {
        n: len(ids) for n, ids in ids_by_doc.items()
    }
    for chunk in chunks.itertuples():
        assert chunk.ids_crc32 == zlib.crc32(
            ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
    assert chunks.sequence_id.nunique() <= 1.01 * chunks.length.sum() / 2048 + 1


def test_round_trip_returns_token_id_and_text_digests(
    spark, tiny_dir, texts, plain_tokenizer
):
    ids_by_doc = {
        doc_id: np.array(plain_tokenizer.encode(text).ids, "<u4")
        for doc_id, text in texts.items()
    }
    expected = [
        (n, len(ids), sha256(ids.tobytes()), sha256(texts[n].encode()))
        for n, ids in ids_by_doc.items()
    ]
    assert_same_rows(
        jobs.encode_and_decode(spark, tiny_dir).drop("reused_bytes"), expected
    )


def test_fingerprints_are_hex_encoded(spark, tiny_dir, texts):
    expected = [
        (doc_id, f"{fingerprint_by_hand(text):016x}") for doc_id, text in texts.items()
    ]
    assert_same_rows(
        jobs.group_near_copies(spark, tiny_dir).drop("component_id"), expected
    )


def test_resharding_updates_stored_slot_map_incrementally(
    spark, tiny_dir, texts, tmp_path
):
    before, after = (
        jobs.shard_documents(spark, tiny_dir, str(tmp_path), n) for n in (8, 9)
    )
    expected = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for n, text in texts.items()
    ]
    assert_same_rows(before.select("doc_id", "size", "text_crc32"), expected)
    assert before.join(after, ["doc_id", "shard"]).count() > 0.75 * len(texts)


def test_shards_stay_balanced_when_most_ids_are_null_or_duplicated(spark, tmp_path):
    ids = [(None, 7, n)[n % 3] for n in range(3000)]
    append_to_table(
        tmp_path,
        "documents",
        pa.table({"doc_id": ids, "text": [f"text {n}" for n in range(3000)]}),
    )
    shards = jobs.shard_documents(spark, str(tmp_path)).toPandas().groupby("shard")
    shard_bytes = shards["size"].sum()
    assert len(shard_bytes) == 8 and np.ptp(shard_bytes) <= 0.01 * shard_bytes.mean()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in shards.slot)


@pytest.mark.parametrize(
    "job, label, modulus, remainder",
    [(jobs.score_quality, "quality", 4, 2), (jobs.score_toxicity, "toxic", 5, 0)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, job, label, modulus, remainder
):
    scores = job(spark, sample_dir).toArrow()
    labels = load(sample_dir, "labels").to_pandas()
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % modulus == remainder
    )
    holdout = scores.to_pandas().merge(labels[is_held_out], on="doc_id")
    assert (
        holdout.held_out.all() and (holdout.predicted == holdout[label]).mean() >= 0.95
    )
    labels.loc[is_held_out, label] = 1 - labels[label][is_held_out]
    append_to_table(tmp_path, "labels", pa.Table.from_pandas(labels))
    append_to_table(
        tmp_path, "documents", load(sample_dir, "documents").select(["doc_id", "text"])
    )
    assert_same_rows(job(spark, str(tmp_path)), scores)
