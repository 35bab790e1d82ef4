"""Positive-unlabelled (PU) learning detects low-quality documents and estimates the class prior."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.fitting import bounded_sample, minimise, softplus
from riskloom.llm.quality import (
    Corpus,
    QualityModel,
    _sample_trusted_features,
    filter_by_quality,
    extract_document_features,
    non_negative_risk,
    score_documents,
)
from riskloom.runtime import checkpoint_to_parquet
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_intact,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_dataframe

# Corruptions used to generate low-quality documents.
TEXT_CORRUPTIONS = [
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(word for word in words[:20] for _ in range(6)),
    lambda words: " ".join(
        f"{word} {len(word) * 7919 + n}" for n, word in enumerate(words)
    ),
    lambda words: (" ".join(words[:8]) + ".\n") * 15,
]


def make_corpus(n_good: int, n_bad: int) -> list[tuple[int, str]]:
    """Generate good documents with IDs starting at 100 and corrupted documents with negative IDs."""
    good_rows = [(n, generate_text(n, 30 + n % 200)) for n in range(100, 100 + n_good)]
    return good_rows + [
        (-n, TEXT_CORRUPTIONS[n % 5](generate_text(-n, 30 + n % 200).split()))
        for n in range(1, n_bad + 1)
    ]


def make_trusted_ids(spark, n_good: int):
    return make_dataframe(
        spark, "doc_id long", [(n,) for n in [*range(100, 100 + n_good, 3), 100, None]]
    )


def test_risk_is_clamped_at_positive_risk_and_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    positives = rng.normal(1, 1, (50, 3))
    unlabelled = rng.normal(0, 1, (80, 3))
    clamped = []
    for weights in (np.array([0.1, -0.2, 0.1]), np.array([3.0, 3.0, 3.0])):
        risk, gradient = non_negative_risk(weights, positives, unlabelled, 0.8)
        perturbed_risks = [
            non_negative_risk(w, positives, unlabelled, 0.8)[0]
            for w in weights + 1e-6 * np.eye(3)
        ]
        assert (np.array(perturbed_risks) - risk) / 1e-6 == pytest.approx(
            gradient, abs=1e-5
        )
        positive_risk = 0.8 * softplus(-positives @ weights).mean()
        assert risk >= positive_risk
        clamped.append(risk == positive_risk)
    assert clamped == [False, True]


@pytest.mark.parametrize("n_good, n_bad", [(850, 150), (400, 600)])
def test_estimates_prior_and_detects_low_quality_documents(spark, n_good, n_bad):
    features_df = extract_document_features(
        documents(spark, make_corpus(n_good, n_bad))
    )
    model = QualityModel.fit(
        features_df, make_trusted_ids(spark, n_good), max_examples=700
    )
    assert model.prior == pytest.approx(n_good / 1000, abs=0.05)
    rows = features_df.select(
        "doc_id", (model.score(F.col("features")) >= 0.7).alias("kept")
    ).toPandas()
    unlabelled_positives = rows[(rows.doc_id > 0) & (rows.doc_id % 3 != 1)]
    assert (
        unlabelled_positives.kept.mean() >= 0.98
        and rows.kept[rows.doc_id < 0].mean() <= 0.02
    )


def with_duplicates(
    features_df, doc_id: int, n_duplicates: int, duplicate_id: int | None
):
    duplicate_df = features_df.where(F.col("doc_id") == doc_id).withColumn(
        "doc_id", F.lit(duplicate_id).cast("long")
    )
    return checkpoint_to_parquet(
        features_df.union(
            features_df.sparkSession.range(n_duplicates)
            .crossJoin(duplicate_df)
            .drop("id")
        )
    )


@pytest.mark.parametrize("junk_id", [-1, None])
def test_fit_is_robust_to_heavily_duplicated_low_quality_row(spark, junk_id):
    features_df = extract_document_features(documents(spark, make_corpus(5100, 900)))
    skewed_df = with_duplicates(features_df, -1, 3000, junk_id)
    model = QualityModel.fit(skewed_df, make_trusted_ids(spark, 5100), max_examples=400)
    score = model.score(F.col("features")).alias("score")
    rows = features_df.select("doc_id", score).toPandas()
    recall, false_positive_rate = (
        (rows.score[mask] >= 0.7).mean() for mask in (rows.doc_id > 0, rows.doc_id < 0)
    )
    assert model.prior == pytest.approx(5100 / 9000, abs=0.05)
    assert recall >= 0.98 and false_positive_rate <= 0.02


def test_trusted_sample_contains_each_document_once_despite_duplicates(spark):
    features_df = extract_document_features(documents(spark, make_corpus(300, 0)))
    positives = _sample_trusted_features(
        with_duplicates(features_df, 100, 50_000, 100),
        make_trusted_ids(spark, 300),
        200,
    )
    assert len(positives) == len(np.unique(positives, axis=0)) == 100


@pytest.mark.parametrize("prior", [0.3, 0.9, 1.0])
def test_distributed_fit_reaches_full_batch_minimum_risk(spark, prior):
    features_df = extract_document_features(documents(spark, make_corpus(300, 100)))
    features = np.array(
        [row.features for row in features_df.orderBy(F.desc("doc_id")).collect()]
    )
    mean = features.mean(axis=0)
    scale = features.std(axis=0).clip(min=0.01)
    design_matrix = np.insert((features - mean) / scale, 0, 1.0, axis=1)

    def objective(weights):
        risk, gradient = non_negative_risk(
            weights, design_matrix[:300:3], design_matrix, prior
        )
        l2_gradient = np.insert(3e-3 * weights[1:], 0, 0.0)
        return risk + l2_gradient @ weights / 2, gradient + l2_gradient

    model = QualityModel.minimising_risk(features[:300:3], Corpus(features_df), prior)
    fitted_loss, _ = objective(
        np.insert(model.weights * scale, 0, model.bias + mean @ model.weights)
    )
    assert (
        fitted_loss
        <= objective(minimise(objective, np.zeros(design_matrix.shape[1]), steps=3000))[
            0
        ]
        + 1e-6
    )


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(spark, EDGE_CASE_ROWS + make_corpus(300, 60))
    trusted_df = make_trusted_ids(spark, 300)
    scores = score_documents(docs, trusted_df).toPandas()
    assert len(scores) == 372 and scores.score.between(0, 1).all()
    assert list(scores.score[scores.doc_id.isin([1, 2, 3])]) == [0, 0, 0]
    assert scores.score[scores.doc_id == 5].nunique() == 1
    filtered_df = filter_by_quality(docs, trusted_df)
    assert filtered_df.count() == (scores.score >= 0.7).sum()
    edge_cases_df = filtered_df.where("doc_id BETWEEN 1 AND 9 OR doc_id IS NULL")
    assert_same_rows(edge_cases_df.select("doc_id", "text"), EDGE_CASE_ROWS[3:-1])
    assert_columns_intact(filtered_df, docs)


def test_rejects_only_blank_documents_without_trusted_ids(spark, awkward):
    empty_trusted_df = make_dataframe(spark, "doc_id long", [])
    expected = [
        (doc_id, float(bool((text or "").strip()))) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(score_documents(awkward, empty_trusted_df), expected)
    assert filter_by_quality(awkward.limit(0), empty_trusted_df).isEmpty()


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_df = bounded_sample(spark.range(50_000), "id", 300)
    assert sample_df.count() == 300
    assert_same_rows(
        bounded_sample(spark.range(50_000).repartition(7), "id", 300), sample_df
    )
