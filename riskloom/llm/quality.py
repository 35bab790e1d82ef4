"""A positive-unlabelled (PU) quality classifier, trained on trusted and unlabelled documents.

The corpus mixes positive (high-quality) and negative text. Given the positive fraction, the class
*prior*, the loss on negatives can be estimated as the loss on the corpus minus the prior-weighted loss
on trusted text (du Plessis et al., 2015). That estimate can fall below zero on finite data and cause
overfitting, so it is clamped at zero (Kiryo et al., 2017). The prior is in turn estimated from the
scores (Garg et al., 2021).

The model is linear in ``text_features``, so a document's score depends only on its text. Only trusted
documents are sampled: corpus statistics are aggregated over all rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.scores import margin_to_probability
from riskloom.functions.values import array_literal
from riskloom.llm.columns import DOC_ID, TEXT, column, let
from riskloom.llm.fitting import bounded_sample, sigmoid, softplus
from riskloom.llm.text_features import FEATURE_NAMES, text_features
from riskloom.runtime import checkpoint_to_parquet

FEATURES = "features"
QUALITY_THRESHOLD = 0.7
MAX_EXAMPLES = 20_000

_INITIAL_PRIOR = 0.5
_PRIOR_ROUNDS = 2
_PENALTY = 3e-3
_MIN_STDDEV = 0.01
_NUM_THRESHOLDS = 100
# Failure probability of the confidence bound on the prior.
_BOUND_RISK = 0.001
# Convergence tolerance: stop once a step's predicted decrease in risk is below this.
_MIN_GAIN = 1e-8


class Loss(NamedTuple):
    """A loss value at given weights, with its gradient (``slope``) and Hessian (``curvature``)."""

    value: float
    slope: np.ndarray
    curvature: np.ndarray

    def plus(self, other: Self, factor: float = 1.0) -> Self:
        """Return this loss plus ``factor`` times ``other``."""
        return Loss(*(left + factor * right for left, right in zip(self, other)))

    def after(self, step: np.ndarray) -> float:
        """Return the second-order approximation of the loss after adding ``step`` to the weights."""
        return self.value + self.slope @ step + step @ self.curvature @ step / 2


class Corpus:
    """All ``extract_document_features`` rows with non-null features. They stay on the executors."""

    def __init__(self, features_df: DataFrame):
        self._features = features_df.select(FEATURES)
        self._losses: dict[bytes, Loss] = {}
        feature_cols = [
            F.col(FEATURES)[i].cast("double") for i in range(len(FEATURE_NAMES))
        ]
        self._n_rows, means, stddevs = self._features.agg(
            F.count("*"),
            F.array(*map(F.avg, feature_cols)),
            F.array(*map(F.stddev_pop, feature_cols)),
        ).first()
        self.centre = np.array(means)
        self.scale = np.array(stddevs).clip(min=_MIN_STDDEV)

    def loss(self, weights: np.ndarray) -> Loss:
        """Return the mean loss of all standardised rows as negatives. Uncached weights cost one pass."""
        if (cache_key := weights.tobytes()) not in self._losses:
            means = self._summed_loss(weights) / self._n_rows
            n = len(weights)
            self._losses[cache_key] = Loss(
                means[0], means[1 : n + 1], means[n + 1 :].reshape(n, n)
            )
        return self._losses[cache_key]

    def _summed_loss(self, weights: np.ndarray) -> np.ndarray:
        centre = self.centre
        scale = self.scale
        n_sums = 1 + len(weights) + len(weights) ** 2

        def sum_partition_loss(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(n_sums)
            for batch in batches:
                features = _standardise(_to_matrix(batch.column(0)), centre, scale)
                sums += np.concatenate(_logistic_loss(weights, features), axis=None)
            yield pa.record_batch({"sums": pa.array([sums])})

        partition_sums = self._features.mapInArrow(
            sum_partition_loss, "sums array<double>"
        )
        return np.array(
            partition_sums.selectExpr(
                *(f"sum(sums[{i}])" for i in range(n_sums))
            ).first()
        )


@dataclass(frozen=True)
class QualityModel:
    """A linear model of the log-odds that a text is high quality, with the class prior it assumes."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    @classmethod
    def fit(
        cls,
        features_df: DataFrame,
        trusted: DataFrame,
        max_examples: int = MAX_EXAMPLES,
    ) -> Self:
        """Fit on an ``extract_document_features`` table and the ``doc_id`` of its trusted documents.

        At most ``max_examples`` deduplicated trusted documents are used. The unlabelled risk term,
        feature scaling and prior are computed over every row. With fewer than two trusted documents,
        training is skipped and the model accepts every non-blank text.
        """
        features_df = features_df.filter(F.col(FEATURES).isNotNull())
        positives = _sample_trusted_features(features_df, trusted, max_examples)
        if len(positives) < 2:
            return cls((0.0,) * len(FEATURE_NAMES), math.inf, 1.0)
        corpus = Corpus(features_df)
        prior = _INITIAL_PRIOR
        model = None
        for _ in range(_PRIOR_ROUNDS):
            model = cls.minimising_risk(positives[::2], corpus, prior, model)
            prior = model.estimate_prior(positives[1::2], features_df)
        return cls.minimising_risk(positives, corpus, prior, model)

    @classmethod
    def minimising_risk(
        cls,
        positives: np.ndarray,
        corpus: Corpus,
        prior: float,
        warm_start: Self | None = None,
    ) -> Self:
        """Fit the model that minimises ``non_negative_risk`` with a small L2 penalty on its weights.

        Each evaluation costs a pass over the corpus, so Newton's method is used for its low iteration
        count. The risk is the maximum of two convex functions, so ``warm_start`` only speeds up convergence.
        """
        centre, scale = corpus.centre, corpus.scale
        positives = _standardise(positives, centre, scale)
        penalties = np.insert(np.full(len(scale), _PENALTY), 0, 0.0)

        def l2_penalty(weights: np.ndarray) -> Loss:
            return Loss(
                penalties @ weights**2 / 2, penalties * weights, np.diag(penalties)
            )

        def objective(weights: np.ndarray) -> float:
            return (
                non_negative_risk(weights, positives, corpus, prior)[0]
                + l2_penalty(weights).value
            )

        params, gain = np.zeros(len(penalties)), math.inf
        if warm_start:
            params = np.insert(
                warm_start.weights * scale,
                0,
                warm_start.bias + centre @ warm_start.weights,
            )
        while gain >= _MIN_GAIN:
            pos_risk, neg_risk = _risk_terms(params, positives, corpus, prior)
            step, gain = _newton_step(pos_risk.plus(l2_penalty(params)), neg_risk)
            while gain >= _MIN_GAIN:
                if objective(params + step) <= objective(params) - gain / 10:
                    params = params + step
                    break
                step, gain = step / 2, gain / 2
        weights = params[1:] / scale
        return cls(tuple(weights.tolist()), float(params[0] - weights @ centre), prior)

    def estimate_prior(self, positives: np.ndarray, features_df: DataFrame) -> float:
        """Estimate the class prior using positives that this model was not trained on.

        The ratio of the corpus fraction to the trusted fraction above any threshold is at least the
        prior, and equals it once no negatives remain. The threshold with the lowest upper confidence
        bound on that ratio is used.
        """
        margins = np.sort(positives @ self.weights + self.bias)
        thresholds = margins[:: math.ceil(len(margins) / _NUM_THRESHOLDS)] - 1e-9
        threshold_array = array_literal(thresholds.tolist(), "double")
        margin = self._margin(F.col(FEATURES))
        bucket = let(
            margin,
            lambda value: F.size(
                F.filter(threshold_array, lambda threshold: threshold < value)
            ),
        )
        counts = np.zeros(len(thresholds) + 1)
        for bucket_idx, count in features_df.groupBy(bucket).count().collect():
            counts[bucket_idx] = count
        corpus_above = 1 - np.cumsum(counts)[:-1] / counts.sum()
        trusted_above = 1 - np.searchsorted(margins, thresholds) / len(margins)
        error_bound = sum(
            math.sqrt(math.log(4 / _BOUND_RISK) / (2 * n))
            for n in (counts.sum(), len(margins))
        )
        best_idx = np.argmin((corpus_above + error_bound) / trusted_above)
        return min(float(corpus_above[best_idx] / trusted_above[best_idx]), 1.0)

    def score(self, features: Column) -> Column:
        """Return the probability of high quality given ``text_features``, or 0 for a blank text."""
        return F.coalesce(margin_to_probability(self._margin(features)), F.lit(0.0))

    def _margin(self, features: Column) -> Column:
        terms = F.zip_with(
            features,
            array_literal(self.weights, "double"),
            lambda x, weight: x * weight,
        )
        return F.aggregate(terms, F.lit(self.bias), lambda acc, term: acc + term)


def non_negative_risk(
    weights: np.ndarray,
    positives: np.ndarray,
    unlabelled: Corpus | np.ndarray,
    prior: float,
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU estimate of a linear model's logistic risk, and its gradient."""
    pos_risk, neg_risk = _risk_terms(weights, positives, unlabelled, prior)
    risk = pos_risk if neg_risk.value < 0 else pos_risk.plus(neg_risk)
    return risk.value, risk.slope


def extract_document_features(
    docs: DataFrame, id_col: str = DOC_ID, text_col: str = TEXT
) -> DataFrame:
    """Return ``doc_id`` and ``features`` for every document, checkpointed to the shared directory."""
    return checkpoint_to_parquet(
        docs.select(
            column(id_col).alias(DOC_ID),
            text_features(column(text_col)).alias(FEATURES),
        )
    )


def score_documents(
    docs: DataFrame,
    trusted: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    id_col: str = DOC_ID,
    text_col: str = TEXT,
) -> DataFrame:
    """Fit a model and return one row per input row: ``doc_id`` and a ``score`` from 0 to 1.

    Null and blank texts score 0, long texts are not truncated, and identical texts get the same score.
    Ids may be duplicated or null; a null id is never trusted. Empty input returns no rows, and other
    columns are ignored.
    """
    features_df = extract_document_features(docs, id_col, text_col)
    model = QualityModel.fit(features_df, trusted, max_examples)
    return features_df.select(DOC_ID, model.score(F.col(FEATURES)).alias("score"))


def filter_by_quality(
    docs: DataFrame,
    trusted: DataFrame,
    threshold: float = QUALITY_THRESHOLD,
    max_examples: int = MAX_EXAMPLES,
    id_col: str = DOC_ID,
    text_col: str = TEXT,
) -> DataFrame:
    """Return the input rows, unchanged, whose ``score_documents`` score is at least ``threshold``.

    Features are recomputed, which is cheaper than shuffling the texts to join them with their scores.
    """
    model = QualityModel.fit(
        extract_document_features(docs, id_col, text_col), trusted, max_examples
    )
    return docs.filter(model.score(text_features(column(text_col))) >= threshold)


def _sample_trusted_features(
    features_df: DataFrame, trusted: DataFrame, max_examples: int
) -> np.ndarray:
    """Collect the features of at most ``max_examples`` trusted documents.

    Documents that share an id are sampled individually.
    """
    sampled_ids = F.broadcast(
        bounded_sample(trusted.select(DOC_ID).distinct(), DOC_ID, max_examples)
    )
    trusted_features = features_df.join(sampled_ids, DOC_ID, "left_semi")
    keyed = trusted_features.select(
        F.xxhash64(DOC_ID, FEATURES).alias("key"), FEATURES
    ).distinct()
    return _to_matrix(
        bounded_sample(keyed, "key", max_examples).toArrow()[FEATURES].combine_chunks()
    )


def _to_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().astype(float).reshape(-1, len(FEATURE_NAMES))


def _standardise(
    features: np.ndarray, centre: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Centre and scale the features, and prepend a column of ones for the bias."""
    return np.insert((features - centre) / scale, 0, 1.0, axis=1)


def _logistic_loss(weights: np.ndarray, features: np.ndarray) -> Loss:
    """Return the total logistic loss, treating every row as a negative example."""
    margins = features @ weights
    probabilities = sigmoid(margins)
    hessian = (features.T * (probabilities * (1 - probabilities))) @ features
    return Loss(softplus(margins).sum(), probabilities @ features, hessian)


def _mean_loss(weights: np.ndarray, examples: Corpus | np.ndarray) -> Loss:
    if isinstance(examples, Corpus):
        return examples.loss(weights)
    return Loss(*(total / len(examples) for total in _logistic_loss(weights, examples)))


def _risk_terms(
    weights: np.ndarray,
    positives: np.ndarray,
    unlabelled: Corpus | np.ndarray,
    prior: float,
) -> tuple[Loss, Loss]:
    """Return the positive-class risk and the estimated negative-class risk, which may be below zero."""
    pos_risk = Loss(
        *(prior * component for component in _mean_loss(weights, -positives))
    )
    return pos_risk, _mean_loss(weights, unlabelled).plus(
        _mean_loss(weights, positives), -prior
    )


def _newton_step(pos_risk: Loss, neg_risk: Loss) -> tuple[np.ndarray, float]:
    """Return the Newton step for ``pos_risk + max(neg_risk, 0)`` and its predicted decrease in risk.

    The step minimises ``pos_risk + multiplier * neg_risk`` for some multiplier in [0, 1]. A larger
    multiplier lowers the resulting ``neg_risk``, so bisection finds the one that brings it closest to zero.
    """
    low, high = 0.0, 1.0
    for _ in range(50):
        multiplier = (low + high) / 2
        combined = pos_risk.plus(neg_risk, multiplier)
        # The bias is not regularised, so the Hessian is singular when all scores are 0 or 1.
        step = np.linalg.solve(
            combined.curvature + 1e-12 * np.eye(len(combined.slope)), -combined.slope
        )
        low, high = (
            (multiplier, high) if neg_risk.after(step) > 0 else (low, multiplier)
        )
    return step, pos_risk.value + max(neg_risk.value, 0) - pos_risk.after(step) - max(
        neg_risk.after(step), 0
    )
