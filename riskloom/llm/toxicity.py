"""Document toxicity scoring with a weighted grammar and a lexicon learned from labels.

The grammar gives each term a context weight based on the clauses it appears in, and the lexicon gives it
a coefficient. Their products, plus a bias, sum to the log-odds that the document is toxic. Training has
two steps: Spark selects terms, in any language, that are much more frequent in toxic documents, and a
logistic regression on the grammar's matches then fits their coefficients. Scores depend only on the text.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import map_texts
from riskloom.llm.columns import DOC_ID, TEXT, select_texts
from riskloom.llm.fitting import bounded_sample, minimise, sigmoid, softplus
from riskloom.llm.toxic_grammar import MAX_TERMS_PER_WORD, ToxicGrammar, stems
from riskloom.runtime import checkpoint_to_parquet
from riskloom.schema import LABEL

# Common English insults that seed the lexicon of an untrained model.
COMMON_INSULTS = (
    "asshole bastard bitch coward cretin dumb dumbass fool idiot idiots imbecile jerk loser losers "
    "moron morons pathetic scum scumbag stupid vermin worthless"
).split()

# With these initial values, a single untargeted insult scores just below 0.5 and a targeted one well above.
_FIRST_WEIGHT, _FIRST_BIAS = 3.0, -3.5
_PENALTY = 0.1
# A term is selected if it appears in enough toxic documents, is several times more frequent there than in
# clean ones, and passes a G-test at the 0.001 significance level.
_LEAST_DOCUMENTS = 3
_LEAST_ODDS_RATIO = 5
_LEAST_SIGNIFICANCE = 10.83
_STEM_REDUNDANCY_THRESHOLD = 0.9


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier with a grammar, a weight per word or stem (``idiot*``) and a log-odds bias."""

    lexicon: Mapping[str, float]
    bias: float = _FIRST_BIAS
    grammar: ToxicGrammar = field(default_factory=ToxicGrammar, compare=False)

    @classmethod
    def untrained(cls) -> Self:
        """Return a baseline model for English insults and threats, with hand-tuned weights."""
        grammar = ToxicGrammar()
        return cls(
            dict.fromkeys([*COMMON_INSULTS, *grammar.harm_words], _FIRST_WEIGHT),
            grammar=grammar,
        )

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        max_new_terms: int = 2_000,
        id_col: str = DOC_ID,
        text_col: str = TEXT,
    ) -> Self:
        """Return a fitted model with an extended lexicon and weights regularised towards this model's.

        ``labels`` must contain ``doc_id`` and a ``label`` of 0 or 1; rows with a null in either are dropped.
        Training uses at most ``max_examples`` labelled ids. Identical texts are deduplicated and treated
        as toxic if any copy is labelled toxic. If there are no examples, the model is returned unchanged.
        """
        valid_labels = labels.select(DOC_ID, LABEL).dropna().distinct()
        sampled_labels = F.broadcast(bounded_sample(valid_labels, DOC_ID, max_examples))
        labelled = select_texts(docs, id_col, text_col).join(sampled_labels, DOC_ID)
        key_and_label = F.struct(
            F.xxhash64(TEXT).alias("key"), F.max(LABEL).cast("int").alias(LABEL)
        )
        examples = checkpoint_to_parquet(
            labelled.groupBy(TEXT).agg(key_and_label.alias(DOC_ID))
        )
        if examples.isEmpty():
            return self
        terms = self._telling_terms(examples, max_new_terms)
        model = self._reweighted(examples, terms)
        # Exclude high-confidence true positives to surface rarer toxic terms, e.g. in low-resource languages.
        toxic_scores = model.score(examples.filter(F.col(DOC_ID)[LABEL] == 1))
        detected_ids = F.broadcast(
            checkpoint_to_parquet(
                toxic_scores.filter(
                    F.col("score") >= _STEM_REDUNDANCY_THRESHOLD
                ).select(DOC_ID)
            )
        )
        extra_terms = self._telling_terms(
            examples.join(detected_ids, DOC_ID, "left_anti"), max_new_terms - len(terms)
        )
        return (
            self._reweighted(examples, terms | extra_terms)
            if extra_terms - terms
            else model
        )

    def score(
        self, docs: DataFrame, id_col: str = DOC_ID, text_col: str = TEXT
    ) -> DataFrame:
        """Return ``doc_id``, a ``score`` in [0, 1] and the matched ``terms`` for each input row.

        Null and empty texts get the same score as any text with no matches. Long texts are not truncated,
        and identical texts get identical scores. Ids are passed through, so they may be null or duplicated.
        Empty input returns no rows, and other columns are ignored. No shuffle is required.
        """
        grammar = self.grammar
        lexicon = self.lexicon
        bias = self.bias

        def score_texts(ids: pa.Array, texts: pa.Array) -> dict:
            matches = [
                sorted(terms.items())
                for terms in grammar.match_each(_decode_texts(texts), lexicon)
            ]
            margins = [
                sum(lexicon[term] * weight for term, weight in pairs)
                for pairs in matches
            ]
            terms = pa.array(
                [[term for term, _ in pairs] for pairs in matches],
                pa.list_(pa.string()),
            )
            return {
                DOC_ID: ids,
                "score": sigmoid(bias + np.array(margins, float)),
                "terms": terms,
            }

        texts = select_texts(docs, id_col, text_col)
        return map_texts(texts, score_texts, "score double, terms array<string>")

    def _telling_terms(self, examples: DataFrame, max_terms: int) -> set[str]:
        n_toxic, n_clean = _label_counts(examples)
        if n_toxic < _LEAST_DOCUMENTS or not n_clean:
            return set()
        grammar = self.grammar

        def count_terms(ids: pa.Array, texts: pa.Array) -> dict:
            labels = ids.to_numpy()
            counts_by_label = [
                grammar.count_terms(_decode_texts(texts.filter(labels == label)))
                for label in (0, 1)
            ]
            return {
                DOC_ID: np.repeat(
                    np.int32([0, 1]), [len(counts) for counts in counts_by_label]
                ),
                "term": pa.array(
                    [term for counts in counts_by_label for term in counts], pa.string()
                ),
                "n": pa.array(
                    [n for counts in counts_by_label for n in counts.values()],
                    pa.int64(),
                ),
            }

        keyed_by_label = examples.withColumn(DOC_ID, F.col(DOC_ID)[LABEL])
        term_counts = map_texts(
            keyed_by_label, count_terms, "term string, n long"
        ).toDF(LABEL, "term", "n")
        toxic_freq = F.sum(F.col("n") * F.col(LABEL))
        clean_freq = F.sum(F.col("n") * (1 - F.col(LABEL)))

        def g_test_component(observed: Column, class_size: int) -> Column:
            expected = (toxic_freq + clean_freq) * class_size / (n_toxic + n_clean)
            return F.coalesce(2 * observed * F.log(observed / expected), F.lit(0.0))

        min_toxic_freq = F.greatest(
            _LEAST_ODDS_RATIO * clean_freq * n_toxic / n_clean, F.lit(_LEAST_DOCUMENTS)
        )
        term_stats = term_counts.groupBy("term").agg(
            (
                g_test_component(toxic_freq, n_toxic)
                + g_test_component(clean_freq, n_clean)
            ).alias("significance"),
            (toxic_freq >= min_toxic_freq).alias("is_strong"),
            toxic_freq.alias("n_toxic"),
        )
        significant_terms = term_stats.filter(
            F.col("is_strong") & (F.col("significance") >= _LEAST_SIGNIFICANCE)
        )
        top_terms = significant_terms.orderBy(F.desc("significance"), "term").take(
            max_terms * MAX_TERMS_PER_WORD
        )
        return set(
            _prune_redundant_stems({row.term: row.n_toxic for row in top_terms})[
                :max_terms
            ]
        )

    def _reweighted(self, examples: DataFrame, new_terms: set[str]) -> Self:
        """Refit the weights. Only matches are collected; unmatched examples become one weighted row per label."""
        term_to_index = {
            term: index
            for index, term in enumerate(sorted({*self.lexicon, *new_terms}), start=1)
        }
        grammar, (n_toxic, n_clean) = self.grammar, _label_counts(examples)

        def extract_matches(ids: pa.Array, texts: pa.Array) -> dict:
            doc_matches = list(grammar.match_each(_decode_texts(texts), term_to_index))
            return {
                DOC_ID: ids.take(
                    np.repeat(
                        np.arange(len(doc_matches)),
                        [len(terms) for terms in doc_matches],
                    )
                ),
                "place": np.array(
                    [term_to_index[term] for terms in doc_matches for term in terms],
                    np.int32,
                ),
                "weight": np.array(
                    [weight for terms in doc_matches for weight in terms.values()],
                    float,
                ),
            }

        matches = map_texts(examples, extract_matches, "place int, weight double")
        table = matches.select(f"{DOC_ID}.*", "place", "weight").toArrow()
        table = table.sort_by([("key", "ascending"), ("place", "ascending")])
        keys, labels, term_indices, feature_values = (
            values.to_numpy() for values in table.columns
        )
        _, first_indices, row_indices = np.unique(
            keys, return_index=True, return_inverse=True
        )
        labels = labels[first_indices]
        unmatched_counts = [n_toxic - labels.sum(), n_clean - (1 - labels).sum()]
        sample_weights, labels = np.append(
            np.ones(len(labels)), unmatched_counts
        ), np.append(labels, [1, 0])
        prior_weights = np.array(
            [self.bias, *(self.lexicon.get(term, 0.0) for term in term_to_index)]
        )

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            margins = weights[0] + np.bincount(
                row_indices, weights[term_indices] * feature_values, len(labels)
            )
            errors = sample_weights * (sigmoid(margins) - labels)
            gradient = _PENALTY * (weights - prior_weights)
            gradient += np.bincount(
                term_indices, errors[row_indices] * feature_values, len(prior_weights)
            )
            gradient[0] += errors.sum()
            loss = sample_weights @ (softplus(margins) - labels * margins)
            return (
                loss + _PENALTY * ((weights - prior_weights) ** 2).sum() / 2,
                gradient,
            )

        coefs = minimise(
            objective,
            prior_weights,
            lower=np.insert(np.zeros(len(term_to_index)), 0, -np.inf),
        ).tolist()
        lexicon = {
            term: coefs[index] for term, index in term_to_index.items() if coefs[index]
        }
        return replace(self, lexicon=lexicon, bias=coefs[0])


def _prune_redundant_stems(toxic_counts: Mapping[str, int]) -> list[str]:
    """Drop stems that match barely more toxic documents than a single longer term does.

    If ``wor*`` only ever matched "worthless", the labels provide no evidence about "work" or "world".
    """
    redundant_stems = {
        stem
        for term, count in toxic_counts.items()
        for stem in stems(term.removesuffix("*"))
        if stem != term and toxic_counts.get(stem, 0) < count + _LEAST_DOCUMENTS
    }
    return [term for term in toxic_counts if term not in redundant_stems]


def _label_counts(examples: DataFrame) -> tuple[int, int]:
    label = F.col(DOC_ID)[LABEL]
    return tuple(examples.agg(F.count_if(label == 1), F.count_if(label == 0)).first())


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    return (text.as_py().decode(errors="replace") for text in texts)
