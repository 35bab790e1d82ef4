"""Classify URLs as allowed or blocked using explicit rules, falling back to gradient-boosted trees.

The model uses lexical features (lengths, depth, digit ratio, entropy and parameter count) and the
block rates of labelled URLs with the same suffixes. It is trained with MLlib and compiled to a SQL
expression, so inference runs within the scan without fetching pages or calling Python UDFs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.scores import margin_to_probability
from riskloom.functions.values import array_literal
from riskloom.llm.columns import ascii_lower, column, let, text_or_empty
from riskloom.llm.fitting import bounded_sample
from riskloom.operators.level_rates import LevelRates
from riskloom.operators.splits import FOLD
from riskloom.runtime import checkpoint_to_parquet
from riskloom.schema import LABEL
from riskloom.trees.batch import Node
from riskloom.trees.mllib import read_trees

ALLOW, BLOCK = "allow", "block"
PAGE_ID, URL = "page_id", "url"

# Hostname keywords that commonly indicate adult content, advertising, fraud, gambling or piracy.
SUSPECT_WORDS = (
    "ads adserver adult betting casino escort gambling malware phishing poker porn scam spam torrent "
    "tracker viagra warez xxx"
).split()

# Group 1 captures the host after the first "://", and group 2 captures the path.
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_FOLDS = 5


class UrlRule(NamedTuple):
    """An allow or block rule that matches a host and its subdomains, with ``path`` as a path prefix."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, or an empty string if the URL has no ``://``."""
    return ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Return the path without the query or fragment, or an empty string if the URL has no ``://``."""
    return F.regexp_extract(url, _HOST_AND_PATH, 2)


def character_entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character from the run lengths of the sorted characters."""

    def entropy_from_sorted(characters: Column) -> Column:
        size = F.size(characters)
        run_ends = F.transform(
            characters,
            lambda char, i: F.when(~char.eqNullSafe(F.get(characters, i + 1)), i + 1),
        )

        def add_run(acc: Column, end: Column) -> Column:
            prob = (end - acc["end"]) / size
            return F.struct(
                end.alias("end"), (acc["bits"] - prob * F.log2(prob)).alias("bits")
            )

        initial = F.struct(F.lit(0).alias("end"), F.lit(0.0).alias("bits"))
        return F.aggregate(F.array_compact(run_ends), initial, add_run)["bits"]

    return let(F.sort_array(F.split(text, "")), entropy_from_sorted)


def lexical_features() -> dict[str, Column]:
    """Build numeric feature expressions from the ``url``, ``host`` and ``path`` columns."""
    url = F.col(URL)
    host = F.col("host")
    path = F.col("path")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def digit_ratio(text: Column) -> Column:
        return F.regexp_count(text, F.lit("[0-9]")) / F.greatest(
            F.length(text), F.lit(1)
        )

    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": F.regexp_count(host, F.lit("[^.]+")),
        "path_depth": F.regexp_count(path, F.lit("[^/]+")),
        "host_hyphens": F.regexp_count(host, F.lit("-")),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "entropy": character_entropy(url),
        "host_entropy": character_entropy(host),
        "n_parameters": F.regexp_count(query, F.lit("[^&]+")),
    }


def _suffixes() -> dict[str, Column]:
    hostname = F.regexp_replace("host", r":[0-9]*\z", "")
    host_suffixes = {
        f"last_{n}_labels": F.substring_index(hostname, ".", -n) for n in (1, 2, 3)
    }
    return host_suffixes | {
        "extension": F.lower(F.regexp_extract("path", r"\.(\w{1,8})\z", 1))
    }


@dataclass(frozen=True)
class UrlClassifier:
    """A fitted URL model: per-suffix block rates, and boosted trees compiled to a SQL log-odds expression."""

    suffix_rates: LevelRates
    margin_sql: str

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        trees: int = 20,
        max_depth: int = 4,
        learning_rate: float = 0.3,
        max_examples: int = 200_000,
    ) -> Self:
        """Fit the classifier on the ``url`` and ``label`` columns (1 for block, 0 for allow).

        Duplicates and rows with nulls are dropped. Suffix rates use all remaining rows, while the
        trees are trained on at most ``max_examples`` rows with out-of-fold rates. If there are no
        training examples, the classifier allows every URL.
        """
        deduped_df = (
            labelled_df.select(URL, F.col(LABEL).cast("int")).dropna().distinct()
        )
        fold = F.pmod(F.xxhash64(URL), F.lit(_FOLDS)).cast("int")
        train_df = checkpoint_to_parquet(
            _with_url_parts(deduped_df).withColumns({FOLD: fold, **_suffixes()})
        )
        rates = LevelRates.learn(train_df, list(_suffixes()), _FOLDS)
        if train_df.isEmpty():
            return cls(rates, "double('-inf')")
        sample_df = rates.out_of_fold(
            checkpoint_to_parquet(bounded_sample(train_df, URL, max_examples))
        )
        feature_cols = [*lexical_features(), *rates.columns]
        assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
        features_df = assembler.transform(
            sample_df.withColumns(lexical_features())
        ).select("features", LABEL)
        gbt = GBTClassifier(
            labelCol=LABEL,
            maxIter=trees,
            maxDepth=max_depth,
            stepSize=learning_rate,
            seed=0,
        )
        model = gbt.fit(checkpoint_to_parquet(features_df))
        fitted_trees = read_trees(
            labelled_df.sparkSession, model, dict.fromkeys(feature_cols)
        )
        # MLlib's margins are half the log-odds.
        terms = [
            _tree_sql(tree, 2 * weight)
            for tree, weight in zip(fitted_trees, model.treeWeights)
        ]
        return cls(rates, " + ".join(terms))

    def score(self, urls_df: DataFrame) -> DataFrame:
        """Add a ``block_score`` column in [0, 1]. Requires ``url``, ``host`` and ``path`` columns."""
        packed_df = urls_df.select(F.struct("*").alias("given"), URL, "host", "path")
        features_df = self.suffix_rates.apply(
            packed_df.withColumns(lexical_features() | _suffixes())
        )
        scored_df = features_df.withColumn(
            "block_score", margin_to_probability(F.expr(self.margin_sql))
        )
        input_cols = [
            F.col("given")[name].alias(name)
            for name in urls_df.drop("block_score").columns
        ]
        return scored_df.select(*input_cols, "block_score")


def weak_labels(
    pages_df: DataFrame, keywords: Sequence[str] = SUSPECT_WORDS, url_col: str = URL
) -> DataFrame:
    """Return ``url`` and a weak ``label`` for an unlabelled crawl: 1 if the host contains a keyword.

    Only whole words match, so "ads" does not match "roads". A model trained on these labels also blocks
    lexically similar hosts. Null URLs are treated as empty and labelled 0. Prefer ground-truth labels.
    """
    url = text_or_empty(url_col)
    is_suspect = F.arrays_overlap(
        F.split(extract_host(url), "[^a-z]+"), array_literal(keywords, "string")
    )
    return pages_df.select(url.alias(URL), is_suspect.cast("int").alias(LABEL))


def apply_rules(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    id_col: str = PAGE_ID,
    url_col: str = URL,
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path`` and the matching ``rule`` and ``verdict`` (or null).

    The longest match takes precedence, with ties broken by rule order. Rules are inlined into the
    query plan, so use at most a few hundred.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    urls_df = pages_df.select(
        column(id_col).alias(PAGE_ID), text_or_empty(url_col).alias(URL)
    )
    return _with_url_parts(urls_df).withColumns(
        {"rule": best_match[0], "verdict": best_match[1]}
    )


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    classifier: UrlClassifier | None = None,
    block_threshold: float = 0.5,
    id_col: str = PAGE_ID,
    url_col: str = URL,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` for each input row.

    A matching rule takes precedence over the classifier. If no classifier is given, one is trained on
    the URLs that match a rule. Null or empty URLs get an empty host and path and match no rule. Long
    URLs are not truncated. IDs are passed through, so they may be null or duplicated. Empty input
    produces empty output, and other columns are ignored.
    """
    verdicts_df = apply_rules(pages_df, rules, id_col, url_col)
    classifier = classifier or UrlClassifier.fit(
        verdicts_df.withColumn(LABEL, F.col("verdict") == BLOCK)
    )
    prediction = F.when(F.col("block_score") >= block_threshold, BLOCK).otherwise(ALLOW)
    return (
        classifier.score(verdicts_df)
        .withColumn("verdict", F.coalesce("verdict", prediction))
        .drop(URL)
    )


def _with_url_parts(urls_df: DataFrame) -> DataFrame:
    return urls_df.withColumns(
        {"host": extract_host(F.col(URL)), "path": extract_path(F.col(URL))}
    )


def _tree_sql(node: Node, weight: float) -> str:
    if not node.children:
        return f"{weight * node.value!r}D"
    left, right = (_tree_sql(child, weight) for child in node.children)
    return f"if({node.feature} < {node.threshold!r}D, {left}, {right})"
