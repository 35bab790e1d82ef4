"""Gradient boosting with MLlib's distributed tree learner.

Finding a tree's splits takes one pass over the data per level, and ``GBTClassifier`` grows one tree at a
time, so 100 trees of depth 10 need 1,000 passes. This module splits the work into two steps instead.

- In each *stage*, MLlib finds the splits of many trees in the same passes. Each tree uses its own
  sample of rows and features and is fitted to the residuals from earlier stages.
- Leaf values are then computed one tree at a time. An aggregation over all rows sets a tree's leaves with
  a regularised Newton step (Friedman, Hastie and Tibshirani, 2000), using the residuals from all
  preceding trees. Folds and trials that are fitted together share that aggregation.

This also provides features that ``GBTClassifier`` lacks: L1 and L2 regularisation, fractional labels, and
a model that can be inspected during training. The training rules do not depend on the row count.

MLlib scans every sampled feature of a row, including one-hot zeros, which is too expensive for large fits.
Those use ``split_search``, which applies the same rules with its own random sampling. Only splits,
two sums per leaf and a bounded sample for the bin edges are ever collected from the executors.
"""

import math
import random
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, closing
from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.scores import class_weight
from riskloom.learning.binning import (
    Bins,
    binned_batches,
    build_binned_blocks,
    block_count,
)
from riskloom.learning.examples import VECTOR, Examples
from riskloom.learning.leaf_sums import (
    MIN_CURVATURE,
    NextTree,
    coalesce_blocks,
    leaf_sums,
)
from riskloom.learning.routing import (
    StageTrees,
    compute_packed_leaves,
    with_updated_margins,
)
from riskloom.learning.settings import LOGISTIC, BoostingSettings
from riskloom.learning.split_search import SplitRules, search_splits
from riskloom.runtime import ConcurrencyLimiter, checkpoint, parallel_map
from riskloom.schema import LABEL
from riskloom.trees.batch import Node
from riskloom.trees.ensemble import MAX_NODES, Ensemble
from riskloom.trees.flat import FlatTrees

# MLlib caches a copy of the rows for each forest being trained, and rereads whatever spills to disk.
_FOREST_SCHEDULER = ConcurrencyLimiter()
# Caching each row's node ID between passes speeds up deep trees, as long as the cache stays small.
_DEEP_TREE_THRESHOLD = 8
_MOST_NODE_IDS_PER_CORE = 12_000_000
_PASSES_PER_CHECKPOINT = 25
# Fits above this row count use binned blocks, whose node-by-bin histograms only scale to a limited bin count.
_MANY_ROWS = 100_000
_MAX_BINS_IN_BLOCKS = 1024


class FitSpec(NamedTuple):
    """A model to fit: its settings, and a predicate on the retained columns that selects its training rows."""

    settings: BoostingSettings
    where: Column


def fit_ensemble(examples: Examples, settings: BoostingSettings) -> Ensemble:
    """Train a boosted ensemble with the configured number of trees."""
    return Ensemble(tuple(boost(examples, settings)))


def boost(examples: Examples, settings: BoostingSettings) -> Iterator[Node]:
    """Lazily train and yield one model's trees in order. Close the generator to stop early."""
    with closing(boost_many(examples, [FitSpec(settings, F.lit(True))])) as trees:
        yield from (tree for _, tree in trees)


def boost_many(
    examples: Examples, fits: Sequence[FitSpec]
) -> Iterator[tuple[int, Node]]:
    """Train several models together, yielding (fit index, tree) pairs. Results match training each alone.

    The leaves of each model's first tree include the base margin. The rows are checkpointed once per stage,
    with a margin column for each fit, so losing an executor only requires rereading them.
    """
    label = F.col(LABEL).cast("double")
    totals = examples.rows.select(
        *(
            F.array(F.count_if(fit.where), F.sum(F.when(fit.where, label)))
            for fit in fits
        )
    ).first()
    active_states = [
        _FitState(fit_idx, fit.settings, *totals[fit_idx])
        for fit_idx, fit in enumerate(fits)
    ]
    margins = [
        F.when(fit.where, state.start).alias(state.margin)
        for fit, state in zip(fits, active_states)
    ]
    rows = examples.rows.select(label.alias(LABEL), VECTOR, *margins)
    while active_states:
        stage_examples = replace(examples, rows=rows)
        blocks = coalesce_blocks(
            _fit_next_stage(stage_examples, active_states), examples.n_partitions
        ).persist()
        try:
            while pending := [state for state in active_states if state.has_unset_tree]:
                next_trees = [state.next_tree() for state in pending]
                for state, sums in zip(
                    pending, leaf_sums(blocks, next_trees, examples.n_partitions)
                ):
                    yield state.number, state.set_leaves(sums)
        finally:
            blocks.unpersist()
        if active_states := [state for state in active_states if state.stages]:
            rows = checkpoint(
                with_updated_margins(
                    stage_examples, [state.stage_trees() for state in active_states]
                )
            )


class _FitState:
    """Training state for one model: its remaining stages and the current stage's trees."""

    def __init__(
        self,
        fit_idx: int,
        settings: BoostingSettings,
        n_rows: float,
        n_defaults: float | None,
    ):
        if not n_rows:
            raise ValueError("There are no rows to train on")
        self.number = fit_idx
        self.stages = list(_iter_stage_settings(settings))
        self.margin = f"margin_{fit_idx}"
        self.leaves = f"leaves_{fit_idx}"
        weighted_defaults = n_defaults * settings.default_weight
        self.start, self._curvature = _fit_base_margin(
            weighted_defaults, weighted_defaults + n_rows - n_defaults, settings
        )
        self._settings = settings
        self._n_rows = int(n_rows)
        self._n_nodes = 0
        self._is_first_tree = True
        self._stage = settings
        self._bins: Bins | None = None
        self._trees: list[Node] = []
        self._splits = FlatTrees(self._trees)
        self._values: list[np.ndarray] = []

    @property
    def has_unset_tree(self) -> bool:
        return len(self._values) < len(self._trees)

    def begin_stage(self, examples: Examples) -> tuple[Bins, Column, Column] | None:
        """Advance to the next stage. If it uses binned blocks, return its bins, Newton steps and Hessians."""
        stage = self.stages.pop(0)
        stage = self._stage = replace(stage, bins=max(stage.bins, examples.most_levels))
        if self._n_rows <= _MANY_ROWS or stage.bins > _MAX_BINS_IN_BLOCKS:
            return None
        steps = _with_newton_steps(examples.rows, self.margin, stage)
        self._bins = Bins.learn(
            steps, examples.levels, self._n_rows, stage.bins, stage.seed
        )
        return self._bins, *_newton_terms(self.margin, stage)

    def choose_splits(self, examples: Examples, binned: DataFrame | None) -> None:
        """Find the stage's splits by fitting a Hessian-weighted least-squares forest to the Newton steps."""
        trees = (
            self._search_in_blocks(examples, binned)
            if self._bins
            else self._search_with_mllib(examples)
        )
        self._trees, self._values, self._splits = trees, [], FlatTrees(trees)

    def _search_in_blocks(self, examples: Examples, binned: DataFrame) -> list[Node]:
        stage = self._stage
        levels = examples.levels
        bins = self._bins
        rules = SplitRules(
            trees=stage.trees,
            depth=stage.depth,
            row_share=stage.row_share,
            column_share=stage.column_share,
            min_child=stage.min_child,
            min_gain=stage.min_gain / (self._curvature * stage.row_share),
            seed=stage.seed,
        )
        n_blocks = block_count(self._n_rows, len(levels))
        blocks = build_binned_blocks(binned, self.margin, bins, n_blocks)
        with _FOREST_SCHEDULER.take(blocks.sparkSession, n_blocks):
            return search_splits(
                blocks, levels, bins, rules, n_blocks, self._count_nodes
            )

    def _search_with_mllib(self, examples: Examples) -> list[Node]:
        stage = self._stage
        # MLlib expects both min_child and min_gain relative to the total row weight.
        min_leaf_fraction = stage.min_child / self._curvature
        max_node_ids = (
            _MOST_NODE_IDS_PER_CORE
            * examples.rows.sparkSession.sparkContext.defaultParallelism
        )
        estimator = RandomForestRegressor(
            featuresCol=VECTOR,
            labelCol="step",
            weightCol="curvature",
            numTrees=stage.trees,
            maxDepth=stage.depth if min_leaf_fraction < 0.5 else 0,
            maxBins=stage.bins,
            minWeightFractionPerNode=(
                min_leaf_fraction if min_leaf_fraction < 0.5 else 0.0
            ),
            minInfoGain=stage.min_gain / (self._curvature * stage.row_share),
            bootstrap=False,
            subsamplingRate=stage.row_share,
            featureSubsetStrategy=str(float(stage.column_share)),
            seed=stage.seed,
            cacheNodeIds=stage.depth >= _DEEP_TREE_THRESHOLD
            and self._n_rows * stage.trees <= max_node_ids,
            checkpointInterval=_PASSES_PER_CHECKPOINT,
        )
        steps = _pad_rows(
            _with_newton_steps(examples.rows, self.margin, stage),
            examples.most_levels - self._n_rows,
        )
        with _FOREST_SCHEDULER.take(steps.sparkSession, examples.n_partitions):
            forest = estimator.fit(steps)
        self._count_nodes(forest.totalNumNodes)
        return examples.read_trees(forest)

    def _count_nodes(self, n_new_nodes: int) -> None:
        self._n_nodes += n_new_nodes
        if self._n_nodes > MAX_NODES:
            raise ValueError(
                f"The model has over {MAX_NODES} nodes; raise min_child or lower depth"
            )

    def stage_trees(self) -> StageTrees:
        return StageTrees(self.margin, self.leaves, self._splits, tuple(self._values))

    def next_tree(self) -> NextTree:
        n_leaves = len(self._trees[len(self._values)].leaves())
        settings = self._settings
        loss_params = (settings.loss == LOGISTIC, settings.default_weight)
        return NextTree(self.leaves, self._values, n_leaves, *loss_params)

    def set_leaves(self, sums: np.ndarray) -> Node:
        tree = self._trees[len(self._values)]
        _populate_node_stats(tree, iter(sums.tolist()), self._settings)
        self._values.append(np.array([leaf.value for leaf in tree.leaves()]))
        if self._is_first_tree:
            for leaf in tree.leaves():
                leaf.value += self.start
        self._curvature, self._is_first_tree = tree.cover, False
        return tree


def _fit_next_stage(
    examples: Examples, active_states: Sequence[_FitState]
) -> DataFrame:
    """Find the next stage's splits for all fits in parallel, and return each row's leaf assignments."""
    spark, binned = examples.rows.sparkSession, None
    binning_inputs = parallel_map(
        spark, lambda state: state.begin_stage(examples), active_states
    )
    with ExitStack() as cleanup:
        if binned_fits := {
            state.margin: fit
            for state, fit in zip(active_states, binning_inputs)
            if fit
        }:
            binned = binned_batches(examples.rows, binned_fits).persist()
            cleanup.callback(binned.unpersist)
            binned.count()
        parallel_map(
            spark, lambda state: state.choose_splits(examples, binned), active_states
        )
    return compute_packed_leaves(
        examples, [state.stage_trees() for state in active_states]
    )


def _iter_stage_settings(settings: BoostingSettings) -> Iterator[BoostingSettings]:
    """Yield the settings for each stage, with its own tree count and seed.

    Residuals change fastest early in training, so the first stage is sized for a combined learning rate of
    0.5, and each later stage doubles the tree count. Trees trained on similar rows and features are
    correlated, so more sample overlap lowers the cap on stage size. That cap always allows at least
    20% of the number of trees already trained.
    """
    overlap = settings.row_share * settings.column_share
    n_scheduled = 0
    target_size = max(int(0.5 / settings.rate), 1)
    while n_scheduled < settings.trees:
        max_size = max(int(1 / (settings.rate * overlap)), n_scheduled // 5)
        n_trees = min(
            target_size,
            max_size,
            settings.trees_per_stage,
            settings.trees - n_scheduled,
        )
        seed = random.Random(f"{settings.seed}:{n_scheduled}").getrandbits(48)
        yield replace(settings, trees=n_trees, seed=seed)
        n_scheduled = n_scheduled + n_trees
        target_size = 2 * n_trees


def _fit_base_margin(
    weighted_defaults: float, weight: float, settings: BoostingSettings
) -> tuple[float, float]:
    """Return the constant margin that minimises the loss, and the total Hessian at that margin."""
    if settings.loss != LOGISTIC:
        return weighted_defaults / weight, weight
    mean = min(max(weighted_defaults / weight, MIN_CURVATURE), 1 - MIN_CURVATURE)
    return math.log(mean / (1 - mean)), weight * mean * (1 - mean)


def _with_newton_steps(
    rows: DataFrame, margin_col: str, settings: BoostingSettings
) -> DataFrame:
    """Select a fit's training rows with their feature vector, Newton ``step`` and Hessian (``curvature``)."""
    step, hessian = _newton_terms(margin_col, settings)
    training_rows = rows.filter(F.col(margin_col).isNotNull())
    return training_rows.select(VECTOR, step.alias("step"), hessian.alias("curvature"))


def _newton_terms(margin_col: str, settings: BoostingSettings) -> tuple[Column, Column]:
    """Return expressions for a row's Newton step and Hessian. The step is null for rows outside the fit."""
    pred_sql, hessian_sql = margin_col, "1D"
    if settings.loss == LOGISTIC:
        pred_sql = f"(1 / (1 + exp(-{margin_col})))"
        hessian_sql = f"greatest({pred_sql} * (1 - {pred_sql}), {MIN_CURVATURE}D)"
    weight = class_weight(F.col(LABEL), settings.default_weight)
    step = (
        F.col(LABEL) * settings.default_weight / weight - F.expr(pred_sql)
    ) / F.expr(hessian_sql)
    return step, weight * F.expr(hessian_sql)


def _pad_rows(steps: DataFrame, n_missing: int) -> DataFrame:
    """Pad with zero-weight rows, since MLlib needs at least as many rows as any category has levels."""
    if n_missing <= 0:
        return steps
    zero_weights = F.explode(F.array_repeat(F.lit(0.0), n_missing))
    return steps.union(steps.limit(1).withColumn("curvature", zero_weights))


def _populate_node_stats(
    node: Node, sums: Iterator[Sequence[float]], settings: BoostingSettings
) -> float:
    """Set the values, covers and gains in the subtree rooted at ``node``, and return its residual sum."""
    if not node.children:
        residual, node.cover = next(sums)
        soft_thresholded = math.copysign(
            max(abs(residual) - settings.l1, 0.0), residual
        )
        node.value = settings.rate * soft_thresholded / (node.cover + settings.l2)
        return residual
    left, right = node.children
    left_residual, right_residual = (
        _populate_node_stats(child, sums, settings) for child in node.children
    )
    node.cover = left.cover + right.cover
    step_diff = left_residual / left.cover - right_residual / right.cover
    node.gain = step_diff**2 * left.cover * right.cover / node.cover
    return left_residual + right_residual
