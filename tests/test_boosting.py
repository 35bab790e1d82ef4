"""Tests for gradient boosting on small problems with known solutions."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from riskloom.learning.boosting import FitSpec, boost, fit_ensemble
from riskloom.learning.examples import Examples
from riskloom.learning.leaf_sums import NextTree, leaf_sums, pack_batches
from riskloom.learning.models import DirectTrainer, Model, RateTrainer
from riskloom.learning.search import ACCURACY_SEARCH, LOG_LOSS_SEARCH, REGRESSION_SEARCH
from riskloom.learning.settings import SQUARED, BoostingSettings
from riskloom.learning.validation import Experiment, Split
from riskloom.operators.encoding import Encoder, FeatureRoles
from tests.support import assert_same_rows, make_dataframe, pairwise_auc, settings_of

NO_SAMPLING_SETTINGS = BoostingSettings(
    trees=4, depth=2, rate=1.0, row_share=1, column_share=1, l1=0, l2=0
)


def fit_and_predict_by_x(df, settings: BoostingSettings) -> dict:
    model = DirectTrainer(df, ["x"]).fit(settings, F.lit(True))
    return dict(model.score(df).select("x", "pred").collect())


@pytest.fixture(scope="module")
def noisy(spark):
    """Return data whose label depends on ``x``. ``z`` is numeric noise and ``kind`` is high-cardinality noise."""
    rng = np.random.default_rng(1)
    x, z = rng.normal(size=(2, 1200))
    labels = (rng.random(1200) < 1 / (1 + np.exp(-2 * x))).astype(int)
    rows = zip(range(1200), labels, x, z, map(str, rng.integers(0, 400, 1200)))
    return make_dataframe(
        spark, "row_id int, label int, x double, z double, kind string", rows
    )


def test_leaf_value_is_regularised_newton_step(spark):
    samples = [(0.0, 0)] * 16 + [(0.0, 1)] * 4 + [(1.0, 0)] * 4 + [(1.0, 1)] * 16
    df = make_dataframe(
        spark,
        "row_id int, x double, label int",
        [(i, *row) for i, row in enumerate(samples)],
    )
    settings = replace(NO_SAMPLING_SETTINGS, trees=1, rate=0.5, l1=1.0, l2=3.0)
    (tree,) = fit_ensemble(Examples.assemble(df, ["x"]), settings).trees
    expected_step = 0.5 * (6 - 1) / (5 + 3)
    assert [leaf.value for leaf in tree.children] == pytest.approx(
        [-expected_step, expected_step]
    )
    assert (tree.cover, tree.gain) == pytest.approx((10, 2 * 6**2 / 5))


def test_each_tree_fits_residuals_of_previous_trees(noisy):
    settings = replace(NO_SAMPLING_SETTINGS, trees=12, depth=3, rate=0.3, loss=SQUARED)
    model = fit_ensemble(Examples.assemble(noisy, ["x", "z"]), settings)
    scored_pdf = noisy.select(
        "label", model.staged_margins(noisy).alias("margins")
    ).toPandas()
    margins = np.stack(scored_pdf.margins)
    for before, after in zip(margins.T, margins.T[1:]):
        steps = after - before
        leaf_residuals = (
            (scored_pdf.label - before).groupby(steps.round(11)).transform("mean")
        )
        assert steps == pytest.approx(0.3 * leaf_residuals.to_numpy(), abs=1e-9)


def test_each_tree_shrinks_residual_by_learning_rate(spark):
    df = spark.range(30_000).selectExpr(
        "id AS row_id", "id % 2 AS x", "double(id % 2) AS label"
    )
    settings = replace(
        NO_SAMPLING_SETTINGS, trees=12, depth=1, rate=0.4, row_share=0.1, loss=SQUARED
    )
    residual = 0.5 * (1 - 0.4) ** 12
    assert fit_and_predict_by_x(df, settings) == pytest.approx(
        {0: residual, 1: 1 - residual}, abs=1e-10
    )


def test_default_settings_give_calibrated_probabilities_on_imbalanced_labels(spark):
    label_expr = "int(if(id < 2000, id % 2 = 0, id % 100 = 0)) AS label"
    df = spark.range(100_000).selectExpr(
        "id AS row_id", "double(id < 2000) AS x", label_expr
    )
    model = DirectTrainer(df, ["x"]).fit(BoostingSettings(), F.lit(True))
    preds = dict(model.score(df).select("x", "pred").distinct().collect())
    assert preds[0] == pytest.approx(0.01, abs=0.002) and preds[1] == pytest.approx(
        0.5, abs=0.02
    )
    counts_df = df.groupBy("x", "label").count()
    staged_rows = counts_df.withColumn(
        "margins", model.ensemble.staged_margins(counts_df)
    ).collect()
    losses = sum(
        n * np.logaddexp(0, (1 - 2 * label) * np.array(margins))
        for _, label, n, margins in staged_rows
    )
    assert (np.diff(losses) <= 1e-9).all()


def test_ten_small_boosting_steps_move_predictions_less_than_one_full_step(spark):
    df = spark.range(400).selectExpr(
        "id AS row_id", "id % 2 AS x", "0.2D + id % 2 * 0.6D AS label"
    )
    ten_steps, one_step = (
        fit_and_predict_by_x(df, replace(NO_SAMPLING_SETTINGS, trees=n, rate=1 / n))
        for n in (10, 1)
    )
    assert 0.5 < ten_steps[1] < one_step[1] - 0.05


def test_stage_sizes_and_subsampling_are_independent_of_row_count(spark, monkeypatch):
    original_fit = RandomForestRegressor.fit
    fit_calls = []

    def spy_fit(estimator, train_df):
        fit_calls.append(
            (
                estimator.getNumTrees(),
                estimator.getSubsamplingRate(),
                train_df.count() / n_rows,
            )
        )
        return original_fit(estimator, train_df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    for n_rows in (5_000, 50_000):
        df = spark.range(n_rows).selectExpr(
            "id AS row_id", "id % 7 AS x", "int(id % 7 = 0) AS label"
        )
        fit_ensemble(
            Examples.assemble(df, ["x"]), BoostingSettings(trees=7, depth=1, rate=0.5)
        )
    assert fit_calls == [(1, 0.5, 1.0), (2, 0.5, 1.0), (4, 0.5, 1.0)] * 2


@pytest.mark.parametrize("min_child, n_leaves", [(1, 2), (2, 1)])
def test_min_child_controls_single_row_leaves(spark, min_child, n_leaves):
    df = spark.range(9_000).selectExpr(
        "id AS row_id", "int(id = 7) AS x", "int(id = 7) AS label"
    )
    settings = replace(
        NO_SAMPLING_SETTINGS, trees=100_000, loss=SQUARED, min_child=min_child
    )
    assert len(next(boost(Examples.assemble(df, ["x"]), settings)).leaves()) == n_leaves


def test_rejects_model_exceeding_max_nodes(noisy, monkeypatch):
    monkeypatch.setattr("riskloom.learning.boosting.MAX_NODES", 40)
    deep_tree_settings = replace(NO_SAMPLING_SETTINGS, trees=2, depth=12, min_child=0)
    with pytest.raises(ValueError, match="over 40 nodes"):
        fit_ensemble(Examples.assemble(noisy, ["x", "z"]), deep_tree_settings)


def test_model_is_independent_of_cluster_size(spark, monkeypatch):
    monkeypatch.setattr("riskloom.learning.examples._VALUES_WORTH_A_TASK", 2_000)
    label_expr = "int(sin(id) > cos(7 * id)) AS label"
    df = spark.range(40_000).selectExpr("id AS row_id", "sin(id) AS x", label_expr)
    models = []
    for cores in (2, 3):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        monkeypatch.setattr("riskloom.learning.leaf_sums._FEW_PARTITIONS", cores + 1)
        with settings_of(spark, {"spark.sql.shuffle.partitions": str(cores)}):
            examples = Examples.assemble(df.repartition(cores), ["x"])
            models.append(
                fit_ensemble(examples, BoostingSettings(trees=2, depth=3)).to_table(
                    spark, "model"
                )
            )
    assert_same_rows(*models)


def test_batched_fits_match_individual_fits(spark, noisy):
    trainer = DirectTrainer(noisy.withColumn("fold", F.col("row_id") % 3), ["x", "z"])
    fit_specs = [
        FitSpec(
            BoostingSettings(trees=5, depth=3, rate=0.5, default_weight=2.0),
            F.col("fold") != 0,
        ),
        FitSpec(
            BoostingSettings(trees=3, depth=2, rate=0.3, loss=SQUARED),
            F.col("fold") != 1,
        ),
    ]
    batched_results = list(trainer.fit_all(fit_specs))
    assert [index for index, _ in batched_results] == [1, 0]
    assert all(
        model == trainer.fit(*fit_specs[index]) for index, model in batched_results
    )


def test_leaf_sums_use_one_compact_block_per_batch(spark):
    columns = [
        "1D AS label",
        "if(id < 2400, 0.25D, NULL) AS margin",
        "array(1, int(id % 300)) AS leaves",
    ]
    blocks = pack_batches(
        spark.range(0, 4800, 1, 2).selectExpr(*columns), {"leaves": "margin"}
    )
    assert [len(block) < 2400 * 21 for (block,) in blocks.collect()] == [True, True]
    (sums,) = leaf_sums(
        blocks, [NextTree("leaves", [np.array([9.0, 0.5])], 300, False, 1.0)], 2
    )
    assert sums.tolist() == [[8 * 0.25, 8]] * 300


def test_recovers_fractional_labels(spark):
    df = spark.range(200).selectExpr(
        "id AS row_id", "id % 2 AS x", "0.2D + id % 2 / 2 AS label"
    )
    assert fit_and_predict_by_x(df, NO_SAMPLING_SETTINGS) == pytest.approx(
        {0: 0.2, 1: 0.7}, abs=1e-6
    )


def test_positive_class_weight_scales_predicted_odds(spark):
    df = spark.range(200).selectExpr(
        "id AS row_id", "1 AS x", "int(id % 4 = 0) AS label"
    )
    assert fit_and_predict_by_x(
        df, replace(NO_SAMPLING_SETTINGS, default_weight=3.0)
    ) == pytest.approx({1: 0.5})


def test_splits_can_isolate_missing_values(spark):
    values = [None, math.nan, -1e18, 0.0, 7.0] * 40
    rows = [(i, x, int(x is None or math.isnan(x))) for i, x in enumerate(values)]
    preds = fit_and_predict_by_x(
        make_dataframe(spark, "row_id int, x double, label int", rows),
        NO_SAMPLING_SETTINGS,
    )
    for x, pred in preds.items():
        assert pred == pytest.approx(float(x is None or math.isnan(x)), abs=0.05)


def test_categorical_split_separates_any_subset_with_more_levels_than_rows(spark):
    raw_df = spark.range(300).selectExpr(
        "id AS row_id", "double(id) AS x", "int(id % 3 = 1) AS label"
    )
    encoder = Encoder.learn(raw_df, FeatureRoles(categorical=("x",)))
    encoded_df = encoder.encode(raw_df.where("row_id < 60"), keep=["row_id", "label"])
    preds = fit_and_predict_by_x(
        encoded_df, replace(NO_SAMPLING_SETTINGS, trees=1, depth=1, loss=SQUARED)
    )
    assert preds == pytest.approx(
        {f"{level}.0": float(level % 3 == 1) for level in range(60)}
    )


def test_single_class_gives_constant_model_and_empty_input_raises(spark):
    df = spark.range(30).selectExpr("id AS row_id", "id AS x", "0 AS label")
    assert max(fit_and_predict_by_x(df, BoostingSettings(trees=3)).values()) < 1e-9
    with pytest.raises(ValueError, match="no rows to train on"):
        fit_and_predict_by_x(df.where("x < 0"), NO_SAMPLING_SETTINGS)


@pytest.mark.parametrize("end", ["low", "high"])
@pytest.mark.parametrize("plan", [ACCURACY_SEARCH, LOG_LOSS_SEARCH, REGRESSION_SEARCH])
def test_margins_are_finite_at_search_space_bounds(noisy, plan, end):
    boundary_params = {
        name: getattr(bounds, end) for name, bounds in plan.ranges.items()
    } | {"trees": 2}
    model = DirectTrainer(noisy, ["x", "z"]).fit(
        replace(plan.base, **boundary_params), F.lit(True)
    )
    assert np.isfinite(model.score(noisy).toPandas().margin).all()


def test_sampling_depends_on_seed_but_not_partitioning(noisy):
    settings = BoostingSettings(trees=4, depth=3, rate=0.5)
    baseline, repartitioned, reseeded = (
        fit_ensemble(Examples.assemble(df, ["x", "z"]), replace(settings, seed=seed))
        for df, seed in [(noisy, 1), (noisy.repartition(5), 1), (noisy, 2)]
    )
    assert baseline == repartitioned != reseeded


def test_clearing_cache_during_training_does_not_change_model(spark, noisy):
    examples = Examples.assemble(noisy, ["x", "z"])
    settings = BoostingSettings(6, 3, rate=0.5)
    trees = []
    for tree in boost(examples, settings):
        trees.append(tree)
        spark.catalog.clearCache()
    assert tuple(trees) == fit_ensemble(examples, settings).trees


def test_early_stopping_unpersists_cached_data(spark, noisy):
    trees = boost(Examples.assemble(noisy, ["x"]), NO_SAMPLING_SETTINGS)
    next(trees), next(trees)
    trees.close()
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_multi_tree_stages_predict_as_well_as_single_tree_stages(noisy):
    experiment = Experiment(noisy, ["x", "z"], Split(holdout_share=0.4))
    aucs = []
    losses = []
    for trees_per_stage in (1, 5):
        settings = BoostingSettings(
            trees=10, depth=2, rate=0.2, trees_per_stage=trees_per_stage
        )
        holdout_pdf = experiment.fit_and_test(settings, fold=None)[1].toPandas()
        aucs.append(pairwise_auc(holdout_pdf.label, holdout_pdf.pred))
        losses.append(-np.log(1 - abs(holdout_pdf.label - holdout_pdf.pred)).mean())
    assert min(aucs) > 0.8 and aucs[1] > aucs[0] - 0.01
    assert max(losses) < 0.56 and losses[1] < losses[0] + 0.03


@pytest.mark.parametrize(
    "trainer, features", [(DirectTrainer, ["z"]), (RateTrainer, ["z", "kind"])]
)
def test_holdout_rows_do_not_leak_into_training(noisy, trainer, features):
    overfit_settings = replace(
        NO_SAMPLING_SETTINGS, trees=1, depth=8, bins=512, min_child=0
    )
    experiment = Experiment(noisy, features, Split(holdout_share=0.3, folds=2), trainer)
    holdout_pdf = experiment.validate(overfit_settings)[1].toPandas()
    assert sorted(holdout_pdf.row_id) == list(range(1200))
    assert pairwise_auc(holdout_pdf.label, holdout_pdf.pred) == pytest.approx(
        0.5, abs=0.06
    )


def test_target_encoded_model_scores_match_after_restore(spark, noisy, tmp_path):
    model = RateTrainer(noisy, ["x", "kind"]).fit(
        BoostingSettings(trees=5, depth=4), F.lit(True)
    )
    saved = model.save(spark, str(tmp_path), note="kept")
    restored = Model.restore(spark, str(tmp_path), saved.save_id)
    assert "kind" in restored.ensemble.features
    assert (restored.settings, restored.manifest["note"]) == (model.settings, "kept")
    assert_same_rows(restored.score(noisy), model.score(noisy))
    with pytest.raises(ValueError, match="No completed save"):
        Model.restore(spark, str(tmp_path), "2020-01-01-00-00-abcde")


def test_settings_accept_aliases_and_warn_on_unsupported_params():
    overrides = {
        "n_estimators": 7,
        "lambda": 2.0,
        "objective": "reg:squarederror",
        "device": "cuda",
    }
    with pytest.warns(UserWarning, match="device"):
        assert BoostingSettings().updated(overrides) == BoostingSettings(
            trees=7, l2=2.0, loss=SQUARED
        )


def test_rejects_out_of_range_settings():
    with pytest.raises(ValueError, match="depth=0, rate=2"):
        BoostingSettings(depth=0, rate=2)
