"""Hyperparameters for boosted-tree models."""

import warnings
from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from typing import Self

LOGISTIC = "logistic"
SQUARED = "squared"

# Aliases for the parameter and loss names used by common boosting libraries.
_PARAM_ALIASES = {
    "n_estimators": "trees",
    "max_depth": "depth",
    "learning_rate": "rate",
    "eta": "rate",
    "subsample": "row_share",
    "colsample_bytree": "column_share",
    "reg_alpha": "l1",
    "alpha": "l1",
    "reg_lambda": "l2",
    "lambda": "l2",
    "min_child_weight": "min_child",
    "gamma": "min_gain",
    "max_bin": "bins",
    "max_bins": "bins",
    "scale_pos_weight": "default_weight",
    "objective": "loss",
    "random_state": "seed",
    "random_seed": "seed",
}
_LOSS_ALIASES = {
    "binary": LOGISTIC,
    "binary:logistic": LOGISTIC,
    "reg:squarederror": SQUARED,
}


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters that control tree growth and boosting.

    Attributes:
        trees: Number of trees.
        depth: Maximum tree depth, counted in splits from root to leaf.
        rate: Learning rate applied to every leaf value.
        row_share: Fraction of rows sampled to choose each tree's splits.
        column_share: Fraction of features considered at each split.
        l1: L1 penalty on leaf values.
        l2: L2 penalty on leaf values.
        min_child: Approximate minimum Hessian sum required in each child of a split.
        min_gain: Approximate minimum split gain at the root; scales down with the node's cover.
        bins: Maximum number of bins per numeric feature when finding splits.
        default_weight: Class weight for defaulted loans; prepaid loans have weight 1.
        loss: ``logistic`` for probabilities (soft labels are supported), or ``squared``.
        seed: Random seed for all sampling.
        trees_per_stage: Maximum number of trees whose splits are chosen in the same passes over the
            data. Leaf values always use the residuals after all earlier trees; if 1, splits do too.
    """

    trees: int = 100
    depth: int = 10
    rate: float = 0.1
    row_share: float = 0.5
    column_share: float = 0.5
    l1: float = 1.0
    l2: float = 1.0
    min_child: float = 1
    min_gain: float = 0.0
    bins: int = 32
    default_weight: float = 1.0
    loss: str = LOGISTIC
    seed: int = 42
    trees_per_stage: int = 50

    def __post_init__(self):
        in_range = {
            "trees": self.trees >= 1,
            "depth": 1 <= self.depth <= 30,
            "rate": 0 < self.rate <= 1,
            "row_share": 0 < self.row_share <= 1,
            "column_share": 0 < self.column_share <= 1,
            "l1": self.l1 >= 0,
            "l2": self.l2 >= 0,
            "min_child": self.min_child >= 0,
            "min_gain": self.min_gain >= 0,
            "bins": self.bins >= 2,
            "default_weight": self.default_weight > 0,
            "loss": self.loss in (LOGISTIC, SQUARED),
            "trees_per_stage": self.trees_per_stage >= 1,
        }
        if invalid := [
            f"{name}={getattr(self, name)!r}" for name, ok in in_range.items() if not ok
        ]:
            raise ValueError(f"Settings out of range: {', '.join(invalid)}")

    def updated(self, overrides: Mapping[str, object]) -> Self:
        """Return a copy with ``overrides`` applied, keyed by field name or a common boosting library alias.

        Unsupported settings are ignored with a warning.
        """
        params = {
            _PARAM_ALIASES.get(name, name): value for name, value in overrides.items()
        }
        if "loss" in params:
            params["loss"] = _LOSS_ALIASES.get(params["loss"], params["loss"])
        supported = {field.name for field in fields(self)}
        if unsupported := sorted(set(params) - supported):
            warnings.warn(
                f"Unsupported settings are ignored: {', '.join(unsupported)}",
                stacklevel=2,
            )
        return replace(
            self, **{name: value for name, value in params.items() if name in supported}
        )


STANDARD = BoostingSettings()
WEIGHTED = BoostingSettings(default_weight=1.5)
REGRESSION = BoostingSettings(loss=SQUARED)
RATES = BoostingSettings(depth=6, row_share=0.8, l1=0.0, l2=3.0)
SOFT_LABEL = BoostingSettings(
    trees=1000, depth=5, row_share=0.8, column_share=0.8, l1=0.1, l2=0.1, min_gain=0.1
)
