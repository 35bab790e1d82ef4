"""Executor-side tree traversal and SHAP value computation for a single Arrow batch."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa

from riskloom.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# In a subtree with this few splits, many rows share the same split decisions, so their SHAP values are
# computed once. Below this range, deduplicating the rows costs more than it saves.
_SMALL_SUBTREE_SPLIT_RANGE = range(3, 17)


@dataclass
class Node:
    """A leaf with a ``value``, or a split on a ``feature`` with two children.

    A numeric split sends values below ``threshold`` to the left child; a categorical split does so for
    the levels in ``left_levels``. ``cover`` is the weight of the training rows that reached the node.
    """

    value: float = 0.0
    cover: float = 0.0
    gain: float = 0.0
    feature: str = ""
    threshold: float = 0.0
    left_levels: tuple[str, ...] | None = None
    missing_left: bool = False
    children: tuple["Node", ...] = ()

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in pre-order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.children))

    def leaves(self) -> list["Node"]:
        """Return the leaves of this subtree from left to right."""
        return [node for node in self.walk() if not node.children]


@dataclass
class _Path:
    """State of a root-to-node path for each row group and quadrature point t.

    Attributes:
        follows: Whether a group follows the path at every split on a feature, shaped [feature, group].
        covered: The fraction of the cover that follows the path at those splits, per feature.
        reach: The node's weight, shaped [point, group].
    """

    features: tuple[str, ...]
    follows: np.ndarray
    covered: np.ndarray
    reach: np.ndarray

    def of_kinds(self, group_ids: np.ndarray) -> "_Path":
        return replace(
            self,
            follows=self.follows.take(group_ids, 1),
            reach=self.reach.take(group_ids, 1),
        )

    def extended(
        self,
        feature: str,
        takes_branch: np.ndarray,
        cover_fraction: float,
        t: np.ndarray,
    ) -> "_Path":
        """Return the path extended by one split. A repeated feature replaces its earlier factor."""
        if feature in self.features:
            features = self.features
            idx = self.features.index(feature)
            follows = self.follows.copy()
            covered = self.covered.copy()
            other_factors = self.reach / (
                covered[idx] + t * (follows[idx] - covered[idx])
            )
            follows[idx] &= takes_branch
            covered[idx] *= cover_fraction
        else:
            features = (*self.features, feature)
            idx = -1
            other_factors = self.reach
            follows = np.concatenate([self.follows, takes_branch[None]])
            covered = np.append(self.covered, cover_fraction)
        factor = covered[idx] + t * (follows[idx] - covered[idx])
        return _Path(features, follows, covered, other_factors * factor)

    def credits(self, t: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the SHAP values for a leaf of value 1 at the end of the path, shaped [feature, group]."""
        slopes = weights * (1 - self.covered) / (self.covered + t * (1 - self.covered))
        on_path_values = (slopes[:, :, None] * self.reach[:, None]).sum(axis=0)
        return np.where(
            self.follows, on_path_values, (weights / (t - 1) * self.reach).sum(axis=0)
        )


class FeatureBatch:
    """Feature columns for a batch of rows."""

    def __init__(self, names: Sequence[str], columns: Sequence[pa.Array]):
        self._features = dict(zip(names, columns))
        self._numbers = {}
        self._levels = {}
        self.size = len(columns[0])

    def goes_left(
        self, split: Node, rows: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return a boolean mask of the given rows that the split sends left."""
        if split.left_levels is None:
            values = self.numbers(split.feature)[rows]
            return (
                ~(values >= split.threshold)
                if split.missing_left
                else values < split.threshold
            )
        codes, level_to_code = self.levels(split.feature)
        is_left = np.zeros(len(level_to_code) + 1, bool)
        is_left[
            [
                level_to_code[level]
                for level in split.left_levels
                if level in level_to_code
            ]
        ] = True
        is_left[-1] = split.missing_left
        return is_left[codes[rows]]

    def leaf_values(self, tree: Node) -> np.ndarray:
        """Return the value of the leaf that each row reaches."""
        values = np.empty(self.size)
        stack = [(tree, np.arange(self.size))]
        while stack:
            node, rows = stack.pop()
            if not node.children:
                values[rows] = node.value
            elif len(rows):
                is_left = self.goes_left(node, rows)
                stack.extend(
                    zip(
                        node.children, (rows.compress(is_left), rows.compress(~is_left))
                    )
                )
        return values

    def contributions(
        self, trees: Sequence[Node], features: Sequence[str]
    ) -> np.ndarray:
        """Return the exact SHAP values of each row's margin, shaped [row, feature]."""
        totals = {feature: np.zeros(self.size) for feature in features}
        for tree in trees:
            for feature, shap_values in self._tree_shares(tree).items():
                totals[feature] += shap_values
        return np.array(list(totals.values())).reshape(len(totals), self.size).T

    def _tree_shares(self, tree: Node) -> dict[str, np.ndarray]:
        """Compute SHAP values for one tree using Owen's (1972) multilinear extension.

        Let each feature be known with probability t. A leaf's weight is then a product with one
        factor per feature on its path: t * (the row follows the path) + (1 - t) * (cover fraction).
        A feature's Shapley value is the integral over t of the partial derivative in that feature's t. The
        integrand is a polynomial of degree less than the depth, so a few Gauss-Legendre points are exact.

        Rows with the same split decisions above a node form a *group*, and the integral is computed per group.
        """
        points, weights = np.polynomial.legendre.leggauss(
            _max_path_features(tree) // 2 + 1
        )
        t = (points[:, None] + 1) / 2
        weights = weights[:, None] / 2
        root_path = _Path((), np.ones((0, 1), bool), np.ones(0), np.ones_like(t))
        return self._branch_shares(
            tree, np.zeros(self.size, np.intp), root_path, t, weights
        )

    def _branch_shares(
        self,
        subtree: Node,
        group_ids: np.ndarray,
        path: _Path,
        t: np.ndarray,
        weights: np.ndarray,
        rows: np.ndarray | slice = slice(None),
    ) -> dict[str, np.ndarray]:
        """Compute the SHAP contributions of the leaves in ``subtree``, for all rows or for representative ``rows``."""
        shap_values = defaultdict(float)
        stack = [(subtree, group_ids, path)] if subtree.children else []
        while stack:
            node, group_ids, path = stack.pop()
            if isinstance(rows, slice) and (splits := _get_small_subtree_splits(node)):
                distinct_rows, inverse = self._distinct_rows(splits, group_ids)
                distinct_shap = self._branch_shares(
                    node, group_ids.take(distinct_rows), path, t, weights, distinct_rows
                )
                for feature, contribution in distinct_shap.items():
                    shap_values[feature] += contribution.take(inverse)
                continue
            group_keys = 2 * group_ids + self.goes_left(node, rows)
            is_present = np.bincount(group_keys) > 0
            group_ids = (is_present.cumsum() - 1).take(group_keys)
            parent_group_ids, is_left = np.divmod(np.flatnonzero(is_present), 2)
            path = path.of_kinds(parent_group_ids)
            leaf_contributions = []
            for child, takes_branch in zip(node.children, (is_left == 1, is_left == 0)):
                child_path = path.extended(
                    node.feature, takes_branch, child.cover / node.cover, t
                )
                if child.children:
                    stack.append((child, group_ids, child_path))
                else:
                    leaf_contributions.append(
                        child.value * child_path.credits(t, weights)
                    )
            if leaf_contributions:
                for feature, contribution in zip(
                    child_path.features, sum(leaf_contributions)
                ):
                    shap_values[feature] += contribution.take(group_ids)
        return shap_values

    def _distinct_rows(
        self, splits: Sequence[Node], group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate rows by group and split decisions; return representative row indices and inverse indices."""
        decision_bits = np.zeros(self.size, np.min_scalar_type(2 ** len(splits) - 1))
        for split in splits:
            decision_bits = 2 * decision_bits + self.goes_left(split)
        encoded = pa.array(group_ids << len(splits) | decision_bits).dictionary_encode()
        inverse = encoded.indices.to_numpy().astype(np.intp)
        distinct_rows = np.empty(len(encoded.dictionary), np.intp)
        distinct_rows[inverse] = np.arange(self.size)
        return distinct_rows, inverse

    def numbers(self, feature: str) -> np.ndarray:
        """Return a feature column as doubles, with NaN for missing values."""
        if feature not in self._numbers:
            values = self._features[feature].cast(pa.float64())
            self._numbers[feature] = values.to_numpy(zero_copy_only=False)
        return self._numbers[feature]

    def levels(self, feature: str) -> tuple[np.ndarray, dict[str, int]]:
        """Dictionary-encode a feature; return each row's code (-1 if missing) and the level-to-code mapping."""
        if feature not in self._levels:
            encoded = self._features[feature].dictionary_encode()
            level_to_code = {
                _level_text(level): code
                for code, level in enumerate(encoded.dictionary.tolist())
            }
            codes = encoded.indices.fill_null(-1).to_numpy().astype(np.intp)
            self._levels[feature] = codes, level_to_code
        return self._levels[feature]


def _level_text(level: str | float) -> str:
    """Format a level as a string, matching ``functions.values.format_level``."""
    if (
        isinstance(level, str)
        or 1e-3 <= abs(level) < 1e7
        or (level.is_integer() and abs(level) < 1e16)
    ):
        return str(level)
    return (
        np.format_float_scientific(level, trim="0", exp_digits=1)
        .upper()
        .replace("+", "")
    )


def _get_small_subtree_splits(subtree: Node) -> list[Node]:
    splits = list(
        islice(
            (node for node in subtree.walk() if node.children),
            _SMALL_SUBTREE_SPLIT_RANGE.stop,
        )
    )
    return splits if len(splits) in _SMALL_SUBTREE_SPLIT_RANGE else []


def _max_path_features(node: Node, seen: frozenset = frozenset()) -> int:
    """Return the maximum number of distinct features on any path through ``node``."""
    child_counts = (
        _max_path_features(child, seen | {node.feature}) for child in node.children
    )
    return max(child_counts, default=len(seen))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
