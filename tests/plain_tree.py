"""Single-machine reference classification tree with categorical features, missing values and surrogate splits."""

from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
import pandas as pd


@dataclass
class ReferenceNode:
    """A tree node whose `rules` are (feature, threshold or level list, whether lower or listed values go left).

    A categorical surrogate split replaces the list with a dict mapping each observed level to whether it goes left.
    """

    counts: np.ndarray
    rules: list[tuple] = field(default_factory=list)
    larger_is_left: bool = True

    @property
    def errors(self) -> int:
        return int(self.counts.sum() - self.counts.max())

    def goes_left(self, x: np.ndarray) -> np.ndarray:
        left_mask = np.full(len(x), self.larger_is_left)
        for feature, condition, match_goes_left in reversed(self.rules):
            if isinstance(condition, dict):
                left_mask = np.array(
                    [
                        condition.get(level, default)
                        for level, default in zip(x[:, feature], left_mask)
                    ],
                    bool,
                )
                continue
            matches = (
                np.isin(x[:, feature], condition)
                if isinstance(condition, list)
                else x[:, feature] < condition
            )
            left_mask = np.where(
                np.isnan(x[:, feature]), left_mask, matches == match_goes_left
            )
        return left_mask


def as_matrix(features: pd.DataFrame, categorical_cols=()) -> np.ndarray:
    return features.assign(
        **{name: features[name].rank(method="dense") for name in categorical_cols}
    ).to_numpy(float)


def _purity(counts) -> Fraction:
    return Fraction(int((counts**2).sum()), int(counts.sum()))


def _count_classes_by_value(
    values: np.ndarray, one_hot: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distinct_values, value_indices = np.unique(
        values[~np.isnan(values)], return_inverse=True
    )
    class_counts = [
        np.bincount(value_indices, class_indicator, len(distinct_values))
        for class_indicator in one_hot[~np.isnan(values)].T
    ]
    return distinct_values, np.column_stack(class_counts).astype(int)


def _find_best_split(
    x: np.ndarray, one_hot: np.ndarray, categorical_features, part_equal_levels: bool
) -> tuple:
    best = (0, None, None, None)
    for feature in range(x.shape[1]):
        values, counts = _count_classes_by_value(x[:, feature], one_hot)
        if feature in categorical_features:
            order = np.argsort(counts[:, 1] / counts.sum(axis=1), kind="stable")
            values, counts = values[order], counts[order]
        left = counts.cumsum(axis=0)
        right = counts.sum(axis=0) - left
        cuts = np.flatnonzero((left.sum(axis=1) >= 7) & (right.sum(axis=1) >= 7))
        if feature in categorical_features and not part_equal_levels:
            cuts = cuts[
                counts[cuts, 1] * counts[cuts + 1, 0]
                != counts[cuts, 0] * counts[cuts + 1, 1]
            ]
        approx_purity = sum(
            (side[cuts] ** 2).sum(axis=1) / side[cuts].sum(axis=1)
            for side in (left, right)
        )
        for cut in cuts[approx_purity >= approx_purity.max(initial=0) - 1e-6]:
            gain = _purity(left[cut]) + _purity(right[cut]) - _purity(left[-1])
            if gain > best[0]:
                larger_is_left = left[cut].sum() >= right[cut].sum()
                rule = feature, (values[cut] + values[cut + 1]) / 2, True
                if feature in categorical_features:
                    rule = (
                        feature,
                        list(np.split(values, [cut + 1])[int(larger_is_left)]),
                        not larger_is_left,
                    )
                best = (
                    gain,
                    rule,
                    larger_is_left,
                    max(left[cut].sum(), right[cut].sum()),
                )
    return best[1:]


def _find_surrogate_splits(
    x: np.ndarray,
    left_mask: np.ndarray,
    split_feature: int,
    baseline_agreement: int,
    categorical_features,
) -> list[tuple]:
    candidates = []
    for feature in set(range(x.shape[1])) - {split_feature}:
        values, counts = _count_classes_by_value(
            x[:, feature], np.column_stack([left_mask, ~left_mask])
        )
        if feature in categorical_features:
            level_goes_left = (
                n_left > n_right if n_left != n_right else left_mask.mean() >= 0.5
                for n_left, n_right in counts
            )
            candidates.append(
                (
                    -counts.max(axis=1).sum(),
                    feature,
                    dict(zip(values, level_goes_left)),
                    None,
                )
            )
            continue
        below = counts.cumsum(axis=0)
        above = counts.sum(axis=0) - below
        threshold_splits = [
            (
                -below[cut, side] - above[cut, 1 - side],
                feature,
                (values[cut] + values[cut + 1]) / 2,
                side == 0,
            )
            for cut in np.flatnonzero(
                (below.sum(axis=1) >= 2) & (above.sum(axis=1) >= 2)
            )
            for side in (0, 1)
        ]
        candidates += sorted(threshold_splits)[:1]
    return [
        candidate[1:]
        for candidate in sorted(candidates)
        if -candidate[0] > baseline_agreement
    ]


def grow(
    x: np.ndarray,
    y: np.ndarray,
    categorical_features=(),
    surrogates=False,
    part_equal_levels=True,
) -> dict[int, ReferenceNode]:
    """Grow the full unpruned tree. Class labels must be numbered from 0."""

    def grow_subtree(
        node_id: int, x: np.ndarray, one_hot: np.ndarray
    ) -> dict[int, ReferenceNode]:
        node = ReferenceNode(one_hot.sum(axis=0))
        if len(x) < 20 or node_id >= 2**30 or not node.errors:
            return {node_id: node}
        rule, node.larger_is_left, larger_child_size = _find_best_split(
            x, one_hot, categorical_features, part_equal_levels
        )
        if rule is None:
            return {node_id: node}
        node.rules = [rule]
        if surrogates:
            non_missing_x = x[~np.isnan(x[:, rule[0]])]
            node.rules += _find_surrogate_splits(
                non_missing_x,
                node.goes_left(non_missing_x),
                rule[0],
                larger_child_size,
                categorical_features,
            )
        left_mask = node.goes_left(x)
        descendants = grow_subtree(
            2 * node_id, x[left_mask], one_hot[left_mask]
        ) | grow_subtree(2 * node_id + 1, x[~left_mask], one_hot[~left_mask])
        return {node_id: node} | descendants

    return grow_subtree(1, x, np.eye(max(y.max() + 1, 2), dtype=int)[y.astype(int)])


def prune(tree: dict[int, ReferenceNode], cp: float) -> dict[int, ReferenceNode]:
    leaf_penalty = Fraction(str(cp)) * tree[1].errors

    def find_min_cost_subtree(node_id: int) -> tuple[Fraction, dict]:
        leaf_cost = tree[node_id].errors + leaf_penalty
        if tree[node_id].rules:
            (left_cost, left), (right_cost, right) = find_min_cost_subtree(
                2 * node_id
            ), find_min_cost_subtree(2 * node_id + 1)
            if left_cost + right_cost < leaf_cost:
                return left_cost + right_cost, {node_id: tree[node_id]} | left | right
        return leaf_cost, {node_id: ReferenceNode(tree[node_id].counts)}

    return find_min_cost_subtree(1)[1]


def assign_leaves(tree: dict[int, ReferenceNode], x: np.ndarray) -> np.ndarray:
    assignments = np.ones(len(x), int)
    for node_id, node in sorted(tree.items()):
        if node.rules:
            assignments[assignments == node_id] = 2 * node_id + ~node.goes_left(
                x[assignments == node_id]
            )
    return assignments


def shares(tree: dict[int, ReferenceNode], x: np.ndarray) -> np.ndarray:
    leaves, leaf_indices = np.unique(assign_leaves(tree, x), return_inverse=True)
    return np.array([tree[leaf].counts / tree[leaf].counts.sum() for leaf in leaves])[
        leaf_indices
    ]


def fold_accuracy(
    x: np.ndarray, y: np.ndarray, folds: np.ndarray, cps, categorical_features=()
) -> dict:
    accuracies_by_cp = {cp: [] for cp in cps}
    for holdout_mask in (folds == fold for fold in np.unique(folds)):
        tree = prune(
            grow(x[~holdout_mask], y[~holdout_mask], categorical_features), min(cps)
        )
        for cp in cps:
            accuracies_by_cp[cp].append(
                np.mean(
                    shares(prune(tree, cp), x[holdout_mask]).argmax(axis=1)
                    == y[holdout_mask]
                )
            )
    return {cp: np.mean(accuracies) for cp, accuracies in accuracies_by_cp.items()}
