"""Fitted decision tree model with prediction, pruning, summary tables and persistence."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, substring, translate

from fitwright.functions.columns import double_sql, quoted, text_sql
from fitwright.functions.numbers import FINITE_OR_NULL_SQL
from fitwright.models.tree.nodes import (
    Node,
    Nodes,
    Split,
    Surrogate,
    get_node_depth,
    prune,
    deserialize_nodes,
)
from fitwright.operators.quantiles import exact_fraction
from fitwright.sources.parameters import load_parameters, save_parameters
from fitwright.sources.tables import small_table


@dataclass(frozen=True)
class DecisionTree:
    """A classification tree over `features` that predicts the sorted `classes`, of SQL type `class_type`.

    `levels` maps each (categorical feature, level code) pair used by a split to its string value.
    """

    features: Sequence[str]
    levels: Mapping[tuple[str, int], str]
    classes: list
    class_type: str
    nodes: Nodes

    @property
    def leaves(self) -> Nodes:
        """The leaf nodes, keyed by node ID."""
        return {node_id: node for node_id, node in self.nodes.items() if not node.split}

    def pruned(self, cp: float) -> Self:
        """Return the smallest subtree that minimises errors + cp * (root errors) * leaves.

        This is equivalent to refitting with `cp`, provided it is at least the value used for training.
        """
        return replace(
            self, nodes=prune(self.nodes, exact_fraction(cp) * self.nodes[1].errors)
        )

    def prediction(self) -> Column:
        """Return the majority training class of each row's leaf. Ties go to the first class."""
        class_index = expr(
            self._sql(
                {node_id: str(leaf.predicted) for node_id, leaf in self.leaves.items()}
            )
        )
        return lit(self.classes).cast(f"array<{self.class_type}>")[class_index]

    def probabilities(self) -> Column:
        """Return an array column with the training class proportions of each row's leaf."""
        leaf_index = expr(
            self._sql(
                {node_id: str(index) for index, node_id in enumerate(self.leaves)}
            )
        )
        leaf_arrays = (
            f"array({', '.join(map(double_sql, _class_probabilities(leaf)))})"
            for leaf in self.leaves.values()
        )
        return expr(f"array({', '.join(leaf_arrays)})")[leaf_index]

    def leaf_number(self) -> Column:
        """Return the node ID of each row's leaf."""
        return expr(self._sql({node_id: f"{node_id}L" for node_id in self.leaves}))

    def path(self) -> Column:
        """Return each row's decision path from root to leaf, such as "LRL"; empty if the root is a leaf."""
        return translate(substring(F.bin(self.leaf_number()), 2, 63), "01", "LR")

    def _sql(self, leaf_values: Mapping[int, str], node_id: int = 1) -> str:
        split = self.nodes[node_id].split
        if not split:
            return leaf_values[node_id]
        if split.levels is None:
            primary_predicate = self._threshold_sql(
                split.feature, split.threshold, True
            )
        else:
            primary_predicate = f"{'NOT ' * split.default_left}{self._levels_sql(split.feature, split.levels)}"
        predicates = ", ".join(
            [primary_predicate, *map(self._surrogate_sql, split.surrogates)]
        )
        left_sql, right_sql = (
            self._sql(leaf_values, child_id)
            for child_id in (2 * node_id, 2 * node_id + 1)
        )
        return f"CASE WHEN coalesce({predicates}, {split.default_left}) THEN {left_sql} ELSE {right_sql} END"

    def _surrogate_sql(self, surrogate: Surrogate) -> str:
        """Build a SQL predicate that is true if the surrogate routes a row left and null if it cannot route it."""
        if surrogate.threshold is not None:
            return self._threshold_sql(
                surrogate.feature, surrogate.threshold, surrogate.below_goes_left
            )
        branch_codes = {True: surrogate.left_levels, False: surrogate.right_levels}
        cases = (
            f"WHEN {self._levels_sql(surrogate.feature, codes)} THEN {is_left}"
            for is_left, codes in branch_codes.items()
            if codes
        )
        return f"CASE {' '.join(cases)} END"

    def _threshold_sql(self, feature: int, threshold: float, below: bool) -> str:
        return f"{FINITE_OR_NULL_SQL.format(x=quoted(self.features[feature]))} {'<' if below else '>='} {double_sql(threshold)}"

    def _levels_sql(self, feature: int, codes: Sequence[int]) -> str:
        return f"string({quoted(self.features[feature])}) IN ({', '.join(map(text_sql, self._names(feature, codes)))})"

    def _names(self, feature: int, codes: Sequence[int]) -> list[str]:
        return [self.levels[self.features[feature], code] for code in codes]

    def _sides(self, rule: Split | Surrogate | None) -> list[list[str] | None]:
        """Return the level names routed left and right, with None for a branch whose levels are not stored."""
        if rule is None or rule.threshold is not None:
            return [None, None]
        branch_codes = rule.left_levels, rule.right_levels
        return [
            None if codes is None else self._names(rule.feature, codes)
            for codes in branch_codes
        ]

    def condition(self, node_id: int) -> str | None:
        """Return the human-readable condition that routes rows from the parent to this node; None for the root."""
        if node_id == 1:
            return None
        split = self.nodes[node_id // 2].split
        is_left = node_id % 2 == 0
        feature_name = self.features[split.feature]
        if split.levels is None:
            return f"{feature_name} {'<' if is_left else '>='} {split.threshold!r}"
        level_names = ", ".join(map(repr, self._names(split.feature, split.levels)))
        return f"{feature_name} {'not in' if is_left == split.default_left else 'in'} ({level_names})"

    def node_table(self, spark: SparkSession, positive: Any = None) -> DataFrame:
        """Return one row per node with its split, size, proportions, predicted class, `condition` and `surrogates`.

        `class_shares` maps each class to its proportion, and `positive_share` is the proportion of the
        `positive` class, which defaults to the last one. Surrogates are sorted by descending agreement.
        Categorical splits and surrogates list their levels in `left_texts` and `right_texts`. A tree trained
        without surrogates stores only the levels of each split's smaller branch.
        """
        positive_index = -1 if positive is None else self.classes.index(positive)

        def build_row(node_id: int, node: Node) -> tuple:
            split = node.split
            probabilities = _class_probabilities(node)
            split_fields = (
                (self.features[split.feature], split.threshold)
                if split
                else (None, None)
            )
            surrogates = split.surrogates if split else ()
            surrogate_structs = [
                (self.features[rule.feature], *rule[1:4], *self._sides(rule))
                for rule in surrogates
            ]
            stats = (
                node.rows,
                probabilities[positive_index],
                node.rows / self.nodes[1].rows,
            )
            details = (
                self.condition(node_id),
                list(zip(self.classes, probabilities)),
                surrogate_structs,
                *self._sides(split),
            )
            return (
                node_id,
                get_node_depth(node_id),
                *split_fields,
                *stats,
                self.classes[node.predicted],
                *details,
            )

        return small_table(
            spark,
            [
                build_row(node_id, node)
                for node_id, node in sorted(self.nodes.items())
                if node.rows
            ],
            f"""node bigint, depth int, feature string, threshold double, n bigint, positive_share double,
                row_share double, predicted {self.class_type}, condition string,
                class_shares map<{self.class_type}, double>, surrogates array<struct<
                    feature: string, threshold: double, below_goes_left: boolean, agreement: bigint,
                    left_texts: array<string>, right_texts: array<string>>>,
                left_texts array<string>, right_texts array<string>""",
        )

    def pruning_table(
        self, spark: SparkSession, cp_values: Sequence[float]
    ) -> DataFrame:
        """Return the leaf count `n_leaves` and training error count `n_errors` of the tree pruned at each `cp`."""
        leaves_by_cp = {cp: self.pruned(cp).leaves.values() for cp in cp_values}
        return small_table(
            spark,
            [
                (cp, len(leaves), sum(leaf.errors for leaf in leaves))
                for cp, leaves in leaves_by_cp.items()
            ],
            "cp double, n_leaves int, n_errors bigint",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the tree to a new directory."""
        save_parameters(
            spark,
            path,
            vars(self)
            | {"levels": [*self.levels.items()], "nodes": [*self.nodes.items()]},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a tree written by `save`."""
        params = load_parameters(spark, path)
        levels = {tuple(key): name for key, name in params["levels"]}
        return cls(
            **params | {"levels": levels, "nodes": deserialize_nodes(params["nodes"])}
        )


def _class_probabilities(node: Node) -> list[float | None]:
    return [count / node.rows if node.rows else None for count in node.counts]
