"""Decision tree fitting and cross-validated tuning of the complexity parameter."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit

from fitwright.functions.columns import as_column
from fitwright.models.classes import distinct_classes
from fitwright.models.tree.growth import TreeGrower
from fitwright.models.tree.model import DecisionTree
from fitwright.models.tree.nodes import GrowthLimits, Nodes, prune
from fitwright.models.tuning import TuningCurve
from fitwright.operators.blocks import cached_blocks
from fitwright.operators.frames import coerce_numeric
from fitwright.operators.prepare.encode import Codes
from fitwright.operators.quantiles import exact_fraction

DEFAULT_CP = 0.01
CP_GRID = tuple(step / 1000 for step in range(1, 51))


def tree_fit(
    df: DataFrame,
    label: str,
    numbers: Sequence[str] = (),
    categories: Sequence[str] = (),
    cp: float = DEFAULT_CP,
    limits: GrowthLimits = GrowthLimits(),
    surrogates: bool = False,
) -> DecisionTree:
    """Fit a binary or multiclass decision tree, pruned at complexity `cp`. Rows with a null label are ignored.

    A row with a missing split feature goes to the larger child. With `surrogates`, surrogate splits are tried
    first, including during training. These are the splits on other numeric or categorical features that best
    agree with the primary split.
    """
    training_rows = _TrainingRows(df, label, numbers, categories, lit(1))
    with cached_blocks(training_rows.coded) as blocks:
        return training_rows.tree(
            training_rows.grower(cp, limits, surrogates).grow(blocks, per_fold=False)[0]
        )


def tree_tune(
    df: DataFrame,
    label: str,
    numbers: Sequence[str] = (),
    categories: Sequence[str] = (),
    cp_grid: Sequence[float] = CP_GRID,
    limits: GrowthLimits = GrowthLimits(),
    surrogates: bool = False,
) -> tuple[DecisionTree, TuningCurve]:
    """Cross-validate each value in `cp_grid` using the `fold` column, excluding the test set (fold 0).

    Returns the tree fitted on all training folds at the smallest `cp`, which can be pruned to any value in
    the grid, and the accuracy of each value. One tree per fold is reused across the grid, and all trees are
    grown in the same passes over the data.
    """
    training_rows = _TrainingRows(
        df.where("fold > 0"), label, numbers, categories, col("fold")
    )
    grower = training_rows.grower(min(cp_grid), limits, surrogates)
    with cached_blocks(training_rows.coded) as blocks:
        fold_trees = grower.grow(blocks, per_fold=True)
        full_tree = fold_trees.pop(0)
        held_out = grower.held_out_counts(blocks, fold_trees)

    def count_correct(fold: int, cp: float) -> int:
        nodes = prune(fold_trees[fold], exact_fraction(cp) * fold_trees[fold][1].errors)
        return sum(
            held_out[fold, node_id].counts[node.predicted]
            for node_id, node in nodes.items()
            if not node.split
        )

    correct_by_cp = {
        cp: [count_correct(fold, cp) for fold in fold_trees] for cp in cp_grid
    }
    return training_rows.tree(full_tree), TuningCurve.from_folds(
        [held_out[fold, 1].rows for fold in fold_trees], correct_by_cp
    )


class _TrainingRows:
    """Numerically encoded labelled rows. Category codes stay in a lookup table regardless of cardinality."""

    def __init__(
        self,
        df: DataFrame,
        label: str,
        numbers: Sequence[str],
        categories: Sequence[str],
        fold: Column,
    ):
        self.features = [*numbers, *categories]
        self.categories = categories
        self.class_type = dict(df.dtypes)[label]
        self.classes = (
            [False, True]
            if self.class_type == "boolean"
            else distinct_classes(df, label) or [None]
        )
        class_index = (
            array_position(
                lit(self.classes).cast(f"array<{self.class_type}>"), as_column(label)
            )
            - 1
        )
        labelled_df = coerce_numeric(df.where(as_column(label).isNotNull()), numbers)
        training_df = labelled_df.select(
            *self.features, class_index.alias("_label"), fold.alias("_fold")
        )
        self.codes = (
            Codes.sorted_levels(training_df, categories) if categories else None
        )
        self.coded = self.codes.apply(training_df) if categories else training_df

    def grower(self, cp: float, limits: GrowthLimits, surrogates: bool) -> TreeGrower:
        is_categorical = [name in self.categories for name in self.features]
        return TreeGrower(
            is_categorical, len(self.classes), exact_fraction(cp), limits, surrogates
        )

    def tree(self, nodes: Nodes) -> DecisionTree:
        """Build the model, decoding only the category levels referenced by its primary and surrogate splits."""
        splits = [
            split
            for node in nodes.values()
            if node.split
            for split in (node.split, *node.split.surrogates)
        ]
        branch_codes = [
            (split.feature, codes)
            for split in splits
            for codes in (split.left_levels, split.right_levels)
            if codes
        ]
        used_codes = {
            (self.features[feature], code)
            for feature, codes in branch_codes
            for code in codes
        }
        levels = self.codes.texts(used_codes) if used_codes else {}
        return DecisionTree(self.features, levels, self.classes, self.class_type, nodes)
