"""Compare decision tree plans with a recursive reference implementation on independently prepared features."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from fitwright.models.tree.model import DecisionTree
from fitwright.operators.prepare.recipe import Recipe
from fitwright.operators.splits import assign_folds
from fitwright.plans.datasets import HAPPINESS_MEASURES, load_ads_with_high_price_label
from fitwright.plans.regions.jobs import survey_region_tree
from fitwright.plans.trees.jobs import (
    app_reviews_tree,
    trip_route_tree,
    wine_price_tree,
)
from fitwright.plans.trees.queries import (
    ORIGIN_COLUMNS,
    tree_category_surrogates,
    tree_node_table,
    tree_pruning_path,
    tree_surrogate_routing,
    tree_tuning_curve,
)
from fitwright.sources.tables import load_table
from tests import brute_force, plain_tree
from tests.helpers import as_numbers, to_indexed_pandas, read_output, read_table, rows
from tests.plans import checks

CP_VALUES = [step / 1000 for step in range(1, 51)]
FEATURES = ["build_year", "mileage", "vol_engine"]


def load_labelled_ads(
    data_dir: str, required_cols=()
) -> tuple[pd.DataFrame, pd.Series]:
    ads = read_table(data_dir, "car_ads")
    ads = ads.assign(vol_engine=as_numbers(ads.vol_engine)).dropna(
        subset=["price", *required_cols]
    )
    return ads[FEATURES], ads.price > ads.price.quantile(0.85)


@pytest.fixture(scope="module")
def cars(data_dir) -> list[np.ndarray]:
    return [data.to_numpy() for data in load_labelled_ads(data_dir, FEATURES)]


@pytest.fixture(scope="module")
def whole_tree(cars) -> dict:
    return plain_tree.grow(*cars)


def test_node_table_matches_pruned_reference_tree(spark, data_dir, whole_tree):
    def to_row(node_id, node):
        n = node.counts.sum()
        split = (
            (FEATURES[node.rules[0][0]], node.rules[0][1])
            if node.rules
            else (None, None)
        )
        fractions = node.counts[1] / n, n / whole_tree[1].counts.sum()
        return (
            node_id,
            int(np.log2(node_id)),
            *split,
            n,
            *fractions,
            fractions[0] > 0.5,
        )

    expected = [
        to_row(*item) for item in sorted(plain_tree.prune(whole_tree, 0.01).items())
    ]
    assert rows(tree_node_table(spark, data_dir)) == expected


def test_pruning_path_matches_reference_tree(spark, data_dir, whole_tree):
    expected = []
    for step, cp in enumerate(CP_VALUES, 1):
        leaves = [
            node for node in plain_tree.prune(whole_tree, cp).values() if not node.rules
        ]
        expected.append((step, cp, len(leaves), sum(leaf.errors for leaf in leaves)))
    assert rows(tree_pruning_path(spark, data_dir)) == expected


def test_tuning_curve_matches_ten_fold_cross_validation(spark, data_dir, cars):
    result = to_indexed_pandas(tree_tuning_curve(spark, data_dir), "cp")
    folds = to_indexed_pandas(
        assign_folds(
            load_ads_with_high_price_label(spark, data_dir, FEATURES),
            "high_price",
            "ad_id",
        ),
        "ad_id",
    ).fold
    accuracy = plain_tree.fold_accuracy(*cars, folds.to_numpy(), CP_VALUES)
    assert (result.n == len(folds)).all()
    assert_allclose(result.accuracy, list(accuracy.values()))
    assert result.index[result.is_best].tolist() == [
        brute_force.select_best_param(accuracy)
    ]


def test_ads_with_missing_values_use_surrogate_splits(spark, any_data_dir, tmp_path):
    result = to_indexed_pandas(
        tree_surrogate_routing(spark, any_data_dir, tmp_path), "ad_id"
    )
    features, actual = load_labelled_ads(any_data_dir)
    tree = plain_tree.prune(
        plain_tree.grow(features.to_numpy(), actual.to_numpy(), surrogates=True), 0.01
    )
    assert result.actual.equals(actual)
    assert (
        result.leaf.tolist()
        == plain_tree.assign_leaves(tree, features.to_numpy()).tolist()
    )
    assert (
        result.predicted == plain_tree.shares(tree, features.to_numpy()).argmax(axis=1)
    ).all()
    for node in read_output(tmp_path, "tree").itertuples():
        surrogates = [
            (FEATURES.index(s["feature"]), s["threshold"], s["below_goes_left"])
            for s in node.surrogates
        ]
        assert surrogates == tree[node.node].rules[1:]


def test_wines_with_missing_values_use_categorical_surrogate_splits(
    spark, any_data_dir, tmp_path
):
    result = to_indexed_pandas(
        tree_category_surrogates(spark, any_data_dir, tmp_path), "review_id"
    )
    wines = read_table(any_data_dir, "wine_reviews").dropna(subset="price")
    features = wines[["points", *ORIGIN_COLUMNS]].replace("", np.nan)
    actual = wines.price <= wines.price.quantile(0.3)
    x = plain_tree.as_matrix(features, ORIGIN_COLUMNS)
    tree = plain_tree.prune(
        plain_tree.grow(x, actual.to_numpy(), [1, 2, 3], True, part_equal_levels=False),
        0.01,
    )
    assert result.actual.equals(actual)
    leaves = [
        int("1" + path.replace("L", "0").replace("R", "1"), 2) for path in result.path
    ]
    assert leaves == plain_tree.assign_leaves(tree, x).tolist()
    assert (result.predicted == plain_tree.shares(tree, x).argmax(axis=1)).all()

    for node in read_output(tmp_path, "tree").itertuples():
        for surrogate, (feature, split, _) in zip(
            node.surrogates, tree[node.node].rules[1:], strict=True
        ):
            assert surrogate["feature"] == features.columns[feature]
            if isinstance(split, dict):
                level_names = dict(zip(x[:, feature], features.iloc[:, feature]))
                routing = dict.fromkeys(surrogate["left_texts"], True) | dict.fromkeys(
                    surrogate["right_texts"], False
                )
                assert routing == {
                    level_names[level]: goes_left for level, goes_left in split.items()
                }
        if node.feature in ORIGIN_COLUMNS:
            for branch_bit, categories in (
                ("0", node.left_texts),
                ("1", node.right_texts),
            ):
                in_subtree = [
                    f"{leaf:b}".startswith(f"{node.node:b}{branch_bit}")
                    for leaf in leaves
                ]
                assert set(categories) == set(
                    features[node.feature][in_subtree].dropna()
                )


def test_multiclass_region_tree_predictions_and_one_vs_rest_auc(
    spark, any_data_dir, tmp_path
):
    result = to_indexed_pandas(
        survey_region_tree(spark, any_data_dir, tmp_path), "row_id"
    )
    survey = read_table(any_data_dir, "happiness_scores").dropna(
        subset=list(HAPPINESS_MEASURES)
    )
    assert (
        result.actual.fillna("").equals(survey.world_region.fillna(""))
        and not (result.actual == "").any()
    )
    checks.assert_stratified(result.actual, result.in_train)
    (labels, classes), x = (
        pd.factorize(result.actual, sort=True),
        survey[list(HAPPINESS_MEASURES)].to_numpy(),
    )
    assert not result.in_train[labels < 0].any()

    tree = plain_tree.prune(
        plain_tree.grow(x[result.in_train], labels[result.in_train]), 0.01
    )
    probs = plain_tree.shares(tree, x)
    test = (labels >= 0) & ~result.in_train.to_numpy()
    assert result.predicted.tolist() == classes[probs.argmax(axis=1)].tolist()
    assert_allclose(result.probability, probs.max(axis=1))
    pair_diffs = (
        np.subtract.outer(p[test & (labels == k)], p[test & (labels != k)])
        for k, p in enumerate(probs.T)
    )
    aucs = [
        (np.sign(diffs).mean() + 1) / 2 if diffs.size else np.nan
        for diffs in pair_diffs
    ]
    assert_allclose(result.region_auc, np.array([*aucs, np.nan])[labels])

    assert (
        read_output(tmp_path, "test_metrics").accuracy[0]
        == (result.actual == result.predicted)[test].mean()
    )
    confusion = (
        read_output(tmp_path, "test_confusion").set_index(["actual", "predicted"]).n
    )
    assert (
        confusion[confusion > 0].to_dict()
        == result[test].value_counts(["actual", "predicted"]).to_dict()
    )
    assert read_output(tmp_path, "class_shares").set_index(
        "category"
    ).n.to_dict() == dict(result.actual.value_counts())
    for node in read_output(tmp_path, "tree").itertuples():
        assert node.class_shares == list(zip(classes, tree[node.node].counts / node.n))


def check_job(
    result: pd.DataFrame,
    output_dir,
    features: pd.DataFrame,
    cat_cols: list[str],
    actual: pd.Series,
) -> None:
    assert result.actual.equals(actual)
    checks.assert_balanced_folds(result.actual, result.fold)
    x = plain_tree.as_matrix(features, cat_cols)
    y = actual.to_numpy()
    train = result.fold.to_numpy() > 0
    cat_indices = features.columns.get_indexer(cat_cols)
    accuracy = plain_tree.fold_accuracy(
        x[train], y[train], result.fold.to_numpy()[train], CP_VALUES, cat_indices
    )
    assert_allclose(
        read_output(output_dir, "tuning").sort_values("cp").accuracy,
        list(accuracy.values()),
    )
    assert (result.cp == brute_force.select_best_param(accuracy)).all()

    unpruned_tree = plain_tree.grow(x[train], y[train], cat_indices)
    for name, cp in (
        ("default", 0.01),
        ("tuned", brute_force.select_best_param(accuracy)),
    ):
        tree = plain_tree.prune(unpruned_tree, cp)
        predicted = pd.Series(plain_tree.shares(tree, x)[:, 1] > 0.5, result.index)
        assert result.get(f"predicted_{name}", predicted).equals(predicted)
        nodes = read_output(output_dir, f"{name}_tree")
        assert dict(zip(nodes.node, nodes.n)) == {
            node_id: node.counts.sum() for node_id, node in tree.items()
        }
        checks.assert_reports_test_scores(
            output_dir, name, actual[~train], predicted[~train]
        )
    prepared = (
        read_output(output_dir, "features").set_index(result.index.name).sort_index()
    )
    prepared = prepared.mask(prepared.isna() | prepared.isin([np.inf, -np.inf])).drop(
        columns=["actual", "fold"]
    )
    pd.testing.assert_frame_equal(
        prepared, features.mask(features.isna()), check_dtype=False
    )
    assert sorted(read_output(output_dir, "class_shares").n) == sorted(
        actual.value_counts()
    )


def assert_saved_tree_scores_raw_rows(
    spark, output_dir, raw_df, result: pd.DataFrame
) -> None:
    recipe = Recipe.load(spark, f"{output_dir}/recipe")
    tree = DecisionTree.load(spark, f"{output_dir}/model")
    rescored = to_indexed_pandas(
        recipe.apply(raw_df).select(
            result.index.name, tree.prediction().alias("again")
        ),
        result.index.name,
    )
    assert rescored.again[result.index].equals(result.predicted_tuned)


def test_trip_route_tree_matches_reference(spark, any_data_dir, tmp_path):
    result = to_indexed_pandas(
        trip_route_tree(spark, any_data_dir, tmp_path), "trip_id"
    )
    trips = read_table(any_data_dir, "trips").dropna(subset="congestion")
    fuel = as_numbers(trips.fuel_economy)
    weekdays = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday"]
    numeric = trips[
        [
            "distance_km",
            "max_speed",
            "avg_speed",
            "avg_moving_speed",
            "total_time",
            "moving_time",
        ]
    ]
    categorical = trips.day_of_week.where(
        trips.day_of_week.isin(weekdays)
    ), trips.going_to.fillna("").replace("", "Work")
    features = pd.concat([fuel.fillna(fuel.median()), numeric, *categorical], axis=1)
    actual = (trips.congestion < 0.61) & (trips.remarks.fillna("") == "")
    check_job(result, tmp_path, features, ["day_of_week", "going_to"], actual)
    checks.assert_profiles_raw_rows(tmp_path, any_data_dir, "trips")
    assert_saved_tree_scores_raw_rows(
        spark, tmp_path, load_table(spark, any_data_dir, "trips"), result
    )


def test_app_reviews_tree_matches_reference(spark, data_dir, tmp_path):
    result = to_indexed_pandas(app_reviews_tree(spark, data_dir, tmp_path), "app_id")
    result["predicted_tuned"] = result.pop("predicted")
    apps = read_table(data_dir, "apps")
    price = as_numbers(apps.price)
    is_valid = apps.reviews.notna() & (price.fillna(price.median()) <= 350)
    features = apps.loc[is_valid, ["rating", "installs", "pay_type", "content_rating"]]
    features["rating"] = features.rating.fillna(features.rating.median())
    actual = (apps.reviews > apps.reviews.quantile(0.75))[is_valid]
    check_job(result, tmp_path, features, ["pay_type", "content_rating"], actual)
    checks.assert_profiles_raw_rows(tmp_path, data_dir, "apps")
    checks.assert_reports_skewness_and_kurtosis(
        tmp_path, apps[["rating"]].assign(price=price)
    )
    checks.assert_outputs_not_empty(tmp_path, "levels")
    assert_saved_tree_scores_raw_rows(
        spark, tmp_path, load_table(spark, data_dir, "apps"), result
    )


def test_wine_price_tree_matches_reference(spark, data_dir, tmp_path):
    result = to_indexed_pandas(wine_price_tree(spark, data_dir, tmp_path), "review_id")
    country_filter = "country in ('Argentina', 'France', 'Italy')"
    wines = (
        read_table(data_dir, "wine_reviews")
        .query(country_filter)
        .dropna(subset="price")
    )
    features = wines[["points", "country", "province"]]
    actual = wines.price <= wines.price.quantile(0.3)
    check_job(result, tmp_path, features, ["country", "province"], actual)
    checks.assert_profiles_raw_rows(tmp_path, data_dir, "wine_reviews", country_filter)
    assert_saved_tree_scores_raw_rows(
        spark, tmp_path, load_table(spark, data_dir, "wine_reviews"), result
    )
