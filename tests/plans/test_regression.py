"""Test the regression plans against least squares on the full design matrix."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from fitwright.functions.significance import t_test_p_value
from fitwright.models.linear import LinearModel
from fitwright.operators.frames import replace_where
from fitwright.operators.prepare.recipe import Recipe
from fitwright.plans.datasets import ACCOUNT_NUMERIC_COLUMNS, GAME_NUMERIC_COLUMNS
from fitwright.plans.regression import jobs, queries
from fitwright.sources.tables import load_table
from tests.brute_force import (
    variance_inflation_factors,
    least_squares,
    quantile_bins,
    standard_errors,
    add_intercept,
)
from tests.helpers import as_numbers, to_indexed_pandas, read_output, read_table
from tests.plans.checks import (
    assert_outputs_not_empty,
    assert_profiles_raw_rows,
    assert_stratified,
    record_csv_scans,
)

CONSOLE_FILTER = "platform in ('PS2', 'PS3', 'PS4')"


@pytest.fixture(scope="module")
def accounts(data_dir) -> pd.DataFrame:
    return read_table(data_dir, "credit_accounts").query("student == 'No'")


@pytest.fixture(scope="module")
def games(data_dir) -> pd.DataFrame:
    df = read_table(data_dir, "video_games")
    return df.assign(user_score=as_numbers(df.user_score))


def check_job(
    result: pd.DataFrame, output_dir, actual: pd.Series, models: dict[str, pd.DataFrame]
) -> None:
    assert result.actual.equals(actual.astype(float))
    train_mask = result.in_train
    assert_stratified(quantile_bins(actual, 4), train_mask)
    for column, predictors in models.items():
        coefficients, _ = least_squares(predictors[train_mask], actual[train_mask])
        assert_allclose(
            result[column],
            add_intercept(predictors) @ coefficients,
            rtol=1e-8,
            atol=1e-8,
        )
    *_, final_column = models
    squared_errors = (result[final_column] - actual)[~train_mask] ** 2
    assert_allclose(result.test_rmse, np.sqrt(squared_errors.mean()))
    assert_allclose(
        result.test_r_squared,
        1
        - squared_errors.sum()
        / ((actual[~train_mask] - actual[train_mask].mean()) ** 2).sum(),
    )
    assert_outputs_not_empty(
        output_dir,
        "correlations",
        "coefficients",
        "models",
        "variance_inflation",
        "test_metrics",
    )
    assert_outputs_not_empty(output_dir, "densities", "residual_quantiles")
    assert read_output(output_dir, "residuals").leverage.sum() == pytest.approx(
        models[final_column].shape[1] + 1
    )


def test_game_score_regression(spark, data_dir, tmp_path, games):
    rated_games = games.query(CONSOLE_FILTER).dropna(subset="user_score")
    numeric = rated_games[["eu_sales", "jp_sales", "critic_score"]]
    predictors = numeric.fillna(numeric.median()).assign(
        year=rated_games.release_year.fillna("2004")
        .replace("N/A", "2004")
        .rank(method="dense"),
        age=rated_games.age_rating.fillna("T").replace("", "T").rank(method="dense"),
        genre=rated_games.genre.fillna("").rank(method="dense"),
    )
    result = to_indexed_pandas(
        jobs.game_score_regression(spark, data_dir, tmp_path), "game_id"
    )
    check_job(result, tmp_path, rated_games.user_score, {"predicted": predictors})
    assert sorted(read_output(tmp_path, "models").n_predictors) == [1, 6, 10, 11, 12]
    assert_profiles_raw_rows(tmp_path, data_dir, "video_games", CONSOLE_FILTER)

    raw_df = load_table(spark, data_dir, "video_games")
    recipe = Recipe.load(spark, f"{tmp_path}/recipe")
    model = LinearModel.load(spark, f"{tmp_path}/model")
    rescored = to_indexed_pandas(
        recipe.apply(raw_df).withColumn("predicted", model.prediction()), "game_id"
    )
    assert rescored.predicted[result.index].equals(result.predicted)

    write_csv(raw_df, tmp_path / "video_games.csv")
    csv_result = to_indexed_pandas(
        jobs.game_score_regression(spark, str(tmp_path)), "game_id"
    )
    pd.testing.assert_frame_equal(csv_result, result, rtol=1e-9)


def write_csv(df, output_dir) -> None:
    """Write the DataFrame as multiple CSV files with unnormalized headers and reversed column order."""
    renamed_df = df.select(
        *(
            df[name].alias(name.title().replace("_", "."))
            for name in reversed(df.columns)
        )
    )
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    renamed_df.repartition(3).write.csv(
        str(output_dir), header=True, escape='"', nullValue="NA", **whitespace_options
    )


def test_scores_rated_and_unrated_games_from_csv(
    spark, data_dir, tmp_path, games, monkeypatch
):
    console_games = games.query(CONSOLE_FILTER).copy()
    scans = record_csv_scans(monkeypatch)
    is_rated = console_games.user_score.notna()
    unseen_genre_game_id = console_games.index[console_games.user_score.isna()][0]
    console_games.loc[unseen_genre_game_id, "genre"] = "a,\n'new' genre"
    raw_df = load_table(spark, data_dir, "video_games")
    write_csv(
        replace_where(
            raw_df,
            "genre",
            raw_df.game_id == int(unseen_genre_game_id),
            console_games.genre[unseen_genre_game_id],
        ),
        tmp_path / "files",
    )
    result = to_indexed_pandas(
        jobs.unrated_games_from_csv(spark, str(tmp_path / "files"), tmp_path), "game_id"
    )
    assert list(scans) == ["games"]

    numeric = console_games[["eu_sales", "jp_sales", "critic_score"]]
    predictors = numeric.fillna(numeric[is_rated].median())
    years = console_games.release_year.fillna("").replace(["", "N/A"], "2004")
    for values in (
        years,
        console_games.age_rating.fillna("").replace("", "T"),
        console_games.genre.fillna(""),
    ):
        predictors[values.name] = values.map(
            {
                category: code
                for code, category in enumerate(sorted(set(values[is_rated])), 1)
            }
        )
    coefficients, _ = least_squares(
        predictors[is_rated], console_games.user_score[is_rated]
    )
    assert result.rated.equals(is_rated) and np.isnan(
        result.predicted[unseen_genre_game_id]
    )
    assert_allclose(
        result.predicted, add_intercept(predictors) @ coefficients, rtol=1e-8
    )
    assert read_output(tmp_path, "missing_values").n_tbd.sum() > 0


def test_credit_balance_regression(spark, data_dir, tmp_path, accounts):
    complete_rows = accounts[["income", "credit_limit", "rating", "balance"]].dropna()
    models = {
        "predicted_full": complete_rows.iloc[:, :3],
        "predicted_final": complete_rows[["income", "rating"]],
    }
    result = to_indexed_pandas(
        jobs.credit_balance_regression(spark, data_dir, tmp_path), "account_id"
    )
    check_job(result, tmp_path, complete_rows.balance, models)
    assert_outputs_not_empty(tmp_path, "summary", "target_correlations")


def test_medal_gold_regression(spark, data_dir, tmp_path):
    lines = (
        read_table(data_dir, "medal_lines")
        .query("line_no > 1")
        .raw_line.str.removesuffix("\r")
    )
    fields = lines.str.extract(
        "^" + ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 4) + "$"
    ).dropna()
    fields = fields.apply(lambda column: column.str.strip('"'))
    counts = (
        fields[~fields[0].isin(["-", "NA"])][[1, 2, 3]]
        .apply(as_numbers)
        .dropna(subset=1)
    )
    counts = counts.fillna(counts.median())
    result = to_indexed_pandas(
        jobs.medal_gold_regression(spark, data_dir, tmp_path), "line_id"
    )
    check_job(
        result,
        tmp_path,
        counts[1],
        {"predicted_both": counts[[2, 3]], "predicted_silver": counts[[2]]},
    )
    assert read_output(tmp_path, "line_counts").n_rejected[0] == len(lines) - len(
        fields
    )


def test_coefficients_and_standard_errors(spark, data_dir, accounts):
    result = to_indexed_pandas(
        queries.regression_coefficients(spark, data_dir), "term"
    ).loc[["intercept", *ACCOUNT_NUMERIC_COLUMNS]]
    predictors = accounts[[*ACCOUNT_NUMERIC_COLUMNS, "balance"]].dropna()
    coefficients, rss = least_squares(predictors, predictors.pop("balance"))
    assert_allclose(result.estimate, coefficients)
    assert_allclose(result.std_error, standard_errors(predictors, rss))
    assert_allclose(result.t_value, result.estimate / result.std_error)
    assert_allclose(
        result.p_value,
        [max(1e-9, t_test_p_value(t, len(predictors) - 7)) for t in result.t_value],
    )
    assert result.significant.equals(result.p_value < 0.05)


def test_model_comparison_metrics(spark, data_dir, games):
    result = to_indexed_pandas(
        queries.regression_model_comparison(spark, data_dir), "model_name"
    )
    predictors = games[[*GAME_NUMERIC_COLUMNS, "user_score"]].dropna()
    score = predictors.pop("user_score")
    models = {
        "critic": predictors[["critic_score"]],
        "all": predictors,
        "no_global": predictors.drop(columns="global_sales"),
        "final": predictors[["eu_sales", "jp_sales", "critic_score"]],
    }
    for name, features in models.items():
        (n, p), rss, tss = (
            features.shape,
            least_squares(features, score)[1],
            score.var(ddof=0) * len(features),
        )
        variance = rss / (n - p - 1)
        expected = (
            n,
            p,
            1 - rss / tss,
            1 - variance / score.var(),
            variance**0.5,
            (tss - rss) / p / variance,
        )
        assert_allclose(result.loc[name], expected)


def test_variance_inflation_factors(spark, data_dir, games):
    result = to_indexed_pandas(queries.variance_inflation(spark, data_dir), "predictor")
    vifs = variance_inflation_factors(
        games[list(GAME_NUMERIC_COLUMNS)].dropna()
    ).sort_index()
    assert_allclose(result.vif, vifs)
    assert_allclose(result.root_vif, vifs**0.5)
    assert result.is_collinear.tolist() == (vifs > 4).tolist()


def test_backward_selection_refits_after_every_drop(spark, data_dir, games):
    result = to_indexed_pandas(
        queries.regression_backward_selection(spark, data_dir), "predictor"
    )
    predictors = games[[*GAME_NUMERIC_COLUMNS, "user_score"]].dropna()
    score, dropped = predictors.pop("user_score"), []
    while (vifs := variance_inflation_factors(predictors)).max() > 4:
        dropped.append((predictors.pop(vifs.idxmax()).name, "collinear"))
    while True:
        coefficients, rss = least_squares(predictors, score)
        t_values = pd.Series(
            abs(coefficients / standard_errors(predictors, rss))[1:], predictors.columns
        )
        if t_test_p_value(t_values.min(), len(score) - len(coefficients)) < 0.01:
            break
        dropped.append((predictors.pop(t_values.idxmin()).name, "insignificant"))
    assert (
        list(
            result.dropna(subset="dropped_at").sort_values("dropped_at").outcome.items()
        )
        == dropped
    )
    assert_allclose(result.estimate[predictors.columns], coefficients[1:])
    assert result.estimate.notna().equals(result.outcome == "kept")


def test_residual_percentiles(spark, data_dir):
    result = to_indexed_pandas(
        queries.residual_normal_quantiles(spark, data_dir), "percent"
    )
    residuals = to_indexed_pandas(
        queries.regression_diagnostics(spark, data_dir), "account_id"
    ).std_residual
    assert_allclose(result.residual_quantile, np.percentile(residuals, range(1, 100)))
    assert result.normal_quantile[50] == 0
    assert_allclose(result.normal_quantile[[1, 95]], [-2.3263478740, 1.6448536270])


def test_residuals_binned_by_fitted_value(spark, data_dir):
    result = to_indexed_pandas(
        queries.residuals_by_fitted_value(spark, data_dir), "bin"
    )
    diagnostics = to_indexed_pandas(
        queries.regression_diagnostics(spark, data_dir), "account_id"
    )
    bins = diagnostics.groupby(quantile_bins(diagnostics.fitted.rank(method="min"), 20))
    assert result.pop("n").tolist() == bins.size().tolist()
    assert_allclose(result, bins[["fitted", "residual", "root_std_residual"]].mean())


def test_prediction_density_matches_exact_gaussian_kde(spark, data_dir, accounts):
    result = to_indexed_pandas(
        queries.prediction_density(spark, data_dir), "series", "grid_point"
    )
    predictors = accounts[["income", "rating", "balance"]].dropna()
    balance = predictors.pop("balance")
    fitted = add_intercept(predictors) @ least_squares(predictors, balance)[0]
    balances = pd.DataFrame({"actual": balance, "predicted": fitted})
    grid = np.linspace(balances.min(axis=None), balances.max(axis=None), 512)
    for name, values in balances.items():
        bandwidth = (
            0.9
            * min(values.std(), (values.quantile(0.75) - values.quantile(0.25)) / 1.34)
            * len(balances) ** -0.2
        )
        exact_density = np.exp(
            -0.5 * ((grid[:, None] - values.to_numpy()) / bandwidth) ** 2
        ).mean(axis=1)
        exact_density /= bandwidth * np.sqrt(2 * np.pi)
        assert_allclose(result.loc[name].x, grid)
        assert_allclose(result.loc[name].bandwidth, bandwidth)
        assert_allclose(
            result.loc[name].density, exact_density, atol=0.001 * exact_density.max()
        )
