"""Jobs that train linear models from a raw table and compare them on a held-out test set.

The 80/20 train/test split is stratified by target quartile, so both sets cover the target's range. Each
job returns every row with its `actual` value, `in_train`, its predictions, and the final model's
`test_rmse` and `test_r_squared`. In addition to an input profile, it writes:

- model comparison: `features`, `correlations`, `coefficients`, `models`, `variance_inflation`
- final model: `residuals`, `residual_quantiles`, and the saved `recipe` and `model`
- evaluation: `predictions`, `densities`, `test_metrics`
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitwright.functions.columns import double
from fitwright.functions.numbers import parse_integer, parse_number
from fitwright.models.linear import (
    LinearModel,
    coefficient_table,
    inflation_table,
    residual_quantiles,
    summary_table,
)
from fitwright.operators.correlation import correlations, compute_target_correlations
from fitwright.operators.distributions import density
from fitwright.operators.frames import complete_numeric
from fitwright.operators.metrics import compute_regression_metrics
from fitwright.operators.moments import Moments
from fitwright.operators.prepare.encode import Codes, encode_ordinal
from fitwright.operators.prepare.impute import FillNumbers, FillText
from fitwright.operators.prepare.recipe import Recipe
from fitwright.operators.profile import summarize
from fitwright.operators.quantiles import compute_quantiles
from fitwright.operators.splits import split_by_target
from fitwright.plans.datasets import (
    ACCOUNT_CATEGORICAL_COLUMNS,
    ACCOUNT_NUMERIC_COLUMNS,
    GAME_NUMERIC_COLUMNS,
    MEDAL_FIELDS,
    load_medal_rows,
    load_non_student_accounts,
    filter_main_consoles,
)
from fitwright.plans.reports import unpivot_predictions, report_input_profile
from fitwright.sources.outputs import JobOutput
from fitwright.sources.tables import load_csv_table, load_table

GAME_PREDICTORS = (
    "release_year",
    "genre",
    "eu_sales",
    "jp_sales",
    "critic_score",
    "age_rating",
)


def game_score_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Model the user score of console games, reducing twelve predictors to six."""
    games = filter_main_consoles(load_table(spark, data_dir, "video_games"))
    categorical_cols = ["platform", "release_year", "genre", "age_rating"]
    all_predictors = [*categorical_cols, *GAME_NUMERIC_COLUMNS]
    no_global = [name for name in all_predictors if name != "global_sales"]
    model_specs = {
        "critic": ["critic_score"],
        "all": all_predictors,
        "no_global": no_global,
        "no_global_no_platform": [name for name in no_global if name != "platform"],
        "final": GAME_PREDICTORS,
    }
    with JobOutput(spark, "game_score_regression", output_dir) as output:
        report_input_profile(output, games)
        labeled_df = complete_numeric(games, ["user_score"]).selectExpr(
            "game_id", "user_score AS actual", *all_predictors
        )
        recipe = _fit_game_recipe(labeled_df, all_predictors, unknown_years=["N/A"])
        return _compare_models(
            output, labeled_df, recipe, "game_id", model_specs, {"final": "predicted"}
        )


def unrated_games_from_csv(
    spark: SparkSession,
    csv_folder: str,
    output_dir: str | None = None,
    line_breaks_in_text: bool | None = None,
) -> DataFrame:
    """Train a user score model on the rated console games in a CSV folder, then score all console games.

    The files are parsed once, in parallel, into the `games` table. Pass `line_breaks_in_text` to skip the scan
    for multiline fields. Writes `missing_values` and `distinct_counts` for the raw games, and saves the `recipe`
    and `model`. The `predictions` use only the saved artifacts, as they would for new data. They are null for
    a game with a category level not seen in training, and for all games if the fit has no unique solution.
    """
    raw_df = load_csv_table(spark, csv_folder, "video_games", line_breaks_in_text)
    with JobOutput(spark, "unrated_games_from_csv", output_dir) as output:
        games = output.write("games", filter_main_consoles(raw_df))
        report_input_profile(output, games)
        rated_df = output.write(
            "rated",
            complete_numeric(
                games.select("user_score", *GAME_PREDICTORS), ["user_score"]
            ),
        )
        recipe = _fit_game_recipe(rated_df, GAME_PREDICTORS, unknown_years=["", "N/A"])
        recipe.save(spark, output.path("recipe"))
        LinearModel.fit(recipe.apply(rated_df), "user_score", GAME_PREDICTORS).save(
            spark, output.path("model")
        )

        features_df = Recipe.load(spark, output.path("recipe")).apply(games)
        prediction = LinearModel.load(spark, output.path("model")).prediction(
            only_if_unique=True
        )
        scored_df = features_df.select(
            "game_id", parse_number("user_score").isNotNull(), prediction
        )
        return output.write(
            "predictions", scored_df.toDF("game_id", "rated", "predicted")
        )


def _fit_game_recipe(
    rated_df: DataFrame, predictors: Sequence[str], unknown_years: Sequence[str]
) -> Recipe:
    """Fit a recipe that imputes missing values with typical strings and medians, then encodes the categoricals."""
    numeric_cols = [name for name in predictors if name in GAME_NUMERIC_COLUMNS]
    imputers = [
        FillText({"release_year": "2004"}, placeholders=unknown_years),
        FillText({"age_rating": "T", "genre": ""}, placeholders=[""]),
        FillNumbers.medians(
            compute_quantiles(rated_df, numeric_cols, [0.5]), numeric_cols
        ),
    ]
    categorical_cols = [name for name in predictors if name not in numeric_cols]
    return Recipe(
        [
            *imputers,
            Codes.sorted_levels(Recipe(imputers).apply(rated_df), categorical_cols),
        ]
    )


def credit_balance_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Model non-students' card balance with and without credit limit, which is collinear with rating."""
    accounts = load_non_student_accounts(spark, data_dir)
    model_specs = {
        "full": ["income", "credit_limit", "rating"],
        "final": ["income", "rating"],
    }

    def screen_predictors() -> DataFrame:
        encoded_df = encode_ordinal(accounts, ACCOUNT_CATEGORICAL_COLUMNS)
        return compute_target_correlations(
            encoded_df,
            "balance",
            [*ACCOUNT_NUMERIC_COLUMNS, *ACCOUNT_CATEGORICAL_COLUMNS],
        )

    with JobOutput(spark, "credit_balance_regression", output_dir) as output:
        output.report(
            "summary", summarize, accounts, [*ACCOUNT_NUMERIC_COLUMNS, "balance"]
        )
        output.report("target_correlations", screen_predictors)
        selected_df = accounts.select(
            "account_id", col("balance").alias("actual"), *model_specs["full"]
        )
        labeled_df = complete_numeric(selected_df, ["actual", *model_specs["full"]])
        prediction_cols = {"full": "predicted_full", "final": "predicted_final"}
        cast_recipe = Recipe([FillNumbers(dict.fromkeys(model_specs["full"]))])
        return _compare_models(
            output, labeled_df, cast_recipe, "account_id", model_specs, prediction_cols
        )


def medal_gold_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Model a team's gold medal count from its silver and bronze counts, together and separately."""
    model_specs = {
        "both": ["silver", "bronze"],
        "silver": ["silver"],
        "bronze": ["bronze"],
    }
    with JobOutput(spark, "medal_gold_regression", output_dir) as output:
        lines = output.write("lines", load_medal_rows(spark, data_dir).drop("raw_line"))
        count_exprs = ("count(*) AS n_lines", "count_if(NOT well_formed) AS n_rejected")
        output.report("line_counts", lines.selectExpr(*count_exprs))
        report_input_profile(
            output,
            lines.where("well_formed").select(*MEDAL_FIELDS),
            distinct_counts=False,
        )
        source_fields = {"actual": "gold", "silver": "silver", "bronze": "bronze"}
        labeled_df = (
            lines.where("team NOT IN ('-', 'NA')")
            .select(
                "line_id",
                *(
                    parse_integer(field).alias(name)
                    for name, field in source_fields.items()
                )
            )
            .transform(complete_numeric, ["actual"])
        )
        recipe = Recipe(
            [
                FillNumbers.medians(
                    compute_quantiles(labeled_df, model_specs["both"], [0.5]),
                    model_specs["both"],
                )
            ]
        )
        prediction_cols = {"both": "predicted_both", "silver": "predicted_silver"}
        return _compare_models(
            output, labeled_df, recipe, "line_id", model_specs, prediction_cols
        )


def _compare_models(
    output: JobOutput,
    labeled_df: DataFrame,
    recipe: Recipe,
    id_col: str,
    model_specs: Mapping[str, Sequence[str]],
    prediction_cols: Mapping[str, str],
) -> DataFrame:
    """Fit all models of `actual` in a single pass over the training set and write their reports.

    `prediction_cols` maps a subset of the models to output columns. Its last entry is the final model,
    which gets residual diagnostics and whose test metrics are added to every row.
    """
    spark = output.spark
    columns = [name for name in labeled_df.columns if name != id_col]
    output.save("recipe", recipe)
    # An all-null predictor has no median to impute, so it enters the model as a constant.
    features_df = output.write(
        "features",
        split_by_target(recipe.apply(labeled_df), "actual", id_col).fillna(0, columns),
    )
    train_df = features_df.where("in_train")
    output.report("correlations", correlations, features_df, columns)

    moments = Moments.of(train_df, columns)
    models = {
        name: LinearModel.from_moments(moments, "actual", predictors)
        for name, predictors in model_specs.items()
    }
    *_, final_name = prediction_cols
    output.save("model", models[final_name])
    scored_df = features_df.select(
        id_col,
        "actual",
        "in_train",
        *(models[m].prediction().alias(c) for m, c in prediction_cols.items())
    )
    test_df = scored_df.where("NOT in_train")
    diagnostics_df = models[final_name].diagnose(train_df)
    output.report(
        "densities", density, test_df, ["actual", prediction_cols[final_name]]
    )
    output.report("residual_quantiles", residual_quantiles, diagnostics_df)
    output.report("residuals", diagnostics_df.drop(*columns, "in_train"))
    output.report("coefficients", coefficient_table, spark, models)
    output.report("models", summary_table, spark, models)
    output.report("variance_inflation", inflation_table, spark, moments, model_specs)

    unpivoted_df = unpivot_predictions(test_df, prediction_cols)
    train_mean = models[final_name].target_mean
    metrics = compute_regression_metrics(
        unpivoted_df, "actual", "predicted", train_mean, ["model_name"]
    )
    final_metrics = output.write("test_metrics", metrics).where(
        col("model_name") == final_name
    )
    rmse, r_squared = final_metrics.select("rmse", "r_squared").first() or (None, None)
    metric_cols = {"test_rmse": double(rmse), "test_r_squared": double(r_squared)}
    return output.write("predictions", scored_df.withColumns(metric_cols))
