"""Jobs that produce cleaned tables and report the preprocessing decisions made."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from fitwright.functions.text import ALL_PLACEHOLDERS, BLANK_PLACEHOLDERS, level_code
from fitwright.operators.correlation import drop_correlated
from fitwright.operators.frames import union_with_label, get_string_columns
from fitwright.operators.prepare.discretize import Bins, get_bin_probabilities
from fitwright.operators.prepare.encode import Codes
from fitwright.operators.prepare.impute import (
    FillNumbers,
    FillText,
    impute_mean_or_median,
)
from fitwright.operators.prepare.recipe import Recipe
from fitwright.operators.prepare.scale import Scale, choose_scale
from fitwright.operators.prepare.winsorize import Clamp, choose_clamp_limits
from fitwright.operators.profile import (
    cardinality,
    drop_unusable_columns,
    frequencies,
    missing_profile,
)
from fitwright.operators.quantiles import QUARTILES, compute_quantiles
from fitwright.operators.splits import (
    TRAIN_FRACTION,
    assign_folds,
    split_by_keys,
    split_stratified,
)
from fitwright.plans.datasets import (
    AD_BIN_COUNTS,
    AD_CATEGORICAL_COLUMNS,
    HAPPINESS_MEASURES,
    HIGH_PRICE_QUANTILE,
    LISTING_FEATURES,
    load_wines_with_cheap_label,
    load_well_equipped_listings,
    load_ads_with_high_price_label,
    is_before_cutoff,
    load_scored_console_games,
)
from fitwright.sources.outputs import JobOutput
from fitwright.sources.tables import load_csv_table, load_table, small_table


def stratified_split_and_folds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the priced ads 80/20, stratified by price class, and assign the training rows to ten folds.

    Writes the ads with all their columns to `train` and `test`.
    """
    ads_df = load_ads_with_high_price_label(spark, data_dir)
    folds_df = assign_folds(ads_df, "high_price", "ad_id", train_share=TRAIN_FRACTION)
    with JobOutput(spark, "stratified_split_and_folds", output_dir) as output:
        output.report("train", folds_df.where("fold > 0"))
        output.report("test", folds_df.where("fold = 0"))
    return folds_df.selectExpr("ad_id", "high_price", "fold > 0 AS in_train", "fold")


def stored_split_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist a train/test split of the wines as keys, and compare the two resulting sets.

    The keys are written to `training_keys`, so that the test wines stay held out even if the table
    changes. The price class and country proportions in each set show whether the split is balanced.
    """
    wines_df = load_wines_with_cheap_label(spark, data_dir, 0.25).selectExpr(
        "review_id", "actual AS cheap", "country"
    )
    with JobOutput(spark, "stored_split_balance", output_dir) as output:
        train_df = split_stratified(wines_df, "cheap", "review_id").where("in_train")
        train_keys_df = output.write("training_keys", train_df.select("review_id"))
    splits = dict(
        zip(["train", "test"], split_by_keys(wines_df, train_keys_df, "review_id"))
    )
    return frequencies(
        union_with_label(splits, "part"), ["cheap", "country"], by=["part"]
    ).drop("sort_position")


def unusable_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Identify string columns in the wines and trips with too many missing or distinct values to use.

    Writes each table under its own name without those columns.
    """
    decisions_by_table = {}
    with JobOutput(spark, "unusable_columns", output_dir) as output:
        for table_name in ("wine_reviews", "trips"):
            df = load_table(spark, data_dir, table_name)
            pruned_df, decisions_by_table[table_name] = drop_unusable_columns(
                df, get_string_columns(df)
            )
            output.report(table_name, pruned_df)
    return union_with_label(decisions_by_table, "table_name")


def drop_correlated_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Identify happiness columns that are redundant because they are highly correlated with an earlier one.

    Writes the table without them to `features`.
    """
    happiness_df = load_table(spark, data_dir, "happiness_scores")
    overall_score_cols = [
        "happiness_score",
        "happiness_rank",
        "score_low",
        "score_high",
    ]
    pruned_df, decisions_df = drop_correlated(
        happiness_df, [*HAPPINESS_MEASURES, *overall_score_cols]
    )
    with JobOutput(spark, "drop_correlated_features", output_dir) as output:
        output.report("features", pruned_df)
    return decisions_df


def impute_by_normality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing values per edition, using the mean for normally distributed measures and the median otherwise.

    Reports the p-value, strategy and fill value per edition and measure as `fill_choices`.
    """
    happiness_df = load_table(spark, data_dir, "happiness_scores")
    measures_df = happiness_df.select("row_id", "edition", *HAPPINESS_MEASURES)
    imputed_df, strategies_df = impute_mean_or_median(
        measures_df, HAPPINESS_MEASURES, "row_id", by=["edition"]
    )
    with JobOutput(spark, "impute_by_normality", output_dir) as output:
        output.report("fill_choices", strategies_df)
    return imputed_df


def winsorize_until_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the widest percentile limits that leave no outliers when winsorizing each happiness measure.

    Writes the winsorized table to `clamped`.
    """
    happiness_df = load_table(spark, data_dir, "happiness_scores")
    clamp, limits_by_column = choose_clamp_limits(happiness_df, HAPPINESS_MEASURES)
    clamped_df = clamp.apply(happiness_df)
    with JobOutput(spark, "winsorize_until_clean", output_dir) as output:
        output.report("clamped", clamped_df)
        means = clamped_df.agg(*map(avg, limits_by_column)).first()
    return small_table(
        spark,
        [
            (name, *limits, mean)
            for (name, limits), mean in zip(limits_by_column.items(), means)
        ],
        """column_name string, lower_p double, upper_p double, lower_limit double,
           upper_limit double, is_clean boolean, clamped_mean double""",
    )


def scale_by_normality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise the happiness measures: by z-score if normally distributed, otherwise by median and IQR.

    Reports each measure's scaling method, centre and scale as `scaling`.
    """
    happiness_df = load_table(spark, data_dir, "happiness_scores").select(
        "row_id", *HAPPINESS_MEASURES
    )
    scaler, methods = choose_scale(happiness_df, HAPPINESS_MEASURES, "row_id")
    rows = [
        (name, method, *scaler.parameters[name]) for name, method in methods.items()
    ]
    with JobOutput(spark, "scale_by_normality", output_dir) as output:
        schema = "column_name string, choice string, centre double, scale double"
        output.report("scaling", small_table, spark, rows, schema)
        return scaler.apply(happiness_df)


def discretize_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Discretize the ads' numeric features into equal-frequency bins, and the year into equal-width bins too.

    Reports the cut points and bin sizes as `bins`.
    """
    ads_df = load_table(spark, data_dir, "car_ads").selectExpr(
        "ad_id",
        "build_year AS year_bin",
        "mileage AS mileage_bin",
        "vol_engine AS engine_bin",
        "build_year AS year_width_bin",
    )
    bin_counts = dict(
        zip(["year_bin", "mileage_bin", "engine_bin"], AD_BIN_COUNTS.values())
    )
    quantiles = compute_quantiles(
        ads_df, list(bin_counts), get_bin_probabilities(*bin_counts.values())
    )
    equal_width_bins = Bins.equal_width(
        {"year_width_bin": quantiles["year_bin"]}, {"year_width_bin": 5}
    )
    bins = Bins(
        {**Bins.equal_frequency(quantiles, bin_counts).cuts, **equal_width_bins.cuts}
    )
    binned_df = bins.apply(ads_df)
    with JobOutput(spark, "discretize_columns", output_dir) as output:
        output.report("bins", bins.sizes, binned_df)
    return binned_df


def encode_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ordinal-encode the wines' province, winery and title in sorted order, and the country in a fixed order.

    Writes the mapping of column, level and code to `levels`.
    """
    columns = ["province", "winery", "title"]
    reviews_df = load_table(spark, data_dir, "wine_reviews").select(
        "review_id", *columns, "country"
    )
    encoder = Codes.sorted_levels(reviews_df, columns)
    with JobOutput(spark, "encode_categories", output_dir) as output:
        output.report("levels", encoder.levels.table)
        return encoder.apply(reviews_df).select(
            "review_id",
            *(col(name).alias(f"{name}_code") for name in columns),
            level_code("country", ["France", "Argentina", "Italy"]).alias(
                "country_code"
            ),
        )


def listing_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a feature table of well-equipped listings, with a price label, median imputation and robust scaling.

    Writes the table to `features`.
    """
    listings_df = load_well_equipped_listings(spark, data_dir)
    quantiles = compute_quantiles(
        listings_df, ["price", *LISTING_FEATURES], QUARTILES, gaps_as_median=True
    )
    steps = [
        FillNumbers.medians(quantiles, LISTING_FEATURES),
        Scale.robust(quantiles, LISTING_FEATURES),
    ]
    is_expensive = (col("price") > quantiles["price"][0.5]).alias("expensive")
    labelled_df = listings_df.select(
        "listing_id", "n_amenities", "price", is_expensive, *LISTING_FEATURES
    )
    with JobOutput(spark, "listing_feature_table", output_dir) as output:
        return output.write("features", Recipe(steps).apply(labelled_df))


def game_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a feature table of scored console games, with mode or median imputation and ordinal encoding.

    Writes the table to `features`, and reports the `fill_values` and `levels`.
    """
    encoded_col_names = {
        "platform": "platform_code",
        "release_year": "year_code",
        "genre": "genre_code",
        "age_rating": "age_rating_code",
    }
    critic_cols = ["critic_score", "critic_count"]
    games_df = load_scored_console_games(spark, data_dir).select(
        "game_id", "user_score", *encoded_col_names, *critic_cols
    )
    mode_imputer = FillText.modes(
        games_df, ["release_year", "genre", "age_rating"], ALL_PLACEHOLDERS
    )
    median_imputer = FillNumbers.medians(
        compute_quantiles(games_df, critic_cols, [0.5]), critic_cols
    )
    encoder = Codes.sorted_levels(mode_imputer.apply(games_df), list(encoded_col_names))
    encoded_exprs = (
        col(name).cast("int").alias(encoded_name)
        for name, encoded_name in encoded_col_names.items()
    )
    features_df = Recipe([mode_imputer, median_imputer, encoder]).apply(games_df)
    with JobOutput(spark, "game_feature_table", output_dir) as output:
        _report_fill_values(output, mode_imputer, median_imputer)
        output.report("levels", encoder.levels.table)
        return output.write(
            "features",
            features_df.select("game_id", "user_score", *encoded_exprs, *critic_cols),
        )


def ad_table_from_one_csv(
    spark: SparkSession,
    csv_file: str,
    output_dir: str | None = None,
    line_breaks_in_text: bool | None = None,
) -> DataFrame:
    """Build a typed, labelled and imputed feature table from a single large CSV file of ads.

    The file is parsed once, in splits, into the `adverts` table. Setting `line_breaks_in_text` skips the scan
    for multiline values. `missing_values` and `distinct_counts` profile all its columns. The priced ads are
    written to `features`, with the most expensive 15% labelled `high_price`. Missing values are imputed by
    the saved `recipe`, whose `fill_values` are also reported.
    """
    numeric_cols = list(AD_BIN_COUNTS)
    categorical_cols = list(AD_CATEGORICAL_COLUMNS)
    with JobOutput(spark, "ad_table_from_one_csv", output_dir) as output:
        ads_df = output.write(
            "adverts", load_csv_table(spark, csv_file, "car_ads", line_breaks_in_text)
        )
        output.report("missing_values", missing_profile, ads_df)
        output.report("distinct_counts", cardinality, ads_df, ads_df.columns)

        priced_df = ads_df.where("price IS NOT NULL")
        quantiles = compute_quantiles(
            priced_df, ["price", *numeric_cols], [0.5, HIGH_PRICE_QUANTILE]
        )
        mode_imputer = FillText.modes(priced_df, categorical_cols, BLANK_PLACEHOLDERS)
        median_imputer = FillNumbers.medians(quantiles, numeric_cols)
        recipe = Recipe([mode_imputer, median_imputer])
        _report_fill_values(output, mode_imputer, median_imputer)
        output.save("recipe", recipe)
        is_high_price = (col("price") > quantiles["price"][HIGH_PRICE_QUANTILE]).alias(
            "high_price"
        )
        return output.write(
            "features",
            recipe.apply(
                priced_df.select(
                    "ad_id", is_high_price, *categorical_cols, *numeric_cols
                )
            ),
        )


def _report_fill_values(
    output: JobOutput, mode_imputer: FillText, median_imputer: FillNumbers
) -> None:
    rows = [(name, mode, None) for name, mode in mode_imputer.values.items()]
    rows += [(name, None, median) for name, median in median_imputer.values.items()]
    output.report(
        "fill_values",
        small_table,
        output.spark,
        rows,
        "column_name string, mode string, median double",
    )


def prepare_fit_then_apply(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit preprocessing steps on the ads before the cutoff, and apply them to the later ads.

    The fitted steps are saved to `recipe` and reloaded before they are applied, which prevents data
    leakage from the later ads.
    """
    ads_df = load_table(spark, data_dir, "car_ads")
    train_df = ads_df.where(is_before_cutoff())
    quantiles = compute_quantiles(train_df, ["mileage"], [0.05, 0.5, 0.95])
    clamp = Clamp.between(quantiles, {"mileage": (0.05, 0.95)})
    steps = [
        FillNumbers.medians(quantiles, ["mileage"]),
        clamp,
        Scale.from_ranges(clamp.limits),
        FillText.modes(train_df, ["fuel"], BLANK_PLACEHOLDERS),
        Codes.sorted_levels(train_df, ["car_model"]),
    ]
    with JobOutput(spark, "prepare_fit_then_apply", output_dir) as output:
        Recipe(steps).save(spark, output.path("recipe"))
        recipe = Recipe.load(spark, output.path("recipe"))
    holdout_df = ads_df.where(~is_before_cutoff()).select(
        "ad_id", "mileage", "fuel", "car_model"
    )
    return recipe.apply(holdout_df).selectExpr(
        "ad_id", "mileage AS mileage_scaled", "fuel", "int(car_model) AS model_code"
    )
