"""Home listings: price regression, its variants and tuning, and summaries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.keyed import keyed_split
from fitloom.operators.evaluation import regression_metrics
from fitloom.operators.features import assemble
from fitloom.operators.neighbours import nearest_rows
from fitloom.operators.prepare import drop_missing, wide_to_long
from fitloom.operators.quantiles import fit_quantiles
from fitloom.operators.regression import LinearFit, coefficient_intervals, fit_linear, fit_report, row_influence
from fitloom.operators.resampling import bootstrap_coefficients
from fitloom.operators.selection import Candidate, grid_search
from fitloom.operators.stats import approx_quantiles, numeric_summary
from fitloom.plans.members import regression_workflow
from fitloom.session import checkpointed, read_table, run_dir

PRICE_FEATURES = [
    "avg_area_income",
    "avg_area_house_age",
    "avg_area_number_of_rooms",
    "avg_area_number_of_bedrooms",
    "area_population",
]
TUNING_FEATURES = [
    "avg_area_income",
    "avg_area_house_age",
    "avg_area_number_of_rooms",
    "area_population",
]
NUMERIC_COLUMNS = PRICE_FEATURES + ["price"]
QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
RIDGE_GRID = [1000.0, 0.001]
OUTER_SALT = "12345"
INNER_SALT = "54321"


def complete_listings(listings: DataFrame, features=PRICE_FEATURES) -> DataFrame:
    """Listings with label and features all present (not null, not NaN)."""
    return drop_missing(listings.select("listing_id", "price", *features), ["price", *features])


def _price_run(spark: SparkSession, root: str):
    listings = complete_listings(read_table(spark, root, "home_listings"))
    return regression_workflow(listings, "listing_id", "price", PRICE_FEATURES, preview_rows=1)


def price_regression_fit(spark: SparkSession, root: str) -> DataFrame:
    """OLS of price on five area statistics over complete listings."""
    return _price_run(spark, root).report()


def price_regression_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Per training listing: price, prediction and residual."""
    return _price_run(spark, root).scored.select("listing_id", "price", "prediction", "residual")


def listing_price_coefficient_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Standard error, t-value and p-value of each price OLS coefficient.

    The price fit of ``price_regression_fit``; the columns say which area
    statistics move the price beyond sampling noise.
    """
    return coefficient_intervals(_price_run(spark, root).fit)


def price_fit_bootstrap(spark: SparkSession, root: str) -> DataFrame:
    """Range of each coefficient of the price fit over 200 resamples of the listings.

    Unlike the standard errors of ``listing_price_coefficient_intervals``, it
    holds as well where prices of some kinds of homes scatter more than others.
    """
    return bootstrap_coefficients(complete_listings(read_table(spark, root, "home_listings")), "listing_id", PRICE_FEATURES, "price")


def price_regression_influence(spark: SparkSession, root: str) -> DataFrame:
    """Leverage, standardised residual and Cook's distance of each listing in the price fit.

    Large distances mark the homes that distort the fit.
    """
    listings = complete_listings(read_table(spark, root, "home_listings"))
    return row_influence(listings, "listing_id", "price", _price_run(spark, root).fit)


def listing_comparables(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The most similar priced homes of every listing with complete features, as evidence for its valuation."""
    listings = drop_missing(read_table(spark, root, "home_listings").select("listing_id", "price", *PRICE_FEATURES), PRICE_FEATURES)
    found = nearest_rows(listings, "listing_id", PRICE_FEATURES, "price", k)
    return found.withColumnsRenamed({"neighbour": "comparable_id", "neighbour_value": "comparable_price"})


def listing_price_ranges(spark: SparkSession, root: str) -> DataFrame:
    """A middle price of every listing with complete features, and a range that holds nine prices out of ten."""
    listings = read_table(spark, root, "home_listings")
    rows = checkpointed(spark, complete_listings(listings).drop("listing_id"))
    low, middle, high = (fit.column(PRICE_FEATURES) for fit in fit_quantiles(rows, PRICE_FEATURES, "price", [0.05, 0.5, 0.95]))
    known = drop_missing(listings.select("listing_id", *PRICE_FEATURES), PRICE_FEATURES)
    return known.select("listing_id", low.alias("low"), middle.alias("middle"), high.alias("high"))


VARIANTS = [
    ("no_intercept", dict(reg_param=0.0, elastic_net_param=0.0, fit_intercept=False)),
    ("ridge", dict(reg_param=0.1, elastic_net_param=0.0)),
    ("lasso", dict(reg_param=0.1, elastic_net_param=1.0)),
]


def price_regression_variants(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients, rmse and r2 of no-intercept, ridge and lasso price fits."""
    rows = assemble(complete_listings(read_table(spark, root, "home_listings")), PRICE_FEATURES)
    rows = rows.select("listing_id", "price", "features").cache()
    parts = []
    try:
        for name, params in VARIANTS:
            fit = fit_linear(rows, PRICE_FEATURES, label_col="price", **params)
            scored = fit.model.transform(rows)
            report = fit_report(fit, scored, "price", extra=("rmse", "r2"))
            parts.append(report.select(F.lit(name).alias("variant"), "term", "value"))
    finally:
        rows.unpersist()
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def price_regression_batch_scoring(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Score every listing with the price model and write the scores.

    Listings with a missing feature get a null prediction; a missing price
    does not matter.
    """
    fit = _price_run(spark, root).fit
    listings = read_table(spark, root, "home_listings")
    missing = F.lit(False)
    for c in PRICE_FEATURES:
        missing = missing | F.col(c).isNull() | F.isnan(F.col(c))
    scores = listings.select(
        "listing_id",
        F.when(~missing, fit.score_columns(PRICE_FEATURES)).alias("prediction"),
    )
    path = output or run_dir(spark, "price_scores")
    scores.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def listing_feature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample sd, minimum and maximum of each numeric listing column, in one pass."""
    return numeric_summary(read_table(spark, root, "home_listings"), NUMERIC_COLUMNS)


def listing_feature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles of each numeric listing column (rank error 1e-4 of the rows), in one pass."""
    return approx_quantiles(read_table(spark, root, "home_listings"), NUMERIC_COLUMNS, QUANTILES, 1e-4)


def listing_wide_to_long(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's six numeric columns as ``listing_id, name, value`` rows; nulls and NaN kept."""
    return wide_to_long(read_table(spark, root, "home_listings"), ["listing_id"], NUMERIC_COLUMNS)


@dataclass
class RidgeTuning:
    """Candidates with their validation r2, the keyed sets, and one example row as name/value pairs."""

    candidates: list[Candidate]
    train: DataFrame
    test: DataFrame
    example: DataFrame
    fit: Callable[[DataFrame, dict], LinearFit]

    def predictions(self) -> DataFrame:
        """The test rows with the prediction of the best candidate, fitted on all training rows."""
        best = next(c for c in self.candidates if c.is_best)
        return self.fit(self.train, best.params).model.transform(self.test)


def ridge_workflow(
    rows: DataFrame, key: str, label: str, features: Sequence[str], penalties: Sequence[float] = RIDGE_GRID
) -> RidgeTuning:
    """Choose a ridge penalty by r2 on keyed splits (70/30, then 80/20) of the complete rows."""
    complete = drop_missing(rows.select(key, label, *features), [label, *features])
    train, test = keyed_split(assemble(complete, features), key, OUTER_SALT, 0.7)
    fit_rows, validation = keyed_split(train, key, INNER_SALT, 0.8)

    def fit(frame: DataFrame, params: dict) -> LinearFit:
        return fit_linear(frame, features, label_col=label, **params)

    grid = [{"reg_param": p} for p in penalties]
    candidates = grid_search(fit_rows, validation, grid, fit, lambda f, df: f.model.transform(df), metric="r2", label_col=label)
    return RidgeTuning(candidates, train, test, wide_to_long(complete.limit(1), [key], [label, *features]), fit)


def _listing_tuning(spark: SparkSession, root: str) -> RidgeTuning:
    return ridge_workflow(read_table(spark, root, "home_listings"), "listing_id", "price", TUNING_FEATURES)


def listing_ridge_tuning(spark: SparkSession, root: str) -> DataFrame:
    """Validation r2 of each ridge penalty, with the winner marked."""
    rows = [(c.params["reg_param"], c.metric, c.is_best) for c in _listing_tuning(spark, root).candidates]
    return spark.createDataFrame(rows, "reg_param double, r2 double, is_best boolean")


def listing_tuned_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Refit the winning ridge penalty on all training rows; predict test rows."""
    return _listing_tuning(spark, root).predictions().select("listing_id", "price", "prediction")


def listing_holdout_metrics(spark: SparkSession, root: str) -> DataFrame:
    """n_rows, rmse and r2 of the tuned model on the held-out listings."""
    return regression_metrics(listing_tuned_predictions(spark, root), "price")


# NaN is compared through its text form: DuckDB pushes isnan() filters into
# the Parquet scan, where they do not see NaN values.
LISTING_FEATURE_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min_value, max(v) AS max_value
FROM (SELECT CASE WHEN lower(CAST({c} AS VARCHAR)) = 'nan' THEN NULL ELSE {c} END AS v
      FROM home_listings)"""
    for c in NUMERIC_COLUMNS
)

LISTING_WIDE_TO_LONG_SQL = "\nUNION ALL\n".join(
    f"SELECT listing_id, '{c}' AS name, CAST({c} AS DOUBLE) AS value FROM home_listings"
    for c in NUMERIC_COLUMNS
)
