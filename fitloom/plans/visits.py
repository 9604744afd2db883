"""Ad visits: validation, hour feature, click models and summaries.

Redelivered copies of a visit are identical rows sharing ``visit_id``; every
job counts a visit once. Model jobs train on the clean visits (strictly
valid visit time and all four measures present).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.keyed import keyed_split, unit_hash
from fitloom.functions.text import trim_white_space
from fitloom.functions.timeparse import hour_of_day
from fitloom.operators.classification import (
    LogisticFit,
    finished,
    fit_logistic,
    fit_logistic_by_group,
    fit_logistic_to_date,
    fit_term_effects,
    logistic_estimator,
    predicted_class,
    probability_from_scored,
)
from fitloom.operators.calibration import fit_calibration
from fitloom.operators.evaluation import (
    area_under_roc_by_group,
    calibration_table,
    classification_metrics,
    confusion_matrix,
)
from fitloom.operators.features import assemble, assembler
from fitloom.operators.history import trailing_counts
from fitloom.operators.prepare import drop_missing, preview_by_key
from fitloom.operators.sketches import merged_percentiles, sketch_columns
from fitloom.operators.stats import distribution_shift
from fitloom.session import checkpointed, read_table, run_dir
from fitloom.sources.visits import VISIT_FEATURES, dedup_visits

CLICK_FEATURES = VISIT_FEATURES + ["hour", "male"]
SPLIT_SALT = "12345"
MIN_COUNTRY_VISITS = 1000
BATCH_CUTOFF = "2026-05-01 00:00:00"
#: Scored visits before this time have shown how far the model's probabilities can be relied on.
CALIBRATION_END = "2026-06-01 00:00:00"
HISTORY_DAYS = 7
MEASURE_LEVELS = [0.05, 0.25, 0.5, 0.75, 0.95]


def click_rows(
    visits: DataFrame,
    *extra: str,
    key: str = "visit_id",
    label: str = "clicked",
    visited_at: str = "visited_at",
    measures: Sequence[str] = VISIT_FEATURES,
    flag: str = "male",
) -> DataFrame:
    """Clean visits, copies once: key, ``extra`` columns, ``label`` and double features.

    Clean visits have a strictly valid visit time and all measures. Features
    are derived and bad visits dropped before the copies are, so that the
    shuffle carries numbers instead of texts.
    """
    rows = visits.select(
        key,
        *extra,
        F.col(label).cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in measures],
        hour_of_day(visited_at).cast("double").alias("hour"),
        F.col(flag).cast("double").alias(flag),
    )
    return drop_missing(rows, [*measures, "hour"]).dropDuplicates([key])


def clean_click_rows(spark: SparkSession, root: str, *extra: str) -> DataFrame:
    return click_rows(read_table(spark, root, "ad_visits"), *extra)


def _click_fit(rows: DataFrame) -> LogisticFit:
    return fit_logistic(assemble(rows, CLICK_FEATURES), CLICK_FEATURES)


def click_model(spark: SparkSession, root: str) -> LogisticFit:
    """The unpenalised click model over all clean visits."""
    return _click_fit(clean_click_rows(spark, root))


@dataclass
class ClickRun:
    model: PipelineModel
    scored: DataFrame
    first_row: DataFrame


def click_workflow(
    visits: DataFrame,
    *extra: str,
    key: str = "visit_id",
    label: str = "clicked",
    visited_at: str = "visited_at",
    measures: Sequence[str] = VISIT_FEATURES,
    flag: str = "male",
) -> ClickRun:
    """Keyed 70/30 split of clean visits; assembler + logistic pipeline.

    The features are the measures, the hour of ``visited_at`` and the 0/1
    ``flag``. Scored rows keep the key and the ``extra`` columns.

    The clean rows are checkpointed once (de-duplication is a shuffle of the
    whole table), the training rows are persisted while the pipeline fits
    (IRLS passes over them several times) and released afterwards.
    """
    spark = visits.sparkSession
    features = [*measures, "hour", flag]
    rows = click_rows(visits, *extra, key=key, label=label, visited_at=visited_at, measures=measures, flag=flag)
    rows = checkpointed(spark, rows)
    train, test = keyed_split(rows, key, SPLIT_SALT, 0.7)
    train = train.select("label", *features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = Pipeline(stages=[assembler(features), logistic_estimator()]).fit(train)
    finally:
        train.unpersist()
    finished(model.stages[-1])
    scored = model.transform(test)
    scored = scored.select(key, *extra, "label", probability_from_scored(scored).alias("probability"))
    scored = scored.withColumn("prediction", predicted_class(F.col("probability")))
    return ClickRun(model, scored, visits.limit(1))


def ad_click_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Test visits counted by actual and predicted click, all four cells kept.

    Clean visits are split 70/30 by a keyed hash of ``visit_id``; the
    assembler + logistic pipeline is fitted on the 70% and scores the 30%.
    """
    run = click_workflow(read_table(spark, root, "ad_visits"))
    return confusion_matrix(run.scored, classes=[0.0, 1.0])


def ad_click_holdout_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, precision, recall and f1 of the click model on test visits."""
    return classification_metrics(click_workflow(read_table(spark, root, "ad_visits")).scored)


def ad_click_roc_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Area under the ROC curve of the click model per country, on test visits.

    The pooled click model of ``ad_click_confusion`` scores its keyed test
    visits; countries are grouped on trimmed, lower-case names. Comparing
    AUC across countries shows where the one model ranks visits well and
    where a market would need its own model.
    """
    scored = click_workflow(read_table(spark, root, "ad_visits"), "country").scored
    scored = scored.withColumn("country", F.lower(trim_white_space(F.col("country"))))
    roc = area_under_roc_by_group(scored, "country", "probability", "label")
    return roc.select("country", F.col("n_rows").alias("n_visits"), F.col("n_positive").alias("n_clicks"), "auc")


def ad_click_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Reliability table of the click model on its keyed test visits.

    Ten probability bins: visits, mean predicted probability and observed
    click rate per bin. Where the two rates part, the model's probabilities
    should not be read as click chances.
    """
    scored = click_workflow(read_table(spark, root, "ad_visits")).scored
    table = calibration_table(scored, "probability", "label", bins=10)
    return table.withColumnRenamed("n_rows", "n_visits").withColumnRenamed("positive_rate", "click_rate")


def ad_click_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per test visit: click label, predicted probability and class from the click pipeline."""
    run = click_workflow(read_table(spark, root, "ad_visits"))
    return run.scored.select("visit_id", "label", "probability", "prediction")


def ad_click_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Unpenalised logistic regression of clicks on the six visit features over all clean visits.

    Returns ``term, value``: coefficients, intercept and the row count.
    """
    fit = click_model(spark, root)
    out = list(zip(fit.terms, fit.coefficients)) + [("intercept", fit.intercept), ("n_rows", float(fit.n_rows))]
    return spark.createDataFrame(out, "term string, value double")


def ad_click_models_by_country(spark: SparkSession, root: str) -> DataFrame:
    """One click model per country with enough clean visits.

    Countries are grouped on trimmed, lower-case names. All countries are
    fitted together by a grouped Newton iteration, so the largest market is
    aggregated across all tasks instead of landing in one.
    """
    rows = clean_click_rows(spark, root, "country").withColumn("country", F.lower(trim_white_space(F.col("country"))))
    return fit_logistic_by_group(rows, "country", CLICK_FEATURES, "label", min_rows=MIN_COUNTRY_VISITS)


def ad_click_batch_scoring(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Fit on visits logged before the cutoff; score and write later visits."""
    rows = checkpointed(spark, clean_click_rows(spark, root, "logged_at"))
    cutoff = F.lit(BATCH_CUTOFF).cast("timestamp_ntz")
    fit = _click_fit(rows.filter(F.col("logged_at") < cutoff))
    probability = fit.probability_columns(CLICK_FEATURES)
    scores = rows.filter(F.col("logged_at") >= cutoff).select(
        "visit_id", "logged_at", "label", probability.alias("probability")
    ).withColumn("prediction", predicted_class(F.col("probability")))
    path = output or run_dir(spark, "click_scores")
    scores.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _monthly_click_rows(spark: SparkSession, root: str) -> DataFrame:
    """Clean visits with the first day of the month in which they were logged."""
    rows = clean_click_rows(spark, root, "logged_at")
    return checkpointed(spark, rows.withColumn("month", F.trunc(F.to_date("logged_at"), "month")).drop("logged_at"))


def ad_click_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each click-model feature has moved since the first month, month by month.

    A growing ``ks`` (0 to 1) says that the model was fitted on visits unlike today's.
    """
    return distribution_shift(_monthly_click_rows(spark, root), "month", CLICK_FEATURES).withColumnRenamed("n_rows", "n_visits")


def visit_measure_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Percentiles of the visit measures by month of arrival, from one stored sketch per day and measure.

    Visits are read once, to sketch each day; the months are merged from the
    sketches. Copies count once. Ranks are off by about 0.2% of a month's visits.
    """
    visits = read_table(spark, root, "ad_visits").select("visit_id", F.to_date("logged_at").alias("day"), *VISIT_FEATURES)
    daily = checkpointed(spark, sketch_columns(dedup_visits(visits), ["day"], VISIT_FEATURES))
    return merged_percentiles(daily, F.date_format("day", "yyyy-MM"), MEASURE_LEVELS).withColumnRenamed("period", "month")


def ad_click_monthly_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How well the click model of all earlier visits predicts each month's clicks.

    One row per month but the first: visits to learn from and to predict, mean
    log-loss and area under the ROC curve. Both are null if the earlier visits
    admit no model; the latter also if a month's visits are all of one class.
    """
    return backtest_by_period(_monthly_click_rows(spark, root), "month", CLICK_FEATURES)


def backtest_by_period(rows: DataFrame, period: str, features: Sequence[str], label: str = "label") -> DataFrame:
    """``period, n_train, n_test, log_loss, auc`` of models that know all earlier periods; ``rows`` are stored."""
    spark = rows.sparkSession
    sizes = dict(rows.groupBy(period).count().orderBy(period).collect())
    periods = list(sizes)
    fits = fit_logistic_to_date(rows, period, periods, features, label)
    kind = rows.schema[period].dataType.simpleString()
    known = [(p, sum(sizes[q] for q in periods[:i]), sizes[p], fits[p]) for i, p in enumerate(periods) if i]
    models = spark.createDataFrame(known, f"{period} {kind}, n_train bigint, n_test bigint, model array<double>")
    margin = F.get("model", F.lit(0))
    for i, c in enumerate(features, start=1):
        margin = margin + F.get("model", F.lit(i)) * F.col(c)
    scored = rows.join(F.broadcast(models), period).where("model is not null").select(period, label, margin.alias("margin"))
    wrong = F.when(F.col(label) == 1, -F.col("margin")).otherwise(F.col("margin"))
    loss = F.greatest(wrong, F.lit(0.0)) + F.log1p(F.exp(-F.abs(wrong)))  # -ln of the probability of the actual label
    scored = checkpointed(spark, scored.withColumn("loss", loss))
    losses = scored.groupBy(period).agg(F.avg("loss").alias("log_loss"))
    ranked = area_under_roc_by_group(scored, period, "margin", label).select(period, "auc")
    return models.drop("model").join(losses, period, "left").join(ranked, period, "left")


def ad_click_isotonic_scores(spark: SparkSession, root: str) -> DataFrame:
    """The batch-scored visits with probabilities corrected by what May's visitors did.

    ``calibrated`` never falls as ``probability`` rises. Later visits take the
    value of the May visit with the nearest probability below; their own clicks
    change nothing.
    """
    scored = ad_click_batch_scoring(spark, root).drop("prediction")
    learnt = scored.where(F.col("logged_at") < F.lit(CALIBRATION_END).cast("timestamp_ntz"))
    return scored.withColumn("calibrated", fit_calibration(learnt, "probability", "label").apply("probability"))


def ad_visit_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Visits and clicks of each clean visit's country and city in the seven days before it was logged."""
    rows = clean_click_rows(spark, root, "logged_at", "country", "city")
    place = {name: F.lower(trim_white_space(F.col(name))) for name in ("country", "city")}
    counts = trailing_counts(rows, "visit_id", "logged_at", place, "label", HISTORY_DAYS)
    return counts.withColumnsRenamed({f"{p}_{a}": f"{p}_{b}" for p in place for a, b in (("rows", "visits"), ("flagged", "clicks"))})


def ad_click_headline_place_effects(spark: SparkSession, root: str) -> DataFrame:
    """What each headline word, city and country adds to the odds of a click, the visitor's own measures aside.

    One row per effect with its number of visits: ``kind`` is measure (per
    standard deviation), word, city, country or intercept.
    """
    rows = clean_click_rows(spark, root, "ad_topic_line", "city", "country")
    term = lambda c: F.lower(trim_white_space(F.col(c)))
    words = F.array_distinct(F.filter(F.split(term("ad_topic_line"), r"\s+"), lambda w: w != ""))
    terms = {"word": words, "city": F.array(term("city")), "country": F.array(term("country"))}
    return fit_term_effects(rows, CLICK_FEATURES, terms, "label").withColumnRenamed("n_rows", "n_visits")


def visit_split(spark: SparkSession, root: str) -> DataFrame:
    """Keyed 70/30 train/test assignment of each distinct visit."""
    ids = read_table(spark, root, "ad_visits").select("visit_id").distinct()
    u = unit_hash(SPLIT_SALT, "visit_id")
    return ids.select("visit_id", F.when(u < F.lit(0.7), "train").otherwise("test").alias("split"))


def visit_hour_feature(spark: SparkSession, root: str) -> DataFrame:
    """Hour of day, 0 to 23, of each distinct visit's text visit time; null when the text is not a valid time."""
    return dedup_visits(read_table(spark, root, "ad_visits").select("visit_id", hour_of_day("visited_at").alias("hour")))


def visit_preview(spark: SparkSession, root: str) -> DataFrame:
    """The 20 visits with the smallest visit_id, ranked, copies once."""
    return preview_by_key(read_table(spark, root, "ad_visits"), "visit_id", 20)


def ad_click_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Visits, clicks and click rate per hour of the text visit time (null hour for unparseable times)."""
    visits = dedup_visits(read_table(spark, root, "ad_visits").select("visit_id", hour_of_day("visited_at").alias("hour"), "clicked"))
    return (
        visits.groupBy("hour")
        .agg(F.count(F.lit(1)).alias("n_visits"), F.count_if(F.col("clicked") == 1).alias("n_clicks"))
        .withColumn("click_rate", F.col("n_clicks") / F.col("n_visits"))
    )


def approx_distinct_cities_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct cities (HyperLogLog++) and exact visits per country.

    Visits are de-duplicated on visit_id first (a shuffle on a near-unique
    key); both per-country aggregates then combine map-side, so a country
    holding a large share of rows does not overload one task.
    """
    visits = dedup_visits(read_table(spark, root, "ad_visits").select("visit_id", "city", "country"))
    return visits.groupBy(F.lower(trim_white_space(F.col("country"))).alias("country")).agg(
        F.approx_count_distinct("city", 0.01).alias("n_cities"),
        F.count(F.lit(1)).alias("n_visits"),
    )


VISIT_VALID_SQL = (
    "regexp_full_match(visited_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')"
    " AND try_strptime(visited_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL"
)

VISIT_SPLIT_SQL = """
SELECT visit_id,
       CASE WHEN ('0x' || substr(md5('12345:' || CAST(visit_id AS VARCHAR)), 1, 8))::BIGINT
                 / 4294967296e0 < 0.7 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT visit_id FROM ad_visits)
"""

VISIT_HOUR_FEATURE_SQL = f"""
SELECT visit_id,
       CASE WHEN {VISIT_VALID_SQL} THEN CAST(substr(visited_at, 12, 2) AS INTEGER) END AS hour
FROM (SELECT DISTINCT visit_id, visited_at FROM ad_visits)
"""

AD_CLICK_RATE_BY_HOUR_SQL = f"""
SELECT hour, count(*) AS n_visits, count(*) FILTER (WHERE clicked = 1) AS n_clicks,
       count(*) FILTER (WHERE clicked = 1) / count(*) AS click_rate
FROM (
  SELECT DISTINCT visit_id, clicked,
         CASE WHEN {VISIT_VALID_SQL} THEN CAST(substr(visited_at, 12, 2) AS INTEGER) END AS hour
  FROM ad_visits
)
GROUP BY hour
"""

VISIT_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY visit_id) AS INTEGER) AS preview_rank, *
FROM (SELECT DISTINCT * FROM ad_visits ORDER BY visit_id LIMIT 20)
"""
