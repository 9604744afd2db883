"""Voyage passengers: cleaning, category encoding and survival models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.keyed import keyed_split, unit_hash
from fitloom.operators.classification import (
    finished,
    logistic_estimator,
    predicted_class,
    probability_from_scored,
)
from fitloom.operators.evaluation import area_under_roc_by_group, classification_metrics, confusion_matrix
from fitloom.operators.features import assembler, category_dictionary, indexer, one_hot
from fitloom.operators.prepare import drop_missing
from fitloom.operators.selection import CrossValidation, cross_validate
from fitloom.operators.trees import fit_tree
from fitloom.session import read_table, run_dir
from fitloom.sources.libsvm import parse_libsvm_lines, write_libsvm_lines

FEATURES = ["pclass", "sex", "age", "sibsp", "parch", "fare", "embarked"]
CATEGORIES = ["sex", "embarked"]
SPLIT_SALT = "12345"
FOLD_SALT = "54321"
FOLDS = 3
PENALTY_GRID = [{"reg_param": p, "elastic_net_param": m} for p in (0.1, 0.01) for m in (0.0, 0.5, 1.0)]


def complete_passengers(
    passengers: DataFrame,
    key: str = "passenger_id",
    label: str = "survived",
    features: Sequence[str] = FEATURES,
    required: Sequence[str] = ("name",),
) -> DataFrame:
    """Passengers with no missing label, feature or other required column; label as double."""
    kept = drop_missing(passengers, [label, *features, *required])
    return kept.select(key, F.col(label).cast("double").alias("label"), features[0], *required, *features[1:])


def encoding_stages(categories: Sequence[str] = CATEGORIES) -> list:
    """Indexer (most frequent first) and one-hot encoder (last dropped)."""
    return [
        indexer(categories, [f"{c}_idx" for c in categories]),
        one_hot([f"{c}_idx" for c in categories], [f"{c}_vec" for c in categories]),
    ]


def feature_stages(features: Sequence[str] = FEATURES, categories: Sequence[str] = CATEGORIES) -> list:
    """Encoding of the categories, then one vector of all features in their order."""
    return encoding_stages(categories) + [assembler([f"{c}_vec" if c in categories else c for c in features])]


@dataclass
class SurvivalRun:
    model: PipelineModel
    scored: DataFrame
    train: DataFrame
    test: DataFrame
    columns: list[str]
    preview: DataFrame


def survival_workflow(
    passengers: DataFrame,
    *extra: str,
    key: str = "passenger_id",
    label: str = "survived",
    features: Sequence[str] = FEATURES,
    categories: Sequence[str] = CATEGORIES,
    required: Sequence[str] = ("name",),
    preview_rows: int = 5,
) -> SurvivalRun:
    """Keyed 70/30 split of complete passengers; pipeline fit on training rows.

    The stage list (indexer, encoder, assembler, logistic regression) is
    fitted on training rows only and replayed on test rows, so a category
    seen only in test rows is an error. Scored rows keep the key and the
    ``extra`` feature columns.
    """
    complete = complete_passengers(passengers, key, label, features, required)
    train, test = keyed_split(complete, key, SPLIT_SALT, 0.7)
    pipeline = Pipeline(stages=feature_stages(features, categories) + [logistic_estimator()])
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = pipeline.fit(train)
    finally:
        train.unpersist()
    finished(model.stages[-1])
    scored = model.transform(test)
    probability = probability_from_scored(scored)
    scored = scored.select(key, *extra, "label", probability.alias("probability")).withColumn(
        "prediction", predicted_class(F.col("probability"))
    )
    return SurvivalRun(model, scored, train, test, list(passengers.columns), passengers.orderBy(key).limit(preview_rows))


def _survival_run(spark: SparkSession, root: str, *extra: str) -> SurvivalRun:
    return survival_workflow(read_table(spark, root, "voyage_passengers"), *extra)


def passenger_survival_auc_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Area under the ROC curve of the survival model per travel class.

    The model of ``passenger_survival_confusion`` scores its keyed test
    passengers; AUC within each class shows how well the model ranks
    survivors once the class itself (a strong feature) is held fixed.
    """
    scored = _survival_run(spark, root, "pclass").scored
    roc = area_under_roc_by_group(scored, "pclass", "probability", "label")
    return roc.select(
        "pclass", F.col("n_rows").alias("n_passengers"), F.col("n_positive").alias("n_survived"), "auc"
    )


def passenger_complete_rows(spark: SparkSession, root: str) -> DataFrame:
    """Passengers with the label, every feature and the name present (null and NaN count as missing)."""
    return complete_passengers(read_table(spark, root, "voyage_passengers"))


def passenger_category_index(spark: SparkSession, root: str) -> DataFrame:
    """Category dictionaries of sex and port over complete passengers."""
    return category_dictionary(passenger_complete_rows(spark, root), CATEGORIES)


def _encoded(spark: SparkSession, root: str, with_vector: bool) -> DataFrame:
    complete = passenger_complete_rows(spark, root)
    stages = feature_stages() if with_vector else encoding_stages()
    return Pipeline(stages=stages).fit(complete).transform(complete)


def passenger_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Category indices of sex and port and their indicator vectors (last category dropped) per complete passenger."""
    encoded = _encoded(spark, root, with_vector=False)
    return encoded.select(
        "passenger_id",
        "sex_idx",
        vector_to_array("sex_vec").alias("sex_vec"),
        "embarked_idx",
        vector_to_array("embarked_vec").alias("embarked_vec"),
    )


def passenger_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ordered feature vector (class, sex indicators, age, relatives, fare, port indicators) per complete passenger."""
    encoded = _encoded(spark, root, with_vector=True)
    return encoded.select("passenger_id", "label", vector_to_array("features").alias("features"))


def passenger_survival_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Test confusion counts of the survival model, zero cells kept."""
    return confusion_matrix(_survival_run(spark, root).scored, classes=[0.0, 1.0])


def passenger_survival_holdout_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, precision, recall and f1 of the survival model on test passengers."""
    return classification_metrics(_survival_run(spark, root).scored)


def passenger_survival_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per test passenger: survival label, predicted probability and class from the survival pipeline."""
    return _survival_run(spark, root).scored.select("passenger_id", "label", "probability", "prediction")


def passenger_survival_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients in vector order with term names from the dictionaries."""
    model = _survival_run(spark, root).model
    index_model, _, _, fitted = model.stages
    labels = dict(zip(CATEGORIES, index_model.labelsArray))
    terms = ["pclass"]
    terms += [f"sex_{v}" for v in labels["sex"][:-1]]
    terms += ["age", "sibsp", "parch", "fare"]
    terms += [f"embarked_{v}" for v in labels["embarked"][:-1]]
    values = [float(v) for v in fitted.coefficients.toArray()]
    rows = list(zip(terms, values)) + [("intercept", float(fitted.intercept))]
    return spark.createDataFrame(rows, "term string, value double")


def passenger_libsvm_export(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the encoded passengers as sparse text files; return the rows read back from those files.

    Columns: label, indices (from zero) and vals.
    """
    path = output or run_dir(spark, "passenger_libsvm")
    write_libsvm_lines(passenger_feature_vectors(spark, root), path)
    return parse_libsvm_lines(spark.read.text(path), "value", keep=())[0]


def survival_cross_validation(spark: SparkSession, root: str) -> CrossValidation:
    """Log-loss of every penalty and mixing over three keyed folds, and the winner fitted on all complete passengers."""
    rows = passenger_complete_rows(spark, root).withColumn("fold", F.floor(FOLDS * unit_hash(FOLD_SALT, "passenger_id")).cast("int"))

    def fit(encoded: DataFrame, params: dict) -> Model:
        return logistic_estimator(**params).fit(encoded.select("label", "features"))

    def probability(model: Model, encoded: DataFrame) -> DataFrame:
        scored = model.transform(encoded)
        return scored.select(*encoded.columns, probability_from_scored(scored).alias("probability"))

    return cross_validate(rows, "fold", FOLDS, PENALTY_GRID, Pipeline(stages=feature_stages()).fit, fit, probability)


def passenger_survival_cross_validation(spark: SparkSession, root: str) -> DataFrame:
    """Mean log-loss of each penalty and mixing of the survival model, with the winner marked."""
    found = survival_cross_validation(spark, root).candidates
    rows = [(c.params["reg_param"], c.params["elastic_net_param"], c.metric, c.is_best) for c in found]
    return spark.createDataFrame(rows, "reg_param double, elastic_net_param double, log_loss double, is_best boolean")


def passenger_survival_imputed_scores(spark: SparkSession, root: str) -> DataFrame:
    """Survival probability of every passenger, with gaps filled from the training passengers.

    A missing age or fare becomes the training mean, a missing sex or port the
    most frequent training value, so the passengers that the complete-row
    model leaves out are scored too. ``n_filled`` counts a passenger's gaps.
    """
    passengers = read_table(spark, root, "voyage_passengers").withColumn("label", F.col("survived").cast("double"))
    train, _ = keyed_split(passengers, "passenger_id", SPLIT_SALT, 0.7)
    known = {c: F.nanvl(c, F.lit(None).cast("double")) for c in ("age", "fare")}
    fill = train.agg(*[F.avg(value).alias(c) for c, value in known.items()]).first().asDict()
    frequent = category_dictionary(train, CATEGORIES).where("idx = 0").collect()
    fill |= {r["column_name"]: r["category"] for r in frequent}
    present = known | {c: F.col(c) for c in CATEGORIES}
    filled = passengers.select(
        "passenger_id",
        "label",
        *[F.coalesce(present[c], F.lit(fill.get(c))).alias(c) if c in present else c for c in FEATURES],
        sum((value.isNull().cast("int") for value in present.values()), F.lit(0)).alias("n_filled"),
        F.when(unit_hash(SPLIT_SALT, "passenger_id") < 0.7, "train").otherwise("test").alias("split"),
    )
    fit_rows = filled.where("split = 'train'").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = Pipeline(stages=[*feature_stages(), logistic_estimator()]).fit(fit_rows)
    finally:
        fit_rows.unpersist()
    finished(model.stages[-1])
    scored = model.transform(filled)
    return scored.select(
        "passenger_id", "split", "n_filled", "label", probability_from_scored(scored).alias("probability")
    ).withColumn("prediction", predicted_class(F.col("probability")))


#: Features in the order in which equally good questions are preferred.
TREE_FEATURES = ["pclass", "sex", "age", "sibsp", "parch", "fare", "embarked"]


def passenger_survival_tree(spark: SparkSession, root: str) -> DataFrame:
    """The questions that best tell survivors from the others, as a tree four questions deep.

    One row per node: its passengers and survivors, and the question that parts
    them (null for a leaf). Those who answer yes go to node 2i, the others to 2i + 1.
    """
    nodes = fit_tree(passenger_complete_rows(spark, root), "label", TREE_FEATURES, CATEGORIES)
    rows = [(n.number, n.n_rows, n.n_positive, n.feature, n.threshold, n.category, n.gain) for n in nodes]
    return spark.createDataFrame(rows, "node int, n_rows bigint, n_survived bigint, feature string, threshold double, category string, gain double")


def passenger_survival_rate_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Counts and survival rate by class and sex over the whole manifest."""
    passengers = read_table(spark, root, "voyage_passengers")
    return passengers.groupBy("pclass", "sex").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("survived") == 1).alias("n_survived"),
        (F.count_if(F.col("survived") == 1) / F.count(F.lit(1))).alias("rate"),
    )


PASSENGER_COMPLETE_ROWS_SQL = """
SELECT passenger_id, CAST(survived AS DOUBLE) AS label, pclass, name, sex, age,
       sibsp, parch, fare, embarked
FROM voyage_passengers
WHERE survived IS NOT NULL AND pclass IS NOT NULL AND name IS NOT NULL
  AND sex IS NOT NULL AND age IS NOT NULL AND lower(CAST(age AS VARCHAR)) <> 'nan'
  AND sibsp IS NOT NULL AND parch IS NOT NULL
  AND fare IS NOT NULL AND lower(CAST(fare AS VARCHAR)) <> 'nan' AND embarked IS NOT NULL
"""

PASSENGER_CATEGORY_INDEX_SQL = f"""
WITH complete AS ({PASSENGER_COMPLETE_ROWS_SQL}),
counts AS (
  SELECT 'sex' AS column_name, sex AS category, count(*) AS n FROM complete GROUP BY sex
  UNION ALL
  SELECT 'embarked', embarked, count(*) FROM complete GROUP BY embarked
)
SELECT column_name, category,
       CAST(row_number() OVER (PARTITION BY column_name
            ORDER BY n DESC, category) - 1 AS DOUBLE) AS idx,
       n
FROM counts
"""

PASSENGER_SURVIVAL_RATE_BY_GROUP_SQL = """
SELECT pclass, sex, count(*) AS n,
       count(*) FILTER (WHERE survived = 1) AS n_survived,
       count(*) FILTER (WHERE survived = 1) / count(*) AS rate
FROM voyage_passengers
GROUP BY pclass, sex
"""
