"""Tumour measurements: scaling, correlation, principal components, clusters."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.clustering import centers_table, fit_kmeans, renumber
from fitloom.operators.features import PrincipalAxes, assemble, fit_principal_axes, fit_standard_scaler
from fitloom.operators.stats import correlation_matrix
from fitloom.session import read_table, run_dir
from fitloom.sources.csv_lines import parse_scan_files

MEASURES = [
    "radius",
    "texture",
    "perimeter",
    "area",
    "smoothness",
    "compactness",
    "concavity",
    "concave_points",
    "symmetry",
    "fractal_dimension",
]
# Column order of the table: every mean_X, then every X_error, then every worst_X.
SCAN_COLUMNS = [f"mean_{m}" for m in MEASURES] + [f"{m}_error" for m in MEASURES] + [f"worst_{m}" for m in MEASURES]
COMPONENTS = 4


@dataclass
class ScaledPCA:
    scaled: DataFrame
    axes: PrincipalAxes
    projections: DataFrame


def unit_variance_total(scaler) -> float:
    """Total variance after dividing by sample sd: 1 per non-constant feature."""
    return float(sum(1 for v in scaler.std.toArray() if v > 0))


def scaled_pca_workflow(table: DataFrame, key: str, columns=SCAN_COLUMNS, k: int = COMPONENTS) -> ScaledPCA:
    """Assemble in order, divide by sample sd (no centring), PCA with k axes.

    Projections are the uncentred scaled vectors dotted with each axis.
    """
    vectors = assemble(table.select(key, *columns), columns, "raw")
    scaler = fit_standard_scaler(vectors, "raw", "scaled_vec")
    scaled = scaler.transform(vectors).select(key, vector_to_array("scaled_vec").alias("scaled"), "scaled_vec")
    axes = fit_principal_axes(scaled, "scaled_vec", k, unit_variance_total(scaler))
    projections = scaled.select(key, *axes.projection("scaled"))
    return ScaledPCA(scaled, axes, projections)


def _scan_pca(spark: SparkSession, root: str) -> ScaledPCA:
    return scaled_pca_workflow(read_table(spark, root, "tumour_scans"), "scan_id")


def scan_standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Each measurement divided by its sample sd, long form."""
    scans = read_table(spark, root, "tumour_scans")
    vectors = assemble(scans.select("scan_id", *SCAN_COLUMNS), SCAN_COLUMNS, "raw")
    scaled = fit_standard_scaler(vectors, "raw", "scaled_vec").transform(vectors)
    names = F.array(*[F.lit(c) for c in SCAN_COLUMNS])
    return scaled.select(
        "scan_id",
        F.inline(F.arrays_zip(names.alias("feature"), vector_to_array("scaled_vec").alias("value"))),
    )


def scan_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of the 30 measurements; only the 30 x 30 matrix reaches the driver."""
    return correlation_matrix(read_table(spark, root, "tumour_scans"), SCAN_COLUMNS)


def scan_scaled_pca(spark: SparkSession, root: str) -> DataFrame:
    """Scores of each scan on the four principal axes of its measurements scaled by their sample sd."""
    return _scan_pca(spark, root).projections


def scan_pca_scree(spark: SparkSession, root: str) -> DataFrame:
    """Variance explained by every principal axis of the scaled measurements.

    One row per component 1 to 30: eigenvalue of the correlation matrix, its
    share of the total and the cumulative share, to choose how many axes to
    keep. One pass aggregates the 30 x 30 covariance; the decomposition runs
    on that matrix alone.
    """
    scans = read_table(spark, root, "tumour_scans").select(*SCAN_COLUMNS)
    vectors = assemble(scans, SCAN_COLUMNS, "raw")
    scaler = fit_standard_scaler(vectors, "raw", "scaled_vec")
    scaled = scaler.transform(vectors).select("scaled_vec")
    axes = fit_principal_axes(scaled, "scaled_vec", len(SCAN_COLUMNS), unit_variance_total(scaler))
    rows, total = [], 0.0
    for j, (value, share) in enumerate(zip(axes.eigenvalues, axes.shares)):
        total += share
        rows.append((j + 1, float(value), float(share), float(total)))
    return spark.createDataFrame(
        rows, "component int, eigenvalue double, variance_share double, cumulative_share double"
    )


def scan_reconstruction_error(spark: SparkSession, root: str) -> DataFrame:
    """How badly the four principal axes describe each scan, and its oddest measurement.

    The residual is the centred scaled vector minus its projection onto the
    axes. ``error`` is its squared length; ``top_feature`` and
    ``top_residual`` are its largest entry, which points at a faulty or
    unusual measurement.
    """
    pca = _scan_pca(spark, root)
    mean = pca.scaled.select(Summarizer.mean(F.col("scaled_vec"))).first()[0]
    means = [0.0] * len(SCAN_COLUMNS) if mean is None else [float(v) for v in mean.toArray()]
    centred = pca.scaled.select(
        "scan_id", F.zip_with("scaled", F.array(*[F.lit(m) for m in means]), lambda x, m: x - m).alias("centred")
    )
    scores = centred.select("scan_id", "centred", *pca.axes.projection("centred"))
    residual = [
        F.col("centred")[i] - sum((F.col(f"pc{j + 1}") * F.lit(axis[i]) for j, axis in enumerate(pca.axes.axes)), F.lit(0.0))
        for i in range(len(SCAN_COLUMNS))
    ]
    found = scores.select("scan_id", F.array(*residual).alias("residual")).withColumn("size", F.transform("residual", F.abs))
    top = F.array_position("size", F.array_max("size")).cast("int")
    return found.select(
        "scan_id",
        F.aggregate("residual", F.lit(0.0), lambda total, x: total + x * x).alias("error"),
        F.element_at(F.array(*[F.lit(c) for c in SCAN_COLUMNS]), top).alias("top_feature"),
        F.element_at("residual", top).alias("top_residual"),
    )


def loadings_table(axes: PrincipalAxes, names, name_col: str) -> DataFrame:
    spark = SparkSession.getActiveSession()
    rows = [
        (j + 1, name, float(axis[i]), axes.eigenvalues[j], axes.shares[j])
        for j, axis in enumerate(axes.axes)
        for i, name in enumerate(names)
    ]
    name_type = "int" if name_col == "pos" else "string"
    return spark.createDataFrame(
        rows, f"component int, {name_col} {name_type}, loading double, eigenvalue double, variance_share double"
    )


def scan_pca_loadings(spark: SparkSession, root: str) -> DataFrame:
    """Loadings, eigenvalues and variance shares of the four principal axes of the scaled measurements."""
    return loadings_table(_scan_pca(spark, root).axes, SCAN_COLUMNS, "feature")


def scan_pca_clustering(spark: SparkSession, root: str) -> DataFrame:
    """Two k-means clusters of the four component scores (fixed point)."""
    scores = _scan_pca(spark, root).projections
    cols = [f"pc{j + 1}" for j in range(COMPONENTS)]
    clustering = renumber(fit_kmeans(scores, cols, k=2, seed=1), lambda c: c[0])[0]
    return centers_table(clustering, [f"c{j + 1}" for j in range(COMPONENTS)])


def csv_ingest_scan_files(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Typed rows of uploaded measurement files with a leading row index."""
    parsed = parse_scan_files(read_table(spark, root, "csv_lines"), SCAN_COLUMNS)
    path = output or run_dir(spark, "scan_files")
    parsed.write(path)
    return spark.read.parquet(f"{path}/rows")


SCAN_STANDARD_SCALE_SQL = "\nUNION ALL\n".join(
    f"""SELECT scan_id, '{c}' AS feature,
       CASE WHEN (SELECT stddev_samp({c}) FROM tumour_scans) = 0 THEN 0.0
            ELSE {c} / (SELECT stddev_samp({c}) FROM tumour_scans) END AS value
FROM tumour_scans"""
    for c in SCAN_COLUMNS
)
