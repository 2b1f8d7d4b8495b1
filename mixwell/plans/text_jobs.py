"""Text-file jobs: ingest point files, cluster them, export models and labels."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixwell.operators import models as M
from mixwell.operators import points as P
from mixwell.operators import scoring as S
from mixwell.operators.wide_scoring import score_under
from mixwell.plans.em import FitSettings
from mixwell.plans.fitting import fit_points
from mixwell.plans.labels import label_with
from mixwell.session import fresh_folder
from mixwell.sources import point_text as PT
from mixwell.sources import tables as tb
from mixwell.sources.report_in import numbered_lines, read_report
from mixwell.sources.text_out import assignment_lines, model_lines, model_table, report_lines, write_lines, write_report


def parse_point_text(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct line's parsed vector, or null when it is not well formed."""
    return PT.parse_point_text(tb.point_lines(spark, root), tb.datasets(spark, root))


def ingest_lines(spark: SparkSession, lines: DataFrame, datasets_df: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write accepted points and quarantined lines under ``out``; read them back."""
    accepted, rejected = PT.read_point_lines(lines, datasets_df)
    accepted.write.mode("overwrite").parquet(f"{out}/points")
    rejected.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/points"), spark.read.parquet(f"{out}/quarantine")


def read_point_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Accepted points of each file's latest load (quarantine written alongside)."""
    pts, _ = ingest_lines(spark, tb.point_lines(spark, root), tb.datasets(spark, root), out or fresh_folder(spark, "ingest"))
    return pts


def quarantine_point_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every rejected line of each file's latest load, with its reason."""
    _, bad = ingest_lines(spark, tb.point_lines(spark, root), tb.datasets(spark, root), out or fresh_folder(spark, "ingest"))
    return bad


def file_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per loaded file: accepted and rejected lines by reason, and supersession."""
    return PT.file_load_report(tb.point_lines(spark, root), tb.datasets(spark, root))


def write_model_text(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every valid model in the text layout, one text file per model.

    Each model's lines go to ``<out>/text/model_id=<id>/`` in line order
    (a model has only 1 + K(1 + d) lines, so one task writes each), and
    the numbered lines to ``<out>/table``; both replace older output.
    Returns the stored table: model_id, line_no, line.
    """
    comps = M.valid_components(tb.models(spark, root), tb.datasets(spark, root))
    lines = model_lines(comps.select("model_id", "component", "weight", "mean", "sigma"), ["model_id"])
    path = out or fresh_folder(spark, "model_text")
    lines.write.mode("overwrite").parquet(f"{path}/table")
    stored = spark.read.parquet(f"{path}/table")
    (
        stored.repartition("model_id")
        .sortWithinPartitions("model_id", "line_no")
        .select("model_id", F.col("line").alias("value"))
        .write.mode("overwrite")
        .partitionBy("model_id")
        .text(f"{path}/text")
    )
    return stored.select(F.col("model_id").cast("long"), "line_no", "line")


def _labelled_for_model(spark: SparkSession, root: str, model_id: int) -> DataFrame:
    ds = tb.datasets(spark, root)
    usable = P.usable_points(tb.points(spark, root), ds, [])
    mdl = tb.models(spark, root).where(F.col("model_id") == model_id)
    return S.score_and_label(usable, mdl, ds)


def write_assignments_text(spark: SparkSession, root: str, model_id: int = 7001, out: str | None = None) -> DataFrame:
    """Every usable point's coordinates and label as a text line, all partitions."""
    lines = assignment_lines(_labelled_for_model(spark, root, model_id))
    path = out or fresh_folder(spark, "assignments_text")
    lines.write.mode("overwrite").parquet(f"{path}/table")
    write_lines(lines, f"{path}/text")
    return spark.read.parquet(f"{path}/table")


def write_cluster_report(spark: SparkSession, root: str, model_id: int = 7001, out: str | None = None) -> DataFrame:
    """One text report: the model block, then every labelled point by point_id."""
    comps = M.valid_components(tb.models(spark, root).where(F.col("model_id") == model_id), tb.datasets(spark, root))
    block = model_lines(comps.select("model_id", "component", "weight", "mean", "sigma"), ["model_id"]).drop("model_id")
    lines = report_lines(block, assignment_lines(_labelled_for_model(spark, root, model_id)))
    path = out or fresh_folder(spark, "cluster_report")
    lines.write.mode("overwrite").parquet(f"{path}/table")
    write_report(lines, f"{path}/report.txt")
    return spark.read.parquet(f"{path}/table")


class CannotFit(ValueError):
    """The input allows no fit: too few points, or a component that collapsed."""


def cluster_lines(spark: SparkSession, lines: DataFrame, datasets_df: DataFrame, dataset_id: int, k: int,
                  output: str, order: int = 6, seed: int = 1, max_iter: int = 1000) -> DataFrame:
    """The whole clustering job on a point set's text lines.

    Reads the accepted lines (rejects go to ``<output>/quarantine``), fits
    a K-component mixture by EM, labels every point with the fitted model
    and writes the model table, the assignment text, the combined report
    and a summary with the iteration count and final log-likelihood, all
    replacing earlier output at ``output``.  Returns ``line_id, features,
    cluster``; on failure (too few points, K < 1, a collapsed component)
    raises without writing model or labels.
    """
    lines = lines.where(F.col("dataset_id") == dataset_id)
    accepted, rejected = PT.read_point_lines(lines, datasets_df)
    res = fit_points(accepted.select("line_id", "features"), k, seed, "line_id", FitSettings(order, max_iter, 0.0))
    if res is None:
        raise CannotFit(f"cannot fit {k} components: fewer points than components or K < 1")
    if res.status != "ok":
        raise CannotFit(f"fit failed: {res.message}")
    rejected.write.mode("overwrite").parquet(f"{output}/quarantine")
    labelled = label_with(accepted.select("line_id", "features"), res.model)
    model = model_table(spark, res.model)
    model.write.mode("overwrite").parquet(f"{output}/model")
    labelled.select("line_id", "features", "cluster").write.mode("overwrite").parquet(f"{output}/labels")
    stored = spark.read.parquet(f"{output}/labels")
    assign = assignment_lines(stored, "line_id")
    write_lines(assign, f"{output}/assignments")
    block = model_lines(
        model.select(F.lit(0).alias("_m"), "component", "weight", "mean", F.col("cov").alias("sigma")), ["_m"]
    ).drop("_m")
    report = report_lines(block, assign, "line_id")
    write_report(report, f"{output}/report.txt")
    spark.createDataFrame(
        [(int(res.iterations), float(res.log_likelihood), bool(res.converged))],
        "iterations int, log_likelihood double, converged boolean",
    ).write.mode("overwrite").json(f"{output}/summary")
    return stored


def cluster_text_file(spark: SparkSession, root: str, dataset_id: int = 101, k: int = 3, order: int = 6,
                      seed: int = 1, max_iter: int = 1000, output: str | None = None) -> DataFrame:
    """Cluster one point set's text lines end to end (see ``cluster_lines``)."""
    out = output or fresh_folder(spark, f"cluster_text/{dataset_id}")
    try:
        return cluster_lines(spark, tb.point_lines(spark, root), tb.datasets(spark, root), dataset_id, k, out,
                             order, seed, max_iter)
    except CannotFit as reason:
        logging.getLogger(__name__).warning("point set %s: %s", dataset_id, reason)
        return spark.createDataFrame([], "line_id long, features array<double>, cluster int")


def label_text_file_with_model(spark: SparkSession, root: str, dataset_id: int = 101, model_id: int = 7001,
                               output: str | None = None) -> DataFrame:
    """Label a point set's accepted lines with a stored model, no fitting."""
    ds = tb.datasets(spark, root)
    status = M.validate_models(tb.models(spark, root).where(F.col("model_id") == model_id), ds).collect()
    empty = spark.createDataFrame([], "line_id long, features array<double>, cluster int, log_likelihood double")
    if not status or status[0]["status"] != "ok" or status[0]["dataset_id"] != dataset_id:
        return empty
    out = output or fresh_folder(spark, f"label_text/{dataset_id}-{model_id}")
    lines = tb.point_lines(spark, root).where(F.col("dataset_id") == dataset_id)
    accepted, rejected = PT.read_point_lines(lines, ds)
    rejected.write.mode("overwrite").parquet(f"{out}/quarantine")
    mdl = tb.models(spark, root).where(F.col("model_id") == model_id)
    packed = M.packed_models(M.valid_components(mdl, ds)).drop("dim")
    scored = S.score_with_packed(accepted.withColumn("dim", F.size("features")), packed)
    result = scored.select("line_id", "features", "cluster", "log_likelihood")
    result.write.mode("overwrite").parquet(f"{out}/labels")
    stored = spark.read.parquet(f"{out}/labels")
    write_lines(assignment_lines(stored, "line_id"), f"{out}/assignments")
    return stored


def cluster_file(spark: SparkSession, path: str, k: int, output: str, order: int = 6, seed: int = 1,
                 sep: str = ",", max_iter: int = 1000) -> DataFrame:
    """Cluster a plain text file, one point a line, that no catalogue describes.

    The dimension is the most common number of tokens among lines that aren't
    blank, the smaller on a tie.  The rest is :func:`cluster_lines`, with
    the lines' numbers as ids.  Returns ``line_no``, ``features``, ``cluster``.
    """
    lines = numbered_lines(spark, path)
    words = PT.tokens(F.col("value"), F.lit(sep))
    sizes = lines.select(words.alias("t")).where("t <> array('')").groupBy(F.size("t").alias("d")).count()
    common = sizes.orderBy(F.desc("count"), "d").first()
    catalogue = spark.createDataFrame([(0, common["d"] if common else 1, sep)], "dataset_id long, dim int, delimiter string")
    lines = lines.select(
        F.col("line_no").alias("line_id"),
        F.lit(0).cast("long").alias("dataset_id"),
        F.lit(path).alias("file_name"),
        "line_no",
        "value",
        F.lit("1970-01-01").cast("timestamp_ntz").alias("loaded_at"),
    )
    labelled = cluster_lines(spark, lines, catalogue, 0, k, output, order, seed, max_iter)
    return labelled.withColumnRenamed("line_id", "line_no")


def import_report(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Bring a saved cluster report back as tables.

    Writes ``<output>/model`` (component, weight, mean, cov) and
    ``<output>/points``, replacing earlier ones.  Returns the points: ``line_no``,
    ``features``, the saved ``cluster``, and ``log_likelihood`` under the model.
    """
    model, points = read_report(spark, path)
    model_table(spark, model).write.mode("overwrite").parquet(f"{output}/model")
    points = points.withColumnRenamed("cluster", "saved")
    if model.k:
        points = score_under(points, model, ["line_no", "features", "saved"])
    else:
        points = points.withColumn("log_likelihood", F.lit(None).cast("double"))
    scored = points.select("line_no", "features", F.col("saved").alias("cluster"), "log_likelihood")
    scored.write.mode("overwrite").parquet(f"{output}/points")
    return spark.read.parquet(f"{output}/points")
