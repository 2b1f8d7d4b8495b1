"""Text export in the clustering job's layout.

A model block is a weights line, then per component a mean line and d
covariance rows; an assignment line is a point's coordinates followed by
its integer label.  Numbers are joined by ', ' and printed in a form
that parses back to exactly the same double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixwell.functions.ordering import number_rows
from mixwell.functions.vectors import join_numbers
from mixwell.plans.em import Mixture, model_rows
from mixwell.session import fresh_folder, join_parts


def model_table(spark: SparkSession, m: Mixture) -> DataFrame:
    """A fitted model as rows: component, weight, mean, cov."""
    return spark.createDataFrame(
        [(r["component"], r["weight"], r["mean"], r["cov"]) for r in model_rows(m)],
        "component int, weight double, mean array<double>, cov array<array<double>>",
    )


def model_lines(components: DataFrame, keys: list[str]) -> DataFrame:
    """Text lines of each model: ``keys..., line_no, line``.

    ``components`` holds keys, component, weight, mean and ``sigma`` (the
    d x d matrix).  Line 1 is the weights in component order; component c
    takes lines 2 + c (1 + d) for its mean and the following d for its
    covariance rows.
    """
    weights = components.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("component", "weight"))), lambda s: s["weight"]).alias("w")
    )
    wline = weights.select(*keys, F.lit(1).alias("line_no"), join_numbers(F.col("w")).alias("line"))
    d = F.size("mean")
    base = F.lit(2) + F.col("component") * (d + 1)
    mline = components.select(*keys, base.alias("line_no"), join_numbers(F.col("mean")).alias("line"))
    crows = components.select(*keys, base.alias("_b"), F.posexplode("sigma").alias("_i", "_row"))
    cline = crows.select(*keys, (F.col("_b") + 1 + F.col("_i")).alias("line_no"), join_numbers(F.col("_row")).alias("line"))
    return wline.unionByName(mline).unionByName(cline).withColumn("line_no", F.col("line_no").cast("int"))


def assignment_lines(labelled: DataFrame, id_col: str = "point_id") -> DataFrame:
    """``id, line``: coordinates then the integer cluster, joined by ', '."""
    line = F.concat_ws(", ", join_numbers(F.col("features")), F.col("cluster").cast("string"))
    return labelled.select(id_col, line.alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a ``line`` column as text files, replacing what is at ``path``."""
    lines.select("line").write.mode("overwrite").text(path)


def write_report(report: DataFrame, path: str) -> None:
    """Write the lines of a report, ordered by ``line_no``, as the single text file ``path``.

    Ranges of lines are sorted and written in parallel, then their files are
    joined.  An earlier file is replaced.
    """
    spark = report.sparkSession
    parts = fresh_folder(spark, "report_parts")
    report.orderBy("line_no").select("line").write.option("compression", "none").text(parts)
    join_parts(spark, parts, path)


def report_lines(model_block: DataFrame, assignments: DataFrame, id_col: str = "point_id") -> DataFrame:
    """The combined report: model block, then assignments by id, numbered.

    Line numbers of the assignment section continue after the model block
    in id order, numbered by a distributed range sort.
    """
    n_model = model_block.count()
    a = number_rows(assignments.select(id_col, "line"), [id_col], start=n_model + 1, name="line_no")
    m = model_block.select(F.col("line_no").cast("long"), "line")
    return m.unionByName(a.select(F.col("line_no").cast("long"), "line"))
