"""Reading text files whose line numbers matter, and saved cluster reports among them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixwell.plans.em import Mixture
from mixwell.session import fresh_folder


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_no`` (from 1) and ``value`` of every line of a text file or folder.

    Only a line feed ends a line, and every line counts, blank ones too.  The
    files of a folder follow each other in the order of their names.

    Large files are read in splits.  Each line is stored with its split and its
    position there; the lines before a split are the sum over earlier ones.  So
    numbers don't depend on how a file is split, and no task reads all lines.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"),
    )
    stored = fresh_folder(spark, "numbered_lines")
    lines.write.parquet(stored)
    lines = spark.read.schema(lines.schema).parquet(stored)
    # One row for each split: few enough for one window.
    earlier = Window.orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "start").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    number = (F.col("before") + F.col("at") - F.col("first") + 1).alias("line_no")
    return lines.join(splits, ["file", "start"]).select(number, "value")


def read_report(spark: SparkSession, path: str) -> tuple[Mixture, DataFrame]:
    """The model and the labelled points of a cluster report in the text layout.

    Line 1 holds the K weights.  Each component follows with a line for its mean
    and one for each row of its covariance.  All later lines are points: their
    coordinates and the label, as saved.  Numbers are separated by commas, with or
    without spaces.  Returns the points as ``line_no``, ``features``, ``cluster``.
    The report of a model that could not be used is empty, and so is the result.
    """
    lines = numbered_lines(spark, path).select(
        "line_no", F.transform(F.split("value", ","), lambda t: F.trim(t).cast("double")).alias("numbers")
    )
    head = [r["numbers"] for r in lines.where("line_no <= 2").orderBy("line_no").collect()]
    if not head:
        return Mixture(np.zeros(0), np.zeros((0, 0)), np.zeros((0, 0, 0))), lines.selectExpr("line_no", "numbers as features", "0 as cluster")
    if len(head) < 2:
        raise ValueError(f"no model at the beginning of {path}")
    k, d = len(head[0]), len(head[1])
    size = 1 + k * (1 + d)
    block = [r["numbers"] for r in lines.where(F.col("line_no").between(2, size)).orderBy("line_no").collect()]
    if len(block) < size - 1 or any(len(row) != d for row in block):
        raise ValueError(f"the model of {k} components in {d} dimensions is not complete in {path}")
    rows = np.array(block, dtype=float).reshape(k, 1 + d, d)
    points = lines.where(F.col("line_no") > size).select(
        "line_no", F.slice("numbers", 1, d).alias("features"), F.get("numbers", F.lit(d)).cast("int").alias("cluster")
    )
    return Mixture(np.array(head[0], dtype=float), rows[:, 0], rows[:, 1:]), points
