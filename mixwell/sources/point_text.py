"""Parsing delimited text lines into point vectors, with reasons for rejects.

Rules for one line of a point set with delimiter ``sep`` and dimension d:

* strip leading and trailing spaces, tabs and carriage returns; nothing
  left is ``blank``;
* split on every comma (``,``) or on every run of spaces or tabs (`` ``);
  a count other than d is ``wrong_count`` (a trailing comma adds an
  empty token);
* each token, trimmed of spaces and tabs, must be an ASCII decimal:
  optional sign, digits with optional fraction (or a bare fraction), and
  an optional exponent; anything else (nan, inf, 1d, hex, Unicode minus
  or digits, a byte-order mark) is ``bad_token``;
* a value that rounds to infinity (such as 1e999) is ``non_finite``.

A line of a point set missing from the catalogue is ``unknown_dataset``.
All of this is column expressions: the text never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# The accepted form of one number token.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
LINE_TRIM = r"^[ \t\r]+|[ \t\r]+\z"
TOKEN_TRIM = r"^[ \t]+|[ \t]+\z"
RUN_OF_BLANKS = r"[ \t]+"

LINE_COLUMNS = ["line_id", "dataset_id", "file_name", "line_no", "value", "loaded_at"]


def tokens(value, sep):
    """The line's tokens under its point set's delimiter (trimmed)."""
    body = F.regexp_replace(value, LINE_TRIM, "")
    parts = F.when(sep == F.lit(","), F.split(body, ",", -1)).otherwise(F.split(body, RUN_OF_BLANKS, -1))
    return F.transform(parts, lambda t: F.regexp_replace(t, TOKEN_TRIM, ""))


def classify(lines: DataFrame, datasets_df: DataFrame) -> DataFrame:
    """Add ``features`` (null when rejected) and ``reason`` (null when accepted)."""
    cat = datasets_df.select("dataset_id", F.col("dim").cast("int").alias("_dim"), F.col("delimiter").alias("_sep"))
    j = lines.join(cat, "dataset_id", "left")
    body = F.regexp_replace(F.col("value"), LINE_TRIM, "")
    toks = tokens(F.col("value"), F.col("_sep"))
    j = j.withColumn("_toks", F.when(F.col("_dim").isNotNull() & (body != ""), toks))
    well_formed = F.forall("_toks", lambda t: t.rlike(NUMBER_PATTERN))
    j = j.withColumn(
        "_vals",
        F.when(
            (F.size("_toks") == F.col("_dim")) & well_formed,
            F.transform("_toks", lambda t: t.try_cast("double")),
        ),
    )
    finite = F.forall("_vals", lambda v: v.isNotNull() & (F.abs(v) < F.lit(float("inf"))))
    reason = (
        F.when(F.col("_dim").isNull(), F.lit("unknown_dataset"))
        .when(body == "", F.lit("blank"))
        .when(F.size("_toks") != F.col("_dim"), F.lit("wrong_count"))
        .when(~well_formed, F.lit("bad_token"))
        .when(~finite, F.lit("non_finite"))
    )
    j = j.withColumn("reason", reason)
    return j.withColumn("features", F.when(F.col("reason").isNull(), F.col("_vals"))).drop("_toks", "_vals", "_dim", "_sep")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per line_id (rows equal in line_id are copies)."""
    return lines.select(*LINE_COLUMNS).dropDuplicates(["line_id"])


def latest_loads(lines: DataFrame) -> DataFrame:
    """Only the lines of each file's latest load.

    The latest load time per file is a small aggregate, joined back to the
    lines with a size-checked broadcast, so a file with very many lines
    never lands whole in one task.
    """
    last = lines.groupBy("file_name").agg(F.max("loaded_at").alias("_last"))
    j = lines.join(last, "file_name")
    return j.where(F.col("loaded_at") == F.col("_last")).drop("_last")


def parse_point_text(lines: DataFrame, datasets_df: DataFrame) -> DataFrame:
    """Every line (all loads) with its parsed vector, or null when rejected."""
    return classify(distinct_lines(lines), datasets_df).select("line_id", "features")


def read_point_lines(lines: DataFrame, datasets_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted points, quarantined lines) of each file's latest load."""
    c = classify(latest_loads(distinct_lines(lines)), datasets_df)
    accepted = c.where(F.col("reason").isNull()).select("line_id", "dataset_id", "file_name", "line_no", "features")
    rejected = c.where(F.col("reason").isNotNull()).select(
        "line_id", "dataset_id", "file_name", "line_no", "value", "reason"
    )
    return accepted, rejected


def file_load_report(lines: DataFrame, datasets_df: DataFrame) -> DataFrame:
    """Per (file, load): line counts by outcome and whether it was superseded."""
    c = classify(distinct_lines(lines), datasets_df)
    per = c.groupBy("file_name", "loaded_at").agg(
        F.min("dataset_id").alias("dataset_id"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_accepted"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_rejected"),
        *[
            F.count(F.when(F.col("reason") == r, 1)).alias(f"n_{r}")
            for r in ["unknown_dataset", "blank", "wrong_count", "bad_token", "non_finite"]
        ],
    )
    last = per.groupBy("file_name").agg(F.max("loaded_at").alias("_last"))
    return per.join(last, "file_name").withColumn("superseded", F.col("loaded_at") < F.col("_last")).drop("_last")
