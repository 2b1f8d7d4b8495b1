"""Reading delimited text files as point vectors."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixwell.sources.point_text import LINE_TRIM, NUMBER_PATTERN, tokens


def parse_points(value: Column, sep: str = ",", dim: int | None = None) -> Column:
    """A delimited text column as ARRAY<DOUBLE>, or null when not well formed.

    The line rules are those of the point files: trimmed lines, ',' or
    runs of blanks as separators, ASCII decimal tokens, finite values,
    and exactly ``dim`` tokens when ``dim`` is given.
    """
    body = F.regexp_replace(value, LINE_TRIM, "")
    toks = tokens(value, F.lit(sep))
    ok = (body != "") & F.forall(toks, lambda t: t.rlike(NUMBER_PATTERN))
    if dim is not None:
        ok = ok & (F.size(toks) == dim)
    vals = F.transform(toks, lambda t: t.try_cast("double"))
    finite = F.forall(vals, lambda v: v.isNotNull() & (F.abs(v) < F.lit(float("inf"))))
    return F.when(ok, F.when(finite, vals))


def read_points(spark: SparkSession, path: str, sep: str = ",", dim: int | None = None,
                keep: bool = True) -> DataFrame:
    """Scan text files into ``line_id, value, features`` (features null when rejected).

    ``line_id`` is unique per line (file split and position).  With
    ``keep`` the parsed table is persisted, memory first and spilling to
    disk, because fitting reads it once per EM pass.
    """
    df = spark.read.text(path).select(F.monotonically_increasing_id().alias("line_id"), "value")
    df = df.withColumn("features", parse_points(F.col("value"), sep, dim))
    return df.persist(StorageLevel.MEMORY_AND_DISK) if keep else df
