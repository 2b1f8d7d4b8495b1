"""Consecutive numbering of a sorted DataFrame without a single-task window."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order_cols: list[str], start: int = 1, name: str = "row_no") -> DataFrame:
    """Add consecutive numbers in ``order_cols`` order, distributed.

    Rows are range-partitioned and sorted within partitions; the driver
    receives one (partition, count) pair per partition, turns them into
    offsets, and every row gets offset + position.  No task ever holds
    more than its own range.  ``order_cols`` should identify rows uniquely.
    """
    spark = df.sparkSession
    n = max(spark.sparkContext.defaultParallelism, 1)
    s = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_p", F.spark_partition_id())
        .withColumn("_m", F.monotonically_increasing_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    counts = sorted(
        (r["_p"], r["c"], r["m0"]) for r in s.groupBy("_p").agg(F.count(F.lit(1)).alias("c"), F.min("_m").alias("m0")).collect()
    )
    offsets, acc = [], start
    for p, c, m0 in counts:
        offsets.append((p, acc, m0))
        acc += c
    off = spark.createDataFrame(offsets or [(0, start, 0)], "_p int, _off long, _m0 long")
    return s.join(F.broadcast(off), "_p").withColumn(name, F.col("_off") + F.col("_m") - F.col("_m0")).drop(
        "_p", "_m", "_off", "_m0"
    )
