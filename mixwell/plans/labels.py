"""Labelling points with a model held on the driver (e.g. a fresh fit)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixwell.plans.em import Mixture, factor_mixture
from mixwell.operators.scoring import score_with_packed

PACKED_SCHEMA = T.StructType(
    [
        T.StructField("_mk", T.IntegerType()),
        T.StructField("model_id", T.LongType()),
        T.StructField("dim", T.IntegerType()),
        T.StructField(
            "comps",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("component", T.IntegerType()),
                        T.StructField("log_weight", T.DoubleType()),
                        T.StructField("mean", T.ArrayType(T.DoubleType())),
                        T.StructField("evecs", T.ArrayType(T.ArrayType(T.DoubleType()))),
                        T.StructField("inv_evals", T.ArrayType(T.DoubleType())),
                        T.StructField("log_pdet", T.DoubleType()),
                    ]
                )
            ),
        ),
    ]
)


def packed_frame(spark, m: Mixture, model_id: int = 0) -> DataFrame:
    """A one-row packed model table for ``score_with_packed``."""
    fac = factor_mixture(m)
    comps = [
        (j, float(c["log_weight"]), [float(v) for v in c["mean"]], [[float(v) for v in r] for r in c["evecs"]],
         [float(v) for v in c["inv_evals"]], float(c["log_pdet"]))
        for j, c in enumerate(fac["comps"])
    ]
    return spark.createDataFrame([(0, int(model_id), m.d, comps)], PACKED_SCHEMA)


def label_with(points: DataFrame, m: Mixture) -> DataFrame:
    """Add responsibilities, log_likelihood and cluster under model ``m``."""
    packed = packed_frame(points.sparkSession, m)
    return score_with_packed(points.withColumn("_mk", F.lit(0)), packed, "_mk").drop("_mk", "model_id", "dim")
