"""Mixture scoring of wide vectors in Arrow batches.

Spark SQL higher-order functions are interpreted per element, which is
fine for a few dimensions but costs d^2 lambda calls per point and
component for wide vectors.  For models of at least ``WIDE_DIM``
dimensions the points are scored with numpy matrix products inside
``mapInArrow``; the factored models (bounded in size, checked before
use) travel with the task closure.  Points are never shuffled.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixwell.session import ship_package

WIDE_DIM = 12
# Largest total of model numbers (sum of K d^2) shipped with the tasks.
WIDE_MAX_MODEL_VALUES = 5_000_000

OUT_FIELDS = [
    T.StructField("model_id", T.LongType()),
    T.StructField("responsibilities", T.ArrayType(T.DoubleType())),
    T.StructField("log_likelihood", T.DoubleType()),
    T.StructField("cluster", T.IntegerType()),
]


def fits_in_tasks(models: dict) -> bool:
    return sum(m.k * m.d * m.d for _, m in models.values()) <= WIDE_MAX_MODEL_VALUES


def _make_scorer(by_dataset: dict, pass_cols: list[str]):
    import pyarrow as pa

    from mixwell.plans.em import arrow_vectors, gather_rows, mixture_scores

    def run(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            ds = np.asarray(batch.column("dataset_id"), dtype=np.int64)
            offsets, lens, values = arrow_vectors(batch)
            for dsid in np.unique(ds):
                fits = by_dataset.get(int(dsid))
                if not fits:
                    continue
                rows = np.nonzero(ds == dsid)[0]
                d = fits[0][1]["d"]
                rows = rows[lens[rows] == d]
                if rows.size == 0:
                    continue
                x = gather_rows(offsets, values, rows, d)
                idx = pa.array(rows)
                passed = [batch.column(c).take(idx) for c in pass_cols]
                for model_id, fac in fits:
                    ll, r, lt = mixture_scores(x, fac)
                    label = np.argmax(lt, axis=1).astype(np.int32)
                    resp = pa.FixedSizeListArray.from_arrays(pa.array(r.ravel()), fac["k"]).cast(pa.list_(pa.float64()))
                    yield pa.RecordBatch.from_arrays(
                        passed + [pa.array(np.full(rows.size, model_id, dtype=np.int64)), resp, pa.array(ll), pa.array(label)],
                        names=pass_cols + ["model_id", "responsibilities", "log_likelihood", "cluster"],
                    )

    return run


def score_wide(points: DataFrame, models: dict, pass_cols: list[str]) -> DataFrame:
    """Score ``points`` (dataset_id, features, pass_cols...) under ``models``.

    ``models`` maps model_id to (dataset_id, Mixture).  Returns pass_cols,
    model_id, responsibilities, log_likelihood and cluster.
    """
    from mixwell.plans.em import factor_mixture

    ship_package(points.sparkSession)
    by_dataset: dict = {}
    for mid, (dsid, m) in sorted(models.items()):
        by_dataset.setdefault(int(dsid), []).append((int(mid), factor_mixture(m)))
    cols = list(dict.fromkeys(["dataset_id", "features"] + pass_cols))
    src = points.where(F.col("dataset_id").isin(list(by_dataset))).select(*cols)
    in_fields = {f.name: f for f in src.schema.fields}
    schema = T.StructType([in_fields[c] for c in pass_cols] + OUT_FIELDS)
    return src.mapInArrow(_make_scorer(by_dataset, pass_cols), schema)


def score_under(points: DataFrame, model, keep: list[str]) -> DataFrame:
    """``keep``, responsibilities, log_likelihood and cluster of every point under one ``Mixture``."""
    src = points.select(*keep, *(["features"] if "features" not in keep else [])).withColumn("dataset_id", F.lit(0).cast("long"))
    return score_wide(src, {0: (0, model)}, keep).drop("model_id")
