"""EM fitting jobs over the point feed and stored models."""

from __future__ import annotations

import hashlib
import json
from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixwell.functions.vectors import is_finite
from mixwell.operators import models as M
from mixwell.operators import points as P
from mixwell.operators import sampling as SM
from mixwell.plans.em import FitSettings, Mixture, fit_many
from mixwell.plans.fitting import (
    FIT_FIELDS,
    fit_frame,
    fit_points,
    fit_rows,
    history_frame,
    mixture_from_rows,
    sampled_starts,
)
from mixwell.plans.point_reports import daily_digests, row_digest
from mixwell.plans.state import VersionedTable
from mixwell.session import data_tag, fresh_folder, job_folder
from mixwell.sources import tables as tb


def _usable(spark: SparkSession, root: str) -> DataFrame:
    return P.usable_points(tb.points(spark, root), tb.datasets(spark, root), [])


def _dataset_points(spark: SparkSession, root: str, dataset_id: int) -> DataFrame:
    return _usable(spark, root).where(F.col("dataset_id") == dataset_id).select("point_id", "features")


def sample_points(spark: SparkSession, root: str, k: int = 3, seed: int = 1) -> DataFrame:
    """k hash-sampled usable points per point set."""
    return SM.sample_points(_usable(spark, root), k, seed)


def init_model(spark: SparkSession, root: str, k: int = 3, seed: int = 1) -> DataFrame:
    """EM starting model per point set, with a twin-mean warning flag."""
    return SM.init_model(_usable(spark, root), k, seed)


def run_fit(spark, root, dataset_id=101, k=3, order=6, seed=1, max_iter=1000, reg_covar=0.0):
    pts = _dataset_points(spark, root, dataset_id)
    return fit_points(pts, k, seed, "point_id", FitSettings(order, max_iter, reg_covar))


def fit_mixture(spark: SparkSession, root: str, dataset_id: int = 101, k: int = 3, order: int = 6,
                seed: int = 1, max_iter: int = 1000, reg_covar: float = 0.0) -> DataFrame:
    """Full-covariance mixture of one point set by EM from a hashed sample."""
    return fit_frame(spark, run_fit(spark, root, dataset_id, k, order, seed, max_iter, reg_covar))


def fit_incomplete(points: DataFrame, datasets: DataFrame, dataset_id: int = 101, k: int = 3, order: int = 6,
                   seed: int = 1, max_iter: int = 1000) -> DataFrame:
    """Mixture of a point set many of whose points lack some elements.

    Null, NaN and infinite elements are missing.  Every observed element counts,
    and the likelihood is that of the observed elements.  The start is sampled from
    complete points; points with nothing observed are left out.
    """
    latest = P.latest_rows(points, ["point_id", "dataset_id", "features"]).where(F.col("dataset_id") == dataset_id)
    sized = latest.join(tb.dims(datasets), "dataset_id").where(F.size("features") == F.col("dim"))
    known = F.transform("features", lambda x: F.when(is_finite(x), x).otherwise(float("nan")))
    seen = sized.select("point_id", known.alias("features")).where(F.exists("features", lambda x: ~F.isnan(x)))
    return fit_frame(points.sparkSession, fit_points(seen, k, seed, "point_id", FitSettings(order, max_iter)))


def fit_history(spark: SparkSession, root: str, dataset_id: int = 101, k: int = 3, order: int = 6,
                seed: int = 1, max_iter: int = 1000) -> DataFrame:
    """Log-likelihood and gain after every EM iteration of the fit."""
    return history_frame(spark, run_fit(spark, root, dataset_id, k, order, seed, max_iter))


def fit_regularised(spark: SparkSession, root: str, dataset_id: int = 104, k: int = 2,
                    reg_covar: float = 1e-6) -> DataFrame:
    """Fit with a ridge added to every new covariance (collinear points)."""
    return fit_mixture(spark, root, dataset_id, k, 6, 1, 200, reg_covar)


def stored_model(spark: SparkSession, root: str, model_id: int) -> tuple[Mixture | None, int | None]:
    """A valid stored model as (Mixture, dataset_id), or (None, None)."""
    comps = M.valid_components(tb.models(spark, root), tb.datasets(spark, root))
    rows = comps.where(F.col("model_id") == model_id).select("component", "weight", "mean", "sigma", "dataset_id").collect()
    if not rows:
        return None, None
    return mixture_from_rows([r.asDict() for r in rows]), int(rows[0]["dataset_id"])


def fit_from_model(spark: SparkSession, root: str, model_id: int = 7001, order: int = 6,
                   max_iter: int = 1000, reg_covar: float = 0.0) -> DataFrame:
    """Continue EM from a stored model on the usable points of its point set."""
    start, dataset_id = stored_model(spark, root, model_id)
    if start is None:
        return fit_frame(spark, None)
    pts = _dataset_points(spark, root, dataset_id)
    res = fit_points(pts, start.k, settings=FitSettings(order, max_iter, reg_covar), start=start)
    return fit_frame(spark, res)


def _seeded(spark, root, dataset_id, k, seeds, settings):
    """One fit per seed on the same points; the fits share every pass."""
    pts = _dataset_points(spark, root, dataset_id).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        seeds = [int(s) for s in seeds]
        per_seed = pts.withColumn("_key", F.explode(F.array(*[F.lit(s).cast("long") for s in seeds])))
        starts, _ = sampled_starts(per_seed, k, "_key", "point_id")
        grouped = pts.withColumn("_group", F.lit(0).cast("long"))
        return fit_many(grouped, starts, settings, groups={s: 0 for s in starts}) if starts else {}
    finally:
        pts.unpersist()


def best_of_seeds(results: dict):
    ok = [(k, r) for k, r in results.items() if r.status == "ok"]
    if not ok:
        return None, None
    best_key, best = None, None
    for key, r in sorted(ok):
        if best is None:
            best_key, best = key, r
            continue
        tol = 1e-9 * max(abs(r.log_likelihood), abs(best.log_likelihood))
        if r.log_likelihood > best.log_likelihood + tol:
            best_key, best = key, r
    return best_key, best


def fit_best_of_seeds(spark: SparkSession, root: str, dataset_id: int = 101, k: int = 3,
                      seeds=range(1, 9), order: int = 6, max_iter: int = 1000) -> DataFrame:
    """Restart from several seeds together; keep the highest final LL."""
    res = _seeded(spark, root, dataset_id, k, seeds, FitSettings(order, max_iter, 0.0))
    seed, best = best_of_seeds(res)
    schema = T.StructType([T.StructField("seed", T.LongType())] + FIT_FIELDS)
    rows = [] if best is None else [tuple([int(seed)] + [r[f.name] for f in FIT_FIELDS]) for r in fit_rows(best)]
    return spark.createDataFrame(rows, schema)


def fit_mixture_any_init(spark: SparkSession, root: str, dataset_id: int = 101, k: int = 3) -> DataFrame:
    """A good K-component fit: best of several seeds, run to an EM fixed point.

    The restarts use a much stricter stop (gain below 1e-12 of the first
    gain) so that one more EM step changes nothing that matters.
    """
    res = _seeded(spark, root, dataset_id, k, range(1, 9), FitSettings(12, 5000, 0.0))
    _, best = best_of_seeds(res)
    rows = [] if best is None else fit_rows(best)
    schema = T.StructType([f for f in FIT_FIELDS if f.name not in ("iterations", "converged")])
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)


PER_DATASET_SCHEMA = T.StructType(
    [T.StructField("dataset_id", T.LongType()), T.StructField("status", T.StringType())] + FIT_FIELDS
)


def fit_per_dataset(spark: SparkSession, root: str, k: int = 3, order: int = 6, seed: int = 1,
                    max_iter: int = 1000) -> DataFrame:
    """One independent fit per point set, all advancing in the same passes."""
    ds = tb.datasets(spark, root)
    u = P.usable_points(tb.points(spark, root), ds, []).select(
        F.col("dataset_id").alias("_key"), F.col("dataset_id").alias("_group"), "point_id", "features"
    )
    starts, _ = sampled_starts(u, k, seed, "point_id")
    res = fit_many(u, starts, FitSettings(order, max_iter, 0.0)) if starts else {}
    rows = []
    for (dataset_id,) in ds.select("dataset_id").collect():
        r = res.get(dataset_id)
        if dataset_id not in starts:
            rows.append((dataset_id, "too_few_points") + (None,) * len(FIT_FIELDS))
        elif r is None or r.status != "ok":
            rows.append((dataset_id, "failed") + (None,) * len(FIT_FIELDS))
        else:
            for x in fit_rows(r):
                rows.append((dataset_id, "ok") + tuple(x[f.name] for f in FIT_FIELDS))
    return spark.createDataFrame(rows, PER_DATASET_SCHEMA)


def labels_from_last_e_step(spark: SparkSession, root: str, dataset_id: int = 101, k: int = 3,
                                order: int = 6, seed: int = 1, max_iter: int = 1000) -> DataFrame:
    """Labels from the last E-step: under the model one update older than the result."""
    from mixwell.plans.labels import label_with

    res = run_fit(spark, root, dataset_id, k, order, seed, max_iter)
    pts = _dataset_points(spark, root, dataset_id)
    if res is None or res.status != "ok":
        return pts.limit(0).select("point_id", F.lit(0).alias("cluster"))
    model = res.previous if res.previous is not None else res.model
    return label_with(pts, model).select("point_id", "cluster")


def _model_json(m: Mixture) -> str:
    return json.dumps({"weights": m.weights.tolist(), "means": m.means.tolist(), "covs": m.covs.tolist()})


def _model_from_json(s: str) -> Mixture:
    o = json.loads(s)
    return Mixture(np.array(o["weights"]), np.array(o["means"]), np.array(o["covs"]))


STATE_SCHEMA = "iteration int, log_likelihood double, gain double, delta1 double, model string"


def resume_fit_after_stop(spark: SparkSession, root: str, dataset_id: int = 101, k: int = 3, order: int = 6,
                          seed: int = 1, max_iter: int = 1000, state_path: str | None = None,
                          stop_after: int | None = None) -> DataFrame:
    """EM that saves model, iteration and LL after every iteration and resumes.

    The state folder holds one committed version per iteration.  On start
    the last version gives theta_t, the history up to t and the first
    gain; the fit continues from there and ends with the same rows as an
    uninterrupted run.  When the points have changed it starts afresh.  ``stop_after`` simulates a stop after that many
    iterations (for tests).
    """
    name = f"resumable_fit/{data_tag(root)}/{dataset_id}-{k}-{order}-{seed}-{max_iter}"
    table = VersionedTable(spark, state_path or job_folder(spark, name))
    pts = _dataset_points(spark, root, dataset_id).withColumn("_key", F.lit(0).cast("long"))
    pts = pts.withColumn("_group", F.lit(0).cast("long"))
    resume = None
    digest = pts.agg(row_digest(pts)).first()[0]
    # A state that was saved for other points says nothing about these.
    latest = table.latest()
    last = table.read() if latest and latest[1].endswith(f"-{digest}") else None
    if last is not None:
        hist = sorted(last.collect(), key=lambda r: r["iteration"])
        if hist:
            t = hist[-1]["iteration"]
            resume = {0: {"t": t, "model": _model_from_json(hist[-1]["model"]),
                          "history": [(r["iteration"], r["log_likelihood"], r["gain"]) for r in hist],
                          "delta1": hist[-1]["delta1"]}}
    if resume is None:
        starts, _ = sampled_starts(pts, k, seed, "point_id")
        if 0 not in starts:
            return fit_frame(spark, None)
        start = starts[0]
    else:
        start = resume[0]["model"]
    saved = {"rows": [tuple(r) for r in (last.collect() if last is not None else [])]}

    class Stop(Exception):
        pass

    def save(key, t, ll, gain, model):
        rows = [r for r in saved["rows"] if r[0] != t]
        delta1 = gain if t == 1 else (rows[-1][3] if rows else None)
        rows.append((t, ll, gain, delta1, _model_json(model)))
        saved["rows"] = sorted(rows)
        table.write(spark.createDataFrame(saved["rows"], STATE_SCHEMA).coalesce(1), f"iter{t:06d}-{digest}")
        if stop_after is not None and t >= stop_after:
            raise Stop()

    try:
        res = fit_many(pts, {0: start}, FitSettings(order, max_iter, 0.0), on_iteration=save, resume=resume)[0]
    except Stop:
        return fit_frame(spark, None)
    return fit_frame(spark, res)


def row_validity(points: DataFrame) -> DataFrame:
    """Each feed row with the arrival days during which it is its point's current row.

    A row is current from its arrival day until the day its point_id next
    arrives (exclusive), so the usable points as of the end of day D are
    the usable rows with ``from_day <= D < to_day``.  The window runs per
    point_id, whose groups hold only a point's few deliveries.
    """
    w = Window.partitionBy("point_id").orderBy("arrived_at")
    return (
        points.withColumn("from_day", F.to_date("arrived_at"))
        .withColumn("to_day", F.to_date(F.lead("arrived_at").over(w)))
    )


def daily_warm_refit(spark: SparkSession, root: str, dataset_id: int = 101, k: int = 3, seed: int = 1,
                     order: int = 6, max_iter: int = 1000, state_path: str | None = None) -> DataFrame:
    """Refit after each arrival day, warm-starting from the previous day's model.

    The points as of each day come from one pass that dates every row's
    time as its point's current row; each day's fit then reads only the
    rows current at the end of that day.  Each finished day's model is
    committed to a versioned table tagged with the date; a restart skips
    finished days and continues from the last one's model.  Days whose input
    has changed since are fitted again, and only their newest models returned.
    """
    name = f"daily_refit/{data_tag(root)}/{dataset_id}-{k}-{seed}-{order}-{max_iter}"
    table = VersionedTable(spark, state_path or job_folder(spark, name))
    ds = tb.datasets(spark, root)
    dated = P.usability(row_validity(tb.points(spark, root)), ds.select("dataset_id", "dim"))
    dated = (
        dated.where(F.col("problem").isNull() & (F.col("dataset_id") == dataset_id))
        .select("point_id", "features", "from_day", "to_day")
        # Every day reads all partitions, so there are no more than cores.
        .coalesce(spark.sparkContext.defaultParallelism)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    seen, current = "", []
    schema = T.StructType([T.StructField("arrival_date", T.DateType())] + FIT_FIELDS)
    prev: Mixture | None = None
    try:
        for day, digest in daily_digests(tb.points(spark, root)):
            # A day is done only if it and all days before it had the same rows.
            seen = hashlib.sha1(f"{seen}/{day}/{digest}".encode()).hexdigest()[:16]
            tag = f"{day.isoformat()}-{seen}"
            done = table.read(tag)
            if done is not None:
                current.append(done)
                rows = done.collect()
                if rows:
                    prev = mixture_from_rows([r.asDict() for r in rows])
                continue
            d = F.lit(day)
            pts = dated.where((F.col("from_day") <= d) & (F.col("to_day").isNull() | (F.col("to_day") > d))).select(
                "point_id", "features"
            )
            if prev is None:
                res = fit_points(pts, k, seed, "point_id", FitSettings(order, max_iter, 0.0))
                if res is None:
                    continue
            else:
                res = fit_points(pts, k, settings=FitSettings(order, max_iter, 0.0), start=prev)
            if res.status != "ok":
                break
            rows = [tuple([day] + [r[f.name] for f in FIT_FIELDS]) for r in fit_rows(res)]
            table.write(spark.createDataFrame(rows, schema).coalesce(1), tag)
            current.append(table.read(tag))
            prev = res.model
    finally:
        dated.unpersist()
    return reduce(DataFrame.unionByName, current) if current else spark.createDataFrame([], schema)


def sample_gaussian(spark: SparkSession, root: str, model_id: int = 7001, component: int = 0,
                    n: int = 1_000_000, seed: int = 1) -> DataFrame:
    """n repeatable draws from one stored component's Gaussian."""
    m, _ = stored_model(spark, root, model_id)
    if m is None:
        return spark.createDataFrame([], "sample_id long, features array<double>")
    return SM.sample_gaussian(spark, n, m.means[component], m.covs[component], seed)


def sample_mixture(spark: SparkSession, root: str, model_id: int = 7001, n: int = 1_000_000,
                   seed: int = 1) -> DataFrame:
    """n repeatable draws from a stored mixture: component, then point."""
    m, _ = stored_model(spark, root, model_id)
    if m is None:
        return spark.createDataFrame([], "sample_id long, component int, features array<double>")
    return SM.sample_mixture(spark, n, m.weights, m.means, m.covs, seed)


def safe_relative_path(path: str, request_id) -> str:
    """A request's output folder kept inside the output root.

    Drops empty, '.' and '..' parts and shortens any part too long for a
    file system (keeping a hash of it), so every request writes its own
    folder under the root.
    """
    import hashlib

    parts = []
    for part in str(path or "").replace("\\", "/").split("/"):
        if part in ("", ".", ".."):
            continue
        if len(part) > 100:
            part = part[:60] + "-" + hashlib.sha1(part.encode("utf-8")).hexdigest()[:16]
        parts.append(part)
    return "/".join(parts) or f"request-{request_id}"


REQUEST_SCHEMA = T.StructType(
    [T.StructField("request_id", T.LongType()), T.StructField("status", T.StringType())] + FIT_FIELDS
)


def run_fit_requests(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Validate and run every submitted request; all fits share EM passes.

    Requests with equal arguments are fitted once.  Each ok request's
    model and labels are written under ``<output_root>/<output_path>``.
    """
    from mixwell.plans.labels import label_with
    from mixwell.sources.text_out import model_table

    reqs = tb.fit_requests(spark, root).collect()
    ds = tb.datasets(spark, root)
    known = {r["dataset_id"] for r in ds.select("dataset_id").collect()}
    mdl = tb.models(spark, root)
    status_df = M.validate_models(mdl, ds).collect()
    model_status = {r["model_id"]: (r["status"], r["dataset_id"], r["n_components"]) for r in status_df}
    # Read by the samples, the fits and the labels of every request.
    usable = P.usable_points(tb.points(spark, root), ds, []).persist(StorageLevel.MEMORY_AND_DISK)
    counts = {r["dataset_id"]: r["n"] for r in usable.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n")).collect()}

    status, plan = {}, {}
    for r in reqs:
        rid, dsid, kk = r["request_id"], r["dataset_id"], r["n_clusters"]
        init = r["init_model_id"]
        args = (dsid, kk, 6 if r["convergence_order"] is None else r["convergence_order"],
                1 if r["seed"] is None else r["seed"], 1000 if r["max_iter"] is None else r["max_iter"],
                0.0 if r["reg_covar"] is None else float(r["reg_covar"]), init)
        if dsid not in known:
            status[rid] = "unknown_dataset"
        elif kk is None or kk < 1:
            status[rid] = "bad_k"
        elif init is not None and (
            init not in model_status or model_status[init][0] != "ok" or model_status[init][1] != dsid
            or model_status[init][2] != kk
        ):
            status[rid] = "bad_init"
        elif counts.get(dsid, 0) < kk:
            status[rid] = "too_few_points"
        else:
            plan[rid] = args

    distinct = sorted(set(plan.values()), key=repr)
    key_of = {a: i for i, a in enumerate(distinct)}
    starts = {}
    sampled = [a for a in distinct if a[6] is None]
    pts = usable.select("dataset_id", "point_id", "features")
    for kk in sorted({a[1] for a in sampled}):
        fits = spark.createDataFrame(
            [(key_of[a], a[0], int(a[3])) for a in sampled if a[1] == kk], "_key long, dataset_id long, _seed long"
        )
        st, _ = sampled_starts(pts.join(fits, "dataset_id"), kk, "_seed", "point_id")
        starts.update(st)
    for a in distinct:
        if a[6] is not None:
            m, _ = stored_model(spark, root, a[6])
            starts[key_of[a]] = m
    settings = {key_of[a]: FitSettings(a[2], a[4], a[5]) for a in distinct}
    groups = {key_of[a]: a[0] for a in distinct}
    grouped = pts.withColumn("_group", F.col("dataset_id"))
    res = fit_many(grouped, starts, settings, groups=groups) if starts else {}

    rows = []
    out_root = output_root or fresh_folder(spark, "fit_requests")
    for r in reqs:
        rid = r["request_id"]
        if rid in status:
            rows.append((rid, status[rid]) + (None,) * len(FIT_FIELDS))
            continue
        fr = res.get(key_of[plan[rid]])
        if fr is None or fr.status != "ok":
            rows.append((rid, "failed") + (None,) * len(FIT_FIELDS))
            continue
        for x in fit_rows(fr):
            rows.append((rid, "ok") + tuple(x[f.name] for f in FIT_FIELDS))
        dest = f"{out_root}/{safe_relative_path(r['output_path'], rid)}"
        model_table(spark, fr.model).write.mode("overwrite").parquet(f"{dest}/model")
        pts = usable.where(F.col("dataset_id") == r["dataset_id"]).select("point_id", "features")
        label_with(pts, fr.model).select("point_id", "cluster").write.mode("overwrite").parquet(f"{dest}/labels")
    usable.unpersist()
    return spark.createDataFrame(rows, REQUEST_SCHEMA)
