"""Expectation-maximisation for full-covariance Gaussian mixtures.

The points stay in a persisted DataFrame; the driver holds only each
fit's model (K weights, K means, K covariance matrices).  One EM pass is
one Spark job: every task scores its rows under the current model with
numpy (Arrow batches through ``mapInPandas``), folds responsibilities into
per-component sums S0 = sum r, S1 = sum r (x - mu_k), S2 = sum r (x - mu_k)(x - mu_k)^T
around the current means, and emits one small row per sum element.  Spark
adds those up per (fit, element), and only K (1 + d + d^2) + 2 numbers per
fit return to the driver.  Many independent fits (one per point set, seed
or request) advance together in the same pass, keyed by ``_key``.

The pass over theta_t gives both LL_t and theta_{t+1}, so a fit of T
iterations costs T + 1 passes.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass, field

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixwell.functions import linalg
from mixwell.operators.imputation import given_observed, same_gaps
from mixwell.session import ship_package

LN_2PI = math.log(2.0 * math.pi)


class FitError(Exception):
    """A fit that cannot continue (empty or collapsed component)."""


@dataclass
class Mixture:
    weights: np.ndarray
    means: np.ndarray
    covs: np.ndarray

    @property
    def k(self) -> int:
        return int(self.weights.shape[0])

    @property
    def d(self) -> int:
        return int(self.means.shape[1])


@dataclass
class FitSettings:
    order: int = 6
    max_iter: int = 1000
    reg_covar: float = 0.0


@dataclass
class FitResult:
    key: object
    status: str
    model: Mixture | None = None
    previous: Mixture | None = None
    iterations: int | None = None
    log_likelihood: float | None = None
    converged: bool | None = None
    #: Points of each component, by the labels that the model gives.
    sizes: list[int] | None = None
    history: list = field(default_factory=list)
    message: str = ""


def factor_mixture(m: Mixture) -> dict:
    """Scoring factors of a model (done on the driver).

    The kept eigenvectors of all components, each over the root of its
    eigenvalue, stand side by side in one d x R matrix, R being the sum of
    the ranks.  One product with it gives every point's coordinates under
    every component, whether the covariances are singular or not.
    """
    comps, factors, offsets, const = [], [], [], []
    # Points are shifted to the middle of the model, so that large coordinates keep their precision.
    shift = m.weights @ m.means / m.weights.sum()
    for k in range(m.k):
        f = linalg.factor(m.covs[k])
        w = float(m.weights[k])
        comp = {
            "log_weight": math.log(w) if w > 0 else -math.inf,
            "mean": m.means[k].astype(float),
            "evecs": np.asarray(f["evecs"], dtype=float).reshape(f["rank"], m.d),
            "inv_evals": 1.0 / np.asarray(f["evals"], dtype=float),
            "log_pdet": f["log_pdet"],
        }
        comps.append(comp)
        factors.append(comp["evecs"].T * np.sqrt(comp["inv_evals"]))
        offsets.append((comp["mean"] - shift) @ factors[-1])
        const.append(comp["log_weight"] - 0.5 * (m.d * LN_2PI + comp["log_pdet"]))
    ranks = [f.shape[1] for f in factors]
    return {
        "d": m.d,
        "k": m.k,
        "comps": comps,
        "shift": shift,
        "factor": np.hstack(factors),
        "offset": np.concatenate(offsets),
        "owner": np.repeat(np.eye(m.k), ranks, axis=0),
        "const": np.array(const),
        "mixture": (m.weights, m.means, m.covs),
    }


def log_terms(x: np.ndarray, fac: dict) -> np.ndarray:
    """l_ik = ln w_k + ln N(x_i; mu_k, Sigma_k) under the pseudo-inverse."""
    z = (x - fac["shift"]) @ fac["factor"] - fac["offset"]
    return fac["const"] - 0.5 * (z * z) @ fac["owner"]


def mixture_scores(x: np.ndarray, fac: dict):
    """Per-point log-likelihood and responsibilities (log-sum-exp)."""
    lt = log_terms(x, fac)
    mx = lt.max(axis=1)
    ll = mx + np.log(np.exp(lt - mx[:, None]).sum(axis=1))
    r = np.exp(lt - ll[:, None])
    return ll, r, lt


def incomplete_scores(x: np.ndarray, missing: np.ndarray, fac: dict):
    """As ``mixture_scores``, from the observed elements alone.

    Also returns the expected ``missing`` elements and their covariance under each component.
    """
    lt, fills, spread = given_observed(x, missing, *fac["mixture"])
    mx = lt.max(axis=1)
    ll = mx + np.log(np.exp(lt - mx[:, None]).sum(axis=1))
    return ll, np.exp(lt - ll[:, None]), lt, fills, spread


PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("_key", T.LongType()),
        T.StructField("_sums", T.ArrayType(T.DoubleType())),
    ]
)

# Per-task sums are added on the driver when there are at most this many
# numbers in all; beyond it Spark adds them element by element first.
DRIVER_REDUCE_MAX_VALUES = 2_000_000
# Largest total of model numbers (sum of K d^2 over fits) sent with the
# tasks of one pass; more fits than this take several passes.
PASS_MAX_MODEL_VALUES = 20_000_000


def arrow_vectors(batch, column: str = "features"):
    """(offsets, lengths, values) of a list<double> column, without copies."""
    arr = batch.column(column)
    offsets = np.asarray(arr.offsets)
    values = np.asarray(arr.values, dtype=float)
    return offsets, np.diff(offsets), values


def gather_rows(offsets, values, rows: np.ndarray, d: int) -> np.ndarray:
    """The (len(rows), d) matrix of the given rows' vectors."""
    return values[offsets[rows][:, None] + np.arange(d)[None, :]]


# Points per packed block in the cached EM input.
BLOCK_ROWS = 4096
# Numbers of points in a task, at least, where a pass needs fewer tasks than there are cores.
TASK_VALUES = 1 << 18

BLOCK_SCHEMA = T.StructType(
    [
        T.StructField("_group", T.LongType()),
        T.StructField("_n", T.IntegerType()),
        T.StructField("_d", T.IntegerType()),
        T.StructField("_block", T.BinaryType()),
    ]
)


def _pack_blocks(batches):
    """Pack each group's vectors into row-major float64 blocks.

    EM reads its input once per iteration; moving a few large binary rows
    per task to Python instead of one row per point removes the per-row
    conversion cost from every pass.
    """
    import pyarrow as pa

    for batch in batches:
        if batch.num_rows == 0:
            continue
        groups = np.asarray(batch.column("_group"), dtype=np.int64)
        offsets, lens, values = arrow_vectors(batch)
        out_g, out_n, out_d, out_b = [], [], [], []
        for grp in np.unique(groups):
            rows_g = np.nonzero(groups == grp)[0]
            for d in np.unique(lens[rows_g]):
                rows = rows_g[lens[rows_g] == d]
                for start in range(0, rows.size, BLOCK_ROWS):
                    part = rows[start : start + BLOCK_ROWS]
                    x = gather_rows(offsets, values, part, int(d))
                    out_g.append(int(grp))
                    out_n.append(int(part.size))
                    out_d.append(int(d))
                    out_b.append(np.ascontiguousarray(x, dtype=np.float64).tobytes())
        if out_g:
            yield pa.RecordBatch.from_arrays(
                [pa.array(out_g, pa.int64()), pa.array(out_n, pa.int32()), pa.array(out_d, pa.int32()),
                 pa.array(out_b, pa.binary())],
                names=["_group", "_n", "_d", "_block"],
            )


def block_matrices(rows):
    """(group, points matrix) of packed rows."""
    for group, n, d, block in rows:
        yield int(group), np.frombuffer(block, dtype=np.float64).reshape(n, d)


def group_matrices(batch):
    """(group, points matrix) pieces of a batch with one row per point."""
    groups = np.asarray(batch.column("_group"), dtype=np.int64)
    offsets, lens, values = arrow_vectors(batch)
    for grp in np.unique(groups):
        rows_g = np.nonzero(groups == grp)[0]
        for d in np.unique(lens[rows_g]):
            rows = rows_g[lens[rows_g] == d]
            yield int(grp), gather_rows(offsets, values, rows, int(d))


def _fold_fn(by_group: dict, hard: bool = False):
    """Task function: fold (group, points matrix) pieces into EM sums, one vector per fit.

    ``by_group`` maps a point group to the fits that use it, so fits that
    share points (seeds, requests on one point set) share the scan and the
    batch instead of copying rows.  With ``hard`` the moments use one-hot
    weights of the most likely component instead of responsibilities.

    NaN marks a missing element.  It counts with its expected value given the
    observed ones, and its remaining variance is added to the second moments.
    """
    def fold(matrices):
        acc: dict = {}
        for grp, x in matrices:
            fits = by_group.get(grp)
            if not fits or x.shape[1] != fits[0][1]["d"] or x.shape[0] == 0:
                continue
            pieces = [(x[rows], gaps) for rows, gaps in same_gaps(x)] if np.isnan(x).any() else [(x, None)]
            for (x, gaps), (key, fac) in itertools.product(pieces, fits):
                k, d = fac["k"], fac["d"]
                if gaps is None or not gaps.any():
                    gaps = None
                    ll, r, lt = mixture_scores(x, fac)
                else:
                    ll, r, lt, fills, spread = incomplete_scores(x, gaps, fac)
                label = np.argmax(lt, axis=1)
                if hard:
                    r = np.zeros_like(r)
                    r[np.arange(len(label)), label] = 1.0
                a = acc.get(key)
                if a is None:
                    a = acc[key] = [0.0, 0.0, np.zeros(k), np.zeros((k, d)), np.zeros((k, d, d)), np.zeros(k)]
                a[0] += x.shape[0]
                a[1] += float(ll.sum())
                a[5] += np.bincount(label, minlength=k)
                for j, c in enumerate(fac["comps"]):
                    y = x - c["mean"]
                    rj = r[:, j]
                    if gaps is not None:
                        y[:, gaps] = fills[j] - c["mean"][gaps]
                        a[4][j][np.ix_(gaps, gaps)] += rj.sum() * spread[j]
                    a[2][j] += rj.sum()
                    a[3][j] += rj @ y
                    a[4][j] += (y * rj[:, None]).T @ y
        for key, a in acc.items():
            yield key, np.concatenate([[a[0], a[1]], a[2], a[3].ravel(), a[4].ravel(), a[5]])

    return fold


def _arrow_fold_fn(by_group: dict, hard: bool = False):
    """The fold over Arrow batches; vectors are read straight from their buffers."""
    import pyarrow as pa

    fold = _fold_fn(by_group, hard)

    def run(batches):
        sums = list(fold(piece for batch in batches if batch.num_rows for piece in group_matrices(batch)))
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in sums], pa.int64()), pa.array([v.tolist() for _, v in sums], type=pa.list_(pa.float64()))],
                names=["_key", "_sums"],
            )

    return run


def em_pass(points: DataFrame | RDD, models: dict, groups: dict | None = None, hard: bool = False) -> dict:
    """One pass: for each fit key, (n, LL of the model, S0, S1, S2, n_hard).

    ``points`` has ``_group, features``; ``groups`` maps each fit key to
    its point group (the key itself when omitted).  S0, S1 and S2 use
    responsibilities, or hard one-hot weights with ``hard``.  Passes that
    are repeated take an RDD of packed rows (see ``packed_rows``).
    """
    total = sum(m.k * m.d * m.d for m in models.values())
    if total > PASS_MAX_MODEL_VALUES and len(models) > 1:
        keys = list(models)
        halves = (keys[: len(keys) // 2], keys[len(keys) // 2 :])
        parts = [em_pass(points, {k: models[k] for k in half}, groups, hard) for half in halves]
        return parts[0] | parts[1]
    by_group: dict = {}
    for key, m in models.items():
        grp = int(groups[key]) if groups else int(key)
        by_group.setdefault(grp, []).append((int(key), factor_mixture(m)))
    sizes = {int(k): 2 + 2 * m.k + m.k * m.d + m.k * m.d * m.d for k, m in models.items()}
    got: dict = {}
    if isinstance(points, RDD):
        fold = _fold_fn(by_group, hard)
        partial = points.mapPartitions(lambda rows: fold(block_matrices(rows)))
        if points.getNumPartitions() * sum(sizes.values()) > DRIVER_REDUCE_MAX_VALUES:
            partial = partial.reduceByKey(np.add)
        for key, v in partial.collect():
            got[key] = v if key not in got else got[key] + v
    else:
        ship_package(points.sparkSession)
        src = points.where(F.col("_group").isin(list(by_group))).select("_group", "features")
        partial = src.mapInArrow(_arrow_fold_fn(by_group, hard), PARTIAL_SCHEMA)
        e = partial.select("_key", F.posexplode("_sums").alias("_pos", "_v"))
        for row in e.groupBy("_key", "_pos").agg(F.sum("_v").alias("_v")).collect():
            key = int(row["_key"])
            if key not in got:
                got[key] = np.zeros(sizes[key])
            got[key][int(row["_pos"])] = float(row["_v"])
    out = {}
    for key, m in models.items():
        k, d = m.k, m.d
        size = sizes[int(key)]
        flat = got.get(int(key), np.zeros(size))
        out[key] = {
            "n": int(round(flat[0])),
            "ll": float(flat[1]),
            "s0": flat[2 : 2 + k],
            "s1": flat[2 + k : 2 + k + k * d].reshape(k, d),
            "s2": flat[2 + k + k * d : 2 + k + k * d + k * d * d].reshape(k, d, d),
            "n_hard": flat[2 + k + k * d + k * d * d :],
        }
    return out


def m_step(m: Mixture, s: dict, reg_covar: float = 0.0) -> Mixture:
    """New weights, means and covariances from the pass sums around old means."""
    n = s["n"]
    k, d = m.k, m.d
    means = np.empty((k, d))
    covs = np.empty((k, d, d))
    for j in range(k):
        s0 = s["s0"][j]
        if not s0 > 0:
            raise FitError(f"component {j} has zero total responsibility")
        delta = s["s1"][j] / s0
        means[j] = m.means[j] + delta
        c = s["s2"][j] / s0 - np.outer(delta, delta)
        c = 0.5 * (c + c.T)
        if reg_covar:
            c = c + reg_covar * np.eye(d)
        if not np.all(np.isfinite(c)):
            raise FitError(f"component {j} has a non-finite covariance")
        # What is left of equal points is the rounding of the subtracted terms.
        scale = max(np.max(np.abs(s["s2"][j])) / s0, np.max(delta * delta))
        if np.max(np.abs(c)) <= 8 * np.finfo(float).eps * scale:
            raise FitError(f"component {j} has an all-zero covariance")
        covs[j] = c
    return Mixture(weights=s["s0"] / n, means=means, covs=covs)


def prepare_points(points: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Persist the ``_group, features`` rows reused by every pass, packed.

    Every core gets one partition: tables written as one row group are spread,
    and the many small partitions that a shuffle leaves are joined, since each
    pass starts a task for every one of them.  Each task's points are then
    packed into blocks of BLOCK_ROWS vectors per group.
    """
    sc = points.sparkSession.sparkContext
    want = min_partitions or sc.defaultParallelism
    df = points.select(F.col("_group").cast("long").alias("_group"), "features")
    found = df.rdd.getNumPartitions()
    if found != want:
        df = df.repartition(want) if found < want else df.coalesce(want)
    ship_package(points.sparkSession)
    return df.mapInArrow(_pack_blocks, BLOCK_SCHEMA).persist(StorageLevel.MEMORY_AND_DISK)


def packed_rows(cached: DataFrame) -> RDD:
    """The rows of ``prepare_points`` for repeated passes.

    A pass over an RDD is a bare job: no query is planned for it.  Few points
    are shared out among few tasks, since starting these would take longest.
    """
    values = cached.agg(F.sum(F.col("_n").cast("long") * F.col("_d"))).first()[0] or 0
    return cached.rdd.map(tuple).coalesce(max(1, math.ceil(values / TASK_VALUES)))


def fit_many(
    points: DataFrame,
    starts: dict,
    settings: dict | FitSettings | None = None,
    on_iteration=None,
    resume: dict | None = None,
    groups: dict | None = None,
) -> dict:
    """Run EM for every key of ``starts`` on the rows of its point group.

    ``points`` has ``_group, features``; ``groups`` maps a fit key to its
    group (by default the key is the group).

    ``settings`` is one FitSettings for all fits or a dict per key.
    ``on_iteration(key, t, ll, gain, model)`` is called once per completed
    iteration (and for t = 0), e.g. to save resumable state.  ``resume``
    maps a key to saved state ``{"t", "model", "history", "delta1"}``.
    """
    ship_package(points.sparkSession)
    if settings is None:
        settings = FitSettings()

    def cfg(key) -> FitSettings:
        return settings.get(key, FitSettings()) if isinstance(settings, dict) else settings

    state = {}
    for key, m in starts.items():
        st = {"t": 0, "model": m, "prev": None, "history": [], "delta1": None, "last_ll": None}
        if resume and key in resume:
            r = resume[key]
            st.update({"t": r["t"], "model": r["model"], "prev": r.get("prev"), "history": list(r["history"]),
                       "delta1": r["delta1"]})
            # The saved model is theta_t whose LL_t is already recorded; the
            # next pass scores it again, so the gain is taken from LL_{t-1}.
            before = [h for h in st["history"] if h[0] == st["t"] - 1]
            st["last_ll"] = before[-1][1] if before else None
        state[key] = st
    results: dict = {}
    cached = prepare_points(points)
    try:
        rows = packed_rows(cached)
        while True:
            active = {k: s["model"] for k, s in state.items() if k not in results}
            if not active:
                break
            sums = em_pass(rows, active, groups)
            for key, s in sums.items():
                st = state[key]
                c = cfg(key)
                t = st["t"]
                ll = s["ll"]
                if not math.isfinite(ll):
                    results[key] = FitResult(key, "failed", message="non-finite log-likelihood")
                    continue
                if t == 0:
                    if not st["history"]:
                        st["history"].append((0, ll, None))
                        if on_iteration:
                            on_iteration(key, 0, ll, None, st["model"])
                    stop, conv = False, False
                else:
                    gain = ll - st["last_ll"]
                    if t == 1:
                        st["delta1"] = gain
                    conv = gain <= st["delta1"] * 10.0 ** (-c.order)
                    stop = conv or t >= c.max_iter
                    if not (st["history"] and st["history"][-1][0] == t):
                        st["history"].append((t, ll, gain))
                        if on_iteration:
                            on_iteration(key, t, ll, gain, st["model"])
                st["last_ll"] = ll
                if stop:
                    results[key] = FitResult(
                        key, "ok", model=st["model"], previous=st["prev"], iterations=t,
                        log_likelihood=ll, converged=bool(conv), sizes=[int(round(n)) for n in s["n_hard"]],
                        history=st["history"],
                    )
                    continue
                try:
                    nxt = m_step(st["model"], s, c.reg_covar)
                except FitError as e:
                    results[key] = FitResult(key, "failed", message=str(e), history=st["history"])
                    continue
                st["prev"], st["model"], st["t"] = st["model"], nxt, t + 1
    finally:
        cached.unpersist()
    return results


def model_rows(m: Mixture) -> list[dict]:
    return [
        {
            "component": j,
            "weight": float(m.weights[j]),
            "mean": [float(v) for v in m.means[j]],
            "cov": [[float(v) for v in row] for row in m.covs[j]],
        }
        for j in range(m.k)
    ]


def identity_start(means: np.ndarray) -> Mixture:
    """Starting model: given means, identity covariances, equal weights."""
    k, d = means.shape
    return Mixture(weights=np.full(k, 1.0 / k), means=means.astype(float), covs=np.stack([np.eye(d)] * k))
