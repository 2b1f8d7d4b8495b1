"""``spark-submit`` entry point: cluster one delimited text file.

Usage:
    spark-submit mixwell/cli.py INPUT K OUTPUT [ORDER] [SEED] [--sep ,|space] [--max-iter N]

Reads every line of INPUT (a file or folder of text files), fits a
K-component full-covariance Gaussian mixture by EM and writes the model
table, the labelled points, the assignment text, the combined report,
the quarantined lines and a summary under OUTPUT.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    from mixwell.plans.text_jobs import CannotFit, cluster_file

    ap = argparse.ArgumentParser(description="Gaussian-mixture clustering of a delimited text file")
    ap.add_argument("input")
    ap.add_argument("k", type=int)
    ap.add_argument("output")
    ap.add_argument("order", type=int, nargs="?", default=6)
    ap.add_argument("seed", type=int, nargs="?", default=1)
    ap.add_argument("--sep", default=",", help="',' or 'space'")
    ap.add_argument("--max-iter", type=int, default=1000)
    a = ap.parse_args(argv)
    sep = " " if a.sep == "space" else a.sep
    spark = SparkSession.builder.appName("mixwell-cluster").getOrCreate()
    try:
        cluster_file(spark, a.input, a.k, a.output, a.order, a.seed, sep, a.max_iter)
    except CannotFit as reason:
        raise SystemExit(str(reason)) from None
    summary = spark.read.json(f"{a.output}/summary").collect()[0]
    print(f"iterations={summary['iterations']} log_likelihood={summary['log_likelihood']}")
    for row in spark.read.parquet(f"{a.output}/model").orderBy("component").collect():
        print(f"component={row['component']} weight={row['weight']} mean={row['mean']} cov={row['cov']}")


if __name__ == "__main__":
    main()
