"""Reading the input tables of a data folder.

Every job takes the folder that holds the tables as an argument; tables
are Parquet files named ``<table>.parquet`` inside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load one table of the data folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def points(spark: SparkSession, root: str) -> DataFrame:
    """The raw point feed: an append log of parsed vectors."""
    return table(spark, root, "points")


def datasets(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue of point sets with their dimension and delimiter."""
    return table(spark, root, "vector_datasets")


def models(spark: SparkSession, root: str) -> DataFrame:
    """Stored mixture models, one row per component."""
    return table(spark, root, "mixture_models")


def point_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw text lines of point files, with their load time."""
    return table(spark, root, "point_lines")


def fit_requests(spark: SparkSession, root: str) -> DataFrame:
    """Submitted clustering runs with their arguments."""
    return table(spark, root, "fit_requests")


def lineitem(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "lineitem")


def orders(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "orders")


def events(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "events")


def embeddings(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "embeddings")


def dims(datasets_df: DataFrame) -> DataFrame:
    """``dataset_id, dim`` of every catalogued point set."""
    return datasets_df.select("dataset_id", F.col("dim").cast("int").alias("dim"))
