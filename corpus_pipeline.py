"""Preparation of the corpus for training, in stages that each read the last one's output.

Every stage takes the session, the documents so far and the folder of the input
tables.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixwell.llm.decontamination import without_leaks
from mixwell.llm.near_duplicates import near_duplicates
from mixwell.llm.packing import pack_documents
from mixwell.llm.secrets import fit_secrets, redact_secrets
from mixwell.llm.tokens import tokenizer_file
from mixwell.llm.toxicity import fit_toxicity, score_toxicity, training_labels
from mixwell.session import fresh_folder
from mixwell.sources.tables import table

#: Documents whose toxicity reaches this are dropped.
TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that don't look toxic."""
    model = fit_toxicity(docs, training_labels(table(spark, sf_dir, "labels")))
    return score_toxicity(spark, docs, model).where(F.col("toxicity") < TOXIC).select(docs.columns)


def with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with their ids in ``own_id``, and in ``doc_id`` one for every row.

    A row without an id gets a number from its text, above the ids in use.
    """
    made = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    return docs.withColumn("own_id", F.col("doc_id")).withColumn("doc_id", F.coalesce("doc_id", made))


def without_key(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Undo :func:`with_key`."""
    return docs.withColumn("doc_id", F.col("own_id")).select(columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    Documents without an id are compared too and come last in their group.  Of
    rows with the same id and text, or the same text and no id, one is kept.
    """
    keyed = with_key(docs)
    groups = near_duplicates(spark, keyed).where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("n"))
    kept = keyed.join(groups, "doc_id")
    repeated = kept.where("n > 1").dropDuplicates(["doc_id", "text"])
    return without_key(kept.where("n = 1").union(repeated), docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item, whether they have an id or not."""
    return without_key(without_leaks(spark, with_key(docs), table(spark, sf_dir, "benchmark")), docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all documents and replace the secrets in their texts."""
    hidden = redact_secrets(spark, docs, fit_secrets(spark, docs))
    return hidden.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2048."""
    return pack_documents(spark, docs, tokenizer_file("byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("benchmark passages", drop_leaks),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    folder = fresh_folder(spark, "corpus_pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
