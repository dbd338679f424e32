"""From raw documents to packed training sequences, in stages that are stored one by one.

Each stage takes (spark, docs, folder of the tables) and returns all documents that it keeps, with
the columns of ``documents``; the mixture may repeat some, and the last returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystage.llm import jaccard, mixing, packing, pseudonyms, quality
from tidystage.llm.texts import read_documents
from tidystage.session import fresh_dir


def _chosen(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id").hint("merge"), "doc_id", "left_semi").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules keep."""
    judged = quality.judge_documents(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return _chosen(docs, judged.where("kept"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, that of the smallest id, of each class of near duplicates."""
    return _chosen(docs, jaccard.similar_classes(docs).where(F.col("doc_id") == F.col("component_id")))


def hide_persons(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    return (pseudonyms.pseudonymize(docs, pseudonyms.session_key()).withColumn("n_chars", F.length("text").cast("long"))
            .select(docs.columns))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents sampled, or repeated, to the target shares of sources, languages and topics."""
    return mixing.mixture(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces of all documents and their places in training sequences."""
    return packing.pack(packing.pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)))


STAGES = [("quality rules", keep_good), ("near duplicates", keep_one_of_each), ("personal data", hide_persons),
          ("source mixture", mix), ("packing", pack)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``, each from the stored result of the one before."""
    docs, folder = read_documents(spark, root), fresh_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
