"""Clean a document corpus in five stages, each written as a table that the next one reads.

    from corpus_pipeline import run
    run(spark, "/data/corpus")    # a folder with documents, labels and benchmark tables
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.decontamination import drop_contaminated
from barlake.llm.lines import drop_repeated_lines
from barlake.llm.near_duplicates import near_duplicates
from barlake.llm.pieces import encode_pieces
from barlake.llm.quality_model import score_quality
from barlake.llm.queries import piece_model, table, train_quality
from barlake.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    model = train_quality(docs, table(spark, folder, "labels"))
    return docs.where(score_quality("text", model) >= 0.5)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the lines that many documents repeat from all but one."""
    kept = drop_repeated_lines(docs)
    length = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    gone = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("__id"))
    return docs.join(gone, F.col("doc_id") == F.col("__id"), "left_anti")


def drop_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold benchmark passages."""
    return drop_contaminated(docs, table(spark, folder, "benchmark"))


def to_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's piece ids; its text is the one decoded from them."""
    return encode_pieces(docs, piece_model(), decoded="text")


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmarks),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``; each result is stored and read again."""
    docs = table(spark, folder, "documents")
    out = new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
