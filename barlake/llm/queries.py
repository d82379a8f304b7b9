"""Named corpus jobs: each reads its tables from a folder and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.alignment import align_tokens, rate_links
from barlake.llm.collisions import search_vectors
from barlake.llm.decontamination import benchmark_overlaps
from barlake.llm.language_model import count_words, score_texts, train_language_model
from barlake.llm.lines import drop_repeated_lines
from barlake.llm.near_duplicates import near_duplicates
from barlake.llm.nearest import top_matches
from barlake.llm.passages import repeated_passages
from barlake.llm.pieces import encode_pieces
from barlake.llm.pseudonyms import pseudonymise
from barlake.llm.quality_model import QualityModel, fit_quality, score_quality
from barlake.llm.ranking import search_texts
from barlake.session import new_run_dir

PIECE_FILE = "piece_bpe_32k.model"
RANK_FILE = "byte_bpe_50k.tiktoken"
# For pseudonyms outside a test, pass a secret key of your own.
EXAMPLE_KEY = b"example key, not a secret"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed fold number for each document, from the checksum of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file in ``folder``, by default that of TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def piece_model(folder: str | None = None) -> bytes:
    return vocabulary(PIECE_FILE, folder)


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that others repeat: line counts and the hash of what stays."""
    kept = drop_repeated_lines(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(table(spark, folder, "documents"))


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return top_matches(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality model on all texts, with the good labels of two folds in three as trusted."""
    return fit_quality(docs, labels.where((F.col("quality") == 1) & (fold(F.col("doc_id"), 3) != 1)))


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether its label was held out of training."""
    docs = table(spark, folder, "documents")
    model = train_quality(docs, table(spark, folder, "labels"))
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), score_quality("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def run_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from all folds of seven but one."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(F.col("doc_id"), 7) == 2, F.lit(False))
    training = docs.where(~held_out)
    counts = count_words(training)
    model = train_language_model(training, counts, piece_model())
    return score_texts(docs, model, counts).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 or more words that several documents share."""
    return repeated_passages(table(spark, folder, "documents"))


def run_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal data replaced by pseudonyms of the same format."""
    return pseudonymise(table(spark, folder, "documents"), EXAMPLE_KEY).select("doc_id", "text", "n_replaced")


def run_benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages, and where."""
    return benchmark_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def run_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document and the text decoded from them."""
    encoded = encode_pieces(table(spark, folder, "documents").select("doc_id", "text"), piece_model(), decoded="decoded")
    return encoded.select(
        "doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "decoded", F.col("text").eqNullSafe(F.col("decoded")).alias("exact"))


def run_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how common its linked ids are."""
    aligned = align_tokens(table(spark, folder, "documents"), vocabulary(RANK_FILE), vocabulary(PIECE_FILE))
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    path = new_run_dir(spark, "alignment")
    aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links",
                   "links", digest.alias("groups_sha256")).write.parquet(path)
    stored = spark.read.parquet(path)
    rated = stored.drop("links").join(rate_links(stored), "row", "left").drop("row")
    return rated.fillna(0, ["n_best", "count_sum"])


def run_text_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return search_texts(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def run_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector among all others."""
    return search_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
