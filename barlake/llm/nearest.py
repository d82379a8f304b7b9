"""Exact top-k vector search by inner product.

Query and candidate vectors are packed into blocks.  Each tile, a query block with a candidate
block, is one matrix product, from which every query keeps its best candidates.  A task merges
the tiles it works through; the lists of all tasks then merge in groups, level by level.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERY_BLOCK, SHARD_ROWS = 1024, 4096
MERGE_WIDTH = 16
BLOCK = "block int, ids binary, vectors binary, width int"
LISTS = "query_id long, shard int, vec_ids array<long>, scores array<long>"


def quantised(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null if any is null or not finite."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~F.coalesce(bad, F.lit(True)), whole)


def _pack(pdf: pd.DataFrame) -> pd.DataFrame:
    """One block of vectors as bytes, shorter ones filled up with zeros."""
    width = max(map(len, pdf["vector"]), default=0)
    rows = np.zeros((len(pdf), width))
    for i, v in enumerate(pdf["vector"]):
        rows[i, :len(v)] = v
    return pd.DataFrame({"block": [int(pdf["block"].iloc[0])], "ids": [pdf["vec_id"].to_numpy(np.int64).tobytes()],
                         "vectors": [rows.tobytes()], "width": [width]})


def _blocks(vectors: DataFrame, rows: int, size: int) -> DataFrame:
    count = max(1, math.ceil(rows / size))
    return vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")).groupBy("block").applyInPandas(_pack, BLOCK)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Of one row's candidates the best ``k``, the smaller id first among equal scores."""
    if len(ids) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        keep = scores >= least
        ids, scores = ids[keep], scores[keep]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search(k: int):
    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.to_pylist():
                q_ids, ids = np.frombuffer(tile["q_ids"], np.int64), np.frombuffer(tile["ids"], np.int64)
                queries = np.frombuffer(tile["q_vectors"]).reshape(len(q_ids), -1)
                shard = np.frombuffer(tile["vectors"]).reshape(len(ids), -1)
                width = min(queries.shape[1], shard.shape[1])
                scores = queries[:, :width] @ shard[:, :width].T
                scores[q_ids[:, None] == ids[None, :]] = -np.inf
                found = []
                for row in scores:
                    best, score = _best(ids, row, k)
                    real = np.isfinite(score)
                    found.append((best[real], score[real].astype(np.int64)))
                kind = pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(q_ids), pa.array(np.full(len(q_ids), tile["shard"], np.int32)),
                     pa.array([f[0] for f in found], kind), pa.array([f[1] for f in found], kind)],
                    ["query_id", "shard", "vec_ids", "scores"])

    return tiles


def _merged(lists: DataFrame, k: int, keys: list) -> DataFrame:
    """Merge the lists that share ``keys`` into one list of the best ``k``."""
    ranked = F.expr("transform(arrays_zip(vec_ids, scores), x -> struct(-x.scores as worst, x.vec_ids as id))")
    best = F.slice(F.sort_array(F.flatten(F.collect_list(ranked))), 1, k)
    merged = lists.groupBy(*keys).agg(best.alias("best"))
    return merged.select(*[c for c in merged.columns if c != "best"], F.col("best.id").alias("vec_ids"),
                         F.expr("transform(best.worst, x -> -x)").alias("scores"))


def top_matches(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """For each query vector, the ``k`` other vectors with the highest inner product.

    ``vectors`` needs ``vec_id`` (an integer) and ``embedding``; ``is_query`` picks the queries,
    by ``vec_id``.  Components count as ``floor(scale * x)``, so scores are whole and exact.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores rank by smaller
    vec_id.  Vectors that are null, or hold a null, NaN or infinite component, and rows without a
    vec_id take no part.  Of rows that repeat a vec_id the one with the smallest vector counts.
    Missing components of shorter vectors count as zero.  Without queries the result is empty.
    """
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), quantised(F.col("embedding"), scale).alias("vector"))
    usable = usable.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    asked = usable.where(is_query)
    total, queries = usable.agg(F.count("*"), F.count_if(is_query)).first()
    shards = _blocks(usable, total, SHARD_ROWS).withColumnRenamed("block", "shard")
    blocks = _blocks(asked, queries, QUERY_BLOCK)
    # Every query block goes to every shard, as whole blocks, by an ordinary join on the shard.
    last = max(1, math.ceil(total / SHARD_ROWS)) - 1
    sent = blocks.select("block", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"),
                         F.explode(F.sequence(F.lit(0), F.lit(last))).alias("shard"))
    tiles = sent.join(shards.drop("width"), "shard")
    tasks = max(1, min((last + 1) * math.ceil(queries / QUERY_BLOCK), 20_000))
    lists = tiles.repartition(tasks, "block", "shard").drop("block").mapInArrow(_search(k), LISTS)
    groups = last + 1
    while groups > MERGE_WIDTH:
        lists = _merged(lists, k, ["query_id", F.floor(F.col("shard") / MERGE_WIDTH).cast("int").alias("shard")])
        groups = math.ceil(groups / MERGE_WIDTH)
    best = _merged(lists, k, ["query_id"])
    ranked = best.select("query_id", F.posexplode(F.arrays_zip("vec_ids", "scores")).alias("at", "hit"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.vec_ids").alias("vec_id"), F.col("hit.scores").alias("score"))
