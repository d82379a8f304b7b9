"""Approximate vector search by counting collisions of single projections.

Vectors are dealt into shards, each of vectors of similar length.  A shard's index is one sorted array for each of a fixed set of
random projections.  A query opens a window around its own place in every array and widens all of
them together, level by level.  A vector that lies in enough windows is compared with the query in
full.  The search ends when the k-th nearest vector found is nearer than the level's radius: of the
vectors within it, the windows then hold all but a few in a hundred.

The largest inner product becomes the smallest distance by giving every vector one more
component, which brings those of a shard to the same length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS, QUERY_BLOCK = 32_768, 1024
PROJECTIONS = 64
# A vector at the level's radius is in a window with the chance of a normal value within one
# deviation, 0.68, so in 43.7 of 64 on average; in at least this many with a chance of 0.95.
LEAST_COLLISIONS = 38
# Radius of the first level, as a share of the vectors' length, and its growth from level to level.
FIRST_RADIUS, GROWTH = 0.4, 1.3
# Lengths within a shard differ by no more than this factor.
LENGTHS = 1.25
INDEX = "shard int, length double, ids binary, vectors binary, places binary, order binary"
BLOCK = "block int, q_ids binary, q_vectors binary"


def directions(width: int) -> np.ndarray:
    """The projections, the same in every task; the last row belongs to the added component.

    Each row holds the same evenly spread normal values in its own random order.  So windows hold
    their due share even where most vectors differ from a query in one component, the added one.
    """
    normal = NormalDist()
    values = np.array([normal.inv_cdf((i + 0.5) / PROJECTIONS) for i in range(PROJECTIONS)])
    return np.random.default_rng(7).permuted(np.tile(values, (width + 1, 1)), axis=1)


def _rows(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _index(width: int):
    """Index one shard: its projections, sorted, and which vector stands at each place."""

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("vec_id")
        rows = _rows(pdf["vector"], width)
        squares = (rows ** 2).sum(1)
        added = np.sqrt(squares.max() - squares)
        projected = (np.column_stack([rows, added]) @ directions(width)).T.astype(np.float32)
        order = projected.argsort(1, kind="stable")
        return pd.DataFrame({"shard": [int(pdf["shard"].iloc[0])], "length": [math.sqrt(squares.max())], "ids": [pdf["vec_id"].to_numpy(np.int64).tobytes()], "vectors": [rows.tobytes()],
                             "places": [np.take_along_axis(projected, order, 1).tobytes()], "order": [order.astype(np.int32).tobytes()]})

    return build


class Index:
    """The index of one shard, ready to search."""

    def __init__(self, ids: bytes, vectors: bytes, places: bytes, order: bytes, length: float):
        self.ids = np.frombuffer(ids, np.int64)
        self.vectors = np.frombuffer(vectors).reshape(len(self.ids), -1)
        # All sorted arrays stand in one, each moved up so far that it begins above the one before.
        arrays = np.frombuffer(places, np.float32).reshape(PROJECTIONS, -1).astype(np.float64)
        self.reach = float(np.abs(arrays).max()) + 1
        self.moved = np.arange(PROJECTIONS) * 2 * self.reach
        self.places, self.order = (arrays + self.moved[:, None]).ravel(), np.frombuffer(order, np.int32)
        self.length = length

    def windows(self, centre: np.ndarray, radius: float) -> tuple[list[int], list[int]]:
        """Where the window around ``centre`` begins and ends in every array."""
        low, high = np.clip(centre - radius, -self.reach, self.reach), np.clip(centre + radius, -self.reach, self.reach)
        return self.places.searchsorted(low + self.moved, "left").tolist(), self.places.searchsorted(high + self.moved, "left").tolist()

    def nearest(self, own: int, query: np.ndarray, centre: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` nearest found, without the vector ``own``; the smaller id first among equals."""
        n, stretch = len(self.ids), self.length / math.sqrt((query ** 2).sum())
        hits, products = np.zeros(n, np.int64), np.full(n, -np.inf)
        unchecked, best = self.ids != own, np.full(k, -np.inf)
        radius = FIRST_RADIUS * self.length
        begins, _ = self.windows(centre, 0)
        ends = begins
        while True:
            # No two vectors are further apart than twice their length; beyond that, look at all.
            wider = self.windows(centre, radius if radius <= 2 * self.length else math.inf)
            met = [self.order[a:b] for a, b in chain(zip(wider[0], begins, strict=True), zip(ends, wider[1], strict=True))]
            hits += np.bincount(np.concatenate(met), minlength=n)
            begins, ends = wider
            new = np.flatnonzero((hits >= LEAST_COLLISIONS) & unchecked)
            unchecked[new] = False
            products[new] = np.einsum("ij,j->i", self.vectors.take(new, 0), query)
            best = np.partition(np.append(best, products[new]), len(new))[len(new):]
            last = float(best[0])
            # Distance of the k-th nearest so far, with the query stretched to the common length.
            distance = math.sqrt(max(0, 2 * (self.length ** 2 - stretch * last)))
            if distance <= radius or radius > 2 * self.length:
                break
            radius = min(radius * GROWTH, distance)
        found = np.flatnonzero((products >= last) & (products > -np.inf))
        found = found[np.lexsort((self.ids[found], -products[found]))[:k]]
        return self.ids[found], products[found]


def _search(k: int, width: int):
    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.to_pylist():
                index = Index(tile["ids"], tile["vectors"], tile["places"], tile["order"], tile["length"])
                asked = np.frombuffer(tile["q_ids"], np.int64)
                queries = np.frombuffer(tile["q_vectors"]).reshape(len(asked), width)
                centres = (queries * (tile["length"] / np.sqrt((queries ** 2).sum(1)))[:, None]) @ directions(width)[:-1]
                found = [index.nearest(*query, k) for query in zip(asked, queries, centres, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(asked, [len(ids) for ids, _ in found])), pa.array(np.concatenate([ids for ids, _ in found])),
                     pa.array(np.concatenate([scores for _, scores in found]))], ["query_id", "vec_id", "score"])

    return tiles


def search_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """For each query vector, up to ``k`` other vectors with a large inner product, nearly always the largest.

    ``vectors`` needs ``vec_id`` (an integer) and ``embedding``; ``is_query`` picks the queries, by
    ``vec_id``.  Every vector is indexed.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, the inner product in double precision; equal scores rank by smaller vec_id.  With at
    most ``k`` candidates all are returned.

    Vectors that are null or zero, or hold a null, NaN or infinite component, and rows without a
    vec_id take no part.  Of rows that repeat a vec_id the one with the smallest vector counts.
    Missing components of shorter vectors count as zero.  Without queries the result is empty.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(sound, vector).alias("vector"))
    usable = usable.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    usable = usable.withColumn("class", F.round(F.log(norm) / math.log(LENGTHS)).cast("int"))
    # A row for each class of lengths; the range of doubles allows a few thousand.
    classes = usable.groupBy("class").agg(F.count("*").alias("n"), F.count_if(is_query).alias("queries"), F.max(F.size("vector")).alias("width")).toPandas()
    queries = int(classes["queries"].sum())
    if not queries:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width, parts = int(classes["width"].max()), -(-classes["n"] // SHARD_ROWS)
    shards, blocks = int(parts.sum()), math.ceil(queries / QUERY_BLOCK)
    dealing = vectors.sparkSession.createDataFrame(pd.DataFrame({"class": classes["class"], "parts": parts, "first": parts.cumsum() - parts}))

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": [int(pdf["block"].iloc[0])], "q_ids": [pdf["vec_id"].to_numpy(np.int64).tobytes()],
                             "q_vectors": [_rows(pdf["vector"], width).tobytes()]})

    dealt = F.xxhash64("vec_id")
    placed = usable.join(F.broadcast(dealing), "class").withColumn("shard", (F.col("first") + F.pmod(dealt, "parts")).cast("int"))
    index = placed.select("shard", "vec_id", "vector").groupBy("shard").applyInPandas(_index(width), INDEX)
    asked = usable.where(is_query).withColumn("block", F.pmod(dealt, F.lit(blocks)).cast("int")).groupBy("block").applyInPandas(pack, BLOCK)
    # Every block of queries goes to every shard, as a whole.
    sent = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    tiles = sent.join(index, "shard").repartition(min(shards * blocks, 20_000), "block", "shard").drop("block", "shard")
    found = tiles.mapInArrow(_search(k, width), "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
