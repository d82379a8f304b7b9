"""Benchmark passages in training documents, found with spaced seeds.

A window of 13 words is hashed 13 times, each time leaving out four of its words.  The four
places are a line of the projective plane of order three (the places 0, 1, 3 and 9, turned round
by each step).  Any two places lie on exactly one such line, so two windows that differ in up to
two words agree under at least one mask.  Hashes of test and training windows are joined, and the
windows that meet are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.words import byte_rows, hash_runs, hash_words, mix, row_slices
from barlake.session import cut_lineage

WINDOW = 13
LEFT_OUT = (0, 1, 3, 9)
MAX_SUBSTITUTED = 2
# Items of fewer words than a window must occur as a whole; even shorter ones say too little.
MIN_WORDS = 5
# Training windows are first looked up in a bit table, which every task gets.  At 32 bits or more for
# each hash of the benchmark, about one clean window in a hundred passes.
BITS_PER_SEED, MIN_TABLE_BITS = 32, 1 << 23
# Benchmarks that need a larger table than this are gone through in parts.
MAX_TABLE_BITS = 1 << 28
WINDOWS = "row_id long, place long, words array<long>, seeds array<long>"


def _place_factors() -> np.ndarray:
    return mix(np.arange(1, WINDOW + 1, dtype=np.uint64)) | np.uint64(1)


def window_seeds(words: np.ndarray) -> Iterator[np.ndarray]:
    """For each mask, the hashes of all windows of consecutive ``words`` under it."""
    n = len(words) - WINDOW + 1
    factors = _place_factors()
    terms = [words[k:k + n] * factors[k] for k in range(WINDOW)]
    total = np.add.reduce(terms)
    for turn in range(WINDOW):
        out = total + np.uint64(turn)
        for place in LEFT_OUT:
            out -= terms[(place + turn) % WINDOW]
        yield out * np.uint64(0x9E3779B97F4A7C15)


def _may_hold(table: np.ndarray, seeds: np.ndarray, usable: np.ndarray) -> np.ndarray:
    """Which of the ``usable`` seeds have all their three bits set in the table."""
    mask = np.uint64(8 * len(table) - 1)
    at = np.flatnonzero(usable)
    for turn in range(3):
        own = seeds[at]
        bit = ((own >> np.uint64(32)) + np.uint64(turn) * (own & np.uint64(0xFFFFFFFF))) & mask
        at = at[(table[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0]
    return at


def _windows(lengths: tuple[int, ...], shared=None):
    """Windows of each text with their seeds; with a bit table, only those with a seed in it.

    ``lengths`` are those of the short items, whose occurrences are hashed as a whole.  Without a
    table the texts are the items themselves, and a short one gives its whole sequence.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None if shared is None else np.frombuffer(shared.value, np.uint8)
        for whole in batches:
            for batch in row_slices(whole, "text"):
                data, starts = byte_rows(batch.column("text"))
                words, _, row_words = hash_words(data, starts)
                ids, places, contents, seeds = [], [], [], []
                ends = np.repeat(row_words[1:], np.diff(row_words))
                if len(words) >= WINDOW:
                    inside = np.arange(len(words) - WINDOW + 1) + WINDOW <= ends[:len(words) - WINDOW + 1]
                    found = []
                    for values in window_seeds(words):
                        at = np.flatnonzero(inside) if table is None else _may_hold(table, values, inside)
                        found.append((at, values[at]))
                    at = np.concatenate([f[0] for f in found])
                    order = np.argsort(at, kind="stable")
                    values = np.concatenate([f[1] for f in found])[order].view(np.int64)
                    at, begin = np.unique(at[order], return_index=True)
                    places.extend(at)
                    seeds.extend(np.split(values, begin[1:]) if len(at) else [])
                    contents.extend(words[i:i + WINDOW].view(np.int64) for i in at)
                for length in lengths:
                    runs, at, _ = hash_runs(words, row_words, length, short=False)
                    if table is None:
                        keep = np.isin(at, row_words[:-1]) & (at + length == ends[at])
                    else:
                        keep = np.zeros(len(at), bool)
                        keep[_may_hold(table, runs, np.ones(len(at), bool))] = True
                    places.extend(at[keep])
                    seeds.extend(np.split(runs[keep].view(np.int64), np.arange(1, keep.sum())) if keep.any() else [])
                    contents.extend(words[i:i + length].view(np.int64) for i in at[keep])
                row = np.searchsorted(row_words, np.array(places, np.int64), "right") - 1
                ids = batch.column("row_id").take(pa.array(row))
                within = np.array(places, np.int64) - row_words[row]
                kind = pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays([ids, pa.array(within), pa.array(contents, kind), pa.array(seeds, kind)],
                                                 ["row_id", "place", "words", "seeds"])

    return find


def _bit_table(seeds: DataFrame, size: int) -> bytes:
    """A table of ``size`` bits with those of all seeds set, built as at most one row per 64 bits."""
    high, low = F.shiftrightunsigned("seed", 32), F.col("seed").bitwiseAND(F.lit(0xFFFFFFFF))
    places = F.array(*[(high + F.lit(turn) * low).bitwiseAND(F.lit(size - 1)) for turn in range(3)])
    rows = seeds.select(F.explode(places).alias("bit")).groupBy(F.shiftright("bit", 6).alias("block")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits"))
    found = rows.toArrow()
    table = np.zeros(size // 64, np.int64)
    table[found["block"].to_numpy()] = found["bits"].to_numpy()
    return table.tobytes()


def _like_windows(texts: DataFrame, seeds: DataFrame, lengths: tuple[int, ...]) -> DataFrame:
    """The windows of ``texts`` that may share a seed with the benchmark, looked up in one table or several."""
    wanted = BITS_PER_SEED * seeds.count()
    parts = -(-wanted // MAX_TABLE_BITS) or 1
    size = min(max(MIN_TABLE_BITS, 1 << (wanted - 1).bit_length() if wanted else 0), MAX_TABLE_BITS)
    found = []
    for part in range(parts):
        table = texts.sparkSession.sparkContext.broadcast(_bit_table(seeds.where(F.pmod(F.xxhash64("seed"), F.lit(parts)) == part), size))
        found.append(cut_lineage(texts.mapInArrow(_windows(lengths, table), WINDOWS)))
    return reduce(DataFrame.unionByName, found)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``.  A passage
    is 13 consecutive words of an item with up to two words replaced, or a whole item of
    ``min_words`` to 12 words; shorter items match nothing, and neither do null and empty texts.  A-Z count as a-z.

    Returns a row per document and item: ``doc_id``, ``item_id``, ``first_word`` and ``last_word``
    (from where to where in the document, counted in words from 0) and ``n_windows`` (matching
    windows).  Repeated rows give no repeated results.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("row_id"), "text").where("row_id is not null and text is not null").distinct()
    lengths = tuple(range(min_words, WINDOW))
    tests = cut_lineage(items.mapInArrow(_windows(lengths), WINDOWS))
    seeds = tests.select("row_id", "place", F.explode("seeds").alias("seed"))
    used = tuple(r[0] for r in tests.select(F.size("words").alias("n")).where(F.col("n") < WINDOW).distinct().collect())
    texts = docs.select(F.col("doc_id").cast("long").alias("row_id"), "text").where("row_id is not null")
    windows = _like_windows(texts, seeds, used)
    met = windows.select(F.col("row_id").alias("doc_id"), F.col("place").alias("at"), F.explode("seeds").alias("seed"))
    met = met.join(seeds.withColumnsRenamed({"row_id": "item_id", "place": "item_at"}), "seed").drop("seed").distinct()
    mine = windows.select(F.col("row_id").alias("doc_id"), F.col("place").alias("at"), F.col("words").alias("mine")).distinct()
    theirs = tests.select(F.col("row_id").alias("item_id"), F.col("place").alias("item_at"), F.col("words").alias("theirs")).distinct()
    pairs = met.join(theirs, ["item_id", "item_at"]).join(mine, ["doc_id", "at"]).where(F.size("mine") == F.size("theirs"))
    differ = F.size(F.filter(F.zip_with("mine", "theirs", lambda a, b: a != b), lambda x: x))
    allowed = F.when(F.size("mine") < WINDOW, 0).otherwise(MAX_SUBSTITUTED)
    return pairs.where(differ <= allowed).groupBy("doc_id", "item_id").agg(
        F.min("at").alias("first_word"), F.max(F.col("at") + F.size("mine") - 1).alias("last_word"),
        F.countDistinct("at").alias("n_windows"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    found = benchmark_overlaps(docs, benchmark).select(F.col("doc_id").alias("__id")).distinct()
    return docs.join(found, F.col("doc_id").cast("long") == F.col("__id"), "left_anti")
