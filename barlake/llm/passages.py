"""Passages that repeat across documents, found exactly by hashes of whole windows of words.

A passage repeats if each of its windows of 50 words is in another document too.  Every window is
named after the smallest hash of eight consecutive words in it, its anchor, which is the same in
every copy.  Consecutive windows with one anchor make a run, and only three kinds of runs exist:

- no other document has the anchor: nothing in the run repeats;
- another document has the same run: all of it repeats;
- others have the anchor in different runs: their windows are compared one by one.

Each different run is compared once, however many documents hold it, so large groups of copies cost
little, and a phrase that very many documents hold hides no longer passage around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.words import byte_rows, hash_runs, hash_words, mix, row_slices
from barlake.session import cut_lineage

ANCHOR_WORDS = 8
PLACE_BITS = np.uint64(26)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Stretches:
    """Hashes of any stretches of words, each in constant time from running sums."""

    def __init__(self, words: np.ndarray):
        def powers(base: int) -> np.ndarray:
            return np.multiply.accumulate(np.append(np.uint64(1), np.full(len(words), base, np.uint64)))

        self.sums = np.append(np.uint64(0), np.cumsum(words * powers(_BASE)[:-1], dtype=np.uint64))
        self.back = powers(_INVERSE)

    def hashes(self, at: np.ndarray, size: np.ndarray) -> np.ndarray:
        return mix((self.sums[at + size] - self.sums[at]) * self.back[at] ^ mix(size.astype(np.uint64))).view(np.int64)


def anchored_runs(words: np.ndarray, row_words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first word and number of windows of each run of windows with one anchor."""
    grams, at, row_grams = hash_runs(words, row_words, ANCHOR_WORDS, short=False)
    span = min_words - ANCHOR_WORDS + 1
    if len(grams) < span:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    low = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64) & low
    width = 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    ends = np.repeat(row_grams[1:], np.diff(row_grams))[:len(least)]
    whole = np.flatnonzero(np.arange(len(least)) + span <= ends)
    least = least[whole]
    heads = np.flatnonzero(np.append(True, least[1:] != least[:-1])[:len(least)])
    return (least[heads] >> PLACE_BITS).view(np.int64), at[whole[heads]], np.diff(np.append(heads, len(least)))


def _runs(min_words: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in row_slices(whole, "text"):
                words, _, row_words = hash_words(*byte_rows(batch.column("text")))
                anchor, at, windows = anchored_runs(words, row_words, min_words)
                row = np.searchsorted(row_words, at, "right") - 1
                run = Stretches(words).hashes(at, windows + min_words - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(run), batch.column("doc_id").take(pa.array(row)), pa.array(at - row_words[row]), pa.array(windows)],
                    ["anchor", "run", "doc_id", "place", "windows"])

    return find


def _windows(min_words: int):
    """Each window of the wanted runs of each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in row_slices(whole, "text"):
                words, _, row_words = hash_words(*byte_rows(batch.column("text")))
                stretches, lists = Stretches(words), batch.column("wanted")
                row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
                run, place, windows, lo, hi = (lists.flatten().field(c).to_numpy() for c in ("run", "place", "windows", "lo", "hi"))
                at = row_words[row] + place
                # Of several texts with one doc_id, only one may hold the run there.
                own = np.flatnonzero(at + windows + min_words - 1 <= row_words[row + 1])
                own = own[stretches.hashes(at[own], windows[own] + min_words - 1) == run[own]]
                each = np.repeat(own, windows[own])
                offset = np.arange(len(each)) - np.repeat(np.cumsum(windows[own]) - windows[own], windows[own])
                window = stretches.hashes(at[each] + offset, np.full(len(each), min_words))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (window, run[each], offset, lo[each], hi[each])],
                                                 ["window", "run", "offset", "lo", "hi"])

    return cut


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Stretches of at least ``min_words`` words that another document has too.

    ``docs`` needs ``doc_id`` and ``text``; words are split at ASCII white space, and A-Z count as
    a-z.  Returns ``doc_id``, ``first_word``, ``last_word`` (counted from 0) and ``n_words``, a row
    for each stretch after overlapping ones are merged, for every copy.  Null, empty and shorter
    texts have none, and neither do rows without a doc_id.  Rows that repeat a doc_id count as one
    document.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    runs = texts.mapInArrow(_runs(min_words), "anchor long, run long, doc_id long, place long, windows long")
    # Each different run once, with the first and last document that hold it and a place to read it.
    held = runs.groupBy("anchor", "run", "windows").agg(F.min(F.struct("doc_id", "place")).alias("at"), F.max("doc_id").alias("hi"))
    held = cut_lineage(held.select("anchor", "run", "windows", F.col("at.doc_id").alias("lo"), F.col("at.place").alias("place"), "hi"))
    mixed = held.groupBy("anchor").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.min("run").alias("a"), F.max("run").alias("b"))
    compared = held.join(mixed.where("lo < hi and a < b").select("anchor"), "anchor", "left_semi")
    wanted = compared.groupBy(F.col("lo").alias("doc_id")).agg(F.collect_list(F.struct("run", "place", "windows", "lo", "hi")).alias("wanted"))
    windows = cut_lineage(texts.join(wanted, "doc_id").mapInArrow(_windows(min_words), "window long, run long, offset long, lo long, hi long"))
    shared = windows.groupBy("window").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).where("lo < hi").select("window")
    # All windows of a run overlap, so the first and the last that repeat bound one stretch.
    partly = windows.where("lo = hi").join(shared, "window", "left_semi").groupBy("run").agg(F.min("offset").alias("a"), F.max("offset").alias("b"))
    wholly = held.where("lo < hi").select("run", F.lit(0).cast("long").alias("a"), (F.col("windows") - 1).alias("b"))
    spans = runs.join(partly.unionByName(wholly), "run").select(
        "doc_id", (F.col("place") + F.col("a")).alias("first_word"), (F.col("place") + F.col("b") + min_words - 1).alias("last_word"))
    own = Window.partitionBy("doc_id").orderBy("first_word", "last_word")
    reached = F.max("last_word").over(own.rowsBetween(Window.unboundedPreceding, -1))
    starts = spans.withColumn("new", F.coalesce(F.col("first_word") > reached, F.lit(True)).cast("int"))
    merged = starts.withColumn("stretch", F.sum("new").over(own.rowsBetween(Window.unboundedPreceding, 0)))
    return merged.groupBy("doc_id", "stretch").agg(F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word")).select(
        "doc_id", "first_word", "last_word", (F.col("last_word") - F.col("first_word") + 1).alias("n_words"))
