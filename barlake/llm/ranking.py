"""Ranked lexical search: the best documents for each query text, by term statistics.

Texts are scored where they lie; only the best of each task travel.  A task turns a few megabytes
of text at a time into posting lists of the query terms, sorted by impact, and answers every query
on them by reading its lists in step, from the highest impact down.  A document's score lies
between what was read of it and that plus the next impact of every list in which it hasn't turned
up.  Reading stops when no document that can still reach the last place has an open score, so
ranks, ties and scores are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.words import byte_rows, hash_words, row_slices

# Bytes of text whose posting lists are in memory at once, and the entries first read from each list.
SHARD_BYTES, FIRST_READ = 16 << 20, 64
# Query texts that travel to the tasks together; more of them take further passes over the documents.
QUERY_BYTES = 8 << 20


class Queries(NamedTuple):
    """A block of queries: their ids, the hashes of all their terms, and each one's terms as places in those, with repeats."""

    ids: list[int]
    terms: np.ndarray
    places: list[np.ndarray]
    times: list[np.ndarray]


class Corpus(NamedTuple):
    """Documents with terms, terms in them, and the weight of each query term."""

    docs: int
    terms: int
    weights: np.ndarray


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the terms of each text, and count the terms before each text and in all.

    A term is a run of ASCII letters, digits and any other characters beyond ASCII; A-Z count as a-z.
    """
    data, starts = byte_rows(texts)
    apart = np.arange(256, dtype=np.uint8)
    apart[[b for b in range(128) if not chr(b).isalnum()]] = ord(" ")
    terms, _, row_terms = hash_words(apart[data], starts)
    return terms, row_terms


def query_block(items: list[tuple[int, str]]) -> Queries:
    terms, starts = hash_terms(pa.array([text for _, text in items], pa.string()))
    every = np.unique(terms)
    counted = [np.unique(np.searchsorted(every, terms[a:b]), return_counts=True) for a, b in zip(starts[:-1], starts[1:], strict=True)]
    return Queries([i for i, _ in items], every, [p for p, _ in counted], [n.astype(np.int64) for _, n in counted])


def query_blocks(items: DataFrame) -> Iterator[Queries]:
    """The queries in blocks of bounded size; of rows that repeat an id the one with the smallest text counts."""
    rows = items.where("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text"))
    block, size = [], 0
    for item, text in rows.toLocalIterator():
        block.append((item, text))
        size += len(text or "")
        if size >= QUERY_BYTES:
            yield query_block(block)
            block, size = [], 0
    if block:
        yield query_block(block)


def postings(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which texts hold which of the sorted ``terms``: term place, text number and occurrences; and every text's length in terms."""
    found, row_terms = hash_terms(texts)
    lengths = np.diff(row_terms).astype(np.int64)
    place = np.minimum(np.searchsorted(terms, found), max(len(terms) - 1, 0))
    known = terms[place] == found if len(terms) else np.zeros(len(found), bool)
    row = np.repeat(np.arange(len(lengths)), lengths)[known]
    both, times = np.unique(place[known] * len(lengths) + row, return_counts=True)
    return both // max(len(lengths), 1), both % max(len(lengths), 1), times.astype(np.int64), lengths


def corpus_statistics(docs: DataFrame, queries: Queries) -> Corpus:
    """Count documents, terms, and the documents that hold each query term."""
    shared = docs.sparkSession.sparkContext.broadcast(queries.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, n_docs, n_terms = np.zeros(len(shared.value), np.int64), 0, 0
        for whole in batches:
            for batch in row_slices(whole, "text"):
                place, _, _, lengths = postings(batch.column("text"), shared.value)
                holders += np.bincount(place, minlength=len(holders))
                n_docs, n_terms = n_docs + int((lengths > 0).sum()), n_terms + int(lengths.sum())
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(held, [-1, -2])), pa.array(np.append(holders[held], [n_docs, n_terms]))], ["term", "n"])

    counts = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    total = dict(zip(counts["term"].tolist(), counts["n"].tolist(), strict=True))
    n = total.get(-1, 0)
    weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * total.get(i, 0) + 1))) for i in range(len(queries.terms))]
    return Corpus(n, total.get(-2, 0), np.array(weights, np.int64))


class Shard:
    """Posting lists of a few texts, each sorted by falling impact."""

    def __init__(self, ids: np.ndarray, texts: pa.Array, queries: Queries, corpus: Corpus):
        place, row, times, lengths = postings(texts, queries.terms)
        longer = 25 + (75 * lengths * corpus.docs) // max(corpus.terms, 1)
        impact = corpus.weights[place] * ((1_000_000_000 * times) // (1000 * times + 8 * longer[row]))
        order = np.lexsort((-impact, place))
        self.ids, self.rows, self.impacts = ids, row[order], impact[order]
        self.starts = np.searchsorted(place, np.arange(len(queries.terms) + 1))

    def best(self, places: np.ndarray, times: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best texts for one query: ids and scores, best first, the smaller id first among equals.

        Texts that score below ``least`` don't matter.
        """
        begins, ends = self.starts[places], self.starts[places + 1]
        held = ends > begins
        begins, ends, times = begins[held], ends[held], times[held]
        low = np.zeros(len(self.ids), np.int64)
        # Impacts stay below 2**53, so sums of them are exact in doubles.
        seen = np.zeros((len(begins), len(self.ids)))
        depth, step = 0, FIRST_READ
        while True:
            for i, (begin, end) in enumerate(zip(begins, ends, strict=True)):
                part = slice(min(begin + depth, end), min(begin + depth + step, end))
                low[self.rows[part]] += self.impacts[part] * times[i]
                seen[i, self.rows[part]] = 1
            depth, step = depth + step, depth + step
            more = begins + depth < ends
            ahead = np.where(more, self.impacts[np.minimum(begins + depth, len(self.impacts) - 1)] * times, 0) if len(begins) else np.zeros(0)
            # What a text may still gain: the next impact of each list it hasn't been read from.
            gain = ahead.sum() - ahead @ seen
            bar = max(least, int(np.partition(low, -k)[-k]) if len(low) >= k else 0, 1)
            able = low + gain >= bar
            if not gain[able].any():
                break
        at = np.flatnonzero(able & (low > 0))
        at = at[np.lexsort((self.ids[at], -low[at]))[:k]]
        return self.ids[at], low[at]


def _merge(one: tuple, two: tuple, k: int) -> tuple[np.ndarray, np.ndarray]:
    ids, scores = np.concatenate([one[0], two[0]]), np.concatenate([one[1], two[1]])
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _answer(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((tuple(queries), tuple(corpus_statistics(docs, queries))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, corpus = Queries(*shared.value[0]), Corpus(*shared.value[1])
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
        found = [nothing] * len(asked.ids)
        for whole in batches:
            for batch in row_slices(whole, "text", SHARD_BYTES):
                shard = Shard(batch.column("doc_id").to_numpy(), batch.column("text"), asked, corpus)
                for i, (places, times) in enumerate(zip(asked.places, asked.times, strict=True)):
                    least = int(found[i][1][-1]) if len(found[i][1]) == k else 0
                    found[i] = _merge(found[i], shard.best(places, times, k, least), k)
        sizes = [len(ids) for ids, _ in found]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array(asked.ids, np.int64), sizes)), pa.array(np.concatenate([ids for ids, _ in found])),
             pa.array(np.concatenate([scores for _, scores in found]))], ["item_id", "doc_id", "score"])

    return docs.mapInArrow(search, "item_id long, doc_id long, score long")


def search_texts(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """For each item's ``text``, the ``k`` documents that score highest.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``.  With N
    documents that hold a term, L terms in them, n terms in a document and a term in df documents,
    a term that a document holds tf times adds ``w * (10**9 * tf // (1000 * tf + 8 * m))``, where
    ``w = floor(1000 * ln((2N + 2) / (2df + 1)))`` and ``m = 25 + 75 * n * N // L``; a term that the
    item repeats adds as often.  Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.
    Equal scores rank by smaller doc_id; documents that score 0 are left out.

    Null and blank texts match nothing.  Rows without an id take no part; documents that repeat an
    id are ranked each by its own text, and of items that repeat an id the smallest text counts.
    """
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    best = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for queries in query_blocks(items):
        best = best.unionByName(_answer(rows, queries, k))
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
