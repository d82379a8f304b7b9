"""Text quality learned from trusted good documents and unlabelled ones.

Positive-unlabelled learning: labels name good documents only; every other text counts as
unlabelled, a mixture of good and bad.  With the share ``prior`` of good texts in that mixture,
the risk on bad texts is the risk on all texts as bad, less ``prior`` times the risk on good
texts as bad.  That estimate can't truly be negative, so training never leaves it below zero.

A text is seen as a short code: its make-up (length, symbols, repeats) in steps, and how its words
and word pairs spread over hashed buckets.  Only codes are stored and joined with labels.

The loss is squared error on a linear score, so both risks depend on the data only through sums
of feature products.  Spark sums those over every text, and the fit itself is a small problem of
fixed size, however many texts there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.words import byte_rows, distinct_by_row, hash_runs, hash_words, row_slices
from barlake.session import cut_lineage

SYMBOLS = b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~"
# Upper ends of the intervals into which each measured share is cut.
SHARE_STEPS = np.array([0.002, 0.01, 0.03, 0.08, 0.2, 0.5])
LENGTH_STEPS = np.array([1, 8, 32, 128, 512, 2048])
WORD_STEPS = np.array([2, 3.5, 4.5, 5.5, 7, 10])
STEPS = [*[SHARE_STEPS] * 7, LENGTH_STEPS, WORD_STEPS]
# Buckets for hashed words, and as many for word pairs.
BUCKETS = 64
N_FEATURES = 1 + sum(len(ends) + 1 for ends in STEPS) + 2 * BUCKETS
# Parts into which scores are cut to estimate the share of good texts, and the fewest trusted texts above a cut.
SCORE_PARTS, MIN_TRUSTED = 200, 0.5


def _measures(data: np.ndarray, starts: np.ndarray, words: np.ndarray, row_words: np.ndarray) -> np.ndarray:
    """One row of measured values per text, a column for each of STEPS."""
    size, count = np.diff(starts), np.diff(row_words)
    kind = np.zeros(256, np.uint8)
    kind[list(SYMBOLS)] = 1
    kind[list(b"0123456789")] = 2
    kind[list(b".,")] = 3
    kind[list(b"\n")] = 4
    kind[ord("A"):ord("Z") + 1] = 5
    kinds = kind[data]

    def per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(flags, dtype=np.int64))
        return np.diff(total[bounds])

    row = np.repeat(np.arange(len(size)), count)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
    per_byte, per_word = np.maximum(size, 1), np.maximum(count, 1)
    columns = [per_row(kinds == k, starts) / per_byte for k in range(1, 6)]
    columns += [per_row(again, row_words) / per_word]
    # Texts repeat common words as they grow; the share of fresh words is put on one scale.
    distinct = np.diff(distinct_by_row(words, row_words)[1])
    columns += [1 - np.log1p(distinct) / np.log1p(per_word)]
    columns += [count, size / per_word - 1]
    return np.stack(columns, 1)


def _spread(hashes: np.ndarray, row_starts: np.ndarray) -> np.ndarray:
    """The root of each bucket's share of a row's hashes, from 0 to 255."""
    rows = len(row_starts) - 1
    at = np.repeat(np.arange(rows), np.diff(row_starts)) * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64)
    counts = np.bincount(at, minlength=rows * BUCKETS).reshape(rows, BUCKETS)
    return np.rint(255 * np.sqrt(counts / np.maximum(np.diff(row_starts), 1)[:, None])).astype(np.uint8)


def text_codes(texts: pa.Array) -> np.ndarray:
    """A row of bytes for each text: the step that each measure falls into, then both spreads."""
    data, starts = byte_rows(texts)
    words, _, row_words = hash_words(data, starts)
    pairs, _, row_pairs = hash_runs(words, row_words, 2, short=False)
    values = _measures(data, starts, words, row_words)
    steps = [np.searchsorted(ends, column).astype(np.uint8) for column, ends in zip(values.T, STEPS, strict=True)]
    return np.concatenate([np.stack(steps, 1), _spread(words, row_words), _spread(pairs, row_pairs)], 1)


def code_features(codes: np.ndarray) -> np.ndarray:
    """A constant, a zero or one for each step of each measure, and the spreads from 0 to 1."""
    parts = [np.ones((len(codes), 1))]
    for column, ends in zip(codes.T, STEPS, strict=False):
        parts.append(column[:, None] == np.arange(len(ends) + 1))
    return np.concatenate([*parts, codes[:, len(STEPS):] / 255], 1)


@dataclass(frozen=True)
class QualityModel:
    """A fitted linear score and the share of good texts it assumed."""

    weights: tuple[float, ...]
    prior: float


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in row_slices(whole, "text"):
            codes = text_codes(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(list(map(bytes, codes)), pa.binary())], ["doc_id", "code"])


def _features_of(codes: pa.Array) -> np.ndarray:
    return code_features(np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """This task's feature products, summed over its texts: for each half a list for all and one for trusted ones."""
    total = np.zeros((4, N_FEATURES, N_FEATURES))
    for batch in batches:
        if batch.num_rows:
            x = _features_of(batch.column("code"))
            half, trusted = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("half", "trusted"))
            for n in range(2):
                for m, rows in enumerate((half == n, (half == n) & trusted)):
                    total[2 * n + m] += x[rows].T @ x[rows]
    upper = total[:, *np.triu_indices(N_FEATURES)]
    yield pa.RecordBatch.from_arrays([pa.array(range(4), pa.int32()), pa.array(list(upper))], ["part", "products"])


def _products(coded: DataFrame) -> np.ndarray:
    """Feature products by half, over all texts and over trusted ones."""
    rows = coded.mapInArrow(_sums, "part int, products array<double>").select("part", F.posexplode("products"))
    sums = rows.groupBy("part", "pos").agg(F.sum("col").alias("total")).toArrow()
    upper = np.zeros((4, N_FEATURES * (N_FEATURES + 1) // 2))
    upper[sums["part"].to_numpy(), sums["pos"].to_numpy()] = sums["total"].to_numpy()
    total = np.zeros((4, N_FEATURES, N_FEATURES))
    total[:, *np.triu_indices(N_FEATURES)] = upper
    return np.maximum(total, total.transpose(0, 2, 1)).reshape(2, 2, N_FEATURES, N_FEATURES)


def _fit(products: np.ndarray, prior: float, ridge: float, steps: int = 500) -> np.ndarray:
    """Weights of least risk, from summed feature products of all and of trusted texts; the first feature is constant.

    Few trusted texts say little about single features, so ``ridge`` grows by one part in their number.
    """
    ridge += 1 / products[1, 0, 0]
    every, good = products / products[:, :1, :1]
    curve = every + ridge * np.eye(N_FEATURES)
    w = np.linalg.solve(curve, 2 * prior * good[0] - every[0])

    def as_bad(products: np.ndarray) -> float:
        return w @ products @ w + 2 * products[0] @ w + 1

    for _ in range(steps):
        if as_bad(every) >= prior * as_bad(good):
            break
        # The risk on bad texts has sunk below zero: step back up.
        w += 0.05 * np.linalg.solve(curve, (every - prior * good) @ w + every[0] - prior * good[0])
    return w


def estimate_prior(coded: DataFrame, weights: np.ndarray) -> float:
    """The share of good texts among all, from how both they and trusted ones spread over a score.

    ``weights`` has a row for each half of the texts, learned from the other half.

    Above any score lies at least ``prior`` times the share of trusted texts above it.  Where bad
    texts are fewest the two are nearly equal, so the least ratio estimates the prior.
    """
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = weights[batch.column("half").to_numpy()]
                part = np.clip(((_features_of(batch.column("code")) * own).sum(1) + 2) / 4 * SCORE_PARTS, 0, SCORE_PARTS - 1)
                yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), batch.column("trusted")], ["part", "trusted"])

    rows = coded.mapInArrow(parts, "part int, trusted boolean").groupBy("part").agg(
        F.count(F.lit(1)).alias("all"), F.count_if("trusted").alias("trusted")).collect()
    counts = np.zeros((2, SCORE_PARTS))
    for row in rows:
        counts[:, row["part"]] = row["all"], row["trusted"]
    above = np.cumsum(counts[:, ::-1], 1)
    shares = above / above[:, -1:]
    enough = shares[1] >= MIN_TRUSTED
    # The error to expect in each share keeps small counts from giving the least ratio.
    error = np.sqrt(1 / above[1, -1])
    return float(np.clip(((shares[0] + error * np.sqrt(shares[0])) / np.maximum(shares[1], MIN_TRUSTED))[enough].min(), 0.01, 0.99))


def fit_quality(docs: DataFrame, good: DataFrame, prior: float | None = None, ridge: float = 1e-3) -> QualityModel:
    """Fit on all ``docs`` (``doc_id`` and ``text``), of which those whose doc_id is in ``good`` are known to be good.

    Null texts count as empty ones, and each of several rows with one doc_id counts.  ``prior`` is the
    share of good texts among all; by default it is estimated from the texts, or 0.5 where they are too few
    to be split.  Without known good texts, the model scores all texts by ``prior``.
    """
    known = good.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(True).alias("trusted")).distinct()
    coded = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_coded, "doc_id long, code binary")
    half = F.pmod(F.xxhash64("code"), F.lit(2)).cast("int")
    coded = cut_lineage(coded.join(known, "doc_id", "left").select("code", half.alias("half"), F.coalesce("trusted", F.lit(False)).alias("trusted")))
    halves = _products(coded)
    total = halves.sum(0)
    if prior is None:
        split = halves[:, :, 0, 0].all()
        prior = estimate_prior(coded, np.stack([_fit(products, 0.5, ridge) for products in halves[::-1]])) if split else 0.5
    if not total[1, 0, 0]:
        return QualityModel((2 * prior - 1, *[0.0] * (N_FEATURES - 1)), prior)
    return QualityModel(tuple(_fit(total, prior, ridge).tolist()), prior)


def score_quality(text: Column | str, model: QualityModel) -> Column:
    """The chance, from 0 to 1, that each text is good; null counts as an empty text."""
    weights = np.array(model.weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [code_features(text_codes(part.column("text"))) @ weights for part in row_slices(batch, "text")]
        return pa.array(np.clip((np.concatenate(parts or [np.zeros(0)]) + 1) / 2, 0, 1))

    return score(text)
