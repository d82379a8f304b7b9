"""Log probabilities of texts: word counts of the whole corpus, and a self-attention model.

Both score the same tokens: the words of a text with A-Z as a-z, and one end.  The base adds up
word frequencies.  The model spells each word in subwords; attention predicts the class of each
subword from those before it, and the frequency within the class gives the subword.  A word's
chance is a mixture of that and its frequency.  Every task has the counts of the most frequent words;
those of the others are joined, so both scores use exact counts.

Training.  Subwords are counted, and put into classes by their neighbours, over all training texts.
First parameters come from a bounded number of texts.  Then every task goes on from there over all
its training texts, taking steps on all windows; the parameters of all tasks are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.attention import BATCH, Parameters, Trainer, flat, log_chances, new_parameters, unflat, windows
from barlake.llm.words import byte_rows, hash_words, row_slices
from barlake.session import cut_lineage

# The most words whose counts every task gets.
FREQUENT_WORDS = 1 << 19
# Single classes for the most frequent subwords, and clusters of the others.
SINGLE, CLUSTERS = 63, 64
CLASSES = 1 + SINGLE + CLUSTERS
COMPANY = 2 * (SINGLE + 1)
START_TEXTS = 2000
ATTENTION_SHARE = 0.5
END_WORD = 0  # the end's place among word hashes


class Speller:
    """Subword ids of words, each word spelled once per task.  Id 0 is the end of a text."""

    def __init__(self, model: bytes):
        self.source = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = self.source.get_piece_size() + 1
        self._forget()

    def _forget(self) -> None:
        # Hashes of the words spelled so far, sorted, and each one's number.
        self.known, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        # Subword ids by number, and where each number's begin.  Number 0 is the end of a text.
        self.ids, self.starts = np.zeros(1, np.int32), np.array([0, 1])

    def spell(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word hashes with an end after each text, where texts start in them, subword ids, and where words start in those."""
        data, starts = byte_rows(texts)
        words, at, row_words = hash_words(data, starts)
        if len(self.known) > 1_000_000:
            self._forget()
        distinct, first, place = np.unique(words, return_index=True, return_inverse=True)
        new = np.flatnonzero(~np.isin(distinct, self.known, assume_unique=True))
        if len(new):
            text = data.tobytes()
            begin, follow = at[first[new]].tolist(), np.append(at, len(data))[first[new] + 1].tolist()
            raw = [text[a:b].split(None, 1)[0].lower().decode("utf-8", "replace") for a, b in zip(begin, follow, strict=True)]
            spelled = [ids or [0] for ids in self.source.encode(raw, num_threads=1)]
            sizes = np.fromiter(map(len, spelled), np.int64, len(spelled))
            where = np.searchsorted(self.known, distinct[new])
            self.known = np.insert(self.known, where, distinct[new])
            self.numbers = np.insert(self.numbers, where, len(self.starts) - 1 + np.arange(len(new)))
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(sizes))
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(spelled), np.int32, sizes.sum()) + np.int32(1))
        numbers = self.numbers[np.searchsorted(self.known, distinct)][place]
        ends_at = row_words[1:]
        numbers, words = np.insert(numbers, ends_at, 0), np.insert(words, ends_at, np.uint64(END_WORD))
        begins = self.starts[numbers]
        sizes = self.starts[numbers + 1] - begins
        word_starts = np.append(0, np.cumsum(sizes))
        inner = np.arange(word_starts[-1]) - np.repeat(word_starts[:-1], sizes)
        return words, row_words + np.arange(len(row_words)), self.ids[np.repeat(begins, sizes) + inner], word_starts


def _inputs(classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """What stands before each item; the end's class before the first."""
    before = np.append(0, classes[:-1])
    before[starts[:-1][starts[:-1] < len(before)]] = 0
    return before


def _subword_counts(pieces: bytes):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller = Speller(pieces)
        total = np.zeros(speller.size, np.int64)
        for whole in batches:
            for batch in row_slices(whole, "text", 2 << 20):
                total += np.bincount(speller.spell(batch.column("text"))[2], minlength=speller.size)
        yield _filled(total)

    return count


def _company(pieces: bytes, single: np.ndarray):
    """How often each subword stands near each of the most frequent ones, before and after it.

    ``single`` numbers the most frequent subwords; all others share the last number.  Direct
    neighbours count three times.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller = Speller(pieces)
        total = np.zeros(speller.size * COMPANY, np.int64)
        for whole in batches:
            for batch in row_slices(whole, "text", 2 << 20):
                _, row_starts, ids, word_starts = speller.spell(batch.column("text"))
                text = np.repeat(np.arange(batch.num_rows), np.diff(word_starts[row_starts]))
                # One distance at a time, added in place: arrays of all of them would take hundreds of megabytes.
                for distance in (1, 2, 3, 4, 5, 6):
                    same = text[distance:] == text[:-distance]
                    a, b = ids[:-distance][same].astype(np.int64), ids[distance:][same].astype(np.int64)
                    weight = 3 if distance == 1 else 1
                    np.add.at(total, b * COMPANY + single[a], weight)
                    np.add.at(total, a * COMPANY + SINGLE + 1 + single[b], weight)
        yield _filled(total)

    return count


def _filled(total: np.ndarray) -> pa.RecordBatch:
    at = np.flatnonzero(total)
    return pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])


def _summed(texts: DataFrame, count, size: int) -> np.ndarray:
    """The sum of what ``count`` yields in every task, as an array of a fixed size."""
    cells = texts.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size)
    total[cells["at"].to_numpy()] = cells["n"].to_numpy()
    return total


def lay_out_classes(texts: DataFrame, pieces: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A class for each subword id: the end, the most frequent ones, and clusters by company kept.

    Also returns how often each subword occurs in ``texts``.
    """
    size = Speller(pieces).size
    occurs = _summed(texts, _subword_counts(pieces), size)
    count = occurs.copy()
    count[0] = 0
    top = np.argsort(-count, kind="stable")[:SINGLE]
    classes = np.full(size, CLASSES - 1)
    single = np.full(size, SINGLE)
    single[top] = np.arange(SINGLE)
    company = _summed(texts, _company(pieces, single), size * COMPANY).reshape(size, COMPANY)
    seen = np.flatnonzero(count)
    x = np.sqrt(company[seen] / np.maximum(company[seen].sum(1, keepdims=True), 1))
    centres = x[np.random.default_rng(0).choice(len(x), CLUSTERS)] if len(x) else np.zeros((CLUSTERS, x.shape[1]))
    for _ in range(12 if len(x) else 0):
        nearest = (x @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)
        weight = np.bincount(nearest, count[seen], CLUSTERS)
        for c in np.flatnonzero(weight):
            centres[c] = np.average(x[nearest == c], 0, count[seen][nearest == c])
        classes[seen] = 1 + SINGLE + nearest
    classes[top] = 1 + np.arange(SINGLE)
    classes[0] = 0
    return classes, occurs


def _train(trainer: Trainer, classes: np.ndarray, starts: np.ndarray, every: int = 1, offset: int = 0) -> None:
    index, real, _ = windows(starts)
    before = _inputs(classes, starts)
    chosen = np.arange(offset % every, len(index), every)
    for i in range(0, len(chosen), BATCH):
        part = chosen[i:i + BATCH]
        trainer.step(before[index[part]], classes[index[part]], real[part])


@dataclass
class LanguageModel:
    """Everything scoring needs, of a size that does not depend on the corpus."""

    pieces: bytes
    classes: np.ndarray
    parameters: Parameters
    within_class: np.ndarray  # log10 of each subword's share of its class
    words: np.ndarray  # hashes of the most frequent words, sorted
    counts: np.ndarray
    train_tokens: int
    vocabulary: int


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in row_slices(whole, "text", 8 << 20):
            words, _, _ = hash_words(*byte_rows(batch.column("text")))
            distinct, count = np.unique(words, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(distinct, np.uint64(END_WORD)).view(np.int64)),
                                              pa.array(np.append(count, batch.num_rows))], ["word", "n"])


def _learn(pieces: bytes, classes: np.ndarray, start: Parameters):
    """One task's parameters, weighted by its training steps."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller, trainer = Speller(pieces), Trainer(start, 0.001)
        for whole in batches:
            for batch in row_slices(whole, "text", 4 << 20):
                _, row_starts, ids, word_starts = speller.spell(batch.column("text"))
                _train(trainer, classes[ids], word_starts[row_starts])
        weight = float(trainer.steps)
        values = np.concatenate([[weight], flat(trainer.p) * weight])
        yield pa.RecordBatch.from_arrays([pa.array([values], pa.list_(pa.float64()))], ["sums"])

    return learn


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word (``word``, by hash) occurs in ``texts``, ends included."""
    return cut_lineage(texts.select("text").mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))


def train_language_model(texts: DataFrame, counts: DataFrame, pieces: bytes) -> LanguageModel:
    """Learn from ``texts`` (``doc_id`` and ``text``), whose words ``counts`` has counted."""
    total, vocabulary = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # The number of words by size of count, in at most a few hundred steps, tells where to cut.
    step = F.floor(F.log2("n") * 8)
    kept, least = 0, None
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        kept += row["count"]
        if kept > FREQUENT_WORDS:
            break
        least = row["step"]
    common = counts.where(step >= least if least is not None else F.lit(False)).toArrow()
    words, n = common["word"].to_numpy().view(np.uint64), common["n"].to_numpy()
    order = np.argsort(words)
    first = texts.orderBy(F.xxhash64("doc_id"), "doc_id").select("text").limit(START_TEXTS).toArrow().combine_chunks()
    first = first["text"].chunk(0) if len(first) else pa.array([], pa.string())
    _, row_starts, ids, word_starts = Speller(pieces).spell(first)
    classes, occurs = lay_out_classes(texts, pieces)
    trainer = Trainer(new_parameters(CLASSES), 0.01)
    for turn in range(4):
        _train(trainer, classes[ids], word_starts[row_starts], 4, turn)
    sums = texts.select("text").mapInArrow(_learn(pieces, classes, trainer.p), "sums array<double>")
    sums = sums.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total")).toArrow()
    values = np.zeros(1 + len(flat(trainer.p)))
    values[sums["pos"].to_numpy()] = sums["total"].to_numpy()
    parameters = unflat(values[1:] / values[0], CLASSES) if values[0] else trainer.p
    seen = occurs + 0.5
    share = np.log10(seen / np.bincount(classes, seen, CLASSES)[classes])
    return LanguageModel(pieces, classes, parameters, share, words[order], n[order], int(total), int(vocabulary))


def _score(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = LanguageModel(*shared.value)
        speller, unit = Speller(m.pieces), m.train_tokens + m.vocabulary + 1
        for whole in batches:
            for batch in row_slices(whole, "text", 4 << 20):
                words, row_starts, ids, word_starts = speller.spell(batch.column("text"))
                classes, starts = m.classes[ids], word_starts[row_starts]
                index, _, scored = windows(starts)
                before, logs = _inputs(classes, starts), m.within_class[ids]
                for i in range(0, len(index), BATCH):
                    at, own = index[i:i + BATCH], scored[i:i + BATCH]
                    logs[at[own]] += log_chances(m.parameters, before[at], classes[at])[own]
                spelled = np.add.reduceat(logs, word_starts[:-1])
                place = np.minimum(np.searchsorted(m.words, words), max(0, len(m.words) - 1))
                found = m.words[place] == words if len(m.words) else np.zeros(len(words), bool)
                count = np.where(found, m.counts[place], 0) if len(m.words) else np.zeros(len(words))
                chance = ATTENTION_SHARE * 10.0 ** np.maximum(spelled, -300)
                score = np.where(found, np.log10(chance + (1 - ATTENTION_SHARE) * (count + 1) / unit), 0)
                base = np.where(found, np.log10((count + 1) / unit), 0)
                rows = row_starts[:-1]
                rare = pa.StructArray.from_arrays([pa.array(words[~found].view(np.int64)), pa.array(chance[~found])], ["word", "spelled"])
                sizes = np.add.reduceat(~found, rows, dtype=np.int64)
                offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.diff(row_starts)), pa.array(np.add.reduceat(found, rows, dtype=np.int64)),
                     pa.array(np.add.reduceat(base, rows)), pa.array(np.add.reduceat(score, rows)),
                     pa.ListArray.from_arrays(pa.array(offsets), rare)],
                    ["doc_id", "n_tokens", "n_common", "common_base", "common_score", "rare"])

    return score


def score_texts(docs: DataFrame, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """Score whole texts under the word counts and under the model.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``base_score`` and ``score``, both log10 probabilities.  A null text is an empty one: an end.
    Counts of rare words are looked up by a join, so both are exact for any vocabulary.
    """
    # Plain values: executors may have no copy of this package to unpickle its classes.
    shared = docs.sparkSession.sparkContext.broadcast(tuple(getattr(model, f.name) for f in fields(model)))
    parts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _score(shared),
        "doc_id long, n_tokens long, n_common long, common_base double, common_score double, rare array<struct<word: long, spelled: double>>")
    parts = cut_lineage(parts).withColumn("row", F.monotonically_increasing_id())
    parts = cut_lineage(parts)
    frequency = (F.coalesce("n", F.lit(0)) + 1) / F.lit(float(model.train_tokens + model.vocabulary + 1))
    rare = parts.select("row", F.inline("rare")).join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.log10(frequency)).alias("rare_base"), F.sum(F.log10(F.col("spelled") + (1 - ATTENTION_SHARE) * frequency)).alias("rare_score"),
        F.count("n").alias("n_rare"))
    return parts.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (F.col("common_base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"))
