"""Alignment of the tokens that two vocabularies make of the same text.

Both token sequences cover the text byte by byte, so every token is an interval.  All intervals
are sorted by start, with a running maximum of their ends.  Where a start reaches that maximum,
no token of either side goes across: a new group begins, the smallest stretch of text that both
sides spell in whole tokens.  Within a group, each start links the two tokens then open.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.words import row_slices
from barlake.session import broadcast_if_small, cut_lineage

# How byte-level vocabularies of this kind split a text before merging.  A space before a word
# belongs to it; other white space stands alone.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++(?!\S)|\s+(?!\S)|\s+"""
# The pattern can't look back over a very long gap, so such a gap is cut where the pattern would end it.
GAP = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_GAP = re.compile(f"[{GAP}]{{10000,}}(?=[{GAP}][^{GAP}])")
SPACE = "▁"  # stands for a space within pieces
# Linked id pairs up to which their counts are broadcast; the vocabularies limit how many there are.
BROADCAST_PAIRS = 2_000_000
ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a: int, b: int, times: int>>"


class ByteTokens:
    """A byte-level vocabulary from a rank file: a line per token, its bytes in base64 and its id."""

    def __init__(self, ranks: bytes):
        ids = {base64.b64decode(token): int(i) for token, i in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={})
        self.spelled = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.spelled[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return list(map(self.encode_one, (" " + text for text in texts)))

    def encode_one(self, text: str) -> list[int]:
        cuts = [0, *(gap.end() for gap in LONG_GAP.finditer(text)), len(text)]
        return list(chain.from_iterable(self.encoding.encode_ordinary(text[a:b]) for a, b in pairwise(cuts)))


class PieceTokens:
    """A SentencePiece vocabulary from a model file; it puts a space before each text by itself."""

    def __init__(self, model: bytes):
        self.pieces = pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.spelled = [b""] * pieces.get_piece_size()
        for i in range(len(self.spelled)):
            piece = pieces.id_to_piece(i)
            if pieces.is_byte(i):
                self.spelled[i] = bytes([int(piece[3:5], 16)])
            elif not (pieces.is_control(i) or pieces.is_unknown(i)):
                self.spelled[i] = piece.replace(SPACE, " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.pieces.encode(texts, num_threads=1)


def _lengths(vocabulary: ByteTokens | PieceTokens) -> np.ndarray:
    return np.array(list(map(len, vocabulary.spelled)), np.int64)


def coalesce(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Align two sequences of token lengths that cover the same bytes.

    Returns the group number of each A token and of each B token, and for every overlapping pair
    the index of its A token and of its B token.
    """
    n = len(a_sizes)
    ends = np.concatenate([np.cumsum(a_sizes), np.cumsum(b_sizes)])
    starts = ends - np.concatenate([a_sizes, b_sizes])
    order = np.lexsort((np.arange(len(ends)) >= n, starts))
    start, reach = starts[order], np.maximum.accumulate(ends[order])
    fresh = np.ones(len(order), bool)
    fresh[1:] = start[1:] >= reach[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(fresh) - 1
    last = np.ones(len(order), bool)
    last[:-1] = start[1:] != start[:-1]
    open_a = np.maximum.accumulate(np.where(order < n, order, -1))[last]
    open_b = np.maximum.accumulate(np.where(order >= n, order - n, -1))[last]
    return group[:n], group[n:], open_a, open_b


def _list_of(offsets: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)


def _align(texts: pa.Array, a: ByteTokens, b: PieceTokens, a_lengths: np.ndarray, b_lengths: np.ndarray) -> list[pa.Array]:
    rows = [text or "" for text in texts.to_pylist()]
    sides = []
    for vocabulary in (a, b):
        sides.append([ids if text and b"".join(map(vocabulary.spelled.__getitem__, ids)) == b" " + text.encode() else None
                      for text, ids in zip(rows, vocabulary.encode(rows), strict=True)])
    both = [x is not None and y is not None for x, y in zip(*sides, strict=True)]
    counts, ids = [], []
    for side in sides:
        kept = [x if ok else [] for x, ok in zip(side, both, strict=True)]
        counts.append(np.array(list(map(len, kept)), np.int64))
        ids.append(np.concatenate([np.array(x, np.int32) for x in kept]))
    group_a, group_b, link_a, link_b = coalesce(a_lengths[ids[0]], b_lengths[ids[1]])
    row_a = np.repeat(np.arange(len(rows)), counts[0])
    n_groups = int(group_a[-1]) + 1 if len(group_a) else 0
    # A group as "a1,a2|b1", and the groups of a text joined by semicolons.
    first = [np.searchsorted(group, np.arange(n_groups + 1)) for group in (group_a, group_b)]
    spelled = [pc.binary_join(_list_of(at, pa.array(side).cast("string")), ",") for at, side in zip(first, ids, strict=True)]
    row_groups = np.searchsorted(row_a[first[0][:-1]], np.arange(len(rows) + 1))
    groups = pc.binary_join(_list_of(row_groups, pc.binary_join_element_wise(*spelled, "|")), ";")
    # Links of each text, equal ones counted together.
    width = len(b_lengths)
    pairs, times = np.unique((row_a[link_a] * len(a_lengths) + ids[0][link_a]) * width + ids[1][link_b], return_counts=True)
    pair_row, pair = np.divmod(pairs, len(a_lengths) * width)
    links = _list_of(np.searchsorted(pair_row, np.arange(len(rows) + 1)), pa.StructArray.from_arrays(
        [pa.array((pair // width).astype(np.int32)), pa.array((pair % width).astype(np.int32)), pa.array(times.astype(np.int32))], ["a", "b", "times"]))
    n_links = np.bincount(row_a[link_a], minlength=len(rows)).astype(np.int64)
    return [pa.array(counts[0]), pa.array(counts[1]), pa.array(np.diff(row_groups)), pa.array(n_links), groups, links]


def align_tokens(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """Encode each ``text`` with two vocabularies and align the tokens.

    ``ranks`` holds the bytes of a byte-level rank file (side A, which reads the text with a space
    before it), ``model`` those of a SentencePiece model file (side B).  Strings of special tokens
    count as ordinary text.  Returns ``doc_id`` with ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``n_links`` (overlapping pairs), ``groups`` (the ids of both sides, group by group, as in
    ``"11,12|7;13|8,9"``) and ``links`` (distinct id pairs that overlap, and how often).  A text that
    is null or empty, or that one side can't give back byte for byte, has no tokens: zeros, an
    empty string and an empty array.
    """
    files = docs.sparkSession.sparkContext.broadcast((ranks, model))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = ByteTokens(files.value[0]), PieceTokens(files.value[1])
        sizes = _lengths(a), _lengths(b)
        for whole in batches:
            for batch in row_slices(whole, "text"):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *_align(batch.column("text"), a, b, *sizes)],
                                                 ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(task, f"doc_id long, {ALIGNED}")


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many documents hold each linked id pair (``docs``), and whether no other pair of its A id is in more (``best``)."""
    pairs = aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(F.count("*").alias("docs"))
    return pairs.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("a")))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Add to stored alignments how common each document's links are in the whole corpus.

    ``aligned`` comes from ``align_tokens``, written and read again, with a column ``row`` that is
    unique.  Returns ``row``, ``n_best`` (links that are the most common one of their A id) and
    ``count_sum`` (the sum of ``docs`` over all links); documents without links have no row.
    """
    counts = broadcast_if_small(cut_lineage(link_counts(aligned)), BROADCAST_PAIRS)
    links = aligned.select("row", F.explode("links").alias("link")).select("row", "link.*")
    return links.join(counts, ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
