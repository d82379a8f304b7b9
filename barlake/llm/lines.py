"""Removal of lines that many documents repeat.

Every line is normalised and hashed.  The first pass counts rows per hash, which leaves few
candidates; those are counted exactly, by distinct documents.  A repeated line stays in one
document and goes from the others.  Only hashes and document ids are shuffled for the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.words import SPACES, row_slices
from barlake.session import cut_lineage


def _key(line: bytes, min_chars: int) -> tuple[int, int] | None:
    """Two 64-bit hashes of a normalised line, or None if it has under ``min_chars`` characters."""
    line = line.strip(SPACES).lower()  # bytes.lower() changes A-Z only
    if len(line) < min_chars or (not line.isascii() and len(line.decode("utf-8", "replace")) < min_chars):
        return None
    digest = blake2b(line, digest_size=16).digest()
    return int.from_bytes(digest[:8], "little", signed=True), int.from_bytes(digest[8:], "little", signed=True)


def _line_keys(min_chars: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in row_slices(whole, "text"):
                ids, first, second = [], [], []
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                    if doc_id is None or not text.is_valid:
                        continue
                    found = {k for line in text.as_buffer().to_pybytes().split(b"\n") if (k := _key(line, min_chars))}
                    ids.extend([doc_id] * len(found))
                    first.extend(k[0] for k in found)
                    second.extend(k[1] for k in found)
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64())],
                                                 ["doc_id", "line", "check"])

    return keys


def _without(min_chars: int, schema: pa.Schema):
    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, losses = [], [], []
            for text, drop in zip(batch.column("text"), batch.column("__drop").to_pylist(), strict=True):
                lines = text.as_buffer().to_pybytes().split(b"\n") if text.is_valid else [b""]
                totals.append(len(lines))
                if drop:
                    gone = {(d["line"], d["check"]) for d in drop}
                    lines = [line for line in lines if _key(line, min_chars) not in gone]
                losses.append(totals[-1] - len(lines))
                texts.append(b"\n".join(lines))
            columns = {name: batch.column(name) for name in schema.names if name in batch.schema.names}
            columns |= {"text": pa.array(texts, pa.binary()).cast(pa.string()), "n_lines": pa.array(totals, pa.int64()),
                        "n_dropped": pa.array(losses, pa.int64())}
            yield pa.RecordBatch.from_arrays([columns[name] for name in schema.names], schema.names)

    return rebuild


def repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Lines found in at least ``min_docs`` documents, by hash, and the largest doc_id holding each.

    Returns ``line``, ``check`` (together the line's hash), ``doc_id`` of every holder, and ``keeper``.
    """
    lines = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _line_keys(min_chars), "doc_id long, line long, check long")
    often = lines.groupBy("line").count().where(F.col("count") >= min_docs).select("line")
    held = cut_lineage(lines.join(often, "line", "left_semi"))
    counted = held.groupBy("line", "check").agg(F.countDistinct("doc_id").alias("docs"), F.max("doc_id").alias("keeper"))
    return held.join(counted.where(F.col("docs") >= min_docs).drop("docs"), ["line", "check"])


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Take repeated lines out of every document but the one with the largest doc_id.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns pass through, and columns
    named ``n_lines`` or ``n_dropped`` are replaced.  A line is what stands between newlines.  Two lines are the same if they are equal
    without ASCII white space at their ends and with A-Z as a-z; shorter ones than ``min_chars``
    characters are left alone.  The lines that stay are joined by newlines, as they were.
    ``n_lines`` and ``n_dropped`` count lines before and those taken.  A null or empty text is
    one empty line, and becomes an empty text.  Rows that repeat a doc_id count as one document.
    Rows without a doc_id are not counted and lose nothing.
    """
    docs = docs.drop("n_lines", "n_dropped")
    repeated = repeated_lines(docs, min_chars, min_docs).where("doc_id <> keeper")
    drops = repeated.groupBy(F.col("doc_id").alias("__id")).agg(F.collect_set(F.struct("line", "check")).alias("__drop"))
    joined = docs.join(drops, F.col("doc_id").cast("long") == F.col("__id"), "left").drop("__id")
    out = docs.withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema
    return joined.mapInArrow(_without(min_chars, pa.schema([(f.name, pa.null()) for f in out])), out)
