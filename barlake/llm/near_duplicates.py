"""Near-duplicate documents by word shingles, found through MinHash signatures.

Two documents are linked when their sets of five-word shingles have a Jaccard similarity of at
least 0.75.  Candidates come from a multi-index join of the signatures, every candidate is
confirmed on the full sets, and linked documents form components.

The signature index.  A signature has 64 slots, in 16 chunks of four.  Two signatures that
differ in at most 31 slots must have a chunk with at most one differing slot (16 chunks with two
each would make 32).  So each document files itself under every chunk with each one of its slots
left out, 64 keys in all, and such a pair meets under at least one key.  A pair exactly at
similarity 0.75 differs in 16 slots on average, and in more than 31 with a probability of about
one in 100,000.

Groups of any size.  Each key has a hub: of its documents, the one that meets the most others under
all its keys, so the middle of a group of near copies.  All documents of a key are compared with the
hub only, which joins groups of copies in linear work.  What is still apart after that is compared
pairwise if the hub has up to ``pair_limit`` documents.  Around fuller hubs, a document that is not
linked to the hub shares too little with it to be linked to another through the hub's shingles alone.
So such pairs must share some of the shingles that the hub lacks, and they are found by the rarest
of these.  Texts that each differ from the hub in their own way share none, however many they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.components import connected_components
from barlake.llm.words import byte_rows, distinct_by_row, hash_runs, hash_words, mix, row_slices
from barlake.session import broadcast_if_small, cut_lineage

SHINGLE_WORDS = 5
# Similarity bound as a ratio of whole numbers, so that the comparison is exact.
SIMILAR, OF = 75, 100
CHUNKS, CHUNK_SLOTS = 16, 4
# More slots than the index uses; all of them, four bits each, tell apart pairs that meet under a key.
SLOTS, SLOT_BITS = 128, 4
# Slots of 128 in which a pair may differ: 30 on average at the bound, and 4.4 standard deviations.
MAX_DIFFERING = 51
# Bytes of shingles in a tile when candidate pairs are compared on their full sets.
TILE_BYTES = 8 << 20
FEATURES = "doc_id long, n_shingles long, set_hi long, set_lo long, signature array<long>, keys array<long>"


def _slot_factors() -> tuple[np.ndarray, np.ndarray]:
    seeds = mix(np.arange(1, 2 * SLOTS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return seeds[:SLOTS] | np.uint64(1), seeds[SLOTS:]


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted within it, and where each text's begin."""
    data, starts = byte_rows(texts)
    words, _, row_words = hash_words(data, starts)
    runs, _, row_runs = hash_runs(words, row_words, SHINGLE_WORDS)
    return distinct_by_row(runs, row_runs)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors, flips = _slot_factors()
    for whole in batches:
        for batch in row_slices(whole, "text"):
            runs, starts = shingle_sets(batch.column("text"))
            sizes = np.diff(starts)
            full = np.flatnonzero(sizes)
            heads = starts[:-1][full]
            slots = np.zeros((len(full), SLOTS), np.uint64)
            prints = np.zeros((len(full), 2), np.uint64)
            if len(full):
                for k in range(SLOTS):
                    slots[:, k] = np.minimum.reduceat((runs ^ flips[k]) * factors[k], heads)
                for k in range(2):
                    prints[:, k] = np.add.reduceat(mix(runs ^ flips[k]), heads)
            chunks = mix(slots[:, :CHUNKS * CHUNK_SLOTS]).reshape(-1, CHUNKS, CHUNK_SLOTS)
            place = np.arange(CHUNKS * CHUNK_SLOTS, dtype=np.uint64).reshape(CHUNKS, CHUNK_SLOTS)
            turn = np.array([1, 3, 5, 7], np.uint64)
            terms = mix(chunks * turn)
            keys = mix(terms.sum(2, dtype=np.uint64)[:, :, None] - terms + place).reshape(len(full), CHUNKS * CHUNK_SLOTS).view(np.int64)
            bits = (mix(slots)[:, None, :] >> np.arange(SLOT_BITS, dtype=np.uint64)[:, None]) & np.uint64(1)
            small = np.packbits(bits.astype(np.uint8), axis=2).reshape(len(full), SLOTS * SLOT_BITS // 8).view(np.int64)
            none = np.ones(batch.num_rows, bool)
            none[full] = False

            def lists(values: np.ndarray) -> pa.Array:
                width = np.where(none, 0, values.shape[1])
                offsets = np.append(0, np.cumsum(width)).astype(np.int32)
                return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.reshape(-1)))

            def numbers(values: np.ndarray) -> pa.Array:
                out = np.zeros(batch.num_rows, np.int64)
                out[full] = values.view(np.int64)
                return pa.array(out, mask=none)

            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes.astype(np.int64)), numbers(prints[:, 0].copy()),
                 numbers(prints[:, 1].copy()), lists(small), lists(keys)],
                ["doc_id", "n_shingles", "set_hi", "set_lo", "signature", "keys"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in row_slices(whole, "text"):
            runs, starts = shingle_sets(batch.column("text"))
            raw = pa.Array.from_buffers(pa.binary(), batch.num_rows,
                                        [None, pa.py_buffer((starts * 8).astype(np.int32)), pa.py_buffer(runs)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), raw], ["doc_id", "shingles"])


def _by_id(sets: pa.Table) -> dict[int, np.ndarray]:
    return {i: np.frombuffer(s.as_buffer(), np.uint64) for i, s in zip(sets["doc_id"].to_pylist(), sets["shingles"], strict=True)}


def _confirm(pairs: pa.Table, sets: pa.Table) -> pa.Table:
    """The pairs whose full sets are similar enough; ``sets`` holds both sides of all pairs."""
    known = _by_id(sets)
    keep = np.zeros(len(pairs), bool)
    for i, (u, v) in enumerate(zip(pairs["u"].to_pylist(), pairs["v"].to_pylist(), strict=True)):
        a, b = known[u], known[v]
        shared = len(np.intersect1d(a, b, assume_unique=True))
        keep[i] = OF * shared >= SIMILAR * (len(a) + len(b) - shared)
    return pairs.select(["u", "v"]).filter(pa.array(keep))


def _beyond(pairs: pa.Table, sets: pa.Table) -> pa.Table:
    """For each pair, the shingles of ``v`` that ``u`` lacks."""
    known = _by_id(sets)
    lacking = [np.setdiff1d(known[v], known[u], assume_unique=True).view(np.int64)
               for u, v in zip(pairs["u"].to_pylist(), pairs["v"].to_pylist(), strict=True)]
    offsets = np.append(0, np.cumsum([len(x) for x in lacking], dtype=np.int64)).astype(np.int32)
    values = pa.array(np.concatenate([np.zeros(0, np.int64), *lacking]))
    return pa.table([pairs["u"], pairs["v"], pa.ListArray.from_arrays(pa.array(offsets), values)], ["hub", "doc_id", "beyond"])


def differing_slots(a: str, b: str) -> Column:
    """In how many slots two signatures differ; they hold the first bit of all slots, then the second, and so on."""
    words = SLOTS // 64
    total = F.lit(0)
    for word in range(words):
        differ = F.lit(0).cast("long")
        for bit in range(SLOT_BITS):
            at = bit * words + word
            differ = differ.bitwiseOR(F.col(a)[at].bitwiseXOR(F.col(b)[at]))
        total = total + F.bit_count(differ)
    return total


def _on_sets(pairs: DataFrame, sets: DataFrame, tiles: int, compare, schema: str) -> DataFrame:
    """Give pairs and their full sets to ``compare``, tile by tile.

    Documents are dealt into ``tiles``, and pairs into the tile of each side.  A set travels once
    to each pair of tiles that needs it, however many partners it has there.
    """
    tile = [F.pmod(F.xxhash64(side), F.lit(tiles)).alias(f"{side}_tile") for side in ("u", "v")]
    pairs = cut_lineage(pairs.select("u", "v", *tile))
    at = ["u_tile", "v_tile"]
    sides = pairs.select(*at, F.explode(F.array("u", "v")).alias("doc_id")).distinct().toDF("a", "b", "doc_id")
    needed = sides.join(sets, "doc_id")
    return cut_lineage(pairs.groupBy(*at).cogroup(needed.groupBy("a", "b")).applyInArrow(compare, schema))


def _confirmed(pairs: DataFrame, sets: DataFrame, tiles: int) -> DataFrame:
    return _on_sets(pairs, sets, tiles, _confirm, "u long, v long")


def _pairs_around_hubs(filed: DataFrame, sets: DataFrame, tiles: int) -> DataFrame:
    """Close pairs of different components under one hub, without comparing all documents there.

    Similar sets of sizes n and m share at least 3/7 (n + m) shingles.  Those shared within the hub
    are at most as many as either set shares with the hub; the rest lie beyond it.  With the
    shingles beyond the hub in one order, rarest first, two sets that share r of their e and f
    meet within the first e - r + 1 and f - r + 1.  Where r may be zero the two sizes tell, and such
    pairs are listed by them; one of the two must be smaller than the hub.
    """
    beyond = _on_sets(filed.select(F.col("hub").alias("u"), F.col("doc_id").alias("v")), sets, tiles, _beyond,
                      "hub long, doc_id long, beyond array<long>")
    place = ["hub", "doc_id"]
    n, extra = F.col("n_shingles"), F.col("extra")
    known = filed.join(beyond.select(*place, F.size("beyond").cast("long").alias("extra")), place)
    # The largest partner that a set may be linked to by shingles of the hub alone.
    known = known.withColumn("reach", F.floor((OF + SIMILAR) * (n - extra) / F.lit(SIMILAR)) - n)
    outside = F.col("reach") < F.col("n_hub")
    sizes = known.groupBy("hub").agg(F.min(n).alias("smallest"), F.max(F.when(outside, F.col("reach"))).alias("furthest"))
    known = cut_lineage(known.join(sizes, "hub"))

    a = known.where(outside & (F.col("reach") >= F.col("smallest")))
    within = _pairs_apart(a, known.where(n <= F.col("furthest")), "hub", by_reach=True)

    held = known.select(*place, "component").join(beyond, place).select(*place, "component", F.explode("beyond").alias("shingle"))
    # Shingles of one component alone can't join two, but they take their places in the order.
    common = held.groupBy("hub", "shingle").agg(F.count("*").alias("holders"), F.min("component").alias("lo"), F.max("component").alias("hi"))
    shared = held.join(common.where("lo < hi"), ["hub", "shingle"]).groupBy(*place).agg(
        F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("s"))
    partner = F.greatest("smallest", F.ceil(SIMILAR * n / F.lit(OF)))
    least = F.greatest(F.lit(1), F.ceil(SIMILAR * (n + partner) / F.lit(OF + SIMILAR)) - (n - extra))
    first = F.greatest(F.lit(0), F.size("s") - least + 1).cast("int")
    prefix = known.join(shared, place).withColumn("s", F.explode(F.slice("s", F.lit(1), first)))
    prefix = prefix.withColumn("key", F.struct("hub", "s.shingle"))
    return within.unionByName(_pairs_apart(prefix, prefix, "key"))


def _close(n_u: str, n_v: str, s_u: str, s_v: str) -> Column:
    """Whether sizes and signatures allow the wanted similarity."""
    possible = F.lit(OF) * F.least(n_u, n_v) >= F.lit(SIMILAR) * F.greatest(n_u, n_v)
    return possible & (differing_slots(s_u, s_v) <= MAX_DIFFERING)


def _pairs_apart(some: DataFrame, others: DataFrame, key: str, by_reach: bool = False) -> DataFrame:
    """Close pairs of different components that share a key, one from each side, smaller doc_id first.

    With ``by_reach``, only those within each other's ``reach``.
    """
    columns = {"doc_id": "", "component": "c", "n_shingles": "n", "signature": "s"} | ({"reach": "r"} if by_reach else {})
    a, b = (side.select(key, *(F.col(c).alias(short + name) for c, short in columns.items())) for side, name in ((some, "u"), (others, "v")))
    apart = F.col("cu") != F.col("cv") if by_reach else F.col("cu") < F.col("cv")
    if by_reach:
        apart = apart & (F.col("nv") <= F.col("ru")) & (F.col("nu") <= F.col("rv"))
    return a.join(b, key).where(apart & _close("nu", "nv", "su", "sv")).select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))


def near_duplicate_links(features: DataFrame, docs: DataFrame, pair_limit: int = 20) -> DataFrame:
    """Confirmed links (``u``, ``v``) that connect all near-duplicates among documents with different sets.

    ``features`` has one row per distinct set; ``docs`` has the texts.  Pairs that other links
    already connect are not listed.
    """
    keyed = features.select("doc_id", F.explode("keys").alias("key"))
    filed = cut_lineage(keyed.join(keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"), "key"))
    company = filed.groupBy("doc_id").agg(F.sum("members").alias("company"))
    hubs = filed.join(company, "doc_id").groupBy("key").agg(F.min(F.struct(-F.col("company"), "doc_id")).alias("hub"))
    filed = cut_lineage(filed.join(hubs, "key").select(F.col("hub.doc_id").alias("hub"), "doc_id").where("doc_id <> hub").distinct())
    brief = features.select("doc_id", "n_shingles", "signature")
    filed = cut_lineage(filed.join(brief, "doc_id").join(brief.toDF("hub", "n_hub", "s_hub"), "hub"))

    stars = filed.where(_close("n_hub", "n_shingles", "s_hub", "signature")).select(F.col("hub").alias("u"), F.col("doc_id").alias("v"))
    wanted = broadcast_if_small(filed.select(F.explode(F.array("hub", "doc_id")).alias("doc_id")).distinct())
    sets = cut_lineage(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, shingles binary"))
    tiles = (sets.agg(F.sum(F.length("shingles"))).first()[0] or 0) // TILE_BYTES + 1
    links = _confirmed(stars, sets, tiles)

    joined = connected_components(links).withColumnRenamed("node", "doc_id")
    filed = filed.drop("s_hub").join(joined, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    apart = filed.groupBy("hub").agg(F.count("*").alias("members"), F.min("component").alias("lo"), F.max("component").alias("hi"))
    filed = cut_lineage(filed.join(apart.where("lo < hi").drop("lo", "hi"), "hub"))
    few = filed.where(F.col("members") <= pair_limit)
    pairs = _pairs_apart(few, few, "hub").unionByName(_pairs_around_hubs(filed.where(F.col("members") > pair_limit), sets, tiles))
    return links.unionByName(_confirmed(pairs.distinct(), sets, tiles))


def near_duplicates(docs: DataFrame, pair_limit: int = 20) -> DataFrame:
    """Group near-duplicate documents.

    ``docs`` needs ``doc_id`` (long) and ``text``.  Returns a row per document: ``doc_id``,
    ``n_shingles`` (distinct shingles; fewer than five words are one shingle), ``component_id``
    (the smallest doc_id reachable over links, itself included) and ``kept`` (whether it is that
    one).  A null, empty or blank text has no shingles and no links.  Rows that repeat a doc_id
    are judged each by its own text.  A row without a doc_id has no links, a null component_id,
    and is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    features = cut_lineage(docs.mapInArrow(_features, FEATURES))
    known = features.where("doc_id is not null and n_shingles > 0")
    same = ["set_hi", "set_lo", "n_shingles"]
    firsts = known.groupBy(*same).agg(F.min("doc_id").alias("first"))
    distinct = cut_lineage(known.join(firsts, same).where("doc_id = first").dropDuplicates(["doc_id", *same])
                           .select("doc_id", "n_shingles", "signature", "keys"))
    links = near_duplicate_links(distinct, docs, pair_limit)
    roots = connected_components(links).select(F.col("node").alias("first"), "component")
    placed = firsts.join(roots, "first", "left").select(*same, F.coalesce("component", "first").alias("component_id"))
    out = features.select("doc_id", *same).join(placed, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
