"""URL filtering by host and path rules, and by a list of known URLs.

The list can be longer than memory holds.  A blocked Bloom filter of fixed size, sent to every
task, passes what may be listed; only those URLs are joined with the list itself, which removes
the false positives.  In a blocked filter all bits of a URL lie in one 512-bit block, so a lookup
touches one place in memory.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 512
BITS_PER_URL = 8
# The filter's largest size; a longer list only lets more unlisted URLs through to the join.
MAX_BLOCKS = 1 << 18


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host with its subdomains, from a path on."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


DEFAULT_RULES = (
    UrlRule("net", "/", "block"),
    UrlRule("example.net", "/en/", "allow"),
    UrlRule("example.com", "/de/", "block"),
    UrlRule("org", "/fr/", "allow"),
)


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """From after the first ``://`` to the next slash, question mark or hash; empty without ``://``."""
    return F.coalesce(_lower(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host and path without a leading ``www.`` or ``m.`` and without a final slash."""
    return F.concat(F.regexp_replace(url_host(url), r"^(www|m)\.", ""), F.regexp_replace(url_path(url), "/$", ""))


def _blocks(listed: DataFrame, blocks: int) -> np.ndarray:
    """The filter, a row of eight longs for each block, from at most eight rows per block."""
    h = F.xxhash64("canonical")
    bits = F.array(*[F.pmod(F.shiftrightunsigned(F.xxhash64("canonical", F.lit(1)), 7 * k), F.lit(BLOCK_BITS)) for k in range(BITS_PER_URL)])
    rows = listed.select(F.pmod(h, F.lit(blocks)).alias("block"), F.explode(bits).alias("bit")).groupBy(
        "block", F.shiftright("bit", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow()
    out = np.zeros((blocks, BLOCK_BITS // 64), np.int64)
    out[rows["block"].to_numpy(), rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return out.view(np.uint64)


def _may_be_listed(canonical: Column, listed: DataFrame) -> Column:
    urls = listed.count()
    blocks = 1
    while blocks < MAX_BLOCKS and blocks * BLOCK_BITS < 12 * urls:
        blocks *= 2
    shared = listed.sparkSession.sparkContext.broadcast(_blocks(listed, blocks))

    @F.arrow_udf("boolean")
    def lookup(block: pa.Array, seed: pa.Array) -> pa.Array:
        rows = shared.value[block.to_numpy()]
        bits = seed.to_numpy().view(np.uint64)
        found = np.ones(len(bits), bool)
        for k in range(BITS_PER_URL):
            bit = (bits >> np.uint64(7 * k)) & np.uint64(BLOCK_BITS - 1)
            word = np.take_along_axis(rows, (bit >> np.uint64(6)).astype(np.int64)[:, None], 1)[:, 0]
            found &= (word >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
        return pa.array(found)

    return lookup(F.pmod(F.xxhash64(canonical), F.lit(blocks)), F.xxhash64(canonical, F.lit(1)))


def judge_urls(pages: DataFrame, blocklist: DataFrame, rules: tuple[UrlRule, ...] = DEFAULT_RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` to rows with a ``url``.

    A rule fits its host and all subdomains where the path starts with the rule's path; of those
    that fit, the one with the longest name decides.  Where none fits, URLs of ``blocklist``
    (column ``url``) are blocked and others allowed; they are compared by host and path, without a
    leading ``www.`` or ``m.``, a final slash, query or fragment.  A null url, or one without
    ``://``, has an empty host and path, and is allowed.  Columns with these names are replaced.
    """
    pages = pages.drop("host", "path", "rule", "listed", "verdict")
    listed = blocklist.select(canonical_url(F.col("url")).alias("canonical")).where("canonical <> ''").distinct()
    out = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url")), "__canonical": canonical_url(F.col("url"))})
    rule, by_rule = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule, by_rule = F.when(fits, r.name).otherwise(rule), F.when(fits, r.verdict).otherwise(by_rule)
    out = out.withColumns({"rule": rule, "__verdict": by_rule, "__maybe": _may_be_listed(F.col("__canonical"), listed)})
    # URLs that can't be listed get no key and so take no part in the join.
    key = F.when(F.col("__maybe"), F.col("__canonical"))
    hits = listed.select(F.col("canonical").alias("__hit"))
    sure = out.where(~F.col("__maybe")).withColumn("listed", F.lit(False))
    checked = out.where("__maybe").join(hits, key == F.col("__hit"), "left").withColumn("listed", F.col("__hit").isNotNull()).drop("__hit")
    out = sure.unionByName(checked)
    verdict = F.coalesce("__verdict", F.when(F.col("listed"), "block").otherwise("allow"))
    return out.withColumn("verdict", verdict).drop("__canonical", "__verdict", "__maybe")
