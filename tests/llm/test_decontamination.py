"""Benchmark overlaps against a word-by-word comparison.  All texts are made up."""

import random

import pytest

from barlake.llm import decontamination
from barlake.llm.decontamination import WINDOW, benchmark_overlaps
from tests.llm.test_corpus import ODD, WORD, lower, words


def by_hand(docs, items):
    """Every document and item with the first and last matching word and the number of matching windows."""
    out = {}
    for d, text in docs:
        mine = WORD.findall(lower(text))
        for i, item in items:
            theirs = WORD.findall(lower(item))
            n = min(WINDOW, len(theirs))
            if n < 5:
                continue
            tests = [theirs[k:k + n] for k in range(len(theirs) - n + 1)]
            at = [k for k in range(len(mine) - n + 1)
                  if any(sum(a != b for a, b in zip(mine[k:k + n], t, strict=True)) <= (2 if n == WINDOW else 0) for t in tests)]
            if at:
                out[d, i] = (at[0], at[-1] + n - 1, len(at))
    return out


@pytest.mark.parametrize("table_bits", [1 << 28, 1 << 13])
def test_overlaps_are_those_of_all_windows(spark, monkeypatch, table_bits):
    monkeypatch.setattr(decontamination, "MIN_TABLE_BITS", 1 << 10)
    monkeypatch.setattr(decontamination, "MAX_TABLE_BITS", table_bits)  # the smaller one needs several parts
    rng = random.Random(11)
    items = [" ".join(words(rng, n)) for n in (3, 5, 9, 12, 13, 14, 20, 40)] + [None, ""]
    texts = list(ODD)
    for _ in range(150):
        part = (rng.choice(items) or "").split()
        start = rng.randrange(len(part) + 1)
        part = part[start // 3:]
        for _ in range(rng.randrange(4) if part else 0):
            part[rng.randrange(len(part))] = "changed"
        texts.append(" ".join(words(rng, rng.randrange(9)) + part + words(rng, rng.randrange(9))).upper())
    docs, tests = list(enumerate(texts)), list(enumerate(items))
    got = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(tests, "item_id long, text string"))
    want = by_hand(docs, tests)
    assert len(want) > 20
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got.collect()} == want


def test_few_clean_windows_pass_a_large_benchmark(spark):
    rng = random.Random(12)
    schema = "row_id long, text string"
    items = spark.createDataFrame([(n, " ".join(str(rng.random()) for _ in range(2000))) for n in range(50)], schema)
    clean = spark.createDataFrame([(0, " ".join(str(rng.random()) for _ in range(20_000)))], schema)
    seeds = items.mapInArrow(decontamination._windows(()), decontamination.WINDOWS).selectExpr("explode(seeds) as seed")
    assert decontamination._like_windows(clean, seeds, ()).count() < 0.05 * 20_000
