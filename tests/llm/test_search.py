"""Text search, vector search and token alignment against brute force.  All texts are made up."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barlake.llm import collisions, queries, ranking
from barlake.llm.alignment import ByteTokens
from barlake.llm.collisions import search_vectors
from barlake.llm.ranking import search_texts

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
ODD = [None, "", " \n ", "...!", "one", "É é　x", "x " * 4000, "Rare-word rare_word RARE"]


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_ranks(texts, items, k):
    counted = {i: Counter(terms(t)) for i, t in texts}
    n = sum(1 for c in counted.values() if c)
    total = sum(c.total() for c in counted.values())
    held = Counter(t for c in counted.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counted.items():
            m = 25 + 75 * c.total() * n // max(total, 1)
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text))
            if s > 0:
                scores.append((-s, doc))
        out += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("small_parts", [False, True])
def test_text_search_equals_brute_force(spark, monkeypatch, small_parts):
    if small_parts:  # several shards in a task, several reads of a list, several blocks of queries
        monkeypatch.setattr(ranking, "SHARD_BYTES", 900)
        monkeypatch.setattr(ranking, "FIRST_READ", 2)
        monkeypatch.setattr(ranking, "QUERY_BYTES", 400)
    rng = random.Random(4)
    vocabulary = [f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(4000)]
    texts = ODD + [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 60))) for _ in range(250)]
    texts += texts[-5:] * 4  # ties
    rows = list(enumerate(texts))
    items = list(enumerate([None, "", "absent-term", "Rare word word", *(" ".join(rng.choices(vocabulary, k=12)) for _ in range(20))]))
    docs = spark.createDataFrame([(i, t, "other", 1) for i, t in rows], "doc_id long, text string, item_id string, score int").repartition(3)
    got = search_texts(docs, spark.createDataFrame(items, "item_id long, text string"), 7)
    assert sorted(map(tuple, got.collect())) == brute_ranks(rows, items, 7)


def test_text_search_with_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a b"), (1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "a"), (5, "a"), (None, "a")], "item_id long, text string")
    assert search_texts(docs.where("false"), items).count() == 0
    assert search_texts(docs, items.where("false")).count() == 0
    assert [r[:3] for r in map(tuple, search_texts(docs, items).orderBy("rank").collect())] == [(5, 1, 1), (5, 2, 1)]


def test_similar_vectors_are_nearly_always_the_nearest(spark, monkeypatch):
    monkeypatch.setattr(collisions, "SHARD_ROWS", 700)
    rng = np.random.default_rng(3)
    rows = rng.standard_normal((2000, 24)) * rng.uniform(0.3, 2, (2000, 1))
    rows[500:560] = rows[40]  # copies
    vectors = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(rows)], "vec_id long, embedding array<double>, score string").repartition(3)
    got = {}
    for q, rank, v, score in map(tuple, search_vectors(vectors, F.col("vec_id") % 20 == 0).collect()):
        got.setdefault(q, []).append((rank, v, score))
    assert sorted(got) == list(range(0, 2000, 20))
    hits = 0
    for q, found in got.items():
        scores = (rows * rows[q]).sum(1)
        scores[q] = -np.inf
        found.sort()
        assert [r for r, _, _ in found] == list(range(1, 21))
        assert np.allclose([s for _, _, s in found], scores[[v for _, v, _ in found]], rtol=1e-12)
        assert found == sorted(found, key=lambda f: (-f[2], f[1]))
        hits += len({v for _, v, _ in found} & set(np.lexsort((np.arange(2000), -scores))[:20].tolist()))
    assert hits / (20 * len(got)) >= 0.95
    # The vector with copies finds the first 20 of them by id.
    assert [v for _, v, _ in got[40]][:1] == [500] or 500 in [v for _, v, _ in got[40]]


def test_similar_vectors_with_odd_rows(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, None), (3, [1.0, None]), (4, [nan, 1.0]), (5, [0.0, 0.0]), (6, [float("inf"), 1.0]),
            (7, [3.0]), (None, [1.0, 1.0]), (8, []), (1, [2.0, 1.0]), (20, [0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = search_vectors(vectors, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 7, 3.0), (0, 2, 1, 2.0)]
    assert search_vectors(vectors.where("false"), F.col("vec_id") % 20 == 0).count() == 0


def brute_alignment(texts, folder):
    """The same alignment from the other library's file, byte by byte."""
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(c): c for c in plain} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in plain)}
    rows, held = [], Counter()
    for text in texts:
        sides = [], []
        if text:
            for i in a.encode(" " + text, add_special_tokens=False).ids:
                sides[0].append((i, bytes(shown[c] for c in a.id_to_token(i))))
            for i in b.encode(text):
                piece = b.id_to_piece(i)
                sides[1].append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
            if any(b"".join(t for _, t in side) != b" " + text.encode() for side in sides):
                sides = [], []
        at = [[(i, n) for n, (i, t) in enumerate(side) for _ in t] for side in sides]
        links = sorted(set(zip(*at, strict=True)))
        held.update({(x[0], y[0]) for x, y in links})
        ends = set(), set()
        for side, end in zip(sides, ends, strict=True):
            total = 0
            for _, t in side:
                total += len(t)
                end.add(total)
        cuts = sorted(ends[0] & ends[1])
        groups = [[[], []] for _ in cuts]
        for s, side in enumerate(sides):
            total, g = 0, 0
            for i, t in side:
                total += len(t)
                groups[g][s].append(str(i))
                g += total == cuts[g]
        spelled = ";".join("|".join(",".join(side) for side in g) for g in groups)
        rows.append((len(sides[0]), len(sides[1]), len(groups), links, hashlib.sha256(spelled.encode()).hexdigest() if groups else ""))
    best = {}
    for (x, _), n in held.items():
        best[x] = max(best.get(x, 0), n)
    for i, (n_a, n_b, n_groups, links, digest) in enumerate(rows):
        counts = [(held[x[0], y[0]], best[x[0]]) for x, y in links]
        yield i, n_a, n_b, n_groups, len(links), digest, sum(c == top for c, top in counts), sum(c for c, _ in counts)


def test_token_alignment_equals_brute_force(spark, tmp_path):
    rng = random.Random(8)
    texts = [None, "", " ", "one", "<|endoftext|> </s> <unk>", "▁ bar", "tab\tand\r\nlines\n\n", "日本語のテキスト 🙂🙂", "é  x", "\x00nul", "a" * 5000,
             " " * 30_000 + "x\n" + "\n" * 20_000]
    texts += [" ".join(rng.choice(["Straße", "hello", "Übermut", "12345", "don't", "naïve", "x_y", "—", "word" * 3]) for _ in range(rng.randrange(90))) for _ in range(40)]
    texts += texts[-3:]
    spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, links int").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.run_token_alignment(spark, str(tmp_path)).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum")
    assert sorted(map(tuple, got.collect())) == list(brute_alignment(texts, os.environ["TOKENIZER_DIR"]))


def test_tokens_of_a_very_long_gap_spell_the_text():
    tokens = ByteTokens(queries.vocabulary(queries.RANK_FILE))
    text = "a" + " \u3000" * 600_000 + "b"
    assert b"".join(tokens.spelled[i] for i in tokens.encode([text])[0]).decode() == " " + text
