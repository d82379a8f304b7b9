"""Corpus operators against brute force, exact round trips and held-out labels.  All texts are made up."""

import dataclasses
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from barlake.llm import language_model, queries
from barlake.llm import near_duplicates as near_duplicates_module
from barlake.llm.decontamination import LEFT_OUT, WINDOW, benchmark_overlaps
from barlake.llm.lines import drop_repeated_lines
from barlake.llm.near_duplicates import near_duplicates
from barlake.llm.nearest import top_matches
from barlake.llm.passages import repeated_passages
from barlake.llm.pieces import Pieces, decode_pieces, encode_pieces
from barlake.llm.pseudonyms import HINT, check_digit, permute, pseudonym, pseudonymise, replace_values
from barlake.llm.url_lists import judge_urls

WORD = re.compile("[^\x20\x09-\x0d]+")
ODD = [None, "", " \n\t ", "one", "x " * 400, "é　\U0001f642 " * 30, "a" * 30_000]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(rng, n):
    return [rng.choice("ab cd ef gh ij kl mn op qr st".split()) + str(rng.randrange(60)) for _ in range(n)]


def frame(spark, texts, extra=""):
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, keys string").repartition(3)


def near_copies(rng):
    texts = list(ODD)
    for _ in range(12):
        base = words(rng, rng.randrange(3, 80))
        for _ in range(rng.randrange(1, 7)):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = "new" + str(rng.randrange(999))
            texts.append(" ".join(copy).title() if rng.random() < 0.3 else "\n".join(copy))
    return texts


def brute_components(texts):
    sets = []
    for t in texts:
        w = WORD.findall(lower(t))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and root[i] != root[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return [(i, len(s), root[i], root[i] == i) for i, s in enumerate(sets)]


@pytest.mark.parametrize("pair_limit", [500, 2])
def test_near_duplicates_equal_all_pairs(spark, pair_limit):
    texts = near_copies(random.Random(5))
    got = sorted(tuple(r) for r in near_duplicates(frame(spark, texts), pair_limit).collect())
    assert got == brute_components(texts)


def test_texts_around_a_large_group_are_linked_to_any_member(spark):
    rng = random.Random(11)
    base, texts = words(rng, 90), []
    shared = [(rng.randrange(90), f"shared{i}") for i in range(6)]  # changes that several copies have in common
    for _ in range(160):
        copy = list(base)
        for at, word in rng.sample(shared, rng.randrange(4)):
            copy[at] = word
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(copy))
            copy[at:at + 1] = rng.choice([[], [f"new{rng.randrange(999)}"], [copy[at], f"more{rng.randrange(999)}"]])
        texts.append(" ".join(copy[rng.randrange(12):]))
    want = brute_components(texts)
    assert 1 < sum(kept for *_, kept in want) < 80
    assert sorted(map(tuple, near_duplicates(frame(spark, texts), 20).collect())) == want


def test_texts_around_a_large_group_are_compared_with_few_others(spark, monkeypatch):
    rng = random.Random(3)
    base, texts = words(rng, 90), []
    for i in range(300):  # made-up copies, each changed in its own places; about half are too far from all others
        copy = list(base)
        for at in rng.sample(range(90), rng.randrange(8)):
            copy[at] = f"own{i}x{at}"
        texts.append(" ".join(copy))
    compared, confirmed = [], near_duplicates_module._confirmed

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(near_duplicates_module, "_confirmed", counted)
    assert sorted(map(tuple, near_duplicates(frame(spark, texts)).collect())) == brute_components(texts)
    assert sum(compared) < 10 * len(texts)


def test_near_duplicates_of_blank_texts_only(spark):
    blank = frame(spark, [None, "", " \n"]).coalesce(1)
    assert sorted(map(tuple, near_duplicates(blank).collect())) == [(0, 0, 0, True), (1, 0, 1, True), (2, 0, 2, True)]


def test_near_duplicates_of_nothing_and_without_id(spark):
    assert near_duplicates(frame(spark, ["x"]).where("false")).count() == 0
    rows = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c")], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates(rows).collect()), key=str) == [(1, 1, 1, True), (1, 1, 1, True), (None, 1, None, True)]


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(2)
    pool = ["Common line number %d, long enough to be counted here é" % i for i in range(8)] + ["short", "", "  "]
    texts = ODD + ["\n".join(rng.choice(["", " ", "\t"]) + rng.choice([str.upper, str])(rng.choice(pool)) for _ in range(rng.randrange(9))) for _ in range(40)]

    def key(line):
        return lower(line.strip(" \t\n\v\f\r"))

    holders = {}
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    want = []
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        want.append((i, "\n".join(kept), "other", len(lines), len(lines) - len(kept)))
    got = drop_repeated_lines(frame(spark, texts))
    assert sorted(map(tuple, got.collect())) == want


def test_top_matches_equal_sorted_products(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 6) / 8]) for i in range(90)] + [(90, None), (91, [float("nan")] * 6), (92, [0.5, None]), (93, [1.0])]
    got = top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), queries.F.col("vec_id") % 20 == 0, 5).collect()
    vectors = {i: np.floor(64 * np.array(v + [0.0] * (6 - len(v)))) for i, v in rows if v and None not in v and np.isfinite(v).all()}
    want = []
    for q in range(0, 90, 20):
        best = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, got)) == want


def test_masks_cover_every_pair_of_places():
    lines = [{(p + t) % WINDOW for p in LEFT_OUT} for t in range(WINDOW)]
    assert all(sum({a, b} <= line for line in lines) == 1 for a in range(WINDOW) for b in range(a))


def test_benchmark_passages_with_replaced_words(spark):
    rng = random.Random(3)
    item = [f"w{i}" for i in range(13)]
    two, three = list(item), list(item)
    two[2] = two[9] = "other"
    three[1] = three[5] = three[6] = "other"
    fill = words(rng, 30)
    texts = [" ".join(fill + x + fill) for x in (item, two, three, item[:10])] + ["one two three four FIVE", "six one two three four five"] + ODD
    bench = spark.createDataFrame([(1, " ".join(item).upper()), (2, "one two three four five"), (3, "one"), (4, None), (5, "")], "item_id long, text string")
    got = benchmark_overlaps(frame(spark, texts), bench).select("doc_id", "item_id", "first_word", "last_word").collect()
    assert sorted(map(tuple, got)) == [(0, 1, 30, 42), (1, 1, 30, 42), (4, 2, 0, 4), (5, 2, 1, 5)]


def test_repeated_passages_are_found_whole(spark):
    rng = random.Random(4)
    shared = [f"s{rng.randrange(10**6)}" for _ in range(120)]
    own = [[f"t{i}x{rng.randrange(10**6)}" for _ in range(60)] for i in range(8)]
    texts = [" ".join(own[0] + shared + own[1]), " ".join(shared + own[2]), " ".join(own[3] + shared[:49] + own[4]), " ".join(own[5] + shared[40:95]), *ODD]
    got = repeated_passages(frame(spark, texts)).collect()
    assert sorted(map(tuple, got)) == [(0, 60, 179, 120), (1, 0, 119, 120), (3, 60, 114, 55)]


def test_repeated_passages_beside_a_common_phrase_equal_brute_force(spark):
    rng = random.Random(7)
    phrase = [f"p{i}" for i in range(20)]
    texts = []
    for i in range(60):
        body = [f"u{i}x{k}" for k in range(45)]
        if i % 3 == 0:
            shared = [f"v{i}x{k}" for k in range(30)]
            texts += [" ".join([f"{side}{i}x{k}" for k in range(9)] + shared + phrase + [f"{side}{i}y{k}" for k in range(60)]) for side in "cd"]
        texts.append(" ".join(body[:rng.randrange(45)] + phrase + body))
    # One document that holds a passage several times, and another that holds it once.
    texts += [" ".join((phrase * 3 + ["gap"]) * 3), "start " + " ".join(phrase * 3)]
    holders = {}
    for i, t in enumerate(texts):
        w = t.split()
        for k in range(len(w) - 49):
            holders.setdefault(tuple(w[k:k + 50]), set()).add(i)
    want = []
    for i, t in enumerate(texts):
        w, last = t.split(), None
        for k in range(len(w) - 49):
            if len(holders[tuple(w[k:k + 50])]) > 1:
                if last is None or k > last:
                    want.append([i, k, 0])
                last = want[-1][2] = k + 49
    got = repeated_passages(frame(spark, texts)).select("doc_id", "first_word", "last_word").collect()
    assert len(want) >= 44 and sorted(map(list, got)) == want


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder with tokenizers")
    return queries.piece_model()


def test_pieces_equal_the_library_and_decode_exactly(spark, model):
    texts = near_copies(random.Random(6)) + ["a   b", "  x", "tail ", "日本語 <s> <0x0A> </s>\r\n"]
    lib = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = encode_pieces(frame(spark, texts), model, decoded="back")
    rows = decode_pieces(encoded.drop("text"), model).orderBy("doc_id").collect()
    assert [r["piece_ids"] for r in rows] == [None if t is None else lib.encode(t) for t in texts]
    assert [r["text"] for r in rows] == texts == [r["back"] for r in rows]
    assert Pieces(model).decode(Pieces(model).encode("a▁b")) == "a▁b"


def test_runs_of_spaces_equal_the_library(model):
    texts = [a + " " * n + b for n in [*range(2, 40), *range(195, 401)] for a, b in (("", ""), ("a", "word"), ("", "x"), ("a", ""))]
    lib = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert Pieces(model).encode_all(texts) == [lib.encode(t) for t in texts]


def test_unigram_segmentation_has_the_best_score(model):
    pieces = Pieces(model, "unigram")

    def best(word):
        top = [0.0] + [float("-inf")] * len(word)
        for end in range(1, len(word) + 1):
            for start in range(end):
                top[end] = max(top[end], top[start] + pieces.scores.get(word[start:end], pieces.unknown if end - start == 1 else float("-inf")))
        return top[-1]

    for word in sorted(["▁there", "▁therein", "▁other", "▁\U0001f642s"]):
        parts = next(pieces.segment([word]))
        assert "".join(parts) == word and sum(pieces.scores.get(p, pieces.unknown) for p in parts) == pytest.approx(best(word))


def test_pseudonyms_keep_format_and_link(spark):
    for size in (1, 2, 7, 100):
        assert sorted(permute(i, size, b"k", "t") for i in range(size)) == list(range(size))
    card = "411111111111111"
    card += check_digit(card)
    text = f"mail jo.doe@example.com or +1 (555) 555-0100, card {card}, from 10.1.2.3 on 2024-02-29; not 2024-02-30, 999.1.1.1"
    rows = pseudonymise(frame(spark, [text, "again " + text, *ODD]), b"key").orderBy("doc_id").collect()
    new = rows[0]["text"]
    assert rows[1]["text"] == "again " + new and rows[0]["n_replaced"] == 5
    assert all(x not in new for x in ("jo.doe", "555-0100", card, "10.1.2.3", "2024-02-29")) and "2024-02-30, 999.1.1.1" in new
    moved = re.search(r"card (\d{16}),", new)[1]
    assert check_digit(moved[:-1]) == moved[-1]
    assert [r["text"] for r in rows[2:]] == ODD


def test_cards_beside_other_numbers_get_pseudonyms():
    # Well-known test card numbers and made-up numbers around them.
    card, other = "4111 1111 1111 1111", "5500-0055-5555-5559"
    for text in (f"{card} 123", f"17 {card}", f"17-{card} 123 12/27", f"{card} {other}", f"1 2 3 {other} 4 5 6", card.replace(" ", "") + " 123"):
        found = []
        new, count = replace_values(text, lambda kind, value: found.append((kind, value.replace(" ", "").replace("-", ""))) or "X")
        want = [c for c in ("4111111111111111", "5500005555555559") if c in re.sub("[ -]", "", text)]
        assert found == [("card", c) for c in want] and count == len(want) and "1111" not in new and "55" not in new
    kept = "4111 1111 1111 1112, 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16 17 18 19 20 21 22 23"
    assert replace_values(kept, lambda kind, value: "X") == (kept, 0)
    assert replace_values("10 11 12 13 2024-02-29 14", lambda kind, value: kind) == ("10 11 12 13 date 14", 1)


def test_pseudonyms_of_common_forms():
    # All made up.
    found = ['"' + "0A1B2C3D4E" * 4 + '"', "Password=Hunter", "555-123-4567", "555 123 4567", "+44 20 7946 0958", "+44 7700 900123", "+1-555-123-4567",
             "29.02.2024", "29/02/2024", "12/31/2024", "5.3.2024", "29 February 2024", "Feb 29, 2024", "AKIA" + "ABCDEFGH" * 2]
    for text in found:
        new, count = replace_values(f"on {text}, then", lambda kind, value: pseudonym(kind, value, b"key"))
        assert HINT.search(text) and count == 1 and text not in new, text
    beside = replace_values("+44 20 7946 0958 4111 1111 1111 1111", lambda kind, value: kind)
    assert beside == ("phone card", 2)
    iso = pseudonym("date", "2024-02-29", b"key").split("-")
    assert pseudonym("date", "29.02.2024", b"key") == ".".join(reversed(iso))
    month_first = pseudonym("date", "12/31/2024", b"key").split("/")
    assert int(month_first[0]) <= 12 < int(month_first[1])
    assert replace_values("30.02.2024 and 1.2.3", lambda kind, value: pseudonym(kind, value, b"key")) == ("30.02.2024 and 1.2.3", 0)


def test_url_rules_and_list(spark):
    urls = ["http://a.example.net/en/1", "http://example.net/de/1", "https://X.example.com/de/", "http://b.org/fr/x?y", "http://www.c.io/p/", "http://c.io/q", "no url", None, "http://net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("https://c.io/p#x",), ("http://b.org/fr/x",), (None,)], "url string")
    got = judge_urls(pages, listed).orderBy("page_id").select("rule", "verdict").collect()
    assert list(map(tuple, got)) == [("example.net/en/", "allow"), ("net/", "block"), ("example.com/de/", "block"), ("org/fr/", "allow"), (None, "block"), *[(None, "allow")] * 4]


def test_quality_of_held_out_labels(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet").where("quality is not null")
    held = queries.run_quality_scores(spark, medium).where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert sum(r["predicted"] == r["quality"] for r in held) >= 0.95 * len(held)


def test_language_scores(spark, medium, model):
    rows = queries.run_language_scores(spark, medium).collect()
    texts = {r["doc_id"]: [*WORD.findall(lower(r["text"])), None] for r in spark.read.parquet(f"{medium}/documents.parquet").collect()}
    counts = {}
    for r in rows:
        for w in [] if r["held_out"] else texts[r["doc_id"]]:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for r in rows:
        own = [counts.get(w, 0) for w in texts[r["doc_id"]]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(c > 0 for c in own), total)
        assert r["base_score"] == pytest.approx(sum(np.log10((c + 1) / (total + len(counts) + 1)) for c in own))
    held = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


@pytest.fixture(scope="module")
def learned(spark, model):
    docs = frame(spark, near_copies(random.Random(8))).where("text is not null")
    counts = language_model.count_words(docs)
    return docs, counts, language_model.train_language_model(docs, counts, model)


def test_scores_do_not_depend_on_how_many_counts_tasks_hold(learned):
    docs, counts, whole = learned
    few = dataclasses.replace(whole, words=whole.words[::9], counts=whole.counts[::9])
    a, b = ({r["doc_id"]: tuple(r)[1:] for r in language_model.score_texts(docs, m, counts).collect()} for m in (whole, few))
    assert a.keys() == b.keys() and all(a[k] == pytest.approx(b[k]) for k in a)


def test_subword_classes_come_from_all_texts(learned, model, monkeypatch):
    docs, counts, whole = learned
    monkeypatch.setattr(language_model, "START_TEXTS", 1)
    assert (language_model.train_language_model(docs, counts, model).classes == whole.classes).all()


def test_training_takes_every_window(learned, monkeypatch):
    whole, taken = learned[2], []

    class Counting(language_model.Trainer):
        def step(self, x, y, real):
            taken.append(len(x))
            super().step(x, y, real)

    monkeypatch.setattr(language_model, "Trainer", Counting)
    batch = pa.RecordBatch.from_pydict({"text": ["one short text"] * 40})
    list(language_model._learn(whole.pieces, whole.classes, whole.parameters)(iter([batch])))
    assert sum(taken) == 40


def test_counting_neighbours_takes_bounded_memory(model):
    rng = random.Random(4)
    batch = pa.record_batch({"text": [" ".join(words(rng, 2000)) for _ in range(400)]})
    single = np.full(language_model.Speller(model).size, language_model.SINGLE)
    tracemalloc.start()
    try:
        cells = sum(len(part) for part in language_model._company(model, single)(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert cells and peak < 250 << 20
