"""The quality model on texts made up for the test: well-formed advertising beside plain reports."""

import random

import pytest

from barlake.llm.quality_model import fit_quality, score_quality

GOOD = "the river town market history school bridge winter council library farmers measured reported built across".split()
SPAM = "the best offer today click order cheap discount now free shipping deal winner prize exclusive limited".split()


def prose(rng, words):
    return " ".join(" ".join(rng.choice(words) for _ in range(rng.randrange(8, 15))).capitalize() + "." for _ in range(rng.randrange(3, 9)))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return [prose(rng, GOOD if n % 3 else SPAM) for n in range(900)]


def test_well_formed_spam_scores_below_good_text(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = fit_quality(docs.where("doc_id < 800"), docs.where("doc_id % 3 > 0 and doc_id % 2 = 0 and doc_id < 800").select("doc_id"))
    assert 0.5 < model.prior < 0.8  # two texts in three are good
    scores = {r[0]: r[1] for r in docs.where("doc_id >= 800").select("doc_id", score_quality("text", model)).collect()}
    assert min(s for i, s in scores.items() if i % 3) > 0.5 > max(s for i, s in scores.items() if not i % 3)


def test_odd_rows_and_no_good_texts(spark):
    rows = [(1, None, "a"), (1, "", "b"), (None, "x " * 9000, "c"), (2, "same", "d"), (2, "same", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, trusted string")
    good = docs.select("doc_id", "text").where("doc_id = 2")
    for model in (fit_quality(docs, good), fit_quality(docs, good.limit(0)), fit_quality(docs.limit(0), good)):
        scores = [r[0] for r in docs.select(score_quality("text", model)).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    assert fit_quality(docs, good.limit(0)).prior == 0.5
