"""Toxicity scores on held-out documents and on disguised words. The disguises are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from copurchase.llm import toxicity


@pytest.fixture(scope="module")
def data(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    return docs, labels


@pytest.fixture(scope="module")
def model(data):
    docs, labels = data
    return toxicity.fit_toxicity(docs, labels.where("doc_id % 4 <> 1"))


def test_held_out_documents(data, model):
    docs, labels = data
    scored = toxicity.score_toxicity(docs, model).select("row.doc_id", "score").join(labels.where("doc_id % 4 = 1"), "doc_id").collect()
    toxic, clean = ([r.score for r in scored if r.toxic == label] for label in (1, 0))
    assert np.mean([t > c for t in toxic for c in clean]) > 0.85
    assert np.mean([c < 0.3 for c in clean]) > 0.95


@pytest.mark.parametrize("disguised, plain", [
    ("1d10t", "idiot"), ("s c u m", "scum"), ("l-o-s-e-r!", "loser!"), ("looooser", "loser"), ("p@thet1c", "pathetic"), ("st*pid", "stupid"),
    ("worthle$$", "worthless"), ("the year 2024", "the year 2024"), ("on!! of$$$ the***", "on!! of$$$ the***"), ("", "")])
def test_disguised_words_are_restored(model, disguised, plain):
    assert toxicity.restorer(model.characters)(disguised) == plain


def test_long_disguised_words_are_restored(model):
    restore = toxicity.restorer(model.characters)
    assert restore("l" + "o" * 60 + "ser") == "loser"
    assert restore("l" + "o" * 100_000 + "ser") == "loser"
    assert len(restore("1d10t" * 20_000)) == 100_000


def test_texts_with_disguised_words_are_found(odd_texts):
    draw = np.random.default_rng(3)
    texts = ["".join(draw.choice(list("ab1$5!*é日 .-\n"), 6)) for _ in range(5000)] + [t or "" for t in odd_texts]
    found = toxicity.may_be_disguised(texts)
    assert not [t for t, may_be in zip(texts, found) if toxicity.DISGUISED.search(t) and not may_be]
    assert not toxicity.may_be_disguised(["a plain text,", "of 2024! ", "x"]).any()


def test_disguised_words_score_like_plain_ones(documents, model):
    plain = "the and idiot of that moron with this loser for scum"
    docs = documents([plain, "the and 1d10t of that m0r0n with this looooser for s c u m", "the and of that with this for", None, "", plain, "?! " * 9])
    scores = {r.row.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert scores[0] == pytest.approx(scores[1]) and scores[0] == scores[5] and scores[0] > 0.3 > scores[2]
    assert scores[3] == scores[4] == scores[6] < 0.3


def test_character_counts_equal_brute_force(documents):
    texts = ["Ab ba", "abc", None, "", "é1b"]
    wanted = {}
    for text in texts:
        symbols = [int(s) for s in toxicity._SYMBOL[list((text or "").lower().encode())] if s < toxicity.SYMBOLS]
        for word_end in range(len(symbols)):
            start = word_end
            while start > max(0, word_end - 3) and symbols[start - 1]:
                start -= 1
            code = sum(s * 32 ** k for k, s in enumerate(reversed(symbols[start:word_end + 1])))
            wanted[code] = wanted.get(code, 0) + (code > 0)
    found = {r.code: r.n for r in toxicity.count_characters(documents(texts)).collect()}
    ends = {code for code in found if code % 32 == 0}  # ends of words also stand between texts
    assert {c: n for c, n in found.items() if c not in ends} == {c: n for c, n in wanted.items() if n and c % 32}


def test_without_labels_of_both_kinds_nothing_is_toxic(spark, documents):
    docs = documents(["some text", None])
    labels = spark.createDataFrame([(0, 0), (None, 1), (1, None)], "doc_id bigint, toxic int")
    assert toxicity.fit_toxicity(docs, labels) is None
    assert [r.score for r in toxicity.score_toxicity(docs, None).collect()] == [0, 0]
    assert toxicity.fit_toxicity(docs.limit(0), labels.limit(0)) is None


def test_an_id_with_many_rows_is_learned_once(spark, documents):
    docs = documents(["bad words here", "good words there"] * 50, [1, 2] * 50)
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 0)], "doc_id bigint, toxic int")
    scores = {r.row.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert scores[1] > scores[2]
    assert toxicity.score_toxicity(docs.where(F.lit(False)), None).count() == 0
