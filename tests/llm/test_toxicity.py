import random
import zlib

import numpy as np
import pytest

from vitrine.llm import toxicity

SYLLABLES = ["ba", "do", "ke", "mi", "ru", "sta", "lo", "ven", "tir", "ga"]
INSULTS = ["zwagnurk", "yuxhobbit", "quorfdink"]


def made_up_documents(n):
    """Invented words; toxic texts hold one or two invented insults, later ones misspelt."""
    rng = random.Random(2)
    for i in range(n):
        words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(5, 300))]
        toxic = int(rng.random() < 0.3)
        for _ in range(2 * toxic):
            insult = rng.choice(INSULTS)
            if i > n * 0.7:
                insult = insult[:5] + "x" + insult[6:]
            words.insert(rng.randrange(len(words)), insult)
        yield i, " ".join(words), toxic


@pytest.fixture(scope="module")
def scored(spark):
    rows = list(made_up_documents(900))
    odd = [(5000, None), (5001, ""), (5002, "??? !!"), (5003, "do " * 300000 + INSULTS[0]), (5004, "x" * 1100000), (1, rows[1][1])]
    docs = spark.createDataFrame([(i, t, 0) for i, t, _ in rows] + [(*o, 0) for o in odd], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(5001, None), (77777, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    return rows, docs, model, toxicity.toxicity(docs, model).collect()


def test_held_out_documents_are_told_apart(scored):
    rows, _, _, got = scored
    score = {r.doc_id: r for r in got}
    assert len(got) == len(rows) + 6
    ours = [(score[i].predicted, y) for i, _, y in rows if zlib.crc32(str(i).encode()) % 3 == 1]
    assert all(score[i].held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i, _, _ in rows)
    assert np.mean([p == y for p, y in ours]) > 0.97


def test_odd_texts_have_scores(scored):
    score = {r.doc_id: r for r in scored[3]}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in score.values())
    assert score[5000].score == score[5001].score == score[5002].score < 0.5
    assert score[5003].predicted == 1


def test_dropping_toxic_documents_keeps_the_rest(scored):
    _, docs, model, got = scored
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in got if not r.predicted)


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    assert [r.predicted for r in toxicity.toxicity(docs, model).collect()] == [0]
    assert toxicity.toxicity(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("before", ["", "b" * 90, "ab cd " * 13 + "e"])
def test_words_are_scored_whole_wherever_a_long_text_is_cut(monkeypatch, before):
    rng = np.random.default_rng(4)
    model = toxicity.Model(rng.normal(size=1 << toxicity.BUCKET_BITS))
    texts = ["ab", before + "".join(rng.choice(list("abcdef"), 400)) + "\nlast ones", "", "cd " * 100]
    whole, shares = model.strengths(texts), [toxicity.gram_shares(t) for t in texts]
    for size in (7, 64, 91):
        monkeypatch.setattr(toxicity, "PART_CHARS", size)
        assert np.allclose(model.strengths(texts), whole, atol=1e-12)
        for text, (buckets, share) in zip(texts, shares):
            again = toxicity.gram_shares(text)
            assert np.array_equal(again[0], buckets) and np.array_equal(again[1], share)
