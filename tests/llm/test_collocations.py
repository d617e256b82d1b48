import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from vitrine.llm import collocations


def slow(docs, least=10, longest=3, top=2000):
    """Every phrase counted and scored with Python integers."""
    counts, words = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for k in range(1, longest + 1):
                counts[lang].update(" ".join(found[i : i + k]) for i in range(len(found) - k + 1))
    result = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if " " in p and a >= least}
        rows = []
        for phrase, a in often.items():
            parts = phrase.split(" ")
            cuts = [(" ".join(parts[:k]), " ".join(parts[k:])) for k in range(1, len(parts))]
            score, _, l, r = min((10**6 * a * a // (f[x] * f[y]), k, f[x], f[y]) for k, (x, y) in enumerate(cuts))
            if not any(f" {phrase} " in f" {q} " and 100 * b >= 50 * a for q, b in often.items() if q != phrase):
                rows.append((-score, -a, phrase.encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return sorted(result)


def corpus():
    rng = random.Random(3)
    words = ["a", "B", "the", "é", "É", "x-y", "\xa0", "\x1c", "ß", "日本", "New", "york", "\x00", "of"]
    rows = [("en", None), ("en", ""), (None, "Alone"), ("de", " \t .,;"), ("fr", "one two " * 9 + "one")]
    for i in range(300):
        text = ""
        for _ in range(rng.randrange(40)):
            text += rng.choices(words, range(len(words), 0, -1))[0] + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\r\n"])
            text += rng.choice(["", "", "New York City ", "state of the art "])
        rows.append((rng.choice(["en", "de", None, "l\ng"]), text))
    return rows * 2


@pytest.mark.parametrize("words_at_once", [1 << 21, 500])
def test_equals_counting_every_phrase(spark, tmp_path, monkeypatch, words_at_once):
    monkeypatch.setattr(collocations, "WORDS_AT_ONCE", words_at_once)
    monkeypatch.setattr(collocations, "TEXT_AT_ONCE", 50)
    rows = corpus()
    docs = spark.createDataFrame([(lang, text, "clash", 1) for lang, text in rows], "lang string, text string, phrase string, n int")
    docs.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(tuple(r) for r in collocations.document_collocations(spark, str(tmp_path)).collect())
    want = slow(rows)
    assert len({r[0] for r in want}) == 5 and len(want) > 200
    assert got == want


def test_only_the_best_are_listed_and_longer_phrases_count(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = collocations.collocations(docs, least=12, longest=5, top=7)
    assert sorted(tuple(r) for r in got.collect()) == slow(rows, 12, 5, 7)


def test_summaries_keep_every_frequent_phrase():
    rng = random.Random(5)
    for least in (3, 10):
        stream = [b"%d" % int(rng.paretovariate(0.7)) for _ in range(5000)]
        capacity, summary = len(stream) // least + 1, (pa.array([], pa.large_binary()), np.zeros(0, np.int64), 0)
        for at in range(0, len(stream), 400):
            part = Counter(stream[at : at + 400])
            more = pa.array(list(part), pa.large_binary()), np.array(list(part.values())), 0
            summary = collocations.merge_summaries(summary, more, capacity)
            assert len(summary[0]) <= capacity
        estimate, true = dict(zip(summary[0].to_pylist(), summary[1].tolist())), Counter(stream)
        assert summary[2] < least
        assert all(w in estimate for w, n in true.items() if n >= least)
        assert all(n <= true[w] <= n + summary[2] for w, n in estimate.items())


def test_large_counts_are_scored_exactly(spark):
    a, l, r = 999_999_999_999_989, 999_999_999_999_999, 10**15 - 3
    one = spark.createDataFrame([(a, l, min(r, l))], "a long, l long, r long").selectExpr(f"{collocations.SCORE} as s").first()
    assert one.s == 10**6 * a * a // (l * min(r, l))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert collocations.collocations(docs).count() == 0
