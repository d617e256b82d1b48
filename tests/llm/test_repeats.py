import hashlib
import random

from vitrine.llm import repeats


def slow(docs, least=100):
    """Every string of every text looked up among those that start earlier."""
    seen, result = set(), {}
    for doc_id, text in sorted(docs.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - least + 1):
            part = data[i : i + least]
            if part in seen:
                gone[i : i + least] = b"\1" * least
            seen.add(part)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        left = bytes(b for b, g in zip(data, gone) if not g)
        result[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(left).hexdigest())
    return result


def run(spark, tmp_path, docs, extra=()):
    rows = [(i, t, 1) for i, t in [*docs.items(), *extra]]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(6)
    df.write.parquet(str(tmp_path / "documents.parquet"))
    got = repeats.documents_without_repeats(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    return {r.doc_id: tuple(r)[1:] for r in got}


def test_removes_what_looking_up_every_string_removes(spark, tmp_path):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("abcdeé \n") for _ in range(n))
    passages = [text(rng.choice([60, 95, 99, 100, 101, 130, 180, 400])) for _ in range(12)]
    docs = {0: None, 1: "", 2: "short", 3: "x" * 700, 4: "x" * 150, 5: "ab" * 300, 6: text(99), 7: text(100)}
    docs |= {8: docs[6], 9: docs[7], -3: docs[7] + "y"}
    for i in range(10, 90):
        parts = [text(rng.choice([0, 1, 30, 500])) if rng.random() < 0.6 else rng.choice(passages) for _ in range(6)]
        docs[i] = "".join(parts)
        if i % 4 == 0:
            old = docs[rng.randrange(10, i + 1)]
            at = rng.randrange(len(old) + 1)
            docs[i] = old[:at] + rng.choice(["", "!", text(40)]) + old[at + 1 :]
    want = slow(docs)
    assert sum(w[1] > 0 for w in want.values()) > 40
    assert run(spark, tmp_path, docs) == want


def test_long_texts_are_searched_as_a_whole(spark, tmp_path, monkeypatch):
    rng = random.Random(8)
    passage = "".join(rng.choices("abcdefgh", k=3000))
    long = "".join(rng.choices("abcdefgh", k=repeats.BYTES_AT_ONCE - 1500)) + passage + "tail" * 3
    got = run(spark, tmp_path, {1: long, 2: "start " + passage, 3: long})
    assert got[2][1:3] == (3000, 1) and got[1][1] == 0
    assert got[3][1] == len(long)


def test_rows_that_repeat_an_id_and_empty_tables(spark, tmp_path):
    rng = random.Random(6)
    text = "".join(rng.choices("abcdefgh", k=300))
    got = run(spark, tmp_path, {1: text, 2: text}, extra=[(1, text)])
    assert got[1][1] == 0 and got[2][1] == 300
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
