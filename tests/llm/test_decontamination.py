import random
import re

from vitrine.llm import decontamination


def plain_shingles(text):
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_finds_what_comparing_all_pairs_finds(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(2000)]
    text = lambda n: [rng.choice(words) for _ in range(n)]
    items = [(i, " ".join(text(rng.choice([5, 8, 13, 20, 40, 90, 300])))) for i in range(60)]
    items += [(100, None), (101, ""), (102, "only three words"), (103, items[0][1]), (0, items[0][1])]
    docs = [(0, None), (1, ""), (2, "Only, three WORDS!"), (3, "w1"), (4, " ".join(text(100000)) + " " + items[1][1])]
    for i in range(10, 200):
        body = text(rng.choice([3, 50, 400, 3000]))
        leak = items[rng.randrange(60)][1].upper().split()
        if i % 3 == 0:
            leak[rng.randrange(len(leak))] = "edited"
        if i % 3 == 1:
            leak = leak[: int(len(leak) * rng.uniform(0.6, 1))]
        if i % 5:
            at = rng.randrange(len(body))
            body[at:at] = [w + "," for w in leak]
        docs.append((i, " ".join(body)))
    want = set()
    for i, t in set(items):
        for d, body in docs:
            share = len(plain_shingles(t) & plain_shingles(body)) / max(1, len(plain_shingles(t)))
            if share >= 0.8:
                want.add((d, i, round(share, 9)))
    made = spark.createDataFrame([(*d, "s") for d in docs], "doc_id long, text string, item_id string").repartition(4)
    bench = spark.createDataFrame(items, "item_id int, text string")
    got = [(r.doc_id, r.item_id, round(r.containment, 9)) for r in decontamination.contaminated(made, bench).collect()]
    assert len(want) > 100 and set(got) == want and len(got) == len(want)
    kept = {r.doc_id for r in decontamination.drop_contaminated(made, bench).collect()}
    assert kept == {d for d, _ in docs} - {d for d, *_ in want}
    # A benchmark that is searched in several blocks gives the same.
    found = decontamination.contaminated(made, bench, block_bytes=6000).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted(w[:2] for w in want)
    assert {r.doc_id for r in decontamination.drop_contaminated(made, bench, block_bytes=6000).collect()} == kept


def test_finds_every_short_item_in_long_documents():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(5000)]
    items = [(i, " ".join(rng.sample(words, 1 + i % 12))) for i in range(12, 1200) if i % 12]
    searcher = decontamination.Searcher(items, 0.8)
    bodies = [[rng.choice(words) for _ in range(300)] for _ in items]
    texts = [" ".join(body[:150] + [item.upper()] + body[150:]) for body, (_, item) in zip(bodies, items)]
    for (i, item), found in zip(items, searcher.find(texts)):
        count = max(1, len(item.split()) - 4)
        assert (i, count, count) in found


def test_short_items_are_word_sequences():
    items = [(1, "red fox"), (2, "a b c d e f g h i"), (3, "fox"), (4, "the red fox ran")]
    texts = ["A red, fox ran.", "fox red", "redfox", "x a b c d e f g h y", "x a b c d e f g y", "the red", "fox ran", None]
    found = decontamination.Searcher(items, 0.8).find(texts)
    assert found == [[(1, 1, 1), (3, 1, 1)], [(3, 1, 1)], [], [(2, 5, 4)], [], [], [(3, 1, 1)], []]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert decontamination.contaminated(docs, bench.limit(0)).count() == 0
    assert decontamination.contaminated(docs.limit(0), bench).count() == 0
    assert decontamination.contaminated(docs, bench).count() == 1
