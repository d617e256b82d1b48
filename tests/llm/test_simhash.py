import random
import re

import pytest
import xxhash

from vitrine.llm import simhash
from vitrine.llm.components import components


def slow_fingerprint(text):
    """The fingerprint, bit by bit."""
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(fps):
    """Smallest id reachable over links of at most three bits, by trying all pairs."""
    low = {i: i for i in fps}
    changed = True
    while changed:
        changed = False
        for i in fps:
            for j in fps:
                if (fps[i] ^ fps[j]).bit_count() <= 3 and low[j] < low[i]:
                    low[i], changed = low[j], True
    return low


def test_fingerprints_and_groups_of_odd_documents(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(300)]
    texts = {1: None, 2: "", 3: " \t\n", 4: "One", 5: "ONE", 6: "one two", 7: "ÀB c\x0bd e f", 8: "x " * 5000}
    for i in range(10, 40):
        words = [rng.choice(vocabulary) for _ in range(400)]
        texts[i] = " ".join(words)
        words[rng.randrange(400)] = "changed"
        texts[i + 100] = " ".join(words)
    rows = [(i, t, "f") for i, t in texts.items()] + [(4, "One", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(5)
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    fps = {i: slow_fingerprint(t) for i, t in texts.items()}
    low = slow_groups(fps)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {(i, f"{f:016x}", low[i]) for i, f in fps.items()}
    assert low[2] == 1 and fps[1] == 0


@pytest.mark.parametrize("distance", [1, 2, 3, 4])
def test_links_exactly_up_to_three_bits(spark, distance):
    rng = random.Random(distance)
    pairs = []
    for _ in range(150):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), distance):
            b ^= 1 << bit
        pairs.append((simhash._signed(a), simhash._signed(b)))
    fps = spark.createDataFrame([(x,) for p in pairs for x in p], "fp long")
    found = {frozenset((r.a, r.b)) for r in simhash.near_links(simhash.with_company(fps)).collect()}
    assert found == ({frozenset(p) for p in pairs} if distance <= 3 else set())


def test_a_crowd_of_close_fingerprints_is_one_group(spark):
    rng = random.Random(9)
    centre = rng.getrandbits(64)
    crowd = {centre} | {centre ^ (1 << i) ^ (1 << j) for i in range(30) for j in range(30)}
    fps = spark.createDataFrame([(simhash._signed(x),) for x in crowd], "fp long")
    stars = components(simhash.near_links(simhash.with_company(fps))).collect()
    assert len(stars) == len(crowd) - 1 and len({r.root for r in stars}) == 1


def test_components_of_a_chain_and_of_nothing(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    chain = [(a, b) for a, b in zip(order, order[1:])] + [(500, 501), (501, 500), (600, 600)]
    got = {r.node: r.root for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 200)}, 501: 500}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.drop_near_duplicates(docs).count() == 0


def test_dropping_keeps_columns_and_first_documents(spark):
    docs = spark.createDataFrame([(3, "a b c", "x"), (2, "A B C", "y"), (9, "other words here", None)], "doc_id long, text string, fp string")
    assert sorted(map(tuple, simhash.drop_near_duplicates(docs).collect())) == [(2, "A B C", "y"), (9, "other words here", None)]
