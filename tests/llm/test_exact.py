import hashlib
from collections import defaultdict

import pytest

from vitrine.llm import exact


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_groups_equal_texts(spark, keep):
    texts = [None, "", "A", "a", "É", "é", "İ", "straße", "STRASSE", "a ", "long " * 40000, "LONG " * 40000]
    rows = [(i, texts[i % len(texts)], "k") for i in range(100)] + [(7, texts[7], "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id string").repartition(9)
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[lower(t)].append(i)
    best = min if keep == "smallest" else max
    want = sorted(
        (i, best(groups[lower(t)]), len(groups[lower(t)]), i == best(groups[lower(t)]), hashlib.sha256(lower(t).encode()).hexdigest())
        for i, t, _ in rows
    )
    assert sorted(map(tuple, exact.exact_duplicates(docs, keep).collect())) == want


def test_runs_merge_to_the_same_result_for_any_tree(spark):
    docs = spark.range(500).selectExpr("id as doc_id", "unhex(sha2(string(id % 37), 256)) as digest", "1 as n_bytes").repartition(11)
    flat = sorted(map(str, exact.merge_runs(docs, runs=1).collect()))
    assert len(flat) == 37
    assert sorted(map(str, exact.merge_runs(docs, runs=11, fan_in=2).collect())) == flat


def test_dropping_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (2, "A", "y"), (3, None, None)], "doc_id long, text string, kept string")
    assert sorted(map(tuple, exact.drop_exact_duplicates(docs).collect())) == [(2, "A", "y"), (3, None, None)]
    assert exact.exact_duplicates(docs.limit(0)).count() == 0
