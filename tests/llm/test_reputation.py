import pytest

from vitrine.llm import reputation


def verdicts(spark, pages, outcomes=(), **options):
    p = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(pages)], "page_id long, url string, host string")
    o = spark.createDataFrame(list(outcomes), "url string, good int")
    return {r.page_id: r for r in reputation.judge_urls(p, o, **options).collect()}


@pytest.mark.parametrize(
    "url, host, path, rule, verdict",
    [
        (None, "", "", None, "allow"),
        ("no scheme/en/", "", "", None, "allow"),
        ("http://A.Example.ORG/en/12?x=1", "a.example.org", "/en/12", "example.org/en/1", "block"),
        ("http://example.org/en/2#top", "example.org", "/en/2", "org/", "allow"),
        ("http://badexample.org/es/1", "badexample.org", "/es/1", "org/", "allow"),
        ("http://x.example.org/es/", "x.example.org", "/es/", "example.org/es/", "block"),
        ("http://x.org", "x.org", "", None, "allow"),
        ("http://x.org?q=/a", "x.org", "", None, "allow"),
        ("http://x.com/fr/1", "x.com", "/fr/1", "com/fr/", "allow"),
        ("http://x.com/de/1/http://y.org/", "x.com", "/de/1/http://y.org/", "com/de/", "block"),
        ("http://x.com/FR/1", "x.com", "/FR/1", None, "allow"),
        ("://\n/a b", "\n", "/a b", None, "allow"),
    ],
)
def test_rules(spark, url, host, path, rule, verdict):
    r = verdicts(spark, [url])[0]
    assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict)


def test_hosts_lean_on_their_domain(spark):
    """Outcomes are made up for the test: one bad domain, one good one, and hosts with few labels in each."""
    outcomes = [(f"http://h{i}.bad.net/{j}", 0) for i in range(20) for j in range(20)]
    outcomes += [(f"http://h{i}.good.net/{j}", 1) for i in range(20) for j in range(20)]
    outcomes += [("http://new.bad.net/", 0), ("http://new.good.net/", 0), ("http://new.good.net/", None)]
    hosts = ["new.bad.net", "new.good.net", "h1.bad.net", "h1.good.net", "unseen.net"]
    got = verdicts(spark, [f"http://{h}/" for h in hosts], outcomes)
    assert [got[i].verdict for i in range(5)] == ["block", "allow", "block", "allow", "allow"]
    assert got[0].good_share < 0.3 < got[1].good_share
    assert got[4].good_share is None


def test_empty_tables(spark):
    assert verdicts(spark, [], []) == {}
