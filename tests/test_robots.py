"""Robots parsing and URL checks on robots files written for the tests (made-up hosts)."""

import datetime as dt

from vitrine.plans import robots as RB

T0 = dt.datetime(2026, 3, 1)

BODY_A = (
    "﻿# made-up robots file\r\n"
    "User-agent: *\r\n"
    "Disallow: /cart\r\n"
    "Crawl-delay: 2.5\r\n"
    "\r\n"
    "User-agent: OtherBot\r\n"
    "User-agent: CatalogBot\r\n"
    "Allow: /private/open\r\n"
    "Disallow: /private   # comment\r\n"
    "Disallow: /a*b\r\n"
    "Crawl-delay: 7\r\n"
    "Sitemap: https://a.example/sitemap.xml\r\n"
)
BODY_B = "User-agent: *\nDisallow:\nDisallow: /x\n"


def test_rules_and_checks(spark):
    files = spark.createDataFrame(
        [("a.example", T0, 200, BODY_A), ("a.example", T0 - dt.timedelta(days=1), 200, "User-agent: *\nDisallow: /"),
         ("b.example", T0, 200, BODY_B), ("c.example", T0, 503, None)],
        "host string, fetched_at timestamp_ntz, status_code int, body string")
    rules = RB.parse_rules(files)
    got = sorted((r.host, r.rule_pos, r.allow, r.path, r.crawl_delay) for r in rules.collect())
    assert got == [
        ("a.example", 1, True, "/private/open", 7),
        ("a.example", 2, False, "/private", 7),
        ("a.example", 3, False, "/a*b", 7),
        ("b.example", 1, True, "", None),
        ("b.example", 2, False, "/x", None),
    ]
    urls = spark.createDataFrame([
        ("a.example", "https://a.example/private/open/1"), ("a.example", "https://a.example/private/x"),
        ("a.example", "https://a.example/cart"), ("a.example", "https://a.example/a*b/c"),
        ("a.example", "https://a.example/a%2Ab"), ("a.example", "https://a.example/axb"),
        ("a.example", "https://a.example/robots.txt"), ("b.example", "https://b.example/x"),
        ("c.example", "https://c.example/anything"),
    ], "host string, url string")
    allowed = {r.url: r.allowed for r in RB.check_urls(urls, rules).collect()}
    assert allowed == {
        "https://a.example/private/open/1": True, "https://a.example/private/x": False,
        "https://a.example/cart": True, "https://a.example/a*b/c": False, "https://a.example/a%2Ab": False,
        "https://a.example/axb": True, "https://a.example/robots.txt": True, "https://b.example/x": True,
        "https://c.example/anything": True,
    }


def test_named_agent_wins_even_in_a_group_with_star(spark):
    body = "User-agent: *\nDisallow: /a\n\nUser-agent: *\nUser-agent: catalogbot\nDisallow: /b\n"
    files = spark.createDataFrame([("d.example", T0, 200, body)],
                                  "host string, fetched_at timestamp_ntz, status_code int, body string")
    got = [(r.rule_pos, r.path) for r in RB.parse_rules(files).collect()]
    assert got == [(1, "/b")]


def test_empty_line_ends_a_group(spark):
    files = spark.createDataFrame(
        [("e.example", T0, 200, "User-agent: *\nDisallow: /a\n# still inside\nDisallow: /b\n\nDisallow: /c\n"),
         ("f.example", T0, 200, "User-agent: catalogbot\n\nDisallow: /x\nUser-agent: *\nDisallow: /y\n")],
        "host string, fetched_at timestamp_ntz, status_code int, body string")
    got = sorted((r.host, r.rule_pos, r.path) for r in RB.parse_rules(files).collect())
    assert got == [("e.example", 1, "/a"), ("e.example", 2, "/b"), ("f.example", 1, "/y")]
