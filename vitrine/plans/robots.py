"""Robots rules per host, and URL checks against them.

A robots file is parsed with native Spark functions: its lines are exploded
with their positions, numbered into groups with a running sum over the
file's lines, and the group for this crawler is picked per host.  The rule
lists are small (one file per host) and joined to URLs by host.

Matching follows the classic first-match robots semantics: the first rule
in file order whose path is a prefix of the URL's path and query decides;
wildcards are literal; an empty ``Disallow`` allows everything; a named
agent group beats ``*``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions import urls as U
from vitrine.plans.sizing import broadcast_if_small
from vitrine.sources.tables import Tables

# Name token of this crawler's user agent, compared lower-cased.
AGENT_TOKEN = "catalogbot"
#: Stands for an empty line, which ends a group.
GROUP_END = ""


def percent_decode(s) -> F.Column:
    """Decode percent-escapes as UTF-8 (``+`` and malformed escapes kept)."""
    escaped = F.regexp_replace(F.regexp_replace(s, r"\+", "%2B"), r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.coalesce(F.try_url_decode(escaped), s)


def parse_rules(robots_files: DataFrame, agent_token: str = AGENT_TOKEN) -> DataFrame:
    """``host, rule_pos, allow, path, crawl_delay`` for each host's latest good robots file."""
    latest = robots_files.filter((F.col("status_code") == 200) & F.col("body").isNotNull()).groupBy("host").agg(
        F.max_by("body", "fetched_at").alias("body")
    )
    body = F.regexp_replace("body", r"^\x{FEFF}", "")
    lines = latest.select("host", F.posexplode(F.split(body, "\n", -1)).alias("ln", "raw"))
    lines = lines.withColumn("raw", F.regexp_replace("raw", "\r", ""))
    text = U.py_strip(F.regexp_replace("raw", "#.*$", ""))
    lines = lines.select("host", "ln", text.alias("line"), (F.col("raw") == "").alias("empty"))
    key = F.when(F.col("empty"), GROUP_END).when(
        F.instr("line", ":") > 0, F.lower(U.py_strip(F.substring_index("line", ":", 1))))
    lines = lines.select(
        "host", "ln", key.alias("key"), U.py_strip(F.regexp_extract("line", r"(?s)^[^:]*:(.*)$", 1)).alias("value"),
    ).filter(F.col("key").isin("user-agent", "allow", "disallow", "crawl-delay", GROUP_END))
    w = Window.partitionBy("host").orderBy("ln")
    prev = F.lag("key").over(w)
    # What follows an empty line without naming an agent is a group that nobody belongs to.
    starts = (F.col("key") == GROUP_END) | ((F.col("key") == "user-agent") & (F.coalesce(prev, F.lit("")) != "user-agent"))
    lines = lines.withColumn("grp", F.sum(starts.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    groups = lines.filter(F.col("grp") > 0).groupBy("host", "grp").agg(
        F.collect_list(F.when(F.col("key") == "user-agent", F.lower("value"))).alias("agents"),
        F.max_by(F.col("value"), F.when((F.col("key") == "crawl-delay") & F.col("value").rlike("^[0-9]+$"), F.col("ln")))
        .alias("delay"),
        F.bool_or(F.col("key").isin("allow", "disallow", "crawl-delay")).alias("rules"),
    ).filter("rules").drop("rules")
    # A group applies by name when one of its agents (other than "*") is part of this crawler's token.
    named = F.exists("agents", lambda a: (a != "*") & F.lit(agent_token).contains(a))
    chosen = groups.groupBy("host").agg(
        F.min(F.when(named, F.col("grp"))).alias("named"),
        F.min(F.when(F.array_contains("agents", "*"), F.col("grp"))).alias("star"),
    ).select("host", F.coalesce("named", "star").alias("grp")).filter(F.col("grp").isNotNull())
    rules = lines.filter(F.col("key").isin("allow", "disallow")).join(chosen, ["host", "grp"])
    rules = rules.join(groups.select("host", "grp", "delay"), ["host", "grp"])
    rw = Window.partitionBy("host").orderBy("ln")
    return rules.select(
        "host",
        F.row_number().over(rw).cast("int").alias("rule_pos"),
        ((F.col("key") == "allow") | (F.col("value") == "")).alias("allow"),
        F.col("value").alias("path"),
        F.col("delay").try_cast("int").alias("crawl_delay"),
    )


def robots_rules(spark: SparkSession, root: str) -> DataFrame:
    """Ordered allow/disallow rules and crawl delay for this crawler from each host's latest good robots file."""
    return parse_rules(Tables(spark, root).robots_files)


def rule_lists(rules: DataFrame) -> DataFrame:
    """One ordered rule array per host (a robots file's rules, so bounded per host)."""
    return rules.groupBy("host").agg(
        F.array_sort(F.collect_list(F.struct(
            "rule_pos", "allow", "path", percent_decode(F.col("path")).alias("dpath"))
        )).alias("rules")
    )


def check_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``allowed`` and ``rule_path`` (the deciding rule, NULL if none) to ``host, url`` rows."""
    lists = broadcast_if_small(rule_lists(rules))
    target = percent_decode(U.path_and_query(F.col("url")))
    joined = urls.join(lists, "host", "left").withColumn("_t", target)
    hit = F.try_element_at(F.filter("rules", lambda r: F.col("_t").startswith(r["dpath"])), F.lit(1))
    robots_txt = U.url_path(F.col("url")) == "/robots.txt"
    return joined.withColumn(
        "allowed", robots_txt | F.coalesce(hit["allow"], F.lit(True))
    ).withColumn("rule_path", F.when(~robots_txt, hit["path"])).drop("_t", "rules")


def robots_allowed(spark: SparkSession, root: str) -> DataFrame:
    """Whether each distinct stored URL is allowed by its host's robots rules (no rules allow everything)."""
    t = Tables(spark, root)
    urls = t.crawl_pages.select("url", "host").dropDuplicates(["url"])
    return check_urls(urls, parse_rules(t.robots_files)).select("url", "host", "allowed")


def robots_violations(spark: SparkSession, root: str) -> DataFrame:
    """Stored pages fetched although robots rules disallow them, for sites that check robots."""
    t = Tables(spark, root)
    sites = broadcast_if_small(t.crawl_sites.filter("robots_check").select("host").distinct())
    pages = t.crawl_pages.select("page_id", "host", "url", "fetched_at").dropDuplicates(["page_id"])
    pages = pages.join(sites, "host", "left_semi")
    checked = check_urls(pages, parse_rules(t.robots_files))
    return checked.filter(~F.col("allowed")).select("page_id", "host", "url", "fetched_at", "rule_path")
