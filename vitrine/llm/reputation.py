"""Page filter by host reputation, with explicit allow and block rules first.

Labelled pages tell how often a host's pages are good.  Few hosts have many
labels, so a host's share is shrunk towards that of its registered domain, the
domain's towards its suffix and the suffix's towards all pages, each by a
beta-binomial prior whose strength is estimated from the spread of the shares
below it.  A page is blocked when even the upper bound of its host's share of
good pages is too low.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import checkpointed

#: (host and path prefix, verdict) of the site list that the stored pages are judged by.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
#: Suffixes of two labels under which names are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "com.vn")
LEVELS = ("suffix", "domain", "host")
WEAKEST, STRONGEST = 2.0, 1000.0


def url_parts(urls: DataFrame) -> DataFrame:
    """Adds ``host`` (A-Z lower-cased) and ``path``; both are empty for a null url or one without ``://``."""
    rest = F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return urls.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))})


def matched_rule(rules: Sequence[tuple[str, str]]) -> F.Column:
    """The longest rule that fits ``host`` or a parent domain of it and begins ``path``, as a struct; else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, path = rule.partition("/")
        fits = ((F.col("host") == name) | F.endswith("host", F.lit("." + name))) & F.startswith("path", F.lit(slash + path))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _domain_and_suffix(hosts: DataFrame) -> DataFrame:
    name = F.regexp_replace("host", r":\d*$", "")
    two = F.substring_index(name, ".", -2)
    long = two.isin(*LONG_SUFFIXES)
    return hosts.withColumns(
        {
            "suffix": F.when(long, two).otherwise(F.substring_index(name, ".", -1)),
            "domain": F.when(long, F.substring_index(name, ".", -3)).otherwise(two),
        }
    )


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """``host, n, share, upper`` for every host of ``outcomes`` (``host, good`` with good 0 or 1; null is skipped).

    ``share`` is the posterior mean of the host's good pages and ``upper`` its
    bound at ``z`` standard deviations.  All levels are aggregates of one row
    per host, so a host with a large part of all pages costs no large group.
    """
    hosts = checkpointed(
        _domain_and_suffix(
            outcomes.where(F.col("good").isNotNull())
            .groupBy("host")
            .agg(F.count("*").alias("n"), F.sum("good").cast("double").alias("good"))
        )
    )
    prior = hosts.agg(((F.sum("good") + 1) / (F.sum("n") + 2)).alias("prior"))
    known = None
    for depth, level in enumerate(LEVELS):
        above = list(LEVELS[:depth])
        counts = hosts.groupBy(*above, level).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        # The overall share is a single row; below it each level looks up the one above.
        counts = counts.join(F.broadcast(prior)) if known is None else counts.join(known, above)
        spread = counts.agg(_strength().alias("strength"))
        counts = counts.join(F.broadcast(spread))
        a = F.col("good") + F.col("strength") * F.col("prior")
        b = F.col("n") - F.col("good") + F.col("strength") * (1 - F.col("prior"))
        judged = counts.select(*above, level, "n", (a / (a + b)).alias("prior"), (a + b).alias("weight"))
        known = judged.drop("n", "weight")
    share, weight = F.col("prior"), F.col("weight")
    bound = F.least(F.lit(1.0), share + z * F.sqrt(share * (1 - share) / (weight + 1)))
    return judged.select("host", "n", share.alias("share"), bound.alias("upper"))


def _strength() -> F.Column:
    """Prior weight by the method of moments: shares that differ more than chance explains weaken the prior."""
    p = F.col("prior")
    chance = F.sum(p * (1 - p))
    excess = F.sum(F.pow(F.col("good") - F.col("n") * p, 2) / F.col("n")) - chance
    room = F.sum((F.col("n") - 1) * p * (1 - p))
    # The share of variance between groups is 1 / (strength + 1).
    between = F.when(room > 0, excess / room).otherwise(F.lit(0.0))
    return F.coalesce(
        F.when(between <= 1 / (STRONGEST + 1), F.lit(STRONGEST)).otherwise(F.greatest(F.lit(WEAKEST), 1 / between - 1)),
        F.lit(STRONGEST),
    )


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = RULES, least_good: float = 0.5
) -> DataFrame:
    """``page_id, host, path, rule, verdict, good_share, good_upper`` for every row of ``pages``.

    The longest fitting rule decides.  Without one a page is blocked when the
    upper bound of its host's good share is below ``least_good``; a host
    without labelled pages is allowed and has null shares.  ``rules`` is a
    short site list that becomes part of the query; ``outcomes`` has ``url``
    and ``good``.  Repeated rows are judged each on its own; other columns are
    ignored.
    """
    parts = url_parts(pages.select("page_id", "url")).withColumn("_rule", matched_rule(rules))
    known = checkpointed(host_reputation(url_parts(outcomes.select("url", "good"))))
    joined = parts.join(known.withColumnRenamed("host", "_host"), F.col("host") == F.col("_host"), "left")
    own = F.when(F.col("upper") < least_good, "block").otherwise("allow")
    return joined.select(
        "page_id",
        "host",
        "path",
        F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", own).alias("verdict"),
        F.col("share").alias("good_share"),
        F.col("upper").alias("good_upper"),
    )
