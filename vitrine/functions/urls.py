"""URL rules as native Spark column expressions.

Everything here compiles to JVM expressions (regular expressions, string
functions and higher-order array functions), so the URL jobs run inside
whole-stage code generation with no Python on the executors.

URLs are split with regular expressions rather than ``parse_url``: the
latter fails or returns NULL on spaces and keeps ``;params`` in the path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Query keys dropped by canonicalization, matched case-insensitively.
TRACKING_PARAMS = (
    "utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term", "fbclid", "gclid",
    "ref", "referrer", "source", "campaign", "mc_cid", "mc_eid", "_ga", "_gid", "affiliate_id",
)

# Lower-cased substrings that disqualify a home-page category link.
CATEGORY_REJECT = (
    "javascript:", "mailto:", "tel:", "#", "/khuyen-mai", "/tin-tuc", "/huong-dan", "/lien-he",
    "/gio-hang", "/thanh-toan", "/dang-nhap", "/dang-ky", "/flashsale", "/chuong-trinh", ".html",
    "utm_", "?g=",
)

# Lower-cased substrings that disqualify a listing-page product link.
PRODUCT_REJECT = (
    "/khuyen-mai", "/tin-tuc", "/chuong-trinh", "/bang-gia", "/lien-he", "/huong-dan",
    "javascript:", "mailto:", "tel:",
)

# Lower-cased path substrings that make a home-page link a featured product.
FEATURED_MARKERS = (".html", "sp", "product", "item")

_SCHEME = r"^([A-Za-z][A-Za-z0-9+.\-]*):"
_AFTER_AUTHORITY = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def py_strip(col) -> Column:
    """Remove white space (Unicode) at both ends, like Python's ``str.strip``."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


def scheme(url) -> Column:
    return F.regexp_extract(_c(url), _SCHEME, 1)


def authority(url) -> Column:
    """Text between ``//`` and the next ``/``, ``?`` or ``#`` ("" if none)."""
    return F.regexp_extract(_c(url), r"^[^/?#]*//([^/?#]*)", 1)


def url_path(url) -> Column:
    """The part after the authority and before ``?`` or ``#``."""
    return F.regexp_extract(_c(url), _AFTER_AUTHORITY + r"([^?#]*)", 1)


def url_query(url) -> Column:
    """Text after the first ``?`` that precedes any ``#`` (NULL when there is no ``?``)."""
    u = _c(url)
    return F.when(
        F.regexp_like(u, F.lit(r"^[^#]*\?")), F.regexp_extract(u, r"^[^?#]*\?([^#]*)", 1)
    )


def host_of(url) -> Column:
    """Lower-cased host: the authority without user info and port."""
    a = authority(url)
    return F.lower(F.regexp_extract(a, r"^(?:[^@]*@)?(\[[^\]]*\]|[^:]*)", 1))


def path_and_query(url) -> Column:
    """Path plus query from the first ``/`` after the authority, ``/`` when empty."""
    rest = F.regexp_extract(_c(url), _AFTER_AUTHORITY + r"([^#]*)", 1)
    return F.when(rest == "", F.lit("/")).when(rest.startswith("?"), F.concat(F.lit("/"), rest)).otherwise(rest)


def _remove_dot_segments(path: Column) -> Column:
    segs = F.split(path, "/", -1)
    stack = F.aggregate(
        segs,
        F.array().cast("array<string>"),
        lambda acc, s: F.when(
            s == "..", F.when(F.size(acc) > 0, F.slice(acc, 1, F.size(acc) - 1)).otherwise(acc)
        ).when(s == ".", acc).otherwise(F.array_append(acc, s)),
    )
    last = F.element_at(segs, -1)
    stack = F.when(last.isin(".", ".."), F.array_append(stack, F.lit(""))).otherwise(stack)
    joined = F.array_join(stack, "/")
    return F.when(joined == "", F.lit("/")).when(
        ~joined.startswith("/"), F.concat(F.lit("/"), joined)
    ).otherwise(joined)


def resolve_href(href, base) -> Column:
    """Absolute URL of an anchor href, or NULL when the href is not usable.

    ``/x`` and ``//host/x`` are resolved against ``base`` (its scheme, and its
    authority for ``/x``), with ``.`` and ``..`` segments removed and query
    and fragment kept; hrefs starting ``http`` are kept verbatim; anything
    else (relative paths, ``?page=2``, ``#``, ``javascript:``, leading
    white space) gives NULL.
    """
    h, b = _c(href), _c(base)
    base_scheme = F.lower(scheme(b))
    net = h.startswith("//")
    target_auth = F.when(net, F.regexp_extract(h, r"^//([^/?#]*)", 1)).otherwise(authority(b))
    rest = F.when(net, F.regexp_extract(h, r"^//[^/?#]*(.*)$", 1)).otherwise(h)
    path = F.regexp_extract(rest, r"^([^?#]*)", 1)
    tail = F.regexp_extract(rest, r"^[^?#]*(.*)$", 1)
    clean = F.when(path == "", F.lit("")).otherwise(_remove_dot_segments(path))
    resolved = F.concat(base_scheme, F.lit("://"), target_auth, clean, tail)
    return F.when(h.startswith("/"), resolved).when(h.startswith("http"), h)


def canonicalize(url) -> Column:
    """Canonical form: no fragment, tracking or valueless parameters, trailing slashes.

    With a non-empty query, the URL is rebuilt from its lower-cased scheme,
    authority and path (dropping a final ``;param``) plus the kept
    parameters; otherwise the text before ``#`` is kept as it is.  A
    trailing ``/`` is then stripped when the path is longer than one
    character.  Host case, ports and parameter order are kept.
    """
    u = _c(url)
    cut = F.regexp_extract(u, r"^([^#]*)", 1)
    path = url_path(u)
    path_np = F.regexp_extract(path, r"^((?:.*/)?[^;]*)", 1)
    query = url_query(u)
    tracking = F.array(*[F.lit(p) for p in TRACKING_PARAMS])
    kept = F.filter(
        F.split(query, "&", -1),
        lambda p: p.contains("=") & ~F.array_contains(tracking, F.lower(F.substring_index(p, "=", 1))),
    )
    base = F.concat(
        F.lower(scheme(u)), F.lit("://"), authority(u), path_np,
    )
    rebuilt = F.when(F.size(kept) > 0, F.concat(base, F.lit("?"), F.array_join(kept, "&"))).otherwise(base)
    out = F.when(F.coalesce(query, F.lit("")) != "", rebuilt).otherwise(cut)
    return F.when(
        out.endswith("/") & (F.length(path_np) > 1), F.regexp_replace(out, "/+$", "")
    ).otherwise(out)


def path_segments(path) -> Column:
    """Non-empty ``/``-separated segments of a path."""
    return F.filter(F.split(_c(path), "/", -1), lambda s: s != "")


def slug(url) -> Column:
    """Last non-empty path segment, verbatim, or "" for an empty or root path."""
    return F.coalesce(F.try_element_at(path_segments(url_path(url)), F.lit(-1)), F.lit(""))


def clean_path(path) -> Column:
    """Percent-decode a path, collapse repeated ``/``, drop a trailing ``/`` except on root.

    ``+`` and malformed escapes are kept as written; bytes that are not
    valid UTF-8 become U+FFFD.
    """
    p = _c(path)
    escaped = F.regexp_replace(
        F.regexp_replace(p, r"\+", "%2B"), r"%(?![0-9A-Fa-f]{2})", "%25"
    )
    decoded = F.coalesce(F.try_url_decode(escaped), p)
    collapsed = F.regexp_replace(decoded, "/+", "/")
    return F.when(
        (F.length(collapsed) > 1) & collapsed.endswith("/"), F.regexp_replace(collapsed, "/+$", "")
    ).otherwise(collapsed)


def _contains_any(text: Column, needles) -> Column:
    cond = F.lit(False)
    for n in needles:
        cond = cond | text.contains(n)
    return cond


def is_category_url(url) -> Column:
    """Home-page rule: no rejected marker; one segment longer than 2, or exactly two."""
    u = _c(url)
    segs = path_segments(url_path(u))
    shape = ((F.size(segs) == 1) & (F.length(F.element_at(segs, 1)) > 2)) | (F.size(segs) == 2)
    return ~_contains_any(F.lower(u), CATEGORY_REJECT) & F.coalesce(shape, F.lit(False))


def is_product_url(url) -> Column:
    """Listing-page rule: no rejected marker; two or more segments, or ``.html`` / ``sp`` in the path."""
    u = _c(url)
    path = url_path(u)
    lp = F.lower(path)
    shape = (F.size(path_segments(path)) >= 2) | lp.endswith(".html") | lp.contains("sp")
    return ~_contains_any(F.lower(u), PRODUCT_REJECT) & shape


def is_featured_url(url) -> Column:
    """Looser home-page rule: two or more ``/`` in the path, or a product marker in it."""
    lp = F.lower(url_path(url))
    slashes = F.length(lp) - F.length(F.regexp_replace(lp, "/", ""))
    return (slashes >= 2) | _contains_any(lp, FEATURED_MARKERS)


def origin(url) -> Column:
    """``scheme://authority`` of a URL."""
    return F.concat(F.lower(scheme(url)), F.lit("://"), authority(url))
