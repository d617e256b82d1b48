"""Field rules over parsed nodes, as native Spark expressions.

Each rule looks at the ``nodes`` array that :func:`vitrine.operators.nodes.parse_nodes`
attached to a page.  Scalar fields follow one pattern: selectors are tried in
rank order, only each selector's first match is tested against the field's
acceptance rule, and the first accepted value wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.urls import py_strip, resolve_href

WS = r"(?U)"


def first_matches(field: str) -> Column:
    """First match of every selector of ``field``, in rank order."""
    return F.filter(
        "nodes",
        lambda n: (n["field"] == F.lit(field)) & (n["container_rank"] == 0) & (n["node_pos"] == 1),
    )


def all_matches(field: str) -> Column:
    return F.filter("nodes", lambda n: (n["field"] == F.lit(field)) & (n["container_rank"] == 0))


def first_accepted(field: str, value, accept) -> Column:
    """``struct(rank, value)`` of the first selector whose first match is accepted, else NULL."""
    cands = F.transform(
        first_matches(field),
        lambda n: F.struct(
            n["selector_rank"].alias("rank"), value(n).alias("value"), n["text"].alias("text"),
            n["outer_html"].alias("outer_html"),
        ),
    )
    return F.try_element_at(F.filter(cands, lambda s: accept(s["value"])), F.lit(1))


def digits_number(text: Column) -> Column:
    """All ASCII digits of the text concatenated, as a double (NULL when none)."""
    return _try_double(F.regexp_replace(text, "[^0-9]", ""))


def _try_double(s: Column) -> Column:
    return F.when(s != "", s.try_cast("double"))


def first_decimal(text: Column) -> Column:
    """First ``digits[.digits]`` in the text, as a double (NULL when none)."""
    return _try_double(F.regexp_extract(text, r"([0-9]+(?:\.[0-9]+)?)", 1))


def _nonzero(v: Column) -> Column:
    return v.isNotNull() & (v != 0)


def _text(n):
    return n["text"]


# Scalar field rules: field -> (value of a node, acceptance of that value).
SCALAR_RULES = {
    "name": (_text, lambda v: F.length(v) > 3),
    "price_regular": (lambda n: digits_number(n["text"]), _nonzero),
    "price_promo": (lambda n: digits_number(n["text"]), _nonzero),
    "price_old": (lambda n: digits_number(n["text"]), _nonzero),
    "discount_percent": (lambda n: first_decimal(n["text"]), _nonzero),
    "brand": (
        lambda n: F.when(
            F.coalesce(n["attrs"]["data-brand"], F.lit("")) != "", py_strip(n["attrs"]["data-brand"])
        ).when(F.length(n["text"]) > 1, n["text"]),
        lambda v: v.isNotNull(),
    ),
    "short_desc": (_text, lambda v: F.length(v) > 10),
    "full_desc": (lambda n: n["outer_html"], lambda v: F.length(v) > 20),
    "availability": (_text, lambda v: F.length(v) > 0),
    "warranty": (_text, lambda v: F.length(v) > 5),
    "shipping": (_text, lambda v: F.length(v) > 5),
    "category_title": (_text, lambda v: F.length(v) > 2),
}


def scalar(field: str) -> Column:
    value, accept = SCALAR_RULES[field]
    return first_accepted(field, value, accept)


def scalar_value(field: str) -> Column:
    return scalar(field)["value"]


def rating() -> Column:
    """``struct(rating_avg, review_count)`` from the first rating selector with any match."""
    first = F.try_element_at(first_matches("rating"), F.lit(1))
    text = first["text"]
    avg = _try_double(F.regexp_extract(text, WS + r"([0-9]+(?:\.[0-9]+)?)\s*(?:/\s*5|★)", 1))
    cnt = F.regexp_extract(text, WS + r"([0-9]+)\s*(?:đánh giá|review|bình luận)", 1)
    return F.struct(
        avg.alias("rating_avg"), F.when(cnt != "", cnt.try_cast("int")).alias("review_count")
    )


def specifications() -> Column:
    """Spec pairs of the first (container, item selector) pair that yields any.

    An item gives its first two ``td``/``th`` cells when both are non-empty,
    else its text split at the first ``:`` with both sides non-empty.
    """
    items = F.filter("nodes", lambda n: n["field"] == F.lit("spec_items"))

    def spec(n):
        cells = n["cells"]
        cell_ok = (F.size(cells) >= 2) & (F.element_at(cells, 1) != "") & (F.element_at(cells, 2) != "")
        text = n["text"]
        has_colon = F.instr(text, ":") > 0
        k = py_strip(F.substring_index(text, ":", 1))
        v = py_strip(F.regexp_extract(text, r"(?s)^[^:]*:(.*)$", 1))
        kv_ok = has_colon & (k != "") & (v != "")
        key = F.when(cell_ok, F.element_at(cells, 1)).when(kv_ok, k)
        val = F.when(cell_ok, F.element_at(cells, 2)).when(kv_ok, v)
        return F.struct(
            n["container_rank"].alias("c"), n["selector_rank"].alias("k"),
            key.alias("spec_key"), val.alias("spec_value"),
        )

    valid = F.filter(F.transform(items, spec), lambda s: s["spec_key"].isNotNull())
    win = F.try_element_at(valid, F.lit(1))
    chosen = F.filter(valid, lambda s: (s["c"] == win["c"]) & (s["k"] == win["k"]))
    return F.transform(
        chosen,
        lambda s: F.struct(
            s["spec_key"].alias("spec_key"), s["spec_value"].alias("spec_value"),
            F.lit("").alias("spec_group"),
        ),
    )


def images(page_url: Column) -> Column:
    """Gallery images of the first selector that yields one, positions from 0 with gaps."""
    nodes = all_matches("gallery_images")

    def img(n):
        src = n["attrs"]["src"]
        dsrc = n["attrs"]["data-src"]
        raw = F.when(F.coalesce(src, F.lit("")) != "", src).when(F.coalesce(dsrc, F.lit("")) != "", dsrc)
        url = F.when(raw.startswith("/"), resolve_href(raw, page_url)).otherwise(raw)
        pos = n["node_pos"] - 1
        return F.struct(
            n["selector_rank"].alias("rank"), url.alias("image_url"),
            F.coalesce(n["attrs"]["alt"], F.lit("")).alias("alt"), pos.alias("position"),
            (pos == 0).alias("is_primary"),
        )

    valid = F.filter(F.transform(nodes, img), lambda s: s["image_url"].isNotNull())
    win = F.try_element_at(valid, F.lit(1))["rank"]
    return F.transform(
        F.filter(valid, lambda s: s["rank"] == win),
        lambda s: F.struct(
            s["image_url"].alias("image_url"), s["alt"].alias("alt"),
            s["position"].cast("int").alias("position"), s["is_primary"].alias("is_primary"),
        ),
    )


# Raw-HTML product-code pattern: key, optional quote, ':' or '=', optional quote, word run.
CODE_PATTERN = r"(?iU)(?:productId|product_id|sku|itemId)[\"']?\s*[:=]\s*[\"']?([\p{L}\p{N}_]+)"


def raw_code(html: Column) -> Column:
    """First match of the product-code pattern in the raw HTML ("" when none)."""
    return F.regexp_extract(html, CODE_PATTERN, 1)


def product_code(raw: Column) -> Column:
    """JSON-LD code, else the raw-HTML pattern match ``raw``, else a meta tag, else ""."""
    ld = F.try_element_at(
        F.filter(F.transform(all_matches("ld_json"), lambda n: n["text"]), lambda c: c.isNotNull()),
        F.lit(1),
    )
    meta = F.try_element_at(
        F.filter(
            F.transform(first_matches("meta_code"), lambda n: n["attrs"]["content"]),
            lambda c: F.coalesce(c, F.lit("")) != "",
        ),
        F.lit(1),
    )
    return F.coalesce(ld, F.when(raw != "", raw), py_strip(meta), F.lit(""))


def meta_title() -> Column:
    return F.try_element_at(first_matches("meta_title"), F.lit(1))["text"]


def meta_desc() -> Column:
    first = F.try_element_at(first_matches("meta_description"), F.lit(1))
    return F.when(first.isNotNull(), F.coalesce(first["attrs"]["content"], F.lit("")))


def canonical_url(page_url: Column) -> Column:
    href = F.try_element_at(first_matches("canonical_link"), F.lit(1))["attrs"]["href"]
    return F.when(F.coalesce(href, F.lit("")) != "", href).otherwise(page_url)


def price_text(p: Column) -> Column:
    """A price as Python prints a whole-number float below 1e16: ``12990000.0``; "" for NULL."""
    return F.when(p.isNotNull(), F.format_string("%.1f", p)).otherwise(F.lit(""))


def content_hash(name, price_regular, price_promo, short_desc) -> Column:
    """MD5 over name, regular price, promo price and short description, no separator."""
    return F.md5(
        F.concat(
            F.coalesce(name, F.lit("")), price_text(price_regular), price_text(price_promo),
            F.coalesce(short_desc, F.lit("")),
        )
    )
