"""Selector profiles: which CSS selectors extract which field, in priority order.

The default profile applies to every host.  A host's rows in the
``selector_profiles`` table replace the default list of each
(page kind, field) they name; fields they do not name keep the defaults.
Fields outside the profile (descriptions, service texts, page metadata, ...)
use fixed lists that no host can override.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Default selector lists per page kind and field, in priority order.
DEFAULT_PROFILE = {
    "home": {
        "category_links": [
            ".main-menu-categories a[href]",
            ".list-cates a[href]",
            ".gr-cates a[href]",
            ".cate-item a[href]",
        ],
        "navigation_menu": [".main-menu a", ".main-menu-header a", "nav a[href]"],
    },
    "category": {
        "breadcrumb": [".breadcrumb", ".breadcrumb li", "nav.breadcrumb"],
        "next_page": ["a.next", "a[rel='next']", ".pagination .next", ".paging a.next"],
        "product_cards": [".listproduct .item", ".listproduct .item a", ".product-item"],
        "product_links": [".listproduct .item a[href]", ".item-img a[href]", "h3 a[href]"],
    },
    "product_detail": {
        "brand": ["[data-brand]", ".brand", "a[href*='brand']"],
        "discount_percent": [".percent", ".box-price-percent", ".discount-percent"],
        "gallery_images": [".gallery img", ".product-images img", ".box01__show img", ".item-img img"],
        "name": ["h1", ".product-name", ".detail-title h1"],
        "price_old": [".price-old", ".box-price-old", ".price-before"],
        "price_promo": [".price-sale", ".price-promo", ".box-price-present"],
        "price_regular": [".price", ".box-price-present", ".price-current", ".price-regular"],
        "rating": [".rating", ".rating-star", ".vote-txt"],
        "specifications": [".parameter", ".specifications", ".specs", ".parameter__list"],
        "specs_kv": [".parameter__list li", ".specs tr", ".spec-item"],
    },
}

# Fixed selector lists, not overridable by a host profile.
FIXED_SELECTORS = {
    "featured_links": [
        ".featured-products a[href]",
        ".hot-products a[href]",
        ".sale-products a[href]",
        ".owl-carousel .item a[href]",
    ],
    "page_numbers": [".pagination a, .paging a"],
    "category_title": ["h1", ".category-title", ".page-title", "title"],
    "product_count": [".product-count", ".results-count", ".total-items"],
    "short_desc": [".short-desc", ".product-summary", ".product-intro"],
    "full_desc": [".product-desc", ".description", ".product-content", ".detail-content"],
    "availability": [".availability", ".stock-status", ".product-status"],
    "warranty": [".warranty", ".guarantee", "[class*='warranty']"],
    "shipping": [".shipping", ".delivery", "[class*='shipping']"],
    "meta_title": ["title"],
    "meta_description": ["meta[name='description']"],
    "canonical_link": ["link[rel='canonical']"],
    "ld_json": ["script[type='application/ld+json']"],
    "meta_code": ["meta[name='product:id']", "meta[property='product:id']", "meta[name='sku']"],
    "anchors": ["a[href]"],
    # Marker elements used to classify pages and to enable profile sections.
    "marker_home_menu": [".main-menu-categories, .list-cates, .gr-cates"],
    "marker_listing": [".listproduct"],
    "marker_breadcrumb": [".breadcrumb"],
    "marker_h1": ["h1"],
    "marker_price": [".price, .box-price-present"],
    "marker_specs": [".parameter, .specs, .specifications"],
}

# Items searched inside the first match of each container selector:
# field -> (container field, item selectors or None to use the item field's profile list).
SCOPED_FIELDS = {
    "spec_items": ("specifications", "specs_kv"),
    "breadcrumb_items": ("breadcrumb", None),
}
BREADCRUMB_ITEM_SELECTORS = ["li, a, span"]

PROFILE_FIELDS = {field: kind for kind, fields in DEFAULT_PROFILE.items() for field in fields}

# Field groups used by the extraction jobs.
PRODUCT_FIELDS = (
    "name", "price_regular", "price_promo", "price_old", "discount_percent", "brand",
    "gallery_images", "rating", "short_desc", "full_desc", "availability", "warranty",
    "shipping", "meta_title", "meta_description", "canonical_link", "ld_json", "meta_code",
    "spec_items",
)
MARKER_FIELDS = tuple(f for f in FIXED_SELECTORS if f.startswith("marker_"))
SCALAR_FIELDS = (
    "name", "price_regular", "price_promo", "price_old", "discount_percent", "brand",
    "short_desc", "full_desc", "availability", "warranty", "shipping", "category_title",
)


def default_selectors(field):
    """The default selector list of a field (profile or fixed)."""
    kind = PROFILE_FIELDS.get(field)
    if kind is not None:
        return DEFAULT_PROFILE[kind][field]
    return FIXED_SELECTORS[field]


def host_overrides(profiles: DataFrame) -> DataFrame:
    """Group ``selector_profiles`` rows into one override list per host.

    Selectors are trimmed, repeated rows count once, and each list is ordered
    by rank.  Result: ``host, overrides array<struct<field, rank, selector, page_kind>>``.
    """
    rows = (
        profiles.select(
            "host", "page_kind", "field", "rank",
            F.regexp_replace("selector", r"(?U)^\s+|\s+$", "").alias("selector"),
        )
        .dropDuplicates(["host", "page_kind", "field", "rank", "selector"])
    )
    return rows.groupBy("host").agg(
        F.array_sort(
            F.collect_list(F.struct("field", "rank", "selector", "page_kind"))
        ).alias("overrides")
    )
