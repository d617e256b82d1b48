"""Node selection: one HTML parse per page, matched elements as an array column.

``parse_nodes`` is the only step that runs Python on the executors.  It uses
``mapInArrow`` so that pages travel to the Python worker in Arrow batches and
each page is parsed once, whatever number of fields is asked for.  Its output
keeps every input column except ``html`` and adds ``nodes``, an array of
matched elements ordered by (field, container_rank, selector_rank, node_pos).
All field rules downstream are native Spark expressions over that array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.dom import Document, compile_selector
from vitrine.plans.sizing import broadcast_if_small, spread_partitions
from vitrine.sources import profile as P


def ship_by_value() -> None:
    """Pickle this package's functions and classes by value when tasks are sent to workers.

    Python workers then need no installed copy of the package, whatever
    folder the caller imported it from.
    """
    import vitrine
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(vitrine)

# Fields whose rules read a node's first image alt, or its first two table cells.
ALT_FIELDS = frozenset({"category_links"})
CELL_FIELDS = frozenset({"spec_items", "specs_kv"})

# Pages per Arrow batch sent back from the parse (bounds Python-side memory per batch).
PAGES_PER_OUTPUT_BATCH = 64

NODE_TYPE = T.StructType([
    T.StructField("field", T.StringType()),
    T.StructField("container_rank", T.IntegerType()),
    T.StructField("selector_rank", T.IntegerType()),
    T.StructField("node_pos", T.IntegerType()),
    T.StructField("selector", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    T.StructField("outer_html", T.StringType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("img_alt", T.StringType()),
])


def _probe_plan(fields, overrides):
    """Resolve the selector lists of the requested fields for one host.

    Returns a list of (field, container_field, [(rank, selector_text), ...],
    item_lists) tuples; item lists are only set for scoped fields.
    """
    by_field = {}
    for ov in overrides or ():
        # A row replaces the list of its (page kind, field) only.
        if P.PROFILE_FIELDS.get(ov["field"]) == ov["page_kind"]:
            by_field.setdefault(ov["field"], []).append((ov["rank"], ov["selector"]))

    def ranked(field):
        if field in by_field and field in P.PROFILE_FIELDS:
            return sorted(by_field[field])
        return list(enumerate(P.default_selectors(field), start=1))

    plan = []
    for field in fields:
        if field in P.SCOPED_FIELDS:
            container, item_field = P.SCOPED_FIELDS[field]
            items = ranked(item_field) if item_field else list(
                enumerate(P.BREADCRUMB_ITEM_SELECTORS, start=1))
            plan.append((field, ranked(container), items))
        else:
            plan.append((field, ranked(field), None))
    return plan


def linked_data_code(script: str) -> str | None:
    """The product code that a JSON-LD object states, as text, or None."""
    import json

    try:
        found = json.loads(script)
    except (ValueError, RecursionError):
        return None
    stated = [found.get(k) for k in ("sku", "productID", "mpn")] if isinstance(found, dict) else []
    return next((str(code) for code in stated if code), None)


def _make_parser(fields, outer_fields, first_only_fields):
    plans = {}

    def node(doc, el, field, container_rank, rank, pos, selector):
        # First descendant image's alt (link labels) and first two table cells (spec rows) are
        # only looked up for the fields whose rules read them.
        img_alt = None
        cells = []
        want_alt = field in ALT_FIELDS
        want_cells = field in CELL_FIELDS
        if want_alt or want_cells:
            for d in el.descendants():
                if want_alt and d.tag == "img":
                    img_alt = d.attrs.get("alt", "")
                    want_alt = False
                if want_cells and d.tag in ("td", "th"):
                    cells.append(d.text())
                    want_cells = len(cells) < 2
                if not want_alt and not want_cells:
                    break
        return {
            "field": field,
            "container_rank": container_rank,
            "selector_rank": rank,
            "node_pos": pos,
            "selector": selector,
            # Of a JSON-LD script only its code is needed.
            "text": linked_data_code(el.text()) if field == "ld_json" else el.text(),
            "attrs": list(el.attrs.items()),
            "outer_html": doc.outer_html(el) if field in outer_fields else None,
            "cells": cells,
            "img_alt": img_alt,
        }

    def parse(html, overrides):
        key = tuple((o["field"], o["rank"], o["selector"], o["page_kind"]) for o in overrides or ())
        plan = plans.get(key)
        if plan is None:
            plan = [
                (field, [(r, s, compile_selector(s)) for r, s in sel],
                 None if items is None else [(r, s, compile_selector(s)) for r, s in items])
                for field, sel, items in _probe_plan(fields, overrides)
            ]
            plans[key] = plan
        if html is None:
            return []
        doc = Document(html)
        out = []
        for field, selectors, items in plan:
            first_only = field in first_only_fields
            for rank, text, compiled in selectors:
                found = doc.select(compiled)
                if items is None:
                    if first_only:
                        found = found[:1]
                    for pos, el in enumerate(found, start=1):
                        out.append(node(doc, el, field, 0, rank, pos, text))
                elif found:
                    container = found[0]
                    for irank, itext, icompiled in items:
                        for pos, el in enumerate(doc.select(icompiled, scope=container), start=1):
                            out.append(node(doc, el, field, rank, irank, pos, itext))
        return out

    return parse


def parse_nodes(
    pages: DataFrame,
    profiles: DataFrame | None,
    fields,
    outer_fields=(),
    first_only_fields=(),
) -> DataFrame:
    """Match the selectors of ``fields`` against every page's ``html``.

    ``pages`` needs ``host`` and ``html``; every other column is carried
    through.  ``profiles`` is the ``selector_profiles`` table (or None for
    defaults only).  ``outer_fields`` get their matched markup in
    ``outer_html``; ``first_only_fields`` keep only each selector's first
    match, which is all the scalar field rules look at.
    """
    ship_by_value()
    fields = tuple(fields)
    outer_fields = frozenset(outer_fields)
    first_only_fields = frozenset(first_only_fields)
    if profiles is not None:
        ov = broadcast_if_small(P.host_overrides(profiles))
        pages = pages.join(ov, "host", "left")
    else:
        pages = pages.withColumn(
            "overrides",
            F.lit(None).cast("array<struct<field:string,rank:int,selector:string,page_kind:string>>"),
        )
    if not pages.isStreaming:
        pages = spread_partitions(pages)
    keep = [f for f in pages.schema.fields if f.name not in ("html", "overrides")]
    out_schema = T.StructType(keep + [T.StructField("nodes", T.ArrayType(NODE_TYPE))])
    keep_names = [f.name for f in keep]

    def run(batches):
        import pyarrow as pa

        parse = _make_parser(fields, outer_fields, first_only_fields)
        arrow_schema = None
        for whole in batches:
            # Output batches stay small even when an input batch holds many pages.
            for start in range(0, whole.num_rows, PAGES_PER_OUTPUT_BATCH):
                batch = whole.slice(start, PAGES_PER_OUTPUT_BATCH)
                cols = batch.to_pydict()
                nodes = [parse(h, o) for h, o in zip(cols["html"], cols["overrides"])]
                data = {n: cols[n] for n in keep_names}
                data["nodes"] = nodes
                if arrow_schema is None:
                    arrow_schema = _arrow_schema(batch.schema, keep_names)
                yield pa.RecordBatch.from_pydict(data, schema=arrow_schema)

    return pages.mapInArrow(run, out_schema)


def _arrow_schema(in_schema, keep_names):
    import pyarrow as pa

    node = pa.struct([
        ("field", pa.string()),
        ("container_rank", pa.int32()),
        ("selector_rank", pa.int32()),
        ("node_pos", pa.int32()),
        ("selector", pa.string()),
        ("text", pa.string()),
        ("attrs", pa.map_(pa.string(), pa.string())),
        ("outer_html", pa.string()),
        ("cells", pa.list_(pa.string())),
        ("img_alt", pa.string()),
    ])
    fields = [in_schema.field(n) for n in keep_names]
    return pa.schema(fields + [pa.field("nodes", pa.list_(node))])
