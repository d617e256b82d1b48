"""Small HTML tree and CSS-selector matcher used inside Spark tasks.

No HTML library is available on the workers, so pages are tokenized with the
standard library's ``html.parser`` and turned into a light element tree.  Only
the selector forms the extraction profiles use are supported: tag, ``#id``,
``.class``, ``[a]``, ``[a='v']``, ``[a*='v']``, ``[a^='v']``, ``[a$='v']``,
``[a~='v']``, descendant and child combinators, and comma groups.  Anything
else is rejected by :func:`compile_selector` so that a bad profile fails on
the Spark driver, before any task runs.

Tree rules: void elements never take children; an end tag closes the nearest
open element with that name and every element opened after it, so an unclosed
``p``, ``li`` or ``b`` ends where its parent ends; an end tag with no open
element is ignored.  Script and style bodies are raw text.  Entities are
decoded in text and attribute values.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(("script", "style"))


class Element:
    __slots__ = ("tag", "attrs", "parent", "children", "start", "end", "index", "classes")

    def __init__(self, tag, attrs, parent, start, index):
        self.tag = tag
        self.attrs = attrs
        self.parent = parent
        self.children = []
        self.start = start
        self.end = None
        self.index = index
        cls = attrs.get("class")
        self.classes = frozenset(cls.split()) if cls else frozenset()

    def text(self):
        """Descendant text nodes, each stripped, joined without separator.

        Text inside script and style descendants is left out unless the
        element itself is the script or style element.
        """
        out = []
        own_raw = self.tag in RAW_TEXT_TAGS
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                s = node.strip()
                if s:
                    out.append(s)
                continue
            if node is not self and node.tag in RAW_TEXT_TAGS and not own_raw:
                continue
            stack.extend(reversed(node.children))
        return "".join(out)

    def descendants(self):
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                continue
            yield node
            stack.extend(reversed(node.children))


class _TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__(convert_charrefs=True)
        self.html = html
        self.root = Element("#document", {}, None, 0, -1)
        self.root.end = len(html)
        self.stack = [self.root]
        self.elements = []
        self.line_starts = [0]
        find = html.find
        pos = find("\n")
        while pos >= 0:
            self.line_starts.append(pos + 1)
            pos = find("\n", pos + 1)

    def _offset(self):
        line, col = self.getpos()
        return self.line_starts[line - 1] + col

    def _new(self, tag, attrs):
        amap = {}
        for k, v in attrs:
            if k not in amap:
                amap[k] = "" if v is None else v
        parent = self.stack[-1]
        el = Element(tag, amap, parent, self._offset(), len(self.elements))
        parent.children.append(el)
        self.elements.append(el)
        return el

    def parse_html_declaration(self, i):
        # Browsers read ``<![`` as a comment up to the next ``>``; the parser would stop at some of them.
        return self.parse_bogus_comment(i) if self.rawdata.startswith("<![", i) else super().parse_html_declaration(i)

    def handle_starttag(self, tag, attrs):
        el = self._new(tag, attrs)
        if tag in VOID_TAGS:
            el.end = el.start + len(self.get_starttag_text() or "")
        else:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        el = self._new(tag, attrs)
        el.end = el.start + len(self.get_starttag_text() or "")

    def handle_endtag(self, tag):
        stack = self.stack
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag == tag:
                pos = self._offset()
                close = self.html.find(">", pos)
                stack[i].end = len(self.html) if close < 0 else close + 1
                for el in stack[i + 1:]:
                    el.end = pos
                del stack[i:]
                return

    def handle_data(self, data):
        children = self.stack[-1].children
        if children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)


class Document:
    """Parsed page: element list in document order plus lookup indexes."""

    def __init__(self, html):
        builder = _TreeBuilder(html or "")
        builder.feed(html or "")
        builder.close()
        for el in builder.stack[1:]:
            if el.end is None:
                el.end = len(builder.html)
        self.html = builder.html
        self.root = builder.root
        self.elements = builder.elements
        self.by_tag = {}
        self.by_class = {}
        self.by_id = {}
        for el in self.elements:
            self.by_tag.setdefault(el.tag, []).append(el)
            for c in el.classes:
                self.by_class.setdefault(c, []).append(el)
            i = el.attrs.get("id")
            if i:
                self.by_id.setdefault(i, []).append(el)

    def outer_html(self, el):
        return self.html[el.start:el.end]

    def select(self, selector, scope=None):
        """Elements matching a compiled selector, in document order.

        With ``scope``, only descendants of that element are returned, but
        ancestor parts of the selector may match the scope or its ancestors.
        """
        found = {}
        for group in selector:
            last = group[-1][1]
            for el in self._candidates(last, scope):
                if el.index not in found and _matches(el, group, len(group) - 1):
                    found[el.index] = el
        return [found[i] for i in sorted(found)]

    def _candidates(self, compound, scope):
        tag, ident, classes, _ = compound
        if ident is not None:
            pool = self.by_id.get(ident, [])
        elif classes:
            pool = min((self.by_class.get(c, []) for c in classes), key=len)
        elif tag is not None:
            pool = self.by_tag.get(tag, [])
        else:
            pool = self.elements
        if scope is None:
            return pool
        return [el for el in pool if el is not scope and _inside(el, scope)]


def _inside(el, scope):
    p = el.parent
    while p is not None:
        if p is scope:
            return True
        p = p.parent
    return False


def _compound_ok(el, compound):
    tag, ident, classes, attr_tests = compound
    if tag is not None and el.tag != tag:
        return False
    if ident is not None and el.attrs.get("id") != ident:
        return False
    for c in classes:
        if c not in el.classes:
            return False
    for name, op, value in attr_tests:
        have = el.attrs.get(name)
        if have is None:
            return False
        if op is None:
            continue
        if op == "=":
            ok = have == value
        elif op == "*=":
            ok = bool(value) and value in have
        elif op == "^=":
            ok = bool(value) and have.startswith(value)
        elif op == "$=":
            ok = bool(value) and have.endswith(value)
        elif op == "~=":
            ok = value in have.split()
        else:
            ok = have == value or have.startswith(value + "-")
        if not ok:
            return False
    return True


def _matches(el, group, i):
    comb, compound = group[i]
    if not _compound_ok(el, compound):
        return False
    if i == 0:
        return True
    prev_comb = comb
    p = el.parent
    if prev_comb == ">":
        return p is not None and p.tag != "#document" and _matches(p, group, i - 1)
    while p is not None and p.tag != "#document":
        if _matches(p, group, i - 1):
            return True
        p = p.parent
    return False


_TOKEN = re.compile(
    r"""\s*(?:
        (?P<comma>,)
      | (?P<child>>)
      | (?P<tag>[A-Za-z][A-Za-z0-9-]*|\*)
      | \#(?P<id>[\w-]+)
      | \.(?P<cls>-?[_A-Za-z -￿][\w -￿-]*)
      | \[\s*(?P<aname>[^\s\]=~*^$|]+)\s*
          (?:(?P<aop>[*^$~|]?=)\s*
             (?:"(?P<dq>[^"]*)"|'(?P<sq>[^']*)'|(?P<bare>[^\]\s]+))\s*)?\]
    )""",
    re.VERBOSE,
)

_CACHE = {}


def compile_selector(text):
    """Compile a selector string into groups of (combinator, compound).

    Raises ValueError for syntax outside the supported subset.
    """
    hit = _CACHE.get(text)
    if hit is not None:
        return hit
    src = text.strip()
    if not src:
        raise ValueError("empty selector")
    groups, steps = [], []
    comb = " "
    cur = None
    pos = 0
    while pos < len(src):
        if src[pos].isspace():
            j = pos
            while j < len(src) and src[j].isspace():
                j += 1
            if cur is not None:
                steps.append((comb, cur))
                cur = None
                comb = " "
            pos = j
            continue
        m = _TOKEN.match(src, pos)
        if not m or m.end() == pos:
            raise ValueError(f"unsupported selector syntax in {text!r} at {pos}")
        pos = m.end()
        if m.group("comma"):
            if cur is not None:
                steps.append((comb, cur))
            if not steps:
                raise ValueError(f"empty selector group in {text!r}")
            groups.append(tuple(steps))
            steps, cur, comb = [], None, " "
            continue
        if m.group("child"):
            if cur is not None:
                steps.append((comb, cur))
                cur = None
            if not steps:
                raise ValueError(f"selector {text!r} starts with a combinator")
            comb = ">"
            continue
        if cur is None:
            cur = [None, None, [], []]
        if m.group("tag"):
            if cur[0] is not None or cur[1] is not None or cur[2] or cur[3]:
                raise ValueError(f"misplaced tag in {text!r}")
            tag = m.group("tag").lower()
            cur[0] = None if tag == "*" else tag
        elif m.group("id"):
            cur[1] = m.group("id")
        elif m.group("cls"):
            cur[2].append(m.group("cls"))
        else:
            name = m.group("aname").lower()
            op = m.group("aop")
            value = None
            if op:
                value = next(v for v in (m.group("dq"), m.group("sq"), m.group("bare")) if v is not None)
            cur[3].append((name, op, value))
    if cur is not None:
        steps.append((comb, cur))
    if not steps:
        raise ValueError(f"empty selector group in {text!r}")
    groups.append(tuple(steps))
    frozen = tuple(
        tuple((c, (cp[0], cp[1], tuple(cp[2]), tuple(cp[3]))) for c, cp in g) for g in groups
    )
    _CACHE[text] = frozen
    return frozen
