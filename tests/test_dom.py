import pytest

from vitrine.functions.dom import Document, compile_selector


def texts(doc, sel, scope=None):
    return [e.text() for e in doc.select(compile_selector(sel), scope=scope)]


def test_unclosed_paragraph_and_bold_close_at_parent_end():
    doc = Document("<div><p>one<b>two</div><span>x</span>")
    assert texts(doc, "p") == ["onetwo"]
    assert texts(doc, "b") == ["two"]
    assert texts(doc, "div span") == []


def test_script_text_is_raw_and_excluded_from_ancestors():
    doc = Document('<div class="a">A<script>if(a<b){x="</p>"}</script>B</div>')
    assert texts(doc, ".a") == ["AB"]
    assert texts(doc, "script") == ['if(a<b){x="</p>"}']


def test_entities_decoded_in_text_and_attributes():
    doc = Document('<a href="/x?a=1&amp;b=2" title="T&eacute;">A &amp; B</a>')
    el = doc.select(compile_selector("a[href]"))[0]
    assert el.text() == "A & B"
    assert el.attrs["href"] == "/x?a=1&b=2"
    assert el.attrs["title"] == "Té"


def test_each_text_node_stripped_and_joined_without_separator():
    doc = Document("<h1> <b>A</b> <i>B</i> </h1>")
    assert texts(doc, "h1") == ["AB"]


def test_comma_selector_in_document_order_and_once():
    doc = Document('<ul class="breadcrumb"><li><a>Tivi</a></li><li><span>X</span></li></ul>')
    assert texts(doc, "li, a, span") == ["Tivi", "Tivi", "X", "X"]


def test_attribute_forms():
    doc = Document('<div class="x-warranty-box">w</div><a href="/brand/a">b</a><a rel="next" href="#">n</a>')
    assert texts(doc, "[class*='warranty']") == ["w"]
    assert texts(doc, "a[href*='brand']") == ["b"]
    assert texts(doc, "a[rel='next']") == ["n"]
    assert texts(doc, 'a[rel="next"]') == ["n"]


def test_scoped_search_lets_container_match_ancestor_part():
    doc = Document('<div class="specs"><table><tr><td>A</td><td>1</td></tr></table></div><table><tr><td>Z</td></tr></table>')
    container = doc.select(compile_selector(".specs"))[0]
    assert texts(doc, ".specs tr", scope=container) == ["A1"]
    assert texts(doc, "tr") == ["A1", "Z"]


def test_void_elements_take_no_children():
    doc = Document('<div class="g"><img src="a.jpg"><img data-src="/b.jpg" alt="b"></div>')
    imgs = doc.select(compile_selector(".g img"))
    assert [i.attrs.get("src") for i in imgs] == ["a.jpg", None]
    assert [i.attrs.get("alt") for i in imgs] == [None, "b"]


def test_outer_html_is_the_source_slice():
    html = '<p>a</p><div class="d"><i>x</i></div>'
    doc = Document(html)
    el = doc.select(compile_selector(".d"))[0]
    assert doc.outer_html(el) == '<div class="d"><i>x</i></div>'


@pytest.mark.parametrize("bad", ["a:first-child", "div ~ p", "", "a::before", "p + p"])
def test_unsupported_selectors_rejected(bad):
    with pytest.raises(ValueError):
        compile_selector(bad)


def test_broken_markup_does_not_raise():
    doc = Document("<div><p>unterminated <a href='x'>link</div></span></p><<>>")
    assert texts(doc, "a") == ["link"]
