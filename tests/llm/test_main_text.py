import time

import pytest

from vitrine.llm.main_text import extract_text, main_text

LONG = "This sentence stands for a paragraph of an article and goes on for a good while, as articles do."

CASES = {
    "plain article": (f"<article><h1>T</h1><p>{LONG}</p><p>No.</p></article>", f"T {LONG} No."),
    "menus and footers": (
        f"<header>Site</header><nav><a href=/>Home</a></nav><div class=post><h1>T</h1><p>{LONG}<p>Short.</div><footer>&copy; us</footer>",
        f"T {LONG} Short.",
    ),
    "parts by name": (
        f"<div id=cookieNotice>{LONG}</div><main class='no-sidebar'><p>{LONG}</p><div class='ad box'>{LONG}</div><p>End</p>"
        f"<section class='comments'><p>{LONG}</p><p>{LONG}</p></section></main><aside>{LONG}</aside>",
        f"{LONG} End",
    ),
    "heading outside the body": (f"<h1>T</h1><div><p>{LONG}</p><p>{LONG}</p></div><div><a>x</a><a>y</a></div>", f"T {LONG} {LONG}"),
    "sections of unequal paragraphs": (
        "<div>" + f"<p>{LONG * 2}</p>" * 10 + "<p><a href=/s>Source</a></p></div><div>" + f"<p>{LONG * 6}</p>" * 10 + "</div>",
        " ".join([LONG * 2] * 10 + ["Source"] + [LONG * 6] * 10),
    ),
    "short opening and closing": (
        f"<div><a href=/>Home</a> | <a href=/b>Blog</a></div><div>In short.</div><div><p>{LONG * 9}</p><p>{LONG * 9}</p></div>"
        "<div><p>The end.</p></div><div><ul><li><a href=/1>One</a><li>|<li><a href=/2>Two</a></ul></div>",
        f"In short. {LONG * 9} {LONG * 9} The end.",
    ),
    "several articles": (f"<article><p>{LONG * 30}</p></article><article><p>{LONG}</p></article>", f"{LONG * 30} {LONG}"),
    "generated ids": (
        f"<article><p>{LONG}</p><section id=related-work><h2>Related work</h2><p>{LONG}</p></section>"
        f"<section id=search-syntax><p>Use <code>x</code>.</p></section><h2 id=sharing-data>Sharing data</h2><p>{LONG}</p>"
        f"<h2 id=comments>Comments</h2><p>{LONG}</p></article>",
        f"{LONG} Related work {LONG} Use x. Sharing data {LONG} Comments {LONG}",
    ),
    "longer names of other parts": (
        f"<article><p>{LONG}</p><div class=related-posts>{LONG}</div><div id=sidebar-left>{LONG}</div><div id=ad-7>{LONG}</div>"
        "<ul class=social-media-icons><li><a href=/f>Like</a><li><a href=/t>Post</a></ul><p>End</p></article>",
        f"{LONG} End",
    ),
    "references and white space": (f"<article><p>a&nbsp;&amp;\n\t <b>b</b>c&#8217;s<br>{LONG}</p></article>", f"a & bc’s {LONG}"),
    "tags in scripts": (f"<script>var t='</p><p>no</p>';</script><article>{LONG}<script>x<1</script></article>", LONG),
    "unclosed inline tags": (f"<article><h1>T</h1><p><b>{LONG}<br><p>Two</p><p><i>Three</article><footer>f</footer>", f"T {LONG} Two Three"),
    "forms": (f"<article><p>{LONG}</p><form><label>Mail</label><button>Go</button></form></article>", LONG),
    "marked sections": (f"<article><p>{LONG}<![&# x]><![if !IE]> a<![endif]></p></article>", f"{LONG} a"),
    "broken markup": (f"</div></p><article><p>{LONG}</span></article><", f"{LONG}"),
}


@pytest.mark.parametrize("name", CASES)
def test_articles(name):
    html, want = CASES[name]
    assert main_text(html) == want


def test_badly_closed_pages_take_time_in_proportion():
    html = f"<div class=related-work><b>{LONG}</i></section>" * 20000
    begun = time.process_time()
    assert main_text(html) == " ".join([LONG] * 20000)
    assert time.process_time() - begun < 60


def test_every_row_has_a_result(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "plain words"), (4, "u", "<nav>x</nav>"), (4, "u", "<nav>x</nav>")]
    rows.append((5, "u", "<article>" + f"<p>{LONG}</p>" * 20000 + "</article>"))
    rows.append((6, "u", "<div>" * 3000 + LONG))
    pages = spark.createDataFrame([(*r, "mine") for r in rows], "page_id long, url string, html string, text string")
    got = sorted((r.page_id, r.url or "", r.text, r.n_chars) for r in extract_text(pages).collect())
    assert [g[2] for g in got[:5]] == ["", "", "plain words", "", ""]
    assert got[5][2] == " ".join([LONG] * 20000) and got[5][3] == len(got[5][2])
    assert got[6][2] == LONG
    assert extract_text(pages.limit(0)).count() == 0
