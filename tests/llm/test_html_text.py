"""Main texts of small pages written for these tests."""

from __future__ import annotations

from tidemark.llm.html_text import extract_main_text, main_text

PROSE = "The river rose in spring, and the town moved its market uphill; nobody complained."
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><style>p {{}}</style><script>var a = "</p><p>no";</script></head>
<body><header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy, buy, buy now.</div>
<div id="cookie-notice"><p>We use cookies, as all do.</p></div><!-- <p>hidden</p> -->
<article><h1>A&nbsp;title &amp; more</h1><p><b>{PROSE}<br>Next   line</b><p>Short.</p><ul><li>{PROSE}<li>two</ul>
<aside>See also, perhaps.</aside><form><p>Your name, please.</p></form></article>
<section class="comments"><p>First! {PROSE}</p></section><footer>&copy; 2020, somebody.</footer></body></html>"""


def test_article_only():
    assert main_text(PAGE) == f"A title & more\n\n{PROSE} Next line\n\nShort.\n\n{PROSE}\n\ntwo"


def test_ratios_tell_menus_from_prose():
    menu = "".join(f'<div class="m{i}"><a href="#">Entry {i}</a></div>' for i in range(30))
    page = f"<body><div>{menu}</div><div class='x'><h3>Head</h3><p>{PROSE}</p><p>{PROSE}</p></div><div>{menu}</div>"
    assert main_text(page) == f"Head\n\n{PROSE}\n\n{PROSE}"


def test_wrappers_with_misleading_names():
    side = "<div class='sidebar'><p>Also new, this week.</p></div>"
    for wrapper in ("div class='content-sidebar-wrap'", "div class='has-sidebar'", "form action='/'"):
        for inner in ("article", "main", "div"):
            page = f"<body><{wrapper}><{inner}><p>{PROSE}</p><p>{PROSE}</p></{inner}>{side}</{wrapper.split()[0]}></body>"
            assert main_text(page) == f"{PROSE}\n\n{PROSE}", page


def test_tables_and_terms_stay_with_the_article():
    cells = [str(i) for i in range(12)]
    table = "<table><tbody>" + "".join(f"<tr><td>{c}</td></tr>" for c in cells) + "</tbody></table>"
    terms = "<dl>" + "".join(f"<dt>t{c}<dd>{c}" for c in cells) + "</dl>"
    figure = "<figure><img src='a.png'><figcaption>Map</figcaption></figure>"
    page = f"<article><p>{PROSE}</p>{table}{terms}{figure}{figure}<p>{PROSE}</p></article>"
    want = [PROSE, *cells, *(x for c in cells for x in (f"t{c}", c)), "Map", "Map", PROSE]
    assert main_text(page) == "\n\n".join(want)


def test_articles_in_sidebars_and_comments():
    teaser = f"<div class='sidebar'><article><p>{PROSE}</p></article></div>"
    comments = f"<div class='comments'>{f'<article class=comment><p>Well: {PROSE}</p></article>' * 2}</div>"
    for tag in ("article", "div", "main", "section"):
        post = f"<{tag}><h1>Title</h1><p>{PROSE}</p><p>{PROSE}</p></{tag}>"
        assert main_text(f"<body>{teaser}{post}{comments}</body>") == f"Title\n\n{PROSE}\n\n{PROSE}", tag


def test_nothing_of_the_article_is_dropped():
    links = "".join(f"<li><a href='/{i}'>Link {i}</a></li>" for i in range(4))
    inner = (f"<h1>Title</h1><div class='byline'>By A. Writer</div><div><p>{PROSE}</p><pre>x = 1</pre><p>{PROSE}</p>"
             f"<section class='related-work'><p>{PROSE}</p></section><section class='notice'><p>{PROSE}</p></section>"
             f"<ul>{links}</ul></div><button>Share</button><div class='related'><a href='/x'>More</a></div>")
    want = ["Title", "By A. Writer", PROSE, "x = 1", PROSE, PROSE, PROSE, "Link 0", "Link 1", "Link 2", "Link 3"]
    assert main_text(f"<body><nav>Menu</nav><article>{inner}</article></body>") == "\n\n".join(want)
    bare = main_text(f"<body><nav>Menu</nav><div>{inner}</div></body>")
    assert bare == "\n\n".join(want[:1] + want[2:])


def test_odd_pages(spark):
    pages = [None, "", "<p>", "<", "just text, no markup.", f"<article><p>{PROSE}", "<nav>menu</nav>", "<p>&#233;&lt;b&gt; &bogus;",
             "<div>" * 3000 + "deep" + "</div>" * 3000, "<!-- never closed <p>x</p>", "<script>x"]
    want = ["", "", "", "", "just text, no markup.", PROSE, "", "é<b> &bogus;", "deep", "", ""]
    rows = spark.createDataFrame([(i, p, "u") for i, p in enumerate(pages)], "page_id int, html string, path string")
    out = extract_main_text(rows)
    assert out.columns == ["page_id", "text", "path"]
    assert [r.text for r in out.orderBy("page_id").collect()] == want
    assert extract_main_text(rows.limit(0)).collect() == []
