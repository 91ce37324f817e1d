"""Article texts of made-up pages."""

from __future__ import annotations

from medtrail.llm.main_text import Page, extract_main_text

# Made-up pages of one host: one layout, with classes that hold the number of the page.
PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style><script>var a = "<p>no</p>";</script></head>
<body class="no-sidebar"><header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="cookie-notice">We use cookies and this notice is longer than some articles are, by far.</div>
<div class="wrap"><div class="body-{n}"><header><h2>Title {n}</h2></header>{article}</div>
<div class="list-{n}">{other}</div></div><footer>&copy; me</footer>"""


def page(n, words, other):
    return PAGE.format(n=n, article=f"<p>One &amp; two\n <b>{'word ' * words}</b><p>last<br>line", other=f"<p>{'other ' * other}</p>")


def article(n, words):
    return f"Title {n}\nOne & two {'word ' * words}".strip() + "\nlast line"


def test_host_decides_where_the_text_is(spark):
    sizes = [(100, 2)] * 20 + [(1, 60)]  # the last page has more text beside its article than in it
    rows = [(i, f"https://Example.org:80/{i}", page(i, *size), "x") for i, size in enumerate(sizes)]
    assert Page(rows[-1][2]).best().label == "div.list"
    rows += [(50, None, "<p>alone", "x"), (51, "https://example.org/x", None, "x"), (52, "no url", "", "x"),
             (53, "https://b.example/1", "a < b &lt; c<td>d", "x"), (0, *rows[0][1:]), (None, "https://b.example/2", "<div><p>x</p><!-- cut", "x")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert found.columns == ["page_id", "url", "text"]
    got = sorted(((r.page_id, r.text) for r in found.collect()), key=str)
    want = [(i, article(i, size[0])) for i, size in enumerate(sizes)]
    want += [(50, "alone"), (51, ""), (52, ""), (53, "a < b < c d"), want[0], (None, "x")]
    assert got == sorted(want, key=str)


def test_parts_that_are_no_article():
    html = """<main><article class="post"><header><h1>Head</h1>by me</header><p>Text one.<div class="ad">buy</div>
    <aside>see also</aside><form>name</form><ul><li>a<li>b</ul><table><tr><td>1<td>2<tr><td>3</table><pre>x
    y</pre><section id="comments"><p>first!</section><div class="share">share</div><p hidden>gone</p><p style="display: none">gone</p>
    <iframe>no</iframe><p>End.</article></main>"""
    found = Page(html)
    assert found.text(found.best().path) == "Head\nText one.\na\nb\n1 2\n3\nx y\nEnd."


def test_deep_and_broken_pages():
    for html in ("<div>" * 20_000 + "deep", "<b>" * 20_000 + "bold", "<p><b>" * 5_000 + "x", "</div>" * 9 + "<p>x</b></p>y", "<", "<a", "<!--"):
        Page(html).best()


def test_no_pages(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
