"""Main text of small hand-written pages."""

import time

import pytest

from loadwright.llm.web_text import extracted, main_text

PARAGRAPH = "A sentence of the article that is long enough to be dense. "
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="has-sidebar">
<header><a href="/">Site</a></header><nav><ul><li><a href="/a">A menu entry that is rather long</a></li></ul></nav>
<div class="cookie-notice">We use cookies and say so at great length, longer than the article itself. %s</div>
<article><h1>Title &amp; more</h1><p><b>First  part<br>of it.<p>Second&nbsp;&lt;one&gt;</p>%s<aside>Side</aside>
<form><label>Mail</label></form></article><section id="comments"><p>%s</p></section><footer>&copy; me</footer>"""


def test_article_without_boilerplate():
    text = main_text(PAGE % (PARAGRAPH * 9, "<p>Last.</p>", PARAGRAPH * 9))
    assert text == "Title & more\n\nFirst part of it.\n\nSecond <one>\n\nLast."


def test_page_without_article_element():
    parts = "".join(f"<section><h2>H{i}</h2><p>{PARAGRAPH * (i + 1)}</p></section>" for i in range(3))
    text = main_text(f"<body><div><a href=x>one</a> <a href=y>two</a></div><div id=content>{parts}</div></body>")
    assert text.count("sentence") == 6 and "H0" in text and "two" not in text


@pytest.mark.parametrize(
    "wrapper",
    ['div class="elementor-widget-container"', 'form action="/page.aspx"', 'div id="social-notice"', 'div class="with-sidebar header-fixed"'],
)
def test_article_in_a_doubtful_wrapper(wrapper):
    share = f'<div class="share">Share this</div><div class="related"><a href=x>{PARAGRAPH * 9}</a></div>'
    text = main_text(f"<body><{wrapper}><h1>Title</h1><p>{PARAGRAPH * 5}</p>{share}<p>{PARAGRAPH}</p></{wrapper.split()[0]}></body>")
    assert text.startswith("Title") and text.count("sentence") == 6 and "Share" not in text


def test_article_in_many_widgets():
    parts = "".join(f'<div class="x-widget"><p>{PARAGRAPH * 3}</p></div>' for _ in range(6))
    assert main_text(f'<body><div>{parts}</div><div class="x-widget social">Follow us</div></body>').count("sentence") == 18


@pytest.mark.parametrize("html", [None, "", "   ", "<nav>menu</nav>", "<p></p>", "<!-- only a comment"])
def test_pages_without_text(html):
    assert main_text(html) == ""


@pytest.mark.parametrize("opened, closed", [("<div>", ""), ("<b>", "</i>"), ("<i><div><b>", "</i>"), ("<a>", "</section>")])
def test_deep_pages_take_linear_time(opened, closed):
    html = f"<p>start</p>{f'{opened}x ' * 60_000}{closed * 60_000}"
    start = time.process_time()
    assert main_text(html).count("x") == 60_000
    assert time.process_time() - start < 20


def test_rows_keep_their_number(spark):
    rows = [(1, None, None, "x"), (1, "u", "<p>a b</p>", "x"), (None, "u", "<p>" + "é " * 100_000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted(r.n_chars for r in extracted(pages).collect()) == [0, 3, 199_999]
    assert extracted(pages.limit(0)).count() == 0
