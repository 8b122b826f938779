"""Test main text extraction from HTML. All pages are synthetic."""

from random import Random

import pytest

from tests.llm.support import collect_sorted, random_text, table
from tillhouse.llm.html_extraction import extract_main_text
from tillhouse.llm.html_page import Page

PAGES_SCHEMA = "page_id long, url string, html string"
BOILERPLATE_HTML = """<!DOCTYPE html><html><head><title>Title</title><script>var t="</p>";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies, and have more to say about it than the article.</div>
<div class="content-sidebar-wrap"><main><ARTICLE><header><h1>Head&shy;line</h1></header>
<p title='a>b'><b>One &amp;  <i>t</i>wo<br>
<p>1 < 2&nbsp;&#x41;<!-- <p>no</p> --><span class="ad">Buy
<span>this</span> now</span>!<style>p{}</style><form><input value="x"><button>Go</button></form>
<ul><li>first<li>second</ul><p hidden>no<div style="display: none">no</div><h2 id="ads">Ads</h2>
<ul><li><a href=a>A</a><li><a href=b>B</a><li><a href=c>C</a></ul>
<section id="comments"><article><p>A reader's comment, which goes on and on.</article></section>
</ARTICLE></main><aside>More</aside></div><footer>&copy; Site"""


def extract_top_candidate_text(html: str) -> str:
    page = Page(html)
    return "".join(page.text_at(path) for path, _ in page.candidates(1))


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (BOILERPLATE_HTML, "Head\xadline\nOne & two\n1 < 2 A!\nfirst\nsecond\nAds"),
        ("just  text", "just text"),
        ("</p></div><p>open<script>never closed", "open"),
        ("<nav>Menu</nav><footer>End</footer>", ""),
        ("<article><table><tr><td>a<td>b<tr><td>c</table></article>", "a\nb\nc"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>x" + '<a b="' * 20_000, "x"),
        ("&#" + "9" * 5000 + ";", "�"),
    ],
    ids=range(8),
)
def test_extracts_main_text_from_single_page(html, expected):
    assert extract_top_candidate_text(html) == expected


@pytest.mark.parametrize(
    "frame",
    [
        "<form id=page><nav>Menu</nav><div>{}</div><div class=sidebar>More</div></form>",
        "<div class='layout sidebar-left'><header><h1>Site</h1></header><div>{}</div></div>",
        "<div class=masthead><h1>Site</h1>Motto</div><div>{}</div>",
        "<div>{}</div><div class=promo><h1>Offer</h1><p>It has far more to say than the story.",
        "<div class=hasSidebar>{}<p class=adSlot>Buy<ol class=commentlist><li>First!</ol></div>",
        "<div>{}<div CLASS=sideBar>More</div><p STYLE='DISPLAY: NONE'>Hidden</div>",
    ],
    ids=range(6),
)
def test_distinguishes_content_wrappers_from_boilerplate(frame):
    assert (
        extract_top_candidate_text(frame.format("<h1>Head</h1><p>The story itself."))
        == "Head\nThe story itself."
    )


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
def test_host_consensus_selects_article_over_longer_boilerplate(spark, broadcast_bytes):
    random = Random(6)
    boilerplate_text = random_text(random, 300)
    articles = [random_text(random, 80) for _ in range(8)] + ["Short.", ""]

    def build_page(page_id: int, article: str) -> str:
        boilerplate_html = f'<div class="c"><p>{random_text(random, 20)}</p></div><div class="d">{boilerplate_text}</div>'
        return f'<div class="b post-{page_id} is-{"ab"[page_id % 2]}"><p>{article}</p></div>{boilerplate_html}'

    rows = [
        (n, f"https://User@A.example:8{n}/{n}", build_page(n, article))
        for n, article in enumerate(articles)
    ]
    assert extract_top_candidate_text(rows[8][2]) == boilerplate_text
    result_df = extract_main_text(
        table(spark, rows, PAGES_SCHEMA), broadcast_bytes=broadcast_bytes
    )
    assert collect_sorted(result_df, "page_id", "text", "path", "by_consensus") == [
        (page_id, article, "body>div.b.post-#", True)
        for page_id, article in enumerate(articles)
    ]


def test_returns_one_row_per_input_row_for_edge_cases(spark):
    tied_html = "<div class=a>😀 one</div><div class=b><div class=c>😀 two</div></div>"
    rows = [
        (None, None, None),
        (1, "no url", ""),
        (2, None, tied_html),
        (2, None, tied_html),
    ]
    assert collect_sorted(
        extract_main_text(table(spark, rows, PAGES_SCHEMA)),
        "page_id",
        "text",
        "n_chars",
    ) == [
        (None, "", 0),
        (1, "", 0),
        *[(2, "😀 one\n😀 two", 11)] * 2,
    ]
