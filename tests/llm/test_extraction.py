"""Main text of hand-written pages, in layouts that the composed training pages do not have."""

import time

import pytest

from riskledger.llm import extraction

TITLE = "<h1>The river rises</h1>"
FIRST = "<p>Heavy rain fell on the valley for three days, and the river rose by two metres.</p>"
LAST = "<p>Nobody was hurt.</p>"
BODY = TITLE + FIRST + LAST
TEXT = "The river rises\n\nHeavy rain fell on the valley for three days, and the river rose by two metres.\n\nNobody was hurt."

PAGES = {
    "closing line in a cell": f"<table><tr><td>{BODY}</td></tr><tr><td>© 2024 Valley News</td></tr></table>",
    "nothing has a name": f"<div>Valley News</div><div>{BODY}</div><div>© 2024 Valley News. All rights reserved.</div>",
    "notice in the article": f"<article>{BODY}<div class='cookie-notice'>We use cookies to improve your visit. Accept?</div></article>",
    "aside in the article": f"<article>{TITLE}{FIRST}<aside><p>Read more about rivers and their floods in our series.</p></aside>{LAST}</article>",
    "footer in the article": f"<article>{BODY}<footer>Filed under weather by the editors.</footer></article>",
    "advert between paragraphs": f"<article>{TITLE}{FIRST}<ins class=adsbygoogle>Buy new boots today!</ins>{LAST}</article>",
    "menu by role": f"<div role='navigation'><a href=/>Home</a> <a href=/n>News</a></div><div>{BODY}</div>",
    "menu by role, no links": f"<div role=navigation><ul><li>Home</li><li>News</li></ul></div><div class=content>{BODY}</div>",
    "title in a header": f"<article><header>{TITLE}</header>{FIRST}{LAST}</article>",
    "reader comments": f"<article>{BODY}</article><div class=commentThread><h3>2 replies</h3><p>I saw it with my own eyes, it was wet.</p><p>Me too.</p></div>",
    "names run together": f"<div id=siteHeader>Valley News</div><div id=rightSidebar><p>Tomorrow will be dry with some clouds in the north.</p></div><div id=mainContent>{BODY}</div>",
    "inline end tag across blocks": f"<article><b>{TITLE}</b>{FIRST}{LAST}</b></article><footer>Valley News</footer>",
    "form after the text": f"<main>{BODY}<form><label>Your name</label><input><button>Send</button></form></main>",
}


@pytest.fixture(scope="module")
def model():
    return extraction.default_field()


@pytest.mark.parametrize("layout", PAGES)
def test_layouts(model, layout):
    assert extraction.main_text(model, PAGES[layout]) == TEXT


@pytest.mark.parametrize("part", ["<svg>", "<div>x", "<b><p>x", '<a "', "<i>x", "<div class=a>x</b>"])
def test_time_grows_with_the_page_only(model, part):
    """Sixteen times the page may take far less than the 256 times of quadratic work."""

    def seconds(times):
        start = time.process_time()
        extraction.main_text(model, part * times)
        return time.process_time() - start

    assert seconds(32_000) < 60 * max(0.01, min(seconds(2_000) for _ in range(3)))


def test_pages_in_spark(spark, tmp_path):
    """Every page has its row; pages without main text or html have an empty one."""
    rows = [(1, "u", PAGES["footer in the article"], "x"), (2, None, None, "x"), (2, "v", "", None), (None, "w", "<nav><a href=/>Home</a></nav>", "x")]
    spark.createDataFrame(rows, "page_id long, url string, html string, text string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {(r.page_id, r.url, r.text, r.n_chars) for r in extraction.page_texts(spark, str(tmp_path)).collect()}
    assert found == {(1, "u", TEXT, len(TEXT)), (2, None, "", 0), (2, "v", "", 0), (None, "w", "", 0)}
