"""Main texts of made-up pages, broken markup included."""

from __future__ import annotations

from time import perf_counter

from careflow.llm.main_text import main_text, main_texts

MENU = "<nav><ul>" + "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(9)) + "</ul></nav>"
LONG = "This sentence stands for prose and has a fair number of words in it, as prose does. " * 6


def page(body):
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t='</p>';</script></head><body>{body}</body></html>"


def test_article_without_its_surroundings():
    html = page(f"""<header><h1>Site</h1></header>{MENU}<!-- ad --><div class="ad">Buy this now, it is very cheap and good.</div>
      <article><header><h1>Tea &amp; coffee</h1></header><p>Short.</p><p>{LONG}<p>One<br>two&nbsp;<b>three</b>four
      <ul><li>first<li>second</ul></article><div id="comments"><p>{LONG}</p></div><aside>{LONG}</aside><form><p>{LONG}</p></form>
      <footer>&copy; someone</footer>""")
    assert main_text(html) == "\n".join(["Tea & coffee", "Short.", LONG.strip(), "One two threefour", "first", "second"])


def test_unclosed_bold_and_missing_end():
    html = page(f"{MENU}<article><h1>A</h1><p><b>One.<br><p>Two.</p></article><footer>{LONG}</footer>").replace("</body></html>", "")
    assert main_text(html) == "A\nOne.\nTwo."


def test_page_without_article_element():
    html = page(f"<div><div>{MENU.replace('nav', 'div')}</div><div><h2>Title of it all</h2><div><p>{LONG}</p><p>Tiny.</p><p>{LONG}</p></div></div></div>")
    assert main_text(html) == "\n".join(["Title of it all", LONG.strip(), "Tiny.", LONG.strip()])


def test_titles_and_short_paragraphs_of_wrapped_and_split_articles():
    body = f"<p>{LONG}</p>" * 5
    wrapped = f"<h1>Title</h1><p>Lead.</p><div>{body}</div><p>End.</p>"
    want = "\n".join(["Title", "Lead.", *[LONG.strip()] * 5, "End."])
    assert main_text(page(f"{MENU}<article>{wrapped}</article>")) == want
    assert main_text(page(f"{MENU}<div><div>{wrapped}</div></div>")) == want
    assert main_text(page(f"{MENU.replace('nav', 'div')}{wrapped}")) == want
    split = f"<h1>Title</h1><section><h2>One</h2>{body}</section><section><h2>Two</h2><p>Short.</p><p>{LONG}</p></section>"
    want = "\n".join(["Title", "One", *[LONG.strip()] * 5, "Two", "Short.", LONG.strip()])
    assert main_text(page(f"{MENU}<main>{split}</main>")) == want
    assert main_text(page(f"{MENU}<div>{split}</div>")) == want


def test_article_in_an_element_named_like_noise():
    article, want = f"<h1>Title</h1><p>Short.</p><p>{LONG}</p>", "\n".join(["Title", "Short.", LONG.strip()])
    comments = f'<div id="comments"><article class="comment"><p>{LONG * 9}</p></article></div>'
    sidebar = f'<div class="sidebar"><p>{LONG}</p></div>'
    for inside in (f"<main>{article}{comments}</main>{sidebar}", f"<article>{article}</article>{comments}{sidebar}", article):
        for name in ("content-sidebar-wrap", "post no-sidebar", "hentry comments-open", "page-header-wrap"):
            assert main_text(page(f'{MENU}<div class="{name}">{inside}</div>')) == want, (name, inside)
        assert main_text(page(f'<form>{MENU}<select><option>Choose</select><button>Go</button><div>{inside}</div></form>')) == want
    assert main_text(page(f'<div class="ad">{LONG}</div><article><h1>Title</h1></article>{sidebar}')) == "Title"
    assert main_text(page(f'<article>{article}<form><p>Your name</p><input></form></article>')) == want


def test_names_of_paragraphs_and_hidden_text():
    article = f"""<article><h1 class="banner-title">Title</h1><p class="share-price">Shares rose 4 percent.</p><p class="notice-period">A month.</p>
      <p>The <span class="ad-hoc">ad hoc</span> group.</p><p style="color:red; Display : none">Not shown.</p><p hidden>Nor this.</p><div class="share-buttons">Share</div><p>{LONG}</p></article>"""
    assert main_text(page(MENU + article)) == "\n".join(["Title", "Shares rose 4 percent.", "A month.", "The ad hoc group.", LONG.strip()])


def test_time_grows_with_the_page():
    def seconds(n, tags):
        html, start = page(f"<article><p>{tags * n}word</p></article>"), perf_counter()
        main_text(html)
        return perf_counter() - start

    for tags in ("<b>x", "<b><div>x"):
        seconds(4000, tags)
        assert seconds(40_000, tags) < 40 * seconds(4000, tags) + 1


def test_odd_rows(spark):
    rows = [(1, None, None), (2, "u", ""), (3, "u", "plain < text"), (4, "u", "<p>" * 3000 + "deep"), (5, "u", "<div>" * 3000 + "deep"), (5, "u", MENU)]
    got = [(r.page_id, r.text, r.n_chars) for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()]
    assert got == [(1, "", 0), (2, "", 0), (3, "plain < text", 12), (4, "deep", 4), (5, "deep", 4), (5, "", 0)]
    assert main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
