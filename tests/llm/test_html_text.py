"""Page extraction by worked cases; every page is made up for the test."""

import pytest

from salesmart.llm import html_text

PAGES = "page_id long, url string, html string, text int"
CASES = [
    ("<html><head><title>T</title></head><body><nav><a>Menu</a></nav><div class='ad'>Buy</div><article><h1>A &amp; B"
     "</h1><p><b>one\n two.<br><p>th<i>re</i>e</p><aside>side</aside><div id=comments>nice</div></article>"
     "<footer>&copy; x</footer></body></html>", "A & B\none two.\nthree"),
    ("<body><div class=menu><ul><li>x</ul></div><div class='post-17'><h2>Head</h2><div>a</div>b<script>'<p>no</p>'"
     "</script><ul><li>c<li>d</ul></div><p>stray", "Head\na\nb\nc\nd\nstray"),
    ("<table><tr><td>1<td>2<tr><td>3</table>", "1\n2\n3"),
    ("just text &lt;b&gt; &#228;", "just text <b> ä"),
    ("a<br>b  <span>c</span>d", "a b cd"),
    ("", ""), (None, ""), ("<div", ""), ("</p></div>", ""), ("<div>" * 300 + "deep", "deep"),
]


@pytest.mark.parametrize("html,text", CASES)
def test_worked_cases(html, text):
    page = html_text.read_page(html)
    assert html_text.main_text(page, html_text.best_path(page)) == text


def test_pages_of_a_host_agree_on_a_path(spark):
    def page(body, links):
        return (f"<body><div class='story-{len(body)}'><p>{body}</p></div><div class='extra'><p>{links}</p></div></body>")
    rows = [(i, "https://Site.example/a", page("long text " * 9, "more"), 1) for i in range(4)]
    rows += [(None, None, None, 1), (9, "https://other.example", "<p>x", 1), (9, "https://other.example", "<p>x", 1)]
    got = html_text.extract_pages(spark.createDataFrame(rows, PAGES)).collect()
    assert sorted((r.page_id or -1, r.text, r.n_chars) for r in got)[:1] == [(-1, "", 0)]
    assert [r.text for r in got if r.page_id == 9] == ["x", "x"]
    assert html_text.extract_pages(spark.createDataFrame([], PAGES)).collect() == []


def own_text(html):
    page = html_text.read_page(html)
    return html_text.main_text(page, html_text.best_path(page))


def test_boilerplate_inside_does_not_cost_the_article():
    story, talk = "story " * 170, "reply " * 100
    links = "<ul><li>" + "link " * 10 + "</ul>"
    assert "story" in own_text(f"<body><article><p>{story}</p><div class='comments'>{talk}</div></article>{links}</body>")
    short = own_text(f"<body><nav>{talk}</nav><p>{story[:120]}</p>{links}<footer>{talk}</footer></body>")
    assert "story" in short and "reply" not in short


@pytest.mark.parametrize("name", ["has-sidebar", "no-sidebar", "sticky-header", "comments-open"])
def test_layout_wrappers_and_headings_stay(name):
    html = (f"<body><div class='{name}'><h2 id='related-work'>Related work</h2><p>{'story ' * 50}</p><h2 id='notice'>Notice"
            f"</h2><div class='sidebar'>side</div></div></body>")
    assert own_text(html) == f"Related work\n{('story ' * 50).strip()}\nNotice"


def test_comments_longer_than_the_article_are_left_out():
    assert own_text(f"<article><p>{'story ' * 50}</p><div id='comments'>{'reply ' * 150}</div></article>") == (
        "story " * 50).strip()


def test_the_path_of_a_host_never_costs_text(spark):
    def page(more):
        return f"<body><nav>menu</nav><article><div class='text'><p>{'story ' * 20}</p></div>{more}</article></body>"
    teaser = f"<body><article><p>teaser</p></article><section><p>{'report ' * 50}</p></section></body>"
    rows = [(i, "https://site.example/a", page(""), 1) for i in range(4)]
    rows += [(4, "https://site.example/b", page("<p>beside</p>"), 1), (5, "https://site.example/c", teaser, 1)]
    got = {r.page_id: r.text for r in html_text.extract_pages(spark.createDataFrame(rows, PAGES)).collect()}
    story = ("story " * 20).strip()
    assert [got[0], got[4]] == [story, f"{story}\nbeside"]
    assert got[5].endswith(("report " * 50).strip())


def test_long_notices_sidebars_and_comments_are_left_out():
    article = "The bridge was opened in spring, after four years of work on both banks of the river and one flood that stopped it. "
    talk = "".join(f"<p>Sentence {i} of a text that is much longer than the article beside it.</p>" for i in range(20))
    for box in ('<div class="cookie-notice">', '<div id="sidebar">', '<div class="comments"><article>'):
        for page in (f"<h1>Bridge</h1><p>{article}</p>{box}{talk}</div>",
                     f'<div class="has-sidebar"><p>{article}</p>{box}{talk}</div></div>'):
            text = html_text.main_text(html_text.read_page(f"<body>{page}</body>"), None)
            assert text.splitlines()[-1] == article.strip() and "Sentence" not in text
    for wrapper in ('<div class="has-sidebar"><h1>Bridge</h1>', '<div class="sticky-header">'):
        page = html_text.read_page(f"<body>{wrapper}{talk}</div><p>short end</p></body>")
        assert html_text.main_text(page, None).count("Sentence") == 20
