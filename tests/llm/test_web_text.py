import pytest

from cartload.llm.web_text import extract_text, main_text, page_texts

BODY = "<h1>Title</h1><p>First, a paragraph &amp; more\n text&nbsp;here.</p><p>Second <b>bold</b>, <a href=x>one link</a> only.</p>"
TEXT = "Title\nFirst, a paragraph & more text here.\nSecond bold, one link only."
MENU = "<ul><li><a href=/a>Home</a></li><li><a href=/b>News, and more news</a></li><li><a href=/c>About us</a></li></ul>"


@pytest.mark.parametrize("page", [
    f"<html><head><title>T</title><style>p{{}}</style></head><body><nav>{MENU}</nav><article>{BODY}</article><footer>End, of it</footer>",
    f"<body><header><h2>Site</h2></header><div id=main>{BODY}</div><div class='side-bar'><p>Other, things, to read</p></div></body>",
    f"<div class=cookie-notice><p>We use cookies, many, many of them.</p></div><div><div>{MENU}</div><main>{BODY}</main></div>",
    f"<article><header>{BODY.split('<p>')[0]}</header>{BODY[BODY.index('<p>'):]}<form><label>Mail, please</label><input></form></article>",
    f"<article>{BODY}</article><section class=comments><article class=comment><p>So good, so long, so true, I read it, twice.</p></article></section>",
    f"<table><tr><td>{MENU}<td><div>{BODY}</div></table><script>document.write('<p>no, no, no</p>')</script>",
    f"<ARTICLE>{BODY.replace('</p>', '')}<div class='ad'>Buy, buy, buy</div></ARTICLE>",
    f"<div><![odd]><!-- <p>gone --><p hidden>Not, shown</p>{BODY}</span></b></div>",
])
def test_article_is_found(page):
    assert main_text(page) == TEXT


ASIDE = "<div class=sidebar><p>Other, things</p></div>"


@pytest.mark.parametrize("page", [
    f"<div class='site-content has-sidebar'><div class='content-area no-sidebar'><main>{BODY}</main></div>{ASIDE}</div>",
    f"<div class='sidebar-right'><article>{BODY}</article></div>{ASIDE}",
    f"<div class='sidebar-layout'><div>{BODY}</div>{ASIDE}</div>",
    f"<main><div class='banner-top sidebar-layout'><div>{BODY}</div>{ASIDE}</div></main>",
    f"<form id=form1 role=form action=x><input type=hidden><div id=search><p>Find, it</p></div><div>{BODY}</div></form>",
    f"<article class='post has-comments comments-open'>{BODY}</article><div id=comments><p>{'So good, so long. ' * 50}</p></div>",
    f"<div class=comments-wrapper><article>{BODY}</article></div>",
    "<div class=page>" + "".join(
        f"<div class='elementor-widget'><div class='elementor-widget-container'>{part}</div></div>"
        for part in BODY.replace("><", ">\0<").split("\0")
    ) + f"<div class='elementor-widget elementor-widget-nav-menu'>{MENU}</div></div>",
])
def test_layout_names_do_not_hide_the_article(page):
    assert main_text(f"<body>{page}</body>") == TEXT


@pytest.mark.parametrize("page,text", [
    ("<p>Open the <span class='menu'>File</span> menu, then <a class='share' href=x>share</a> it.</p>", "Open the File menu, then share it."),
    ("<div class='cookie-recipe'><p>Mix flour, sugar and butter.</p></div><p id='share-price'>It rose, then fell.</p>",
     "Mix flour, sugar and butter.\nIt rose, then fell."),
])
def test_words_of_the_article_stay(page, text):
    assert main_text(f"<article>{BODY}{page}</article>") == f"{TEXT}\n{text}"


def test_articles_side_by_side_stay():
    second = "<article><h2>More</h2><p>A shorter, second article.</p></article>"
    teaser = "<article><h2><a href=/x>Read this, too</a></h2></article>"
    assert main_text(f"<main-page><div><article>{BODY}</article>{second}{teaser}</div></main-page>") == f"{TEXT}\nMore\nA shorter, second article."


def test_text_beside_articles():
    assert main_text("<div class=ad><p>Buy, buy, buy, and buy more.</p></div><article><p>So short.</p></article>") == "So short."
    long = "A sentence, of some words. " * 60
    assert main_text(f"<div class=widget><p>{long}</p></div><div><article><p>So short.</p></article></div>") == long.strip()


@pytest.mark.parametrize("page", [
    "<nav>{menu}</nav><article>{body}{links}</article>",
    "<div>{menu}</div><div>{body}{links}</div><div>{menu}</div>",
    "{menu}{body}{links}<div>{menu}</div>",
])
def test_lists_of_links_in_the_article_stay(page):
    links = "<h2>Sources</h2><ol><li><a href=/1>One</a></li><li><a href=/2>Two</a></li><li><a href=/3>Three</a></li></ol>"
    assert main_text("<body>" + page.format(menu=MENU, body=BODY, links=links)) == f"{TEXT}\nSources\nOne\nTwo\nThree"


def test_unclosed_and_nested_blocks():
    assert main_text("<article><p><b>A title, bold<br><p>one<p>two<ul><li>x<li>y</ul>tail</article>") == "A title, bold\none\ntwo\nx\ny\ntail"
    assert main_text("a &lt;b&gt; <br> c &#233;") == "a <b> c é"
    assert main_text("<p>" + "<i>" * 30_000 + "deep, text") == "deep, text"
    assert main_text("<article><p>cut off <a hr") != ""


def test_pages_keep_their_whole_article(spark, tables):
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    rows = page_texts(spark, tables).collect()
    assert len(rows) == len(pages)
    for r in rows:
        html = pages[r["page_id"]]
        article = html[html.index("<article>"):html.index("</article>")]
        assert r["text"].count("\n") + 1 >= article.count("</p>") and r["n_chars"] == len(r["text"])
        assert "©" not in r["text"]


def test_a_column_named_like_the_text_is_replaced(spark):
    pages = spark.createDataFrame([("old", "<p>new")], "Text string, html string")
    assert [tuple(r) for r in extract_text(pages).collect()] == [("new",)]


def test_odd_rows(spark):
    rows = [(1, None, "k"), (1, "", "k"), (None, "<p></p>", "k"), (2, "<p>x", None), (2, "<p>x", None)]
    found = extract_text(spark.createDataFrame(rows, "page_id int, html string, tags string"))
    assert sorted((r["text"], str(r["tags"])) for r in found.collect()) == [("", "k"), ("", "k"), ("", "k"), ("x", "None"), ("x", "None")]
    assert extract_text(spark.createDataFrame([], "page_id int, html string")).count() == 0
