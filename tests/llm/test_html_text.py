"""Main text of small pages made up for the tests."""

from __future__ import annotations

import time

from flowsentry.llm.html_text import extracted, main_text

ARTICLE = """<h1>Title &amp; more</h1><p class="lead">First <b>bold</b>
   text<br>goes&nbsp;on.<p>Second, with a <a href="x>y">link</a>.</p><ul><li>Point</li></ul>"""
TEXT = "Title & more\nFirst bold text goes on.\nSecond, with a link.\nPoint"


def test_article_element():
    page = f"""<!DOCTYPE html><html><head><title>No</title><script>var t="</p>";</script></head><body>
    <header>Site</header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="top ad">Buy</div>
    <article><header>{ARTICLE}</header><div id="comments"><div>Me too</div> first!</div><p>End &lt;here&gt;</article>
    <aside>More</aside><footer>&copy; us</footer></body></html>"""
    assert main_text(page) == f"{TEXT}\nEnd <here>"


def test_surge_and_dive_without_article_element():
    menu = "".join(f'<li><a href="/{i}">Entry {i}</a></li>' for i in range(9))
    page = f"<body><ul>{menu}</ul><div>{ARTICLE}</div><p><a href=x>Only a link</a><p>Last words.<ul>{menu}</ul><p>Contact</body>"
    assert main_text(page) == f"{TEXT}\nOnly a link\nLast words."


def test_odd_pages(spark):
    pages = [None, "", "plain  text", "<p>cut <b", "<article><p>a < b &am", "<nav>never closed <p>x", "<p>" * 20_000 + "x", "<script>x"]
    expected = ["", "", "plain text", "cut", "a < b &am", "", "x", ""]
    assert [main_text(p) for p in pages] == expected
    rows = spark.createDataFrame([(p,) for p in pages], "html string")
    assert [r[0] for r in rows.select(extracted("html")).collect()] == expected


def test_text_around_a_list_of_links_is_kept():
    links = "".join(f'<li><a href="/{i}">Reference {i}</a></li>' for i in range(7))
    first, last = "The longer part of the text comes first. " * 4, "A shorter part follows the references."
    page = f"<body><h1>Title</h1><ul>{links}</ul><p>{first}</p><ul>{links}</ul><p>{last}</p><ul>{links}</ul><p>Contact</body>"
    assert main_text(page) == f"Title\n{first.strip()}\n{last}"


def test_end_tags_left_out():
    assert main_text("<html><head><meta charset=utf-8><title>No</title><body><p>Text") == "Text"
    assert main_text("<head><title>No</title><style>p {}</style><p>Text") == "Text"
    assert main_text("<ul><li class=share>Share <ul><li>a<li>b</ul> more<li>Point</ul><p>Text") == "Point\nText"
    assert main_text("<ul><li>Point<li class=share>Share</ul><p>Text") == "Point\nText"
    assert main_text("<dl><dt class=ad>Buy<dd>Term<dd class=ad>Buy</dl>Text") == "Term\nText"
    assert main_text("<table><tr class=ad><td>Buy<table><tr><td>now</table><tr><td class=ad>Buy<td>Cell<tr><td class=ad>Buy</table>Text") == "Cell\nText"
    assert main_text("<datalist><option class=ad>Buy<option>One</datalist>Text") == "One\nText"
    assert main_text("<article>Text<ul><li class=share>Share</ul><p class=ad>Buy</article>Around") == "Text"


def test_names_are_taken_whole():
    text = "A sentence of the article. " * 12
    for name in ("wrap has-sidebar", "layout no-comments", "header-fixed", "with-footer"):
        assert main_text(f'<body><div class="{name}"><h1>Title</h1><p>{text}</p></div></body>') == f"Title\n{text.strip()}"
    assert main_text('<article><h2 class="related-work">Work</h2><p class="notification-history">Past<div class="site-footer">No</div></article>') == "Work\nPast"


def test_what_holds_the_text_is_no_furniture():
    text = "A sentence of the article. " * 12
    assert main_text(f"<body><form action=/><nav>Menu</nav><h1>Title</h1><p>{text}</p></form></body>") == f"Title\n{text.strip()}"
    assert main_text('<div class="content sidebar"><form><article>Short</article></form></div><form>Search</form>') == "Short"
    deep = "<form><div class=banner>" * 400
    assert main_text(f"{deep}<p>{text}") == text.strip()


def test_comments_and_teasers_are_left_out():
    text = "A sentence of the article. " * 12
    reader = "<article class=comment>" + "I have much to say. " * 40 + "</article>"
    assert main_text(f"<article><p>{text}</p></article><section id=comments>{reader}</section>{reader}") == text.strip()
    cards = "".join(f"<article><h3>Next {i}</h3><p>Read this too.</p></article>" for i in range(3))
    assert main_text(f"<body><div><h1>Title</h1><p>{text}</p></div><div>{cards}</div></body>") == f"Title\n{text.strip()}"


def test_long_broken_pages_take_linear_time():
    for piece in ("<svg ", "<!--", "<a \"", "<p class='", "</svg ", "<script>", "<b", "&amp"):
        start = time.process_time()
        main_text("Text<p>" + piece * (5_000_000 // len(piece)))
        assert time.process_time() - start < 5, piece
