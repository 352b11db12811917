from playlake.llm.page_text import main_text

# Made-up pages.
LONG = "Plenty of words make up this paragraph, so that it is dense. " * 4


def page(body):
    return f"<html><head><title>T</title><script>x('<p>')</script></head><body>{body}</body></html>"


def test_boilerplate_goes_and_all_article_blocks_stay():
    html = page(
        "<header><h1>Site</h1></header><nav><ul><li><a href='/'>Home</a></li></ul></nav><div class='cookie-notice'>We use "
        f"cookies</div><main><article><h1>Title &amp; more</h1><p>{LONG}<p>Short.</p><ul><li>One<li>Two</ul></article>"
        "<section class='comments'><p>I disagree with every word of this long and winding reader comment.</p></section></main>"
        "<aside>Also read</aside><form><p>Sign up</p></form><footer>&copy; us</footer>"
    )
    assert main_text(html) == f"Title & more\n{LONG.strip()}\nShort.\nOne\nTwo"


def test_sections_beside_the_densest_one_stay():
    html = page(f"<main><section><h2>A</h2><p>{LONG}</p><p>{LONG}</p></section><section><h2>B</h2><p>{LONG}</p></section></main>")
    assert main_text(html).count(LONG.strip()) == 3
    assert main_text(html).split("\n")[3] == "B"


def test_white_space_and_inline_tags():
    assert main_text("<p>a <b>b</b>c\n\t d<br>e&nbsp;f</p>") == "a bc d e f"


def test_empty_broken_and_deep_pages():
    assert main_text(None) == main_text("") == main_text("<p> </p>") == main_text("<nav>x</nav>") == ""
    assert main_text("just text") == "just text"
    assert main_text("<div>" * 5000 + "deep" + "</div>" * 5000) == "deep"
    assert main_text("<article><p>open <i>ended") == "open ended"


def test_a_head_without_end_tag_ends_where_the_body_begins():
    body = f"<article><p>{LONG}</p></article>"
    for start in ("<body>", "", "<noscript><img src=x></noscript>", "<noscript><p>Off<body>"):
        assert main_text(f"<!doctype html><html><head><meta charset=utf-8><title>T</title>{start}{body}") == LONG.strip()
    assert main_text("<head><title>T</title>bare text") == "bare text"


def test_forms_and_named_wrappers_around_the_article_stay():
    form = "<form id='aspnetForm'><input type=hidden><div class='menu'>Menu</div><div><h1>A</h1><p>{0}</p><p>{0}</p></div></form>"
    assert main_text(page(form.format(LONG))) == f"A\n{LONG.strip()}\n{LONG.strip()}"
    comments = f"<div id='comments'><article class='comment'><p>I disagree. {LONG * 3}</p></article></div>"
    related = "<div class='related'><article><p>Another story in a few words.</p></article></div>"
    for wrap in ("<div class='content-sidebar-wrap'>{}</div>", "<div class='sidebar'><main>{}</main></div>", "{}"):
        html = page(wrap.format(f"<article class='post has-comments'><p>{LONG}</p></article>{comments}{related}"))
        assert main_text(html) == LONG.strip(), wrap


def test_all_of_an_article_stays():
    parts = ["Lead in brief.", LONG.strip(), "By Ann.", "A source", "1", "2", "Related work", LONG.strip(), "Networks", LONG.strip()]
    inside = (
        f"<p>{parts[0]}</p><div><p>{LONG}</p></div><p>By Ann.</p><ul class='sources'><li><a href='x'>A source</a></li></ul>"
        f"<table><tr><td>1<td>2</table><section class='related work'><h2>Related work</h2><p>{LONG}</p></section>"
        f"<div id='ad-hoc-networks'><h2>Networks</h2><p>{LONG}</p></div>"
    )
    boxes = (
        "<div class='ad'>Buy these shoes now.</div><div class='ad-box'>Buy more.</div><div class='related'><a href='y'>Another story</a></div>"
        "<div class='related-stories wide'><ul><li><a href='z'>And a third story</a></ul></div>"
        f"<div class='comment-list'><p>I disagree. {LONG}</p></div>"
    )
    assert main_text(page(f"<article>{inside}{boxes}</article>")) == "\n".join(parts)
    assert main_text(page(f"<div><main>{inside}{boxes}</main></div>")) == "\n".join(parts)


def test_blocks_around_the_densest_one_stay_without_an_article_element():
    html = page(f"<div id='top'><a href='/'>Home</a></div><div id='text'><p>Lead.</p><div><p>{LONG}</p><p>{LONG}</p></div><div>Note</div><p>By Ann.</p></div>")
    assert main_text(html) == "\n".join(["Lead.", LONG.strip(), LONG.strip(), "Note", "By Ann."])
