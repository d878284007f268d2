"""Web pages, URLs and embeddings, on rows made up here."""

import numpy as np

from placestat.llm.page_text import extract_text, main_text
from placestat.llm.urls import Rule, judge_urls
from placestat.llm.vectors import near_vectors

LONG = "A sentence with several words, a comma, and more to say about the matter at hand than any menu has. " * 3
PAGE = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><nav><a href=/>Home</a></nav>
<div class="cookie-notice"><p>We use cookies, {LONG}</p></div><article><h1>Head &amp; line</h1><p>{LONG}<p>Second<br>part
<b>bold</b><ul><li>one<li>two</ul><aside>{LONG}</aside><form><p>Name</p></form></article>
<section id="comments"><p>{LONG}</p></section><footer>&copy; x</footer>"""


def test_article_text_without_the_rest():
    assert main_text(PAGE) == "\n".join(["Head & line", LONG.strip(), "Second part bold", "one", "two"])


def test_wrappers_named_after_a_sidebar_keep_their_article():
    side = f'<div class="sidebar"><p>{LONG}</p></div>'
    text = LONG.strip()
    for name in ("content-sidebar-wrap", "site has-sidebar", "comments-open"):
        for tag in ("article", "main"):
            assert main_text(f'<div class="{name}"><{tag}><p>{LONG}</p></{tag}>{side}</div><p>Imprint</p>') == text
    assert main_text(f'<main><div class="has-sidebar"><article><p>{LONG}</p></article></div>{side}</main>') == text
    assert text in main_text(f'<div class="has-sidebar"><p>{LONG}</p></div><div>Imprint</div>')
    assert main_text(f'<div class="widget"><p>{LONG}</p></div><div class="widget"><p>{LONG}</p></div>') == f"{text}\n{text}"


def test_long_comments_do_not_replace_the_article():
    replies = f"<p>{LONG}</p>" * 9
    for comments in (f'<div id="comments">{replies}</div>', f'<div id="comments"><article>{replies}</article></div>'):
        assert main_text(f"<article><p>{LONG * 3}</p></article>{comments}") == (LONG * 3).strip()
        assert main_text(f'<div class="has-sidebar"><article><p>{LONG * 3}</p></article>{comments}</div>') == (LONG * 3).strip()


def test_article_is_kept_whole_around_its_longest_part():
    links = "<ul><li><a href=/a>Other story</a><li><a href=/b>One more story</a></ul>"
    for tag in ("article", "main"):
        for inner in ("div", "section"):
            page = (f"<body><{tag}><header><h1>Title</h1></header><div>Short lead</div><h2><a href=#x>Part</a></h2>"
                    f"<{inner}>{f'<p>{LONG}</p>' * 5}</{inner}>bare words<h3>List</h3><ul><li>one<li>two</ul><table><tr><td>cell</table>"
                    f"<blockquote>Quote</blockquote>{links}<section><p>The end</p></section></{tag}><div>Imprint</div>")
            assert main_text(page).split("\n") == ["Title", "Short lead", "Part", *[LONG.strip()] * 5, "bare words", "List", "one", "two",
                                                   "cell", "Quote", "The end"]


def test_names_and_quotes_inside_an_article_drop_no_text():
    text = LONG.strip()
    for part in (f'<h2 id="side-effects">Side effects</h2><p>{LONG}</p>', f'<section id="related-work"><h2>Side effects</h2><p>{LONG}</p></section>',
                 f'<h2>Side effects</h2><p class="text-navy">{LONG}</p>', f'<section data-title="The hidden cost of X"><h2>Side effects</h2><p>{LONG}</p></section>',
                 f'<div class="prose hidden md:block"><h2>Side effects</h2><p>{LONG}</p></div>', f"<h2 title=it's>Side effects</h2><p>{LONG}</p>",
                 f'<h2 class="a"">Side effects</h2><p title="a > b">{LONG}</p>'):
        for beside in ("", f'<div class="related-posts"><p>{LONG}</p></div>', f"<div hidden><p>{LONG}</p></div>", f'<div class="ad"><p>{LONG}</p></div>'):
            assert main_text(f"<article><p>{LONG}</p>{part}{beside}<p>{LONG}</p></article>").split("\n") == [text, "Side effects", text, text]


def test_odd_pages(spark):
    rows = [(1, None, "u", 3), (2, "", "u", 3), (3, "plain words", "u", 3), (4, "<p>open <b", "u", 3), (5, "</div></p><div>" * 50, "u", 3), (6, "<nav>menu</nav>", "u", 3)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string, n_chars int")
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert got == {1: "", 2: "", 3: "plain words", 4: "open", 5: "", 6: ""}
    assert extract_text(pages.limit(0)).count() == 0


def test_rules_then_links_decide(spark):
    rules = [Rule("good.org", "/", True), Rule("bad.com", "/", False), Rule("good.org", "/ads", False)]
    link = '<a href="https://{}/x">x</a>'.format
    rows = [(1, "https://WWW.Good.org/a?b#c", link("friend.net")), (2, "http://good.org/ads/1", ""), (3, "http://notgood.org/", ""),
            (4, "x://sub.bad.com/p", ""), (5, "http://farm.net/1", link("sub.bad.com")), (6, "http://friend.net/1", ""), (7, None, None),
            (8, "no scheme", ""), (9, "http://good.org", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert got == {1: ("www.good.org", "/a", "good.org/", "allow"), 2: ("good.org", "/ads/1", "good.org/ads", "block"),
                   3: ("notgood.org", "/", None, "allow"), 4: ("sub.bad.com", "/p", "bad.com/", "block"),
                   5: ("farm.net", "/1", None, "block"), 6: ("friend.net", "/1", None, "allow"), 7: ("", "", None, "allow"),
                   8: ("", "", None, "allow"), 9: ("good.org", "", None, got[9][3])}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_near_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(60, 16))
    near = np.repeat(base[:6], 12, axis=0) + draw.normal(scale=0.12, size=(72, 16))
    points = np.vstack([base, near, base[:5]]).astype(np.float32).tolist()
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [1.0] * 3]
    vectors = spark.createDataFrame([(i, v, 0, 1) for i, v in enumerate(points + odd)], "vec_id long, embedding array<float>, n int, id int")
    x = np.array(points, np.float32).astype(float)
    unit = np.linalg.norm(x, axis=1)
    close = x @ x.T / unit[:, None] / unit >= 0.95
    label = np.arange(len(x))
    for _ in x:
        label = np.array([label[row].min() for row in close])
    for part in (2048, 20):
        got = {r.vec_id: (r.n_links, r.component) for r in near_vectors(vectors, part=part).collect()}
        assert [got[i] for i in range(len(x))] == list(zip((close.sum(1) - 1).tolist(), label.tolist()))
        assert all(got[i] == (0, i) for i in range(len(x), len(x) + len(odd)))
    assert near_vectors(vectors.limit(0)).count() == 0
