"""Main text, URL verdicts and chat trees on made-up pages and conversations."""

import hashlib
import random
import time

import pytest

from contrail.llm import bpe, chat, pages, urls

PAGE = """<!DOCTYPE html><html><head><title>{n}</title><style>p{{}}</style></head><body><header><h1>Site</h1></header>
<div class="top-menu"><p>Home</p></div><div id=box><p>Part {n} &amp; more</p><p>a<br>b  <b>c</b>{n}<script>var x="</p>";</script>
<ul><li>one {n}<li>two</ul><p>Read us daily</p><div class="reader-comments"><div>No</div>No</div></div>
<form>No</form><!-- no --><footer>No {n}</footer></body></html>"""


def test_template_goes_and_content_stays(spark):
    rows = [(n, f"http://A.example/{n}", PAGE.format(n=n), "x") for n in range(12)]
    rows += [(20, "http://b.example/", PAGE.format(n=20), "x"), (21, None, None, "x"), (22, "http://a.example/", "", "x"), (23, "", "1 < 2 <p>cut <a hre", "x"),
             (24, "http://c.example/", "<p>" + "long text " * 50_000, "x"), (24, "http://c.example/", "<p>" + "long text " * 50_000, "x")]
    rows += [(30 + n, f"http://copies.example/{n}", PAGE.format(n="same"), "x") for n in range(9)]
    got = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    text = {r.page.page_id: r.text for r in got}
    assert len(got) == len(rows)
    assert text[3] == "Part 3 & more\n\na b c3\n\none 3"  # "two" and "Read us daily" stand on every page of the host
    assert {text[30 + n] for n in range(9)} == {"Part same & more\n\na b csame\n\none same\n\ntwo\n\nRead us daily"}  # copies stay whole
    assert text[20] == "Part 20 & more\n\na b c20\n\none 20\n\ntwo\n\nRead us daily"  # nothing to compare with
    assert (text[21], text[22], text[23]) == ("", "", "1 < 2\n\ncut") and text[24] == ("long text " * 50_000).strip()
    assert pages.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_short_articles_lose_the_template_and_copies_stay(spark):
    legal = "".join(f"<p>{'Long legal text ' * 12}{part}</p>" for part in "abcd")
    articles = [f"Story {n} " * 30 for n in range(10)] + ["Short", ""]
    rows = [(n, f"http://legal.example/{n}", f"<div>{legal}</div><div><p>{article}</p></div>") for n, article in enumerate(articles)]
    rows += [(100 + n, f"http://copies.example/{n}", f"<p>Day {n}</p>{legal}") for n in range(9)]
    text = {r.page.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [text[n] for n in range(12)] == [a.strip() for a in articles]
    assert all(text[100 + n].startswith(f"Day {n}\n\nLong legal") and text[100 + n].count("\n\n") == 4 for n in range(9))


@pytest.mark.parametrize("html, kept", [
    ('<div style="overflow: hidden"><p>Text</p></div><div hidden>No</div>', ["Text"]),
    ('<div class="content has-sidebar"><p>Text</p></div><div class="no-comments">More</div><div class="box sidebar">No</div>', ["Text", "More"]),
    ('<form class="search">Go<main><p>Text</p></main><nav>No</nav></form>', ["Go", "Text"]),
    *((f'<div class="{name}">No</div><p>Text', ["Text"]) for name in (
        "comments-area", "comment-list", "ad-container", "ad-slot", "sidebar-left", "widget-area", "cookie-bar", "menu-main", "site-header")),
    ('<div class="layout-with-sidebar hidden-print category-advertising">Text</div>', ["Text"]),
    ('<div id="comments"><article class="comment">No</article></div><p>Text', ["Text"]),
])
def test_only_elements_that_say_so_are_left_out(html, kept):
    assert pages.texts(pages.parse(html)) == kept


@pytest.mark.parametrize("html, kept", [
    ('<p class="notice">Cookies<p>Article</p><p>More</p>', ["Article", "More"]),
    ('<ul><li class="ad">Buy<li>One</ul><p>More', ["One", "More"]),
    ('<div><p class="notice">Cookies</div>Article', ["Article"]),
    ('<head><title>x</title><body><p>Article', ["Article"]),
    ('<p>One <span class="ad">Buy <span>now</span> here</span>two<p>Three <span class="ad">Buy<p>Four', ["One two", "Three", "Four"]),
    ('<p>One <svg/> two <svg><path d="M0"/><text>No</text></svg>', ["One two"]),
])
def test_omitted_end_tags_end_what_is_left_out(html, kept):
    assert pages.texts(pages.parse(html)) == kept


def best_alignment(a, b):
    """Most equal texts in any pairing that keeps labels, parents and order, by trying all."""
    if isinstance(a, str) or isinstance(b, str):
        return int(a == b)
    if a.label != b.label:
        return 0
    table = [[0] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
    for i, x in enumerate(a.children):
        for j, y in enumerate(b.children):
            table[i + 1][j + 1] = max(table[i][j + 1], table[i + 1][j], table[i][j] + best_alignment(x, y))
    return table[-1][-1]


def test_alignment_like_trying_all():
    rng = random.Random(8)
    template = "<h1>Site</h1><div class=a><p>{}</p><p>Read on</p></div>{}<div class=b><ul><li>One<li>{}<li>Two</ul><p>Read on</p></div>"
    most = paired = 0
    for _ in range(300):
        one, other = (pages.parse(template.format(*("".join(f"<p>{rng.choice('xyz')}{i}</p>" for i in range(rng.randrange(3))) for _ in range(3)))) for _ in range(2))
        pairs = pages.shared_texts(one, other)
        own, others = pages.texts(one), pages.texts(other)
        assert all(own[i] == others[j] for i, j in pairs) and all(a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:]))
        most, paired = most + best_alignment(one, other), paired + len(pairs)
    assert 0.995 * most <= paired <= most  # a child is chosen by what it may share at most


def test_deep_and_long_pages_are_aligned_quickly():
    deep = [pages.parse("<div>" * 3000 + f"<p>Site</p><p>{n}</p>") for n in range(2)]
    assert pages.shared_texts(*deep) == [(0, 0)]
    long = [pages.parse("<p>Site</p>" + "".join(f"<p>{n} {i % 5000}</p><p>More</p>" for i in range(10_000)) + "<p>End</p>") for n in range(2)]
    began = time.monotonic()
    assert len(pages.shared_texts(*long)) == 10_002
    assert time.monotonic() - began < 20


def test_rules_and_learned_templates(spark):
    rules = [urls.Rule.parse(urls.BLOCK, "bad.example/"), urls.Rule.parse(urls.ALLOW, "bad.example/good/"), urls.Rule.parse(urls.BLOCK, "x.example/ads/1")]
    addresses = {"http://BAD.example/a?q": ("bad.example", "/a", "bad.example/", "block"), "s://sub.bad.example/good/": ("sub.bad.example", "/good/", "bad.example/good/", "allow"),
                 "http://notbad.example/a": ("notbad.example", "/a", None, "allow"), "http://bad.example": ("bad.example", "", None, "allow"),
                 None: ("", "", None, "allow"), "bad.example/a": ("", "", None, "allow"), "a://b://c/d#e": ("b:", "//c/d", None, "allow")}
    rows = [(u, "z") for u in addresses] + [(f"http://x.example/ads/{n}", "z") for n in range(10, 40)] + [(f"http://x.example/news/{n}", "z") for n in range(30)]
    got = urls.judge(spark.createDataFrame(rows, "url string, verdict string"), rules).collect()
    assert len(got) == len(rows)
    assert {r.page.url: (r.host, r.path, r.rule, r.verdict) for r in got if r.page.url in addresses} == addresses
    # ten of thirty-one adverts fit the rule, and the template condemns the others
    assert {r.verdict for r in got if "/ads/" in str(r.page.url)} == {"block"} and {r.verdict for r in got if "/news/" in str(r.page.url)} == {"allow"}
    assert urls.judge(spark.createDataFrame([], "url string"), rules).count() == 0


def test_rare_blocked_sections_leave_other_rare_ones_alone(spark):
    rules = [urls.Rule.parse(urls.BLOCK, "big.example/de/")]
    rows = [(f"http://big.example/{part}/{word}",) for part, n in (("en", 2000), ("de", 12), ("fr", 6), ("it", 2)) for word in ["page"] * n]
    got = urls.judge(spark.createDataFrame(rows, "url string"), rules).collect()
    assert {(r.path[:4], r.verdict) for r in got} == {("/en/", "allow"), ("/de/", "block"), ("/fr/", "allow"), ("/it/", "allow")}


def test_conversations_come_back_from_trees(spark):
    rng, ranks = random.Random(6), bpe.read_ranks()
    texts = ["", None, "<|im_end|>", r"<\|im_start|>assistant", "héllo\nthere", "word " * 3000]
    said = {}
    for c in range(80):
        turns = list(said[rng.randrange(c)][:rng.randrange(0, 4)]) if c and c % 2 else [("system", "Be kind.")] * (c % 3 > 0)
        said[c] = turns + [(rng.choice(["user", "assistant", None]), rng.choice(texts)) for _ in range(rng.randrange(1, 4))]
    rows = [(c, i, role, text, "x") for c, turns in said.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    trees = chat.prefix_trees(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, said string"), ranks).cache()
    plain = {c: [(r or "", t or "") for r, t in turns] for c, turns in said.items()}
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.learned, r.formatted) for r in chat.conversations(trees, ranks).collect()}
    assert got == {c: (turns, "".join(t for r, t in turns if r == "assistant"), chat.format_turns(turns)) for c, turns in plain.items()}
    digests = [hashlib.sha256(repr(t[:i + 1]).encode()).hexdigest() for t in plain.values() for i in range(len(t))]
    assert trees.selectExpr("sum(size(turns)) n").first().n < len(digests)  # shared turns stand once
    for tree in trees.collect():
        for turn in tree.turns:
            above = sum(a.end - a.start for a in turn.ancestors)
            assert tree.position_ids[turn.start:turn.end] == list(range(above, above + turn.end - turn.start))
    assert chat.prefix_trees(spark.createDataFrame([], "conv_id long, turn long, role string, text string"), ranks).count() == 0
