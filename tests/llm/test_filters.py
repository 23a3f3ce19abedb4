"""Page text, site lines, URL rules, personal data and quality rules on small made-up rows."""

import itertools
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from lotwise.llm.page_text import extract_pages, main_text, minimum_cut
from lotwise.llm.personal_data import base_spans, find_personal_data, spans_as_text
from lotwise.llm.quality import quality
from lotwise.llm.site_lines import all_lines, drop_site_lines
from lotwise.llm.url_filter import judge_urls, page_links

LONG = "A paragraph long enough to be the content of a page, with several words, commas and a full stop at its end."


def test_minimum_cut_has_the_least_cost():
    draw = random.Random(1)
    for _ in range(60):
        n = draw.randrange(1, 7)
        lost = [draw.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, draw.uniform(0, 2)) for a, b in itertools.combinations(range(n), 2) if draw.random() < 0.6]

        def cost(label):
            return sum(-x if x < 0 else 0 for x, on in zip(lost, label) if on) + sum(x for x, on in zip(lost, label) if x > 0 and not on) + sum(
                c for a, b, c in edges if label[a] != label[b]
            )

        assert abs(cost(minimum_cut(lost, edges)) - min(map(cost, itertools.product((False, True), repeat=n)))) < 1e-6


def test_article_is_separated_from_its_page():
    html = f"""<!DOCTYPE html><html><head><title>Title</title><style>p>a{{}}</style></head><body class="has-sidebar">
    <header><h1>Site</h1></header><nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav>
    <div class="cookie-notice">We use cookies.</div><article><h1>Head &amp; <b>line</b></h1><p>{LONG}<br>More&nbsp;of it.
    <p title="a > b">Yes.<div class="ad">Buy now</div><script>var t = "</p><p>no";</script><p>&eacute; &#8364; &lt;p&gt;</p></article>
    <section id="comments"><article><p>{LONG} says a reader.</p></article></section>
    <form><label>Mail</label><button>Send</button></form><aside>Related</aside><footer>&copy; Site</footer></body></html>"""
    assert main_text(html) == f"Head & line\n{LONG} More of it.\nYes.\né € <p>"
    plain = f"<div><a href=/>Home</a></div><div>{LONG}</div><div>Short.</div><div>{LONG}</div><div><a href=/x>Next</a></div>"
    assert main_text(plain) == f"{LONG}\nShort.\n{LONG}"


def test_odd_pages(spark):
    pages = [None, "", "  ", "<p", "a < b & c", "<!-- open <p>x", "<script>x", "<p>" + "word " * 40_000, "<b" * 2000]
    rows = spark.createDataFrame([(i, None, h, "clash") for i, h in enumerate(pages)], "page_id bigint, url string, html string, text string")
    texts = {r.page_id: r.text for r in extract_pages(rows).collect()}
    assert len(texts) == len(pages) and texts[0] == texts[1] == texts[2] == texts[5] == texts[6] == ""
    assert texts[7] == ("word " * 40_000).strip()


def test_site_lines(spark):
    rows = [(i, f"http://A.example/{i}", f"menu\nown {i}\nmenu\n" + "rare\n" * (i < 2)) for i in range(10)]
    rows += [(20, "http://b.example/", "menu\nx"), (21, None, None), (22, "no scheme", "menu")]
    got = {r.page_id: (r.text, r.n_lines, r.n_dropped) for r in drop_site_lines(spark.createDataFrame(rows, "page_id int, url string, text string")).collect()}
    assert got[0] == ("own 0\nrare", 4, 2) and got[5] == ("own 5", 3, 2)
    assert got[20] == ("menu\nx", 2, 0) and got[21] == ("", 0, 0) and got[22] == ("menu", 1, 0)


def test_url_rules_and_aliases(spark):
    rules = spark.createDataFrame([("bad.example", "/", "block"), ("bad.example", "/ok", "allow"), ("good.example", "/", "allow")], "host string, path string, action string")
    link = '<link rel="canonical" href="{}">'.format
    pages = [
        ("http://x.BAD.example/a?b/c", None), ("http://bad.example/ok/1", None), ("http://notbad.example/", None), (None, None), ("bad.example/", None),
        ("https://one.example/a", link("//bad.example/z")), ("https://two.example/b", '<meta http-equiv="refresh" content="0; url=https://one.example/a">'),
        ("https://three.example/c", link("http://bad.example/y")), ("https://good.example/d", link("https://three.example/c")),
        ("https://four.example/e", link("/e2")), ("http://bad.example", None), ("https://good.example/own", link("http://bad.example/w")),
    ]
    frame = spark.createDataFrame(pages, "url string, html string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(frame.select("url"), rules, page_links(frame)).collect()}
    assert got["http://x.BAD.example/a?b/c"] == ("x.bad.example", "/a", "bad.example/", "block")
    assert got["http://bad.example/ok/1"][2:] == ("bad.example/ok", "allow")
    assert got["http://notbad.example/"][2:] == (None, "allow") and got[None] == ("", "", None, "allow")
    assert got["bad.example/"] == ("", "", None, "allow") and got["http://bad.example"][:3] == ("bad.example", "", None)
    assert got["https://one.example/a"][2:] == got["https://two.example/b"][2:] == (None, "block")
    # An allowed alias goes before a blocked one, and an address's own rule before both.
    assert got["https://three.example/c"][3] == got["https://good.example/own"][3] == got["https://four.example/e"][3] == "allow"


def brute_spans(text):
    spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if max(map(int, m[0].split("."))) <= 255]
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = [int(d) for d in m[0] if d.isdigit()][::-1]
        if 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else d // 5 + 2 * d % 10 for i, d in enumerate(digits)) % 10 == 0:
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


def test_strict_patterns_equal_plain_ones():
    draw = random.Random(2)
    for alphabet, n in (("a.@b1 +-9(5)0%_é", 20_000), ("0123456789 -", 5_000)):
        for _ in range(n):
            text = "".join(draw.choices(alphabet, k=draw.randrange(45)))
            assert [tuple(s) for s in base_spans(text)] == brute_spans(text)
    assert base_spans("a" * 200_000 + " " + "1" * 200_000) == []


def test_trees_add_what_looks_like_personal_data(spark):
    # Invented numbers and addresses.
    draw = random.Random(4)
    digits = lambda n: "".join(draw.choices("0123456789", k=n))
    phone = lambda mark: f"+1 {digits(3)}{mark}555{mark}{digits(4)}"
    rows = [(i, f"call me at {phone(' .-'[i % 3])} or {digits(9)}x, ok") for i in range(300)]
    rows += [(1000, "call me at +1 212/555/1234 or not"), (1001, None), (1002, ""), (1002, "no data")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string"))
    got = {r.doc_id: r for r in found.select("doc_id", "spans", spans_as_text(found["spans"]).alias("all")).collect()}
    assert all([s.kind for s in got[i].spans] == ["phone"] and got[i].spans[0].base for i in range(300))
    assert got[1000]["all"] == "phone:11:26" and not got[1000].spans[0].base
    assert got[1001].spans == got[1002].spans == []


def test_loose_forms_are_found_among_look_alikes(spark):
    # Invented people, numbers and orders.
    draw = random.Random(8)
    digits = lambda n: "".join(draw.choices("0123456789", k=n))
    strict = lambda i: f"write to name{i}@site{i % 7}.example.com or phone +1 {digits(3)} 555 {digits(4)}, server 10.{i % 250}.7.{i % 199}"
    rows = [(i, strict(i)) for i in range(300)]
    rows += [(1000 + i, f"order {digits(3)}-{digits(5)}-{digits(7)}x of 2024-01-{10 + i % 20}, see me @ home. Later") for i in range(300)]
    rows += [(2000, "write to Jane.Doe (AT) shop (dot) example (dot) com"), (2001, "or phone 1 212 555 1234, thanks"), (2002, "Jane( at )shop.example.com")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string"))
    got = {r.doc_id: [(s.kind, s.base) for s in r.spans] for r in found.collect()}
    assert all(got[i] == [("email", True), ("ip", True), ("phone", True)] for i in range(300))
    assert not any(got[1000 + i] for i in range(300))
    assert got[2000] == [("email", False)] and got[2001] == [("phone", False)] and got[2002] == [("email", False)]


def test_few_documents_among_many_teach_the_trees(spark):
    # Invented phone numbers.
    number, teaches = F.lpad(F.col("doc_id").cast("string"), 4, "0"), F.pmod(F.xxhash64("doc_id"), F.lit(3)) != 0
    text = F.when((F.col("doc_id") < 300) & teaches, F.concat(F.lit("call me at +1 212 555 "), number, F.lit(" or not"))).otherwise("no data")
    docs = spark.range(60_000).withColumnRenamed("id", "doc_id").withColumn("text", text)
    loose = spark.createDataFrame([(-1, "call me at +1 212/555/1234 or not")], "doc_id bigint, text string")
    spans = find_personal_data(docs.unionByName(loose)).where("doc_id = -1").first().spans
    assert [(s.kind, s.base) for s in spans] == [("phone", False)]


def test_quality_counts_and_verdicts(spark):
    draw = random.Random(6)
    common = "the of and to in is that for it was".split()
    prose = lambda n: " ".join(draw.choice(common) if draw.random() < 0.4 else "".join(draw.choices("abcdefgh", k=6)) for _ in range(n)) + "."
    texts = [prose(200) for _ in range(60)] + [None, "", "a b\n\n a b\na b\n", "x y z " * 40, " ".join(f"{w}$%&#*" for w in prose(200).upper().split())]
    rows = [(i, t, None if i % 9 == 0 else "en", 1) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in quality(spark.createDataFrame(rows, "doc_id int, text string, lang string, n_words int")).collect()}
    assert all(got[i].kept for i in range(60))
    assert got[60][1:7] == (0, 0, 0, 0, 0, True) and got[61][1:7] == (0, 0, 0, 0, 0, True)
    assert got[62][1:7] == (6, 6, 0, 1, 6, True) and got[63].n_repeat_words == 120 and got[63].base_failed
    assert not got[64].base_failed and not got[64].kept and got[64].n_symbols >= 800


def test_odd_text_under_its_own_label_is_no_reference(spark):
    draw = random.Random(7)
    common = "the of and to in is that for it was".split()
    prose = lambda: " ".join(draw.choice(common) if draw.random() < 0.4 else "".join(draw.choices("abcdefgh", k=6)) for _ in range(200)) + "."
    # Made-up junk, once under a rare language, once without any and once under the usual one.
    junk = lambda: " ".join(f"{w}$%&#*" for w in prose().upper().split())
    rows = [(i, prose(), "en") for i in range(40)] + [(100, junk(), "zz"), (101, junk(), None), (102, junk(), "en"), (103, prose(), "yy")]
    kept = {r.doc_id: r.kept for r in quality(spark.createDataFrame(rows, "doc_id int, text string, lang string")).collect()}
    assert all(kept[i] for i in range(40)) and kept[103]
    assert not kept[100] and not kept[101] and not kept[102]


def test_elements_without_end_tags_hide_no_text():
    assert main_text(f"<head><title>T</title><meta name=a><script>'<p>no'</script><body><p>{LONG}") == LONG
    assert main_text(f"<article><p>{LONG}</p><svg width=1 /><p>{LONG}</p><svg><text>no</text></svg><iframe><p>{LONG}</article>") == "\n".join([LONG] * 3)


def test_small_sites_lose_their_repeated_lines(spark):
    rows = [(1, "http://a.example/1", "menu\none"), (2, "http://a.example/2", "menu\ntwo"), (3, "http://b.example/", "menu\nthree")]
    got = {r.page_id: r.text for r in drop_site_lines(spark.createDataFrame(rows, "page_id int, url string, text string")).collect()}
    assert got == {1: "one", 2: "two", 3: "menu\nthree"}


def test_relative_and_repeated_links(spark):
    link = '<link rel="canonical" href="{}">'.format
    html = "".join(map(link, ["page2.html", "../a", "?id=3", "/x/./y/..", "mailto:me", "go?to=http://b.example/"])) + '<meta http-equiv=refresh content="0; url=next">'
    rows = spark.createDataFrame([("http://a.example/d/e/f?q", html), ("http://c.example", link("z"))], "url string, html string")
    site = "http://a.example"
    assert {r.target for r in page_links(rows).collect()} == {
        f"{site}/d/e/page2.html", f"{site}/d/a", f"{site}/d/e/f?id=3", f"{site}/x/", f"{site}/d/e/go?to=http://b.example/", f"{site}/d/e/next", "http://c.example/z",
    }


@pytest.mark.parametrize("name", ["site has-sidebar", "no-sidebar", "content-with-comments", "is-menu-open layout"])
def test_articles_in_named_wrappers_stay(name):
    article = "<p>" + "A long enough paragraph of an article that readers came for. " * 3 + "</p>"
    page = f'<body><div class="{name}"><div class="sidebar-left"><p>Links of the site</p></div>{article * 2}</div></body>'
    text = main_text(page)
    assert text.count("readers came for") == 6 and "Links" not in text


def test_unclosed_elements_take_linear_time():
    page = "<p>Start of the text that stays here.</p>" + "<svg width='1'>" * 40_000 + "</div>" * 40_000
    started = time.process_time()
    assert "Start of the text" in all_lines(page)
    assert time.process_time() - started < 5


def test_copies_of_a_page_keep_their_lines(spark):
    rows = [(1, "http://a.org/1", "menu\nan article"), (2, "http://a.org/2", "menu\nan article"), (3, "http://a.org/3", "menu\nanother one")]
    got = {r.page_id: r.text for r in drop_site_lines(spark.createDataFrame(rows, "page_id bigint, url string, text string"), ratio=0.6).collect()}
    assert got == {1: "an article", 2: "an article", 3: "another one"}
