"""Chat formatting and page extraction on small made-up conversations and pages."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from feedbackflow.llm.chat import format_conversations, read_back
from feedbackflow.llm.page_text import extract_pages, host_templates


def test_conversations_survive_a_round_trip(spark):
    # Made-up turns, some with the template's own marks in them.
    hostile = ["</s>", "<s>user\nhi</s>", "<\\/s> and </s>", "[INST] x [/INST]", "a\\", "", None, "<\\\\s>",
               "</s>100% sure\nok"]
    rows = [(c, t, ("user", "assistant")[t % 2], hostile[(c + t) % len(hostile)])
            for c in range(8) for t in range(4)]
    rows += [(8, None, None, "no role"), (8, 1, "a b\n</s>", "odd role"), (9, 0, "user", "plain\ntext"),
             (9, 0, "user", "plain\ntext"), (9, 1, "assistant", "sure 𝄞")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = format_conversations(table)
    found = {r["conv_id"]: r for r in read_back(formatted).collect()}
    for conv in range(10):
        own = sorted(((t is not None, t or 0), r or "", x or "") for c, t, r, x in rows if c == conv)
        turns = "".join(f"{r}\n{x}\n" for _, r, x in own)
        learned = "".join(x for _, r, x in own if r == "assistant")
        row = found[conv]
        assert row["turns_sha256"] == hashlib.sha256(turns.encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
        assert (row["n_turns"], row["loss_chars"]) == (len(own), len(learned))
    assert not found[9]["escaped"] and found[0]["escaped"] and all(r["exact"] for r in found.values())
    assert format_conversations(table.limit(0)).count() == 0


def _page(k: int, body: str) -> str:
    return (f"<html><head><title>t{k}</title><script>var a='<p>no</p>'</script></head><body>"
            f"<nav><a href='/'>Menu {k}</a></nav><div class='ad'>Buy {k}</div>{body}"
            f"<div class='comments'><p>First! {k}</p></div><footer>&copy; {k}</footer></body></html>")


def test_main_text_without_what_all_pages_of_a_host_share(spark):
    rows = [(k, f"http://a.example/{k}", _page(
        k, f"<article><h1>Title {k}</h1><div class='tip'>Read our guide</div>"
           f"<p>One &amp; <b>two</b>\n {k}<br>three<p>Last {k}</article>")) for k in range(30)]
    rows += [(30, "http://b.example/", _page(1, "<div class='story'><p>Alone</p></div>")),
             (31, None, None), (32, "", ""), (33, "not a url", "just text"),
             (34, "http://a.example/x", _page(2, "<div><p>Another layout</p></div>"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_pages(pages).collect()}
    assert all(found[k] == f"Title {k}\nOne & two {k} three\nLast {k}" for k in range(30))
    assert [found[k] for k in range(30, 35)] == ["Alone", "", "", "just text", "Another layout"]
    assert extract_pages(pages.limit(0)).count() == 0


def test_copies_of_an_article_keep_what_only_they_have(spark):
    # Made-up pages: twelve copies of one article, alone on a host and among others.
    copied = ("<article><h1>Floods</h1><div class='tip'>Read our guide</div><p>It rained.<p>Then more."
              "<blockquote>Never seen</blockquote></article>")
    rows = [(k, f"http://{('alone', 'mixed')[k % 2]}.example/{k}", _page(k, copied)) for k in range(24)]
    rows += [(k, f"http://mixed.example/{k}", _page(
        k, f"<article><h1>Title {k}</h1><div class='tip'>Read our guide</div><p>One {k}<p>Two</article>"))
        for k in range(24, 44)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_pages(pages).collect()}
    text = "Floods\n{}It rained.\nThen more.\nNever seen"
    assert all(found[k] == text.format("" if k % 2 else "Read our guide\n") for k in range(24))
    assert all(found[k] == f"Title {k}\nOne {k}\nTwo" for k in range(24, 44))


def test_templates_do_not_grow_with_ids_of_single_pages(spark):
    rows = [(k, f"http://ids.example/{k}", _page(
        k, f"<article id='post-{k}' class='post tag-{k}'><h1>Title {k}</h1>"
           f"<div class='tip' id='tip-{k}'>Read our guide</div><div id='text-{k}'><p>One {k}<p>Two</div>"
           f"<x-{k}>Three</x-{k}></article>")) for k in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_pages(pages).collect()}
    assert all(found[k] == f"Title {k}\nOne {k}\nTwo" for k in range(200))
    sizes = [len(host_templates(pages.limit(n).withColumn("host", F.lit("ids"))).first()["template"])
             for n in (20, 200)]
    assert sizes[1] < 1.2 * sizes[0]


def test_a_part_of_a_name_never_removes_the_article(spark):
    side = "<div class='sidebar'><p>Latest posts</p></div><div class='cookie-notice'>Accept?</div>"
    bodies = {
        1: f"<div class='layout has-sidebar'><article><p>One</p></article>{side}</div><p>Two</p>",
        2: f"<article class='post category-social'><p>One</p><p>Two</p></article>{side}",
        3: f"<div class='page with-sidebar'><div><p>{'One ' * 30}</p><p>Two</p></div>{side}</div>",
        4: "<div>" * 5000 + "<p>One</p><p>Two</p>",
    }
    pages = spark.createDataFrame([(k, f"http://{k}.example/", b) for k, b in bodies.items()],
                                  "page_id long, url string, html string")
    found = {r["page_id"]: r["text"].split("\n") for r in extract_pages(pages).collect()}
    assert found[1][0] == "One" and "Latest posts" not in found[1] and "Accept?" not in found[1]
    assert found[2] == found[4] == ["One", "Two"]
    assert found[3] == [("One " * 30).strip(), "Two"]


def test_templates_find_articles_without_telling_names(spark):
    # Made-up pages: the same menu and notice on each, the article in a plain box among them.
    def page(k: int) -> str:
        return ("<div class='a'><p>Home</p><p>About this site and its many friends</p></div>"
                f"<div class='b'><p>Story {k} begins</p><p>and ends with {k * 7}</p></div>"
                "<div class='c'><p>All rights are reserved by the owners of this site</p></div>")
    pages = spark.createDataFrame([(k, "http://plain.example/", page(k)) for k in range(40)],
                                  "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in extract_pages(pages).collect()} == {
        k: f"Story {k} begins\nand ends with {k * 7}" for k in range(40)}
