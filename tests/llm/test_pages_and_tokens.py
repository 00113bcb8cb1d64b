"""Page text, token counts and revisits on small made-up inputs."""

import os
import time
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

from ludometrics.llm.html_text import extract_text, page_lines, shared_lines
from ludometrics.llm.revisits import canonical_url, resolve_revisits, with_payloads
from ludometrics.llm.token_counts import Vocabulary, read_vocabulary, with_token_counts

from .samples import frame, odd_rows


def test_article_without_furniture(spark):
    page = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body><header>Site</header>
      <nav><ul><li>Menu</li></ul></nav><article><h1>Caf&eacute; &amp;  bar</h1><p>One <b>bold</b>
      word<br>next<p>Unclosed &lt;tag&gt;<div class="ad-box ad">Buy</div><form>Sign</form><section id="comments"><p>First!</p></section>
      <script>var a = "</p>";</script></article><aside>Side</aside><footer>&copy;</footer></body></html>"""
    rows = [(1, "http://a.example/x", page), (2, None, None), (3, "http://a.example/y", ""), (None, "not a url", "plain text")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    found = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert found == {1: "Café & bar\n\nOne bold word next\n\nUnclosed <tag>", 2: "", 3: "", None: "plain text"}
    assert extract_text(pages.where("page_id = 99")).collect() == []


def test_elements_without_end_tag():
    def article(page):
        return [line for line, own in zip(*page_lines(page), strict=True) if own]

    assert article('<article><p>One<p class="ad">Buy<p>Two<p>Three</article><p>after') == ["One", "Two", "Three"]
    items = '<main><ul><li class="share">Share<li>Point A<ul><li class=ad>x</ul><li>Point B</ul><p>End</main>'
    assert article(items) == ["Point A", "Point B", "End"]
    assert article('<main><div><span class="promo">Buy</div>Kept<table><tr><td class="ad">x<td>y<tr><td>z</div></table>Last') == [
        "Kept", "y", "z", "Last",
    ]
    assert article('<main>a<b title="1 > 0">b</b> <i class="ad">c<i>d</i>e</i>f<!-- <p> -->g<script>if (a<b) "</p>"</script >h</main>') == ["ab fgh"]
    assert page_lines("a<!-- open > ")[0] == ["a"] and page_lines('<p>a<b x="c>d')[0] == ["ad"]


def test_broken_markup_takes_time_in_proportion():
    start = time.monotonic()
    for part in ("<a ", '<a ="> "', "<", "<!--", "<div><li></b>", "<table><i></div>", "</script ", "<p class='", "<b class=ad><b>"):
        page_lines("<script></script>" + part * (500_000 // len(part)))
        page_lines("<script>" + part * (500_000 // len(part)) + ">")
    assert time.monotonic() - start < 60


def test_pages_without_article_lose_shared_lines(spark):
    page = "<body><div>Welcome to us</div><p>Text {0}</p><p>More {0}</p><div>All rights reserved</div></body>"
    rows = [(i, f"https://b.example/{i}?q=1", page.format(i)) for i in range(6)]
    rows += [(6, "https://b.example/5/copy", page.format(5)), (6, "https://b.example/5/copy", page.format(5))]
    rows += [(7, "https://lone.example/", page.format(7)), (8, None, page.format(8))]
    whole = "Welcome to us\n\nText {0}\n\nMore {0}\n\nAll rights reserved"
    wanted = [(i, f"Text {min(i, 5)}\n\nMore {min(i, 5)}") for i in (0, 1, 2, 3, 4, 5, 6, 6)] + [(i, whole.format(i)) for i in (7, 8)]
    pages = spark.createDataFrame([(*r, "own", "own") for r in rows], "page_id int, url string, html string, text string, host string")
    for partitions in (1, 6):
        assert sorted((r.page_id, r.text) for r in extract_text(pages.repartition(partitions)).collect()) == wanted


def test_pages_with_article_are_compared_too(spark):
    page = "<body><div>Welcome to us</div><h1>Title {0}</h1><article><p>Text {0}<p>In every article</article><div>All rights reserved</div></body>"
    rows = [(i, f"https://b.example/{i}", page.format(i)) for i in range(4)] + [(4, "https://lone.example/", page.format(4))]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found == {i: f"Title {i}\n\nText {i}\n\nIn every article" for i in range(4)} | {4: "Text 4\n\nIn every article"}


def test_shared_lines_are_a_longest_common_subsequence():
    assert shared_lines(list("axbyc"), list("abc")) == {0, 2, 4}
    assert shared_lines(list("ab"), list("ba")) in ({0}, {1})
    assert shared_lines(["r"] * 5, ["r"] * 3) == {0, 1, 2}
    assert page_lines("a<b") [0] == ["a<b"]


def test_token_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer, models

    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = [("<unk>", 0.0), *vocabulary.pieces, *((f"<0x{i:02X}>", -1e9) for i in range(256))]
    model = Tokenizer(models.Unigram(pieces, 0, byte_fallback=True))
    rows = [r for r in odd_rows() if r[0] != 9] + [(12, "  two  spaces \n tabs\t☃ snow☃☃man ", "a")]
    for row in with_token_counts(frame(spark, rows), vocabulary).collect():
        text = row.text or ""
        assert row.n_tokens == (len(model.encode("▁" + text.replace(" ", "▁"), add_special_tokens=False).ids) if text else 0)


def test_ties_and_unknown_characters(spark):
    vocabulary = Vocabulary((("▁", -1.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁ab", -9.0)), by_bytes=False)
    docs = spark.createDataFrame([(1, "ab"), (2, "??a?"), (3, "")], "doc_id int, text string")
    # "ab" costs as much as "a", "b": the longer last piece wins.  Unknown neighbours are one token.
    assert [r.n_tokens for r in with_token_counts(docs, vocabulary).orderBy("doc_id").collect()] == [2, 4, 0]


def test_revisits(spark):
    def at(day, hour=0):
        return datetime(2024, 1, day, hour)

    stored = {"ETag": "x", "Content-Type": "text/html", "Date": "old"}
    rows = [
        (1, "http://www.c.example/p/", at(1), "response", "d1", stored, "first"),
        (2, "https://c.example/p?utm_source=f#top", at(5), "revisit", "d1", {"date": "new", "Content-Length": "0"}, None),
        (3, "http://c.example/p", at(6, 1), "response", "d2", {"etag": "y"}, "second"),
        (4, "http://c.example/p", at(6, 2), "revisit", None, {"ETAG": "y"}, None),
        (5, "http://c.example/p", at(7), "revisit", "d1", None, None),  # confirms an older response, not the latest
        (6, "http://c.example/other", at(7), "revisit", "d1", {}, None),
        (7, None, at(7), "revisit", "d1", {}, None),
        (8, "http://c.example/p", None, "revisit", "d1", {}, None),
        (9, "http://c.example/p", at(9), "request", "d1", {}, None),
    ]
    schema = "record_id int, url string, captured_at timestamp, kind string, digest string, headers map<string,string>, payload string"
    captures = spark.createDataFrame(rows, schema)
    found = {r.record_id: r for r in with_payloads(resolve_revisits(captures), captures).collect()}
    outcomes = {i: (r.outcome, r.refers_to, r.payload) for i, r in found.items()}
    assert outcomes == {
        2: ("resolved", 1, "first"), 4: ("resolved", 3, "second"), 5: ("changed", None, None),
        6: ("missing", None, None), 7: ("missing", None, None), 8: ("missing", None, None),
    }
    assert found[2].headers == {"etag": "x", "content-type": "text/html", "date": "new"}
    assert resolve_revisits(captures.where("false")).collect() == []


def test_canonical_url(spark):
    urls = spark.createDataFrame([("HTTP://WWW.D.example:80/A/?b=2&a=1&utm_medium=x#f",)], "url string")
    assert urls.select(canonical_url(urls.url)).first()[0] == "d.example/A?a=1&b=2"


def test_page_text_is_not_kept_on_disk(spark):
    line = "A made-up sentence that no other test has: zebra quilt."
    rows = [(i, f"http://kept.example/{i}", f"<article><p>{line}</article>{i}") for i in range(3)]
    found = extract_text(spark.createDataFrame(rows, "page_id int, url string, html string"))
    folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    assert not [f for f in folder.rglob("part-*") if line.encode() in f.read_bytes()]
    assert {r.text for r in found.collect()} >= {line + f"\n\n{i}" for i in range(3)}
