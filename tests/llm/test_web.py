"""Page archives and text extraction. All pages are made up for the tests."""

import base64
import gzip
import hashlib
import os
import tempfile

import pytest

from flotaspark.llm import html_text, warc


def digest(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def test_archive_round_trip(spark):
    rows = [(1, "http://a/", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "http://c/\r\n d", None),
            (4, "http://d/", ""), (5, "http://e/", "WARC/1.1\r\n\r\n\r\n é 😀"
             .encode("utf-16", "surrogatepass").decode("utf-16")), (5, "http://e/", "other")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = warc.write_archive(df, "page_id", "url", "html", tempfile.mkdtemp() + "/a")
    got = warc.read_archive(spark, path, files="part-*").collect()
    assert len(got) == len(rows) and not any(r.gap for r in got)
    found = sorted((r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest)
                   for r in got)
    want = []
    for key, _, html in rows:
        html = html or ""
        last = max(k for k, _, h in rows if (h or "") == html)
        want.append((f"urn:page:{key}", "response" if key == last else "revisit",
                     None if key == last else f"urn:page:{last}", len(html.encode()), digest(html)))
    assert found == sorted(want)
    assert {bytes(r.payload).decode() for r in got if r.record_type == "response"} == {
        h or "" for _, _, h in rows}


def test_small_payloads_are_not_revisits(spark):
    df = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")],
                               "page_id long, url string, html string")
    path = warc.write_archive(df, "page_id", "url", "html", tempfile.mkdtemp() + "/a", min_payload=3)
    got = {r.record_id[9:]: r.record_type for r in warc.read_archive(spark, path, files="part-*").collect()}
    assert got == {"1": "response", "2": "response", "3": "revisit", "4": "response"}


def test_gaps_are_logged_and_missing_pages_fail(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://x/{i}", f"<p>{i}</p>") for i in range(5)],
                                  "id long, url string, html string").coalesce(1)
    path = warc.write_archive(pages, "id", "url", "html", f"{tmp_path}/archive")
    (file,) = (f for f in os.listdir(path) if f.startswith("part-"))
    with open(f"{path}/{file}", "rb") as archive:
        data = archive.read()
    os.mkdir(f"{tmp_path}/damaged")
    with open(f"{tmp_path}/damaged/{file}", "wb") as archive:
        archive.write(data[:40] + b"damaged!" + data[48:])  # in the middle of the first record
    records = warc.read_archive(spark, f"{tmp_path}/damaged")
    with pytest.raises(RuntimeError, match="4 of 5"):
        warc.without_gaps(records, f"{tmp_path}/gaps", 5)
    assert spark.read.json(f"{tmp_path}/gaps").count() == 1
    assert warc.without_gaps(records, f"{tmp_path}/more", 4).count() == 4


def test_empty_archive(spark):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    path = warc.write_archive(df, "page_id", "url", "html", tempfile.mkdtemp() + "/a")
    assert warc.read_archive(spark, path, files="part-*").count() == 0


def records(n):
    return [warc.record_bytes(f"urn:page:{i}", "response", "http://a/", "2025-01-01T00:00:00Z",
                              b"page %d " % i * 40, digest(f"page {i} " * 40), None)
            for i in range(n)]


def salvaged(data):
    rows = list(warc.salvage(data))
    assert rows[0]["start"] == 0 and rows[-1]["end"] == len(data)
    return [r["record_id"][9:] if "record_id" in r else "gap" for r in rows]


def test_damaged_members_cost_only_themselves():
    members = [gzip.compress(r) for r in records(5)]
    assert salvaged(b"".join(members)) == list("01234")
    broken = bytearray(members[2])
    broken[len(broken) // 2] ^= 0xFF  # deliberately corrupted
    assert salvaged(b"".join([*members[:2], bytes(broken), *members[3:]])) == ["0", "1", "gap", "3", "4"]
    assert salvaged(b"junk" + members[0] + members[1][:60]) == ["gap", "0", "gap"]
    assert salvaged(b"".join(members[:2]) + b"\x1f\x8b\x08 no member" + members[3]) == ["0", "1", "gap", "3"]


def test_damaged_plain_records_cost_only_themselves():
    plain = records(4)
    assert salvaged(b"".join(plain)) == list("0123")
    changed = plain[1].replace(b"page 1 page", b"page 7 page")  # the digest no longer fits
    assert salvaged(plain[0] + changed + plain[2]) == ["0", "gap", "2"]
    short = plain[1].replace(b"Content-Length: ", b"Content-Length: 9")
    assert salvaged(plain[0] + short + gzip.compress(plain[2]) + plain[3]) == ["0", "gap", "2", "3"]


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header class="site-header"><a href="/">Home</a> Our site</header>
<nav><ul><li><a href="/a">A</a><li><a href="/b">B</a></ul></nav>
<div class="cookie-notice"><p>We use cookies to make this long text about our cookies.</p></div>
<article><header><h1>The  title</h1></header><script>var a = "</p>";</script>
<p>First &amp; <b>bold<br>text &lt;here&gt;.<p>Two.</p>
<aside>Read also this other story that we like.</aside><form>Mail <input name=x></form>
<div class="ad-box">Buy now</div><ul><li>Item <a href="/x">one</a></li></ul></article>
<section id="comments"><p>I really liked this article and want to say so at some length.</p></section>
<footer>&copy; us</footer></body></html>"""


def test_article_text_without_furniture():
    assert html_text.main_text(PAGE) == (
        "The title\n\nFirst & bold text <here>.\n\nTwo.\n\nItem one")


def test_wrappers_named_after_furniture_keep_the_article():
    for names in ("content has-sidebar", "site no-header", "sidebar", "page-with-menu"):
        page = f'<div class="{names}"><div class="ad-box">Buy</div><article><p>Kept text.</p></article></div>'
        assert html_text.main_text(page) == "Kept text."
    assert html_text.main_text('<div class="content has-sidebar"><p>Kept text.</p></div>') == "Kept text."
    for names in ("comments", "related-posts", "site-footer comment-list"):
        page = f'<section class="{names}"><article><p>Other text.</p></article></section>'
        assert html_text.main_text(page) == ""


def test_furniture_is_known_by_any_of_its_words():
    # Class names made up after those of common page templates.
    for name in ("reader-comments", "user-comments", "ad-300x250", "footer-content", "sidebar-content",
                 "comment-content", "cookie-message", "modal-content"):
        block = f'<div class="{name}"><p>{"Not part of the story at all. " * 9}</p></div>'
        page = f"<article><p>{'The story itself. ' * 20}</p>{{}}</article>{{}}"
        want = ("The story itself. " * 20).strip()
        assert html_text.main_text(page.format(block, "")) == want, name
        assert html_text.main_text(page.format("", block)) == want, name
    header = '<article><div class="entry-header"><h1>Title</h1></div><p>Text.</p></article>'
    assert html_text.main_text(header) == "Title\n\nText."


def test_forms_around_pages_keep_the_text():
    page = "<form id=all><header>Site</header><main><p>The text.</p><form>Your mail</form></main></form>"
    assert html_text.main_text(page) == "The text."
    assert html_text.main_text("<main><p>The text.</p><form><p>Your mail</p></form></main>") == "The text."


def test_formulas_stay_in_their_sentence():
    page = "<article><p>So <math><mi>a</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>"
    assert html_text.main_text(page) == "So a=2 holds."


def test_pages_without_article_element():
    text = "This paragraph has enough words to be told from a menu by its length alone. " * 4
    page = (f"<div><a href=1>One</a></div><div><a href=2>Two</a></div><div>{text}</div>"
            f"<p>{text}</p><div><a href=3>Next</a></div>")
    assert html_text.main_text(page) == "\n\n".join([text.strip()] * 2)


def test_odd_pages(spark):
    pages = [None, "", "<", "<p", "</article></p>", "<article>open <p>end", "<!-- x", "&#0;",
             "<article>" + "<div>" * 3000 + "deep" + "x" * 100_000]
    df = spark.createDataFrame(list(enumerate(pages)), "id int, html string")
    got = [r.text for r in html_text.extract_text(df, "html").orderBy("id").collect()]
    assert got[:2] == ["", ""] and got[5] == "open\n\nend" and got[8].startswith("deepx")
    assert None not in got
    assert html_text.extract_text(df.limit(0), "html").count() == 0
