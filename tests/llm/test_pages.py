"""Page texts on hand-made pages, and archives read back."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pyarrow.fs as fs

from ledgermatch.llm import archives, extract

#: A page made up for the tests, with every kind of part that is not the article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header class="site-header"><a href="/">Home</a> Site</header><div id="cookie-notice">We use cookies to make this
site work well for everyone who reads it today.</div><main><h1>Caf&eacute; &amp; more</h1><p>First   part with <a
href="x>y">a link</a> in<br>it.</p><ul><li>one item<li>two items</ul><!-- no --></main><aside><p>Read these other long
stories that many of our readers have liked in the past few days.</p></aside><section id="comments"><div class="comment">
<p>What a fine article, I have read all of it twice and will do so again.</p></div></section><form><label>Mail</label>
<button>Send</button></form><footer>&copy; us</footer></body></html>"""


def test_main_text_of_a_full_page():
    assert extract.main_text(PAGE) == "Café & more\n\nFirst part with a link in it.\n\none item\n\ntwo items"


def test_names_of_the_whole_page_cost_no_article():
    for tag, names in (("body", "single right-sidebar"), ("div", "has-header nav-open"), ("article", "post category-social")):
        page = PAGE.replace("<main>", f'<{tag} class="{names}">').replace("</main>", f"</{tag}>")
        assert extract.main_text(page) == extract.main_text(PAGE), names
    page = PAGE.replace("<body>", '<body class="has-comments right-sidebar cookie-notice">')
    assert extract.main_text(page) == extract.main_text(PAGE)


def test_main_text_of_odd_pages(spark):
    pages = [(1, "u", None), (2, None, ""), (3, "u", "plain text"), (4, "u", "<p>open <b>tags"), (5, "u", "<nav>menu"),
             (5, "u", "<nav>menu"), (6, "u", "<p>" + "long " * 50000)]
    rows = extract.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    got = sorted((r["page_id"], r["text"][:20], r["n_chars"]) for r in rows)
    assert got == [(1, "", 0), (2, "", 0), (3, "plain text", 10), (4, "open tags", 9), (5, "", 0), (5, "", 0),
                   (6, "long long long long ", 249999)]


def test_archives_round_trip(spark):
    pages = [(1, "http://a", "same"), (2, "http://b c\r\nX: y", "same"), (3, None, "é\r\n\r\nWARC/1.1\r\n"), (4, "u", None),
             (5, "u", ""), (6, "u", "same"), (7, "u", "x" * 3_000_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r["page_id"]: r for r in archives.archive_pages(table).collect()}
    for page, _, text in pages:
        payload = (text or "").encode()
        assert rows[page]["payload_bytes"] == len(payload)
        assert rows[page]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if rows[page]["refers_to"] is None:
            assert bytes(rows[page]["payload"]) == payload
    assert {k: r["refers_to"] for k, r in rows.items()} == {1: 6, 2: 6, 3: None, 4: 5, 5: None, 6: None, 7: None}
    assert {k for k, r in rows.items() if r["record_type"] == "revisit"} == {1, 2, 4}
    long_ones = archives.archive_pages(table, least_bytes=5).collect()
    assert all(r["refers_to"] is None for r in long_ones)


def test_every_record_is_its_own_member(spark, scratch):
    folder = str(scratch / "archives")
    pages = spark.createDataFrame([(k, f"u{k}", b"p%d" % k, None) for k in range(5)],
                                  "page_id long, url string, payload binary, refers_to long").coalesce(1)
    whole = archives.write_archives(pages, folder)
    index = archives.normalise_archives(whole, folder).orderBy("archive", "offset").collect()
    assert len(index) == 5
    data = fs.LocalFileSystem().open_input_file(index[0]["archive"]).read()
    for r in index:
        assert gzip.decompress(data[r["offset"]:r["offset"] + r["length"]]).startswith(b"WARC/1.1\r\n")


def test_empty_tables(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract.extract_main_text(none).count() == 0
    assert archives.archive_pages(none).count() == 0
