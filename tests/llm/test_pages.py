"""Web archives in an exact round trip, and page texts against pages whose text is known."""

import gzip
import hashlib
import os
import shutil
import time

from lamina.llm import page_text, web_archive

SCHEMA = "page_id long, url string, html string, digest string"
LONG = "<p>" + "x" * 200 + "é</p>"
# Pages made up for the test.
PAGES = [
    (1, "http://a.example/1", LONG), (2, "http://a.example/2", LONG), (3, None, "short"), (4, "http://a.example/\r\nWARC-Type: x", "short"),
    (5, "http://b.example", None), (6, "", ""), (7, "http://b.example/7", "\r\n\r\nWARC/1.1\r\n" * 20),
]


def pages(spark, rows):
    return spark.createDataFrame([(*r, "mine") for r in rows], SCHEMA)


def test_archive_round_trip(spark, scratch):
    path = scratch + "/archive"
    web_archive.write_archive(pages(spark, PAGES), path)
    got = {r.record_id: r for r in web_archive.read_records(spark, path).collect()}
    for k, _, html in PAGES:
        data = (html or "").encode()
        first = 1 if k == 2 else None
        assert (got[k].payload_bytes, got[k].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (got[k].record_type, got[k].refers_to) == ("revisit" if first else "response", first)
    assert len(got) == len(PAGES)
    assert spark.read.parquet(path + "/payloads").count() == 4


def parse(data: bytes):
    """Records of a WARC file: fields and block."""
    while data:
        head, rest = data.split(b"\r\n\r\n", 1)
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        size = int(fields[b"Content-Length"])
        assert rest[size : size + 4] == b"\r\n\r\n"
        yield fields, rest[:size]
        data = rest[size + 4 :]


def test_exported_files_hold_every_payload(spark, scratch):
    web_archive.write_archive(pages(spark, PAGES), scratch + "/archive")
    web_archive.write_warc(spark, scratch + "/archive", scratch + "/warc")
    found = {}
    for name in os.listdir(scratch + "/warc"):
        if name.endswith(".gz"):
            for fields, block in parse(gzip.open(f"{scratch}/warc/{name}").read()):
                found[int(fields[b"WARC-Record-ID"][10:-1])] = fields[b"WARC-Type"], block.split(b"\r\n\r\n", 1)[1]
    assert found == {k: (b"revisit", b"") if k == 2 else (b"response", (html or "").encode()) for k, _, html in PAGES}


def test_records_are_read_from_the_warc_files(spark, scratch):
    path = scratch + "/archive"
    web_archive.write_archive(pages(spark, PAGES), path)
    # Only the WARC files are needed to read the archive.
    os.makedirs(scratch + "/copy/warc")
    for name in os.listdir(path + "/warc"):
        if name.endswith(".gz"):
            shutil.copy(f"{path}/warc/{name}", f"{scratch}/copy/warc/{name}")
    read = lambda folder: sorted(tuple(r) for r in web_archive.read_records(spark, folder).drop("refers_to").collect())
    assert len(read(path)) == len(PAGES) and read(scratch + "/copy") == read(path)


def test_text_of_marked_and_recurring_parts(spark):
    box = "<div><h3>Read next</h3><ul><li>One</li><li>Two</li></ul></div>"
    page = (
        "<html><head><title>t</title><style>p{{}}</style></head><body><nav>Home</nav><div class='cookie-notice'>We use cookies</div>"
        "<article><h1>Title {k}</h1><p>Fish &amp; chips&nbsp;<b>num</b>ber {k}.<p>Second\n  line</p>{box}<script>x()</script>"
        "<section class='comments'><p>First!</p></section></article><footer>Imprint</footer></body></html>"
    )
    rows = [(k, f"http://Site.example/{k}", page.format(k=k, box=box)) for k in range(12)]
    rows += [(50, "http://other.example/", page.format(k=50, box=box)), (51, None, None), (52, "x", ""), (53, "x", "no <b>mark</b>up & more")]
    got = {r.page_id: r.text for r in page_text.extract_text(pages(spark, rows)).collect()}
    for k in range(12):
        assert got[k] == f"Title {k} Fish & chips number {k}. Second line"
    # Too few pages of this host show that the box is a template.
    assert got[50].endswith("Second line Read next One Two")
    assert (got[51], got[52], got[53]) == ("", "", "no markup & more")


def test_shared_text_is_no_template(spark):
    # Pages made up for the test: copies of one article, and a list that a few of many articles share.
    copy = "<article><div><p>The whole story.</p></div></article>"
    shared = "<ul><li>Flour</li><li>Salt</li></ul>"
    rows = [(k, "http://copies.example/", copy) for k in range(12)] + [(k, "http://copies.example/", f"<article><p>Other {k}</p></article>") for k in range(20, 40)]
    rows += [(k, "http://large.example/", f"<article><p>Recipe {k}</p>{shared if k < 112 else ''}</article>") for k in range(100, 200)]
    got = {r.page_id: r.text for r in page_text.extract_text(pages(spark, rows)).collect()}
    assert {got[k] for k in range(12)} == {"The whole story."}
    assert all(got[k] == f"Recipe {k} Flour Salt" for k in range(100, 112))


def test_marked_words_and_forms_hide_no_article():
    text = lambda html: " ".join(page_text.page_blocks(html)[0])
    # Pages made up for the test.
    story = "<article class='post comments-open'><h1>Title</h1><p>Story<span class='ad'>Buy</span> text</p></article>"
    for page in (
        story, f"<div class='layout has-sidebar'><div class='menu'>Home</div>{story}</div>", f"<form><input>{story}<p>Send</p></form>",
        f"<main><div class='has-sidebar'>{story}</div></main>", f"<nav>Home</nav><main class='related'>{story}</main>",
        f"<main>{story}<div id='comments'><article class='comment'>First!</article><article class='comment'>Second!</article></div></main>",
    ):
        assert text(page) == "Title Story text"
    assert text(f"<main>{story}{story}</main>") == "Title Story text Title Story text"
    assert text("<main><div class='has-sidebar'><p>Before</p><article>Story</article></div><form>Search</form></main>") == "Before Story"
    assert text("<body><form><div class='menu'>Home</div><p>Story</p></form></body>") == "Story"


def test_empty_table(spark, scratch):
    web_archive.write_archive(pages(spark, []), scratch + "/archive")
    assert web_archive.read_records(spark, scratch + "/archive").count() == 0
    assert page_text.extract_text(pages(spark, [])).count() == 0


def test_a_url_cannot_add_fields_to_its_record(spark, scratch):
    """Urls with line breaks and field names, made up for the test."""
    rows = [(k, f"http://a/{mark}WARC-Refers-To: <urn:page:9>", "x" * 200 + mark) for k, mark in enumerate("\n\r\x85  \x0b")]
    web_archive.write_archive(pages(spark, rows), scratch + "/archive")
    got = web_archive.read_records(spark, scratch + "/archive").collect()
    assert len(got) == len(rows) and {(r.record_type, r.refers_to) for r in got} == {("response", None)}


def test_counting_alone_finds_menus_and_footers(spark):
    """Pages made up for the test."""
    page = "<body><nav><a>Home</a></nav><div class='menu'><ul><li>News</li></ul></div><div><p>Story {k}</p></div><footer><p>Imprint</p></footer></body>"
    rows = [(k, "http://a.example/", page.format(k=k)) for k in range(12)]
    got = page_text.extract_text(pages(spark, rows), skipped=frozenset(["script"]), marks=frozenset()).collect()
    assert {r.page_id: r.text for r in got} == {k: f"Story {k}" for k in range(12)}


def test_deeply_nested_pages_take_linear_time():
    """Pages of 100,000 unclosed elements, made up for the test."""
    for tag in ("<div>", "<div class='ad'>", "<form>", "<b>"):
        start = time.process_time()
        blocks, trees = page_text.page_blocks(f"{tag}x</i>" * 100_000)
        assert "".join(blocks).replace(" ", "").startswith("x") and len(trees) <= 100_000
        assert time.process_time() - start < 20
