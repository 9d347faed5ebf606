import base64
import hashlib
from pathlib import Path

from rivulet.llm.warc import page_records, register, stored_pages


def made_up_pages():
    html = ["<p>é</p>", None, "", "<p>é</p>", "x\r\n\r\nWARC/1.1\r\n" * 2000, "WARC/1.1\r\n\r\n", "<p>é</p>"]
    return [(k + 1, f"http://example.org/{k} a\r\nb", h, "x") for k, h in enumerate(html)]


def test_round_trip(spark, scratch):
    pages = made_up_pages()
    df = spark.createDataFrame(pages, "page_id long, url string, html string, payload string")
    register(spark)
    for option in ("none", "gzip"):
        path = f"file://{scratch}/{option}"
        page_records(df).repartition(3).write.format("warc").option("compression", option).mode("append").save(path)
        got = {r.record_id: r for r in spark.read.format("warc").load(path).collect()}
        assert len(got) == len(pages)
        first = {}
        for k, url, html, _ in pages:
            data, r = (html or "").encode(), got[f"urn:page:{k}"]
            original = first.setdefault(data, k)
            assert (r.record_type, r.refers_to) == (("response", None) if original == k else ("revisit", f"urn:page:{original}"))
            assert r.payload == (data if original == k else None) and r.payload_bytes == len(data)
            assert r.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
        revisits = spark.read.format("warc").option("payload", "false").load(path).where("record_type = 'revisit'")
        assert {r.record_id for r in revisits.collect()} == {"urn:page:3", "urn:page:4", "urn:page:7"}


def test_empty_table_and_repeated_rows(spark, scratch):
    register(spark)
    schema = "page_id long, url string, html string"
    for k, rows in enumerate(([], [(1, None, "a"), (1, None, "a"), (None, None, "a")])):
        path = f"{scratch}/{k}"
        page_records(spark.createDataFrame(rows, schema)).write.format("warc").mode("append").save(path)
        got = spark.read.format("warc").load(path).collect()
        assert [r.record_type for r in got] == ["response"] * len(rows)


def test_records_of_other_tools(spark, scratch):
    """Made-up records: blocks without an HTTP header, and one with a long header."""
    long_header = b"HTTP/1.1 200 OK\r\nX-Long: " + b"a" * 9000 + b"\r\nContent-Length: 4\r\n\r\n"
    records = [
        ("warcinfo", "application/warc-fields", b"software: x\r\n", b"software: x\r\n"),
        ("conversion", "text/plain", b"one\r\n\r\ntwo", b"one\r\n\r\ntwo"),
        ("resource", "text/html", b"", b""),
        ("response", "application/http; msgtype=response", long_header + b"page", b"page"),
        ("request", "application/http; msgtype=request", b"GET / HTTP/1.1\r\n", b""),
    ]
    with open(f"{scratch}/other.warc", "wb") as out:
        for kind, content, block, _ in records:
            out.write(f"WARC/1.0\r\nWARC-Type: {kind}\r\nContent-Type: {content}\r\nContent-Length: {len(block)}\r\n\r\n".encode())
            out.write(block + b"\r\n\r\n")
    register(spark)
    for whole in (True, False):
        got = spark.read.format("warc").option("payload", str(whole)).load(scratch).collect()
        assert [(r.record_type, r.payload_bytes) for r in got] == [(kind, len(payload)) for kind, _, _, payload in records]
        assert [r.payload for r in got] == [payload if whole else None for *_, payload in records]


def test_damaged_payload_shows(spark, scratch):
    """A made-up page whose stored text is changed on purpose, and a copy of it."""
    register(spark)
    pages = spark.createDataFrame([(1, "u", "good page"), (2, "u", "good page")], "page_id long, url string, html string")
    page_records(pages).coalesce(1).write.format("warc").mode("append").save(scratch)
    digest = lambda data: base64.b32encode(hashlib.sha1(data).digest()).decode()
    listed = lambda: sorted((r.page_id, r.payload_bytes, r.payload_digest) for r in stored_pages(spark, scratch).collect())
    assert listed() == [(1, 9, digest(b"good page")), (2, 9, digest(b"good page"))]
    for archive in Path(scratch).glob("*.warc"):
        archive.write_bytes(archive.read_bytes().replace(b"good page", b"g00d page"))
    assert listed() == [(1, 9, digest(b"g00d page")), (2, 9, digest(b"good page"))]


def test_repeated_id_with_another_text(spark, scratch):
    """Made-up pages: page 5 comes twice, once as a copy of page 1 and once with a text of its own."""
    register(spark)
    rows = [(1, "u", "same"), (5, "u", "same"), (5, "u", "other"), (6, "u", "other")]
    page_records(spark.createDataFrame(rows, "page_id long, url string, html string")).write.format("warc").mode("append").save(scratch)
    got = spark.read.format("warc").load(scratch).collect()
    assert {(r.record_id[9:], bytes(r.payload)) for r in got if r.payload is not None} == {("1", b"same"), ("5", b"other")}
    assert sorted((r.record_id[9:], r.refers_to[9:]) for r in got if r.refers_to) == [("5", "1"), ("6", "5")]


def test_header_names_in_any_case(spark, scratch):
    with open(f"{scratch}/plain.warc", "wb") as out:
        out.write(b"WARC/1.0\r\nwarc-type:resource\r\nCONTENT-LENGTH:3\r\nWARC-Target-URI:  http://example.org/a:b \r\n\r\nabc\r\n\r\n")
    register(spark)
    for wanted in ("record_type = 'resource'", "true"):
        (got,) = spark.read.format("warc").load(scratch).where(wanted).collect()
        assert (got.record_type, got.target_uri, got.payload) == ("resource", "http://example.org/a:b", b"abc")
