import base64
import hashlib

from ledgerloom.llm.archive import archived_pages, read_archive, record_bytes, write_archive


def expected(pages):
    first = {}
    for page, html in pages:
        first[html or ""] = min(page, first.get(html or "", page))
    out = []
    for page, html in pages:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        again = page != first[html or ""]
        out.append((page, len(payload), digest, "revisit" if again else "response", first[html or ""] if again else None))
    return sorted(out)


def test_pages_come_back_from_the_archive(spark, odd, sf001):
    for folder in (odd, sf001):
        pages = [tuple(r) for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "html").collect()]
        assert sorted(map(tuple, archived_pages(spark, folder).collect())) == expected(pages)


def parse(record: bytes):
    """Fields and content of one WARC record."""
    head, rest = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
    length = int(fields[b"Content-Length"])
    assert rest[length:] == b"\r\n\r\n"
    return fields, rest[:length]


def test_records_are_valid_and_payloads_stored_once(spark, tmp_path):
    """Invented pages: shared, missing and repeated payloads, odd ids and addresses."""
    rows = [(1, "http://a/é", "<p>ü</p>"), (2, "http://b/\r\nX: y", "<p>ü</p>"), (3, None, None), (4, "u", ""), (5, "u", "big " * 100000), (5, "u", "big " * 100000), (None, "n", "alone")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "1 digest", "2 payload")
    folder = f"file:{tmp_path}/archive"
    write_archive(pages, folder)
    assert spark.read.parquet(f"{folder}/payloads").count() == 4
    records = read_archive(spark, folder).withColumn("record", record_bytes()).collect()
    assert len(records) == len(rows)
    for r in records:
        fields, content = parse(bytes(r["record"]))
        assert fields[b"WARC-Payload-Digest"] == b"sha1:" + r["payload_digest"].encode()
        assert content.split(b"\r\n\r\n", 1)[1] == (b"" if r["record_type"] == "revisit" else bytes(r["payload"]))
    assert sorted((r["page_id"], r["refers_to"]) for r in records if r["record_type"] == "revisit") == [(2, 1), (4, 3)]
    write_archive(pages.limit(0), f"{folder}-empty")
    assert read_archive(spark, f"{folder}-empty").count() == 0
