import gzip
import hashlib
import json
from datetime import datetime
from pathlib import Path

from geotrips.llm import warc


def expected(rows):
    largest = {}
    for key, _, html in rows:
        body = (html or "").encode()
        if len(body) >= 1000 and key is not None:
            largest[body] = max(key, largest.get(body, key))
    out = []
    for key, _, html in rows:
        body = (html or "").encode()
        holder = largest.get(body, key)
        out.append((key, len(body), hashlib.sha1(body).hexdigest(), *(("response", None) if holder == key else ("revisit", holder))))
    return sorted(out, key=str)


def test_round_trip(spark):
    long = "é\r\n\r\nWARC/1.1\r\n\r\n" * 200
    rows = [(1, "http://a.example/", long), (5, None, long), (3, "http://b.example/\r\nX: 1", long), (2, "u", "small"), (4, "u", "small")]
    rows += [(6, "u", None), (7, "u", ""), (None, "u", "no key"), (8, "u", "z" * 3_000_000), (9, "u", "n" * 999), (10, "u", "n" * 999)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' as digest")
    index = warc.archive_pages(pages)
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.read_records(index).collect()]
    assert sorted(got, key=str) == expected(rows)

    for archive in {r.archive for r in index.collect()}:
        path = Path(archive.removeprefix("file:"))
        data = path.read_bytes()
        listed = [json.loads(x) for x in Path(f"{path}.idx").read_text().splitlines()]
        members = [gzip.decompress(data[x["offset"] : x["offset"] + x["length"]]) for x in listed]
        assert b"".join(members) == gzip.decompress(data)
        assert all(m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members)
        heads = [warc.head_fields(m[: m.index(b"\r\n\r\n")]) for m in members]
        assert all(datetime.strptime(h["warc-date"], "%Y-%m-%dT%H:%M:%SZ") for h in heads)
        assert all(("warc-profile" in h) == (h["warc-type"] == "revisit") for h in heads)


def test_payloads_in_parts_and_without(spark, monkeypatch):
    monkeypatch.setattr(warc, "_PAYLOADS_AT_ONCE", 2000)
    pages = spark.createDataFrame([(i, "u", f"{i}" * 1500) for i in range(9)] + [(9, "u", "8" * 1500)], "page_id long, url string, html string")
    index = warc.archive_pages(pages)
    got = {r.page_id: bytes(r.payload).decode() for r in warc.read_records(index).collect()}
    assert got == {i: f"{i}" * 1500 for i in range(8)} | {8: "", 9: "8" * 1500}
    assert "payload" not in warc.read_records(index, payloads=False).columns


def test_pages_of_the_corpus(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet")
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.read_records(warc.archive_pages(pages)).collect()]
    assert len(got) == pages.count()
    rows = [tuple(r) for r in pages.select("page_id", "url", "html").collect()]
    if len({r[0] for r in rows}) == len(rows):
        assert sorted(got, key=str) == expected(rows)


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_records(warc.archive_pages(pages)).count() == 0
