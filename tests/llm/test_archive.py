"""Archive round trip of made-up pages."""

import base64
import hashlib

import pytest

from panelbeta.llm import archive

ROWS = [
    (5, "http://a/", "<p>same é</p>"),
    (2, "http://b/", "<p>same é</p>"),
    (9, "http://c/\r\nX: y", "<p>same é</p>"),
    (3, None, None),
    (4, "http://d/", ""),
    (7, "http://e/", "x" * 100000),
    (8, "http://f/", "line\r\n\r\nWARC/1.1\r\n"),
]


def test_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(*r, "clash") for r in ROWS], "page_id long, url string, html string, payload string")
    archive.write(df.repartition(3), str(tmp_path / "a"))
    records = archive.read(spark, str(tmp_path / "a")).withColumns({"record": archive.record_bytes(), "type": archive.header_field("WARC-Type"), "sha1": archive.header_field("WARC-Payload-Digest")})
    got = {r.page_id: r for r in records.collect()}
    first = {"<p>same é</p>": 2, "": 3}
    for page_id, url, html in ROWS:
        payload, r = (html or "").encode(), got[page_id]
        owner = first.get(html or "", page_id)
        assert bytes(r.payload) == payload
        assert (r.type, r.refers_to) == (("response", None) if owner == page_id else ("revisit", owner))
        assert r.sha1 == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        head, _, body = bytes(r.record).partition(b"\r\n\r\n")
        assert body == (payload if owner == page_id else b"") + b"\r\n\r\n"
        assert f"Content-Length: {len(body) - 4}".encode() in head.split(b"\r\n")
    assert spark.read.parquet(str(tmp_path / "a" / "payloads")).count() == 4


def test_small_payloads_repeated_rows_and_damage(spark, tmp_path):
    schema = "page_id long, url string, html string"
    rows = [(1, "u", "ab"), (1, "u", "ab"), (2, "u", "ab"), (None, "u", "ab")]
    archive.write(spark.createDataFrame(rows, schema), str(tmp_path / "b"), min_bytes=3)
    assert [bytes(r.payload) for r in archive.read(spark, str(tmp_path / "b")).collect()] == [b"ab"] * 4
    archive.write(spark.createDataFrame([], schema), str(tmp_path / "c"))
    assert archive.read(spark, str(tmp_path / "c")).count() == 0
    archive.write(spark.createDataFrame(rows, schema), str(tmp_path / "d"))
    spark.createDataFrame([("00", bytearray(b"x"))], "sha256 string, payload binary").write.mode("overwrite").parquet(str(tmp_path / "d" / "payloads"))
    with pytest.raises(Exception, match="missing or damaged payload"):
        archive.read(spark, str(tmp_path / "d")).collect()
