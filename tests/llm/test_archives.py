"""Archives written here and by others.  All pages, addresses and records are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import re

import pytest

from otifkit.llm import warc

PAGES = "page_id long, url string, html string, payload string, record_type int"


def record(kind, number, block, *more, version="1.0", http=False):
    """A record as other programs write it: any header case, folded lines, ids in angle brackets."""
    lines = [f"WARC/{version}", f"warc-type: {kind}", f"WARC-Record-ID: <urn:uuid:{number}>", "WARC-Date: 2020-01-02T03:04:05Z", *more]
    if http:
        block = b"HTTP/1.1 200 OK\r\nServer: made-up\r\nX-Long: " + b"x" * 900 + b"\r\n\r\n" + block
        lines.append("Content-Type: application/http; msgtype=response")
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


@pytest.fixture(scope="module")
def foreign():
    return [
        record("warcinfo", 0, b"software: made-up\r\n"),
        record("response", 1, b"<p>\r\n\r\nWARC/1.0\r\n</p>" * 500, "WARC-Target-URI: <http://a.test/1>", "WARC-Payload-Digest: sha1:ABC", http=True),
        record("revisit", 2, b"", "WARC-Refers-To:", " <urn:uuid:1>", version="1.1"),
        record("resource", 3, b""),
        record("response", 4, "é".encode(), "WARC-Target-URI: http://a.test/4", http=True),
    ]


@pytest.mark.parametrize("name, pack", [
    ("a.warc", b"".join),
    ("a.warc.gz", lambda records: b"".join(map(gzip.compress, records))),
    ("deep/er/a.warc.gz", lambda records: gzip.compress(b"".join(records))),
])
def test_archives_of_other_programs(spark, tmp_path, foreign, name, pack):
    warc.register_warc(spark)
    path = tmp_path / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(pack(foreign))
    (tmp_path / "notes.txt").write_text("not an archive")
    for load in (tmp_path, path):
        rows = {r.record_id[9:]: r for r in spark.read.format("warc").load(str(load)).collect()}
        assert [rows[str(i)].record_type for i in range(5)] == ["warcinfo", "response", "revisit", "resource", "response"]
        assert [rows[str(i)].payload_bytes for i in range(5)] == [19, 10500, None, 0, 2]
        assert bytes(rows["1"].payload) == b"<p>\r\n\r\nWARC/1.0\r\n</p>" * 500 and bytes(rows["4"].payload).decode() == "é"
        assert rows["1"].target_uri == "http://a.test/1" and rows["1"].payload_digest == "sha1:ABC" and rows["2"].refers_to == "urn:uuid:1"
    light = spark.read.format("warc").option("payload", "false").load(str(tmp_path)).where("record_type = 'response' and payload_bytes < 5")
    assert [(r.record_id, r.record_date, r.payload) for r in light.collect()] == [("urn:uuid:4", "2020-01-02T03:04:05Z", None)]


def test_truncated_archives_are_errors(spark, tmp_path, foreign):
    warc.register_warc(spark)
    (tmp_path / "cut.warc").write_bytes(b"".join(foreign)[:3000])
    with pytest.raises(Exception, match="ends inside a record"):
        spark.read.format("warc").load(str(tmp_path)).collect()


def test_written_archives_follow_the_standard(spark, tmp_path):
    """Every record has the mandatory headers, and its block the stated length."""
    warc.register_warc(spark)
    pages = spark.createDataFrame([(1, "http://a.test", "<p>" * 50), (2, "http://b.test", "<p>" * 50), (3, None, None)], "page_id long, url string, html string")
    warc.page_records(pages).coalesce(1).write.format("warc").mode("append").save(str(tmp_path))
    data = b"".join(gzip.decompress(f.read_bytes()) for f in tmp_path.glob("*.warc.gz"))
    kinds = []
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", headers["WARC-Date"])
        assert re.fullmatch("<urn:page:[123]>", headers["WARC-Record-ID"]) and re.fullmatch("sha256:[0-9a-f]{64}", headers["WARC-Payload-Digest"])
        size = int(headers["Content-Length"])
        assert rest[size : size + 4] == b"\r\n\r\n" and rest[:size].startswith(b"HTTP/1.1 200 OK\r\n") == (headers["WARC-Type"] == "response")
        kinds.append(headers["WARC-Type"])
        data = rest[size + 4 :]
    assert sorted(kinds) == ["response", "response", "revisit"]
    alone = [spark.read.format("warc").load(str(f)).count() for f in tmp_path.glob("*.warc.gz")]
    assert sum(alone) == spark.read.format("warc").load(str(tmp_path)).count() == 3


@pytest.mark.parametrize("made", [
    [(7, "u", "é" * 60), (3, None, "é" * 60), (3, "again", "é" * 60), (4, "u", "x" * 99), (5, "u", "x" * 99), (6, "a\r\nb", None), (8, "u", ""), (9, "u", "y" * 300_000), (None, "u", "odd")],
    [],
])
def test_round_trip_of_a_pages_table(spark, tmp_path, made):
    """Against a plain pass over the pages, with columns named like those of the archive."""
    spark.createDataFrame([(*p, "own", 1) for p in made], PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    body = {i: (p[2] or "").encode() for i, p in enumerate(made)}
    want = []
    for i, (page, *_) in enumerate(made):
        first = min((p[0] for j, p in enumerate(made) if p[0] is not None and body[j] == body[i]), default=page)
        again = len(body[i]) >= warc.MIN_REVISIT and first != page
        want.append((page, len(body[i]), hashlib.sha256(body[i]).hexdigest(), "revisit" if again else "response", first if again else None))
    found = warc.archive_round_trip(spark, str(tmp_path))
    assert found.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
