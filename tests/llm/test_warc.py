"""Archives read back as written."""

from __future__ import annotations

import base64
import hashlib

from rillflow.llm import warc

SCHEMA = "page_id long, url string, html string, payload string, chunk string"


def pages(spark, values, ids=None):
    ids = range(len(values)) if ids is None else ids
    return spark.createDataFrame([(i, f"http://x/{i}\r\nX: y", v, "p", "c") for i, v in zip(ids, values)], SCHEMA).repartition(2)


def digest(text: str) -> str:
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


VALUES = [
    None, "", "a", "a", "a", "line\r\n", "two\r\n\r\nparts\r\n\r\n", "\r\n\r\n\r\n", "WARC/1.1\r\nWARC-Type: response\r\n\r\nx",
    "é\U0001f600" * 700, "x\r\n" * 900, "end\r", "\n", "a b\r\n\r\n", "b" * 5000, "b" * 5000,
]


def test_pages_come_back(spark, tmp_path):
    root = str(tmp_path)
    pages(spark, VALUES).write.parquet(f"{root}/pages.parquet")
    rows = {r.page_id: r for r in warc.archived_pages(spark, root).collect()}
    assert len(rows) == len(VALUES)
    payloads = [v or "" for v in VALUES]
    for i, payload in enumerate(payloads):
        latest = max(j for j, p in enumerate(payloads) if p == payload)
        expected = (len(payload.encode()), digest(payload), "response" if latest == i else "revisit", None if latest == i else latest)
        assert (rows[i].payload_bytes, rows[i].payload_digest, rows[i].record_type, rows[i].refers_to) == expected


def test_chunks_carry_running_digests(spark, tmp_path):
    path = str(tmp_path / "archive")
    warc.write_archive(warc.page_records(pages(spark, VALUES), least_bytes=2), path, chunk_chars=100)
    chunks = sorted(warc.read_archive(spark, path).collect(), key=lambda r: (r.page_id, r.chunk))
    for i, value in enumerate(VALUES):
        own, so_far = [c for c in chunks if c.page_id == i], b""
        assert [c.is_last for c in own] == [False] * (len(own) - 1) + [True]
        if i == 14:
            assert own[0].record_type == "revisit" and own[0].refers_to == 15
            continue
        for chunk in own:
            assert len(chunk.payload) <= 400
            so_far += bytes(chunk.payload)
            assert chunk.payload_bytes == len(so_far) and chunk.payload_digest == digest(so_far.decode())
        assert so_far.decode() == (value or "")


def test_null_and_repeated_ids_and_no_rows(spark, tmp_path):
    rows = warc.page_records(pages(spark, ["a", "a", "a", "b"], [None, 5, 5, None])).collect()
    assert sorted((r.page_id or 0, r.refers_to or 0) for r in rows) == [(0, 0), (0, 5), (5, 0), (5, 0)]
    warc.write_archive(warc.page_records(pages(spark, [])), str(tmp_path / "none"))
    assert warc.read_archive(spark, str(tmp_path / "none")).count() == 0


def test_references_name_records(spark, tmp_path):
    """Each revisit leads to a response, each continuation to its first segment."""
    path = str(tmp_path / "archive")
    warc.write_archive(warc.page_records(pages(spark, VALUES[4:] + ["a"])), path, chunk_chars=1000)
    headers = [r.value for r in spark.read.option("lineSep", warc.BREAK).text(path).where("value like 'WARC/1.1%WARC-Record-ID%'").collect()]
    records = [dict(line.split(": ", 1) for line in h.split("\r\n")[1:]) for h in headers]
    responses = {r["WARC-Record-ID"] for r in records if r["WARC-Type"] == "response"}
    revisits = [r["WARC-Refers-To"] for r in records if r["WARC-Type"] == "revisit"]
    later = [r["WARC-Segment-Origin-ID"] for r in records if r["WARC-Type"] == "continuation"]
    assert len(revisits) == 2 and later and {*revisits, *later} <= responses


def test_blank_lines_are_joined_once():
    lines = iter([b"", *[b""] * 300_000, b"end"])
    stream = warc.Stream(lines)
    assert stream.take(1_200_000) == b"\r\n" * 600_000
