"""Archives: an exact round trip of made-up pages, and reassembly of segments from several files."""

import hashlib
import random

from learnlake.llm import queries, warc


def made_up_pages():
    big = "<p>" + "long page " * 30_000
    same = "<html>" + "same " * 300
    return [(1, "http://a.example/1", same), (2, None, same), (9, "http://a.example/9", same), (4, "x\r\ny", "small"),
            (5, "", "small"), (6, "u", None), (7, "u", ""), (8, "u", big), (10, "u", big), (11, "ü", "é\r\n\r\n0\r\n\r\n" * 900),
            (9, "again", same), (None, "u", "no id"), (-3, "u", "y" * 8192), (12, "u", "z" * 8193)]


def test_pages_come_back(spark, tmp_path):
    rows = made_up_pages()
    spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4).write.parquet(f"{tmp_path}/pages.parquet")
    largest = {}
    for i, _, html in rows:
        if i is not None:
            largest[html or ""] = max(i, largest.get(html or "", i))
    expected = []
    for i, _, html in rows:
        data = (html or "").encode()
        stored = i is None or len(data) < 1000 or i == largest[html or ""]
        expected.append((i, len(data), hashlib.sha1(data).hexdigest(), "response" if stored else "revisit",
                         None if stored else largest[html]))
    got = [tuple(r) for r in queries.archived_pages(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_segments_meet_from_any_file_and_damage_is_noticed(spark, tmp_path):
    payloads = {str(k): bytes(random.Random(k).choices(range(256), k=40_000 + k)) for k in range(5)}
    records = [r for k, p in payloads.items() for r in warc.page_records("x", "u", k, None, p, "2025-01-01T00:00:00Z", 7000)]
    lost = records.pop(3)
    random.Random(0).shuffle(records)
    paths = []
    for n in range(3):
        paths.append(str(tmp_path / f"{n}.warc.gz"))
        (tmp_path / f"{n}.warc.gz").write_bytes(b"".join(records[n::3]))
    got = {r.id.split(":")[2]: r.payload for r in warc.read_archives(spark, paths).collect()}
    assert lost and got.pop("0") is None
    assert {k: bytes(v) for k, v in got.items()} == {k: v for k, v in payloads.items() if k != "0"}


def test_chunked_framing():
    head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    assert warc.http_payload(head + b"3;x=1\r\nabc\r\n2\r\nde\r\n0\r\n\r\n") == b"abcde"
    for damaged in (b"", b"3\r\nab", b"zz\r\nabc\r\n0\r\n\r\n", b"3\r\nabc\r\n"):
        assert warc.http_payload(head + damaged) is None


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archived_pages(spark, str(tmp_path)).count() == 0
