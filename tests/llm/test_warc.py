"""WARC round trips, segments and broken archives."""

import gzip
import random
import re
from hashlib import sha256

from dohyo.llm import warc
from dohyo.llm.warc import archived_pages, http_payload, http_response, parsed, read_archives, records_of, write_archives


def make():
    rng = random.Random(1)
    pages = [(i, f"http://site/{i}", "".join(rng.choices("<p>é\r\n\0x", k=rng.choice([0, 5, 99, 100, 5000, 90_000])))) for i in range(60)]
    same = "WARC/1.1\r\n\r\n0\r\n\r\n" * 20
    return pages + [(70, None, same), (65, "a\r\nb: c", same), (90, "x", same), (91, "x", None), (92, "x", "a" * 99), (93, "x", "a" * 99),
                    (None, "n", same), (None, "n", "only")]


def table(spark, pages):
    return spark.createDataFrame([(*p, "z") for p in pages], "page_id long, url string, html string, type string")


def test_round_trip(spark, tmp_path):
    write_archives(table(spark, make()).repartition(3), f"{tmp_path}/a", records_per_file=7)
    got = {r.page_id: r for r in read_archives(spark, f"{tmp_path}/a").collect() if r.page_id is not None}
    for key, _, html in make():
        if key in (70, 90):
            assert (got[key].type, got[key].refers_to, got[key].payload) == ("revisit", 65, None)
        elif key is not None:
            assert got[key].type == "response" and bytes(got[key].payload) == (html or "").encode()
    assert got[65].url == "ab: c"


def test_job_reports_full_payloads(spark, tmp_path):
    table(spark, make()).write.parquet(f"{tmp_path}/pages.parquet")
    want = []
    for key, _, html in make():
        data = (html or "").encode()
        ids = [k for k, _, h in make() if (h or "") == (html or "") and k is not None]
        revisit = len(data) >= 100 and key != min(ids)
        want.append((key, len(data), sha256(data).hexdigest(), "revisit" if revisit else "response", min(ids) if revisit else None))
    assert sorted(map(tuple, archived_pages(spark, str(tmp_path)).collect()), key=repr) == sorted(want, key=repr)


def test_missing_segment_gives_no_payload(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "SEGMENT_BYTES", 50)
    records = [list(records_of(i, "u", b"text " * 60, "d", None)) for i in range(4)]
    assert len(records[0]) > 4
    kept = records[0] + records[1][:-1] + records[2][:2] + records[2][3:] + records[3][1:]
    random.Random(2).shuffle(kept)
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(b"".join(r + b"\r\n\r\n" for r in kept)))
    got = {r.page_id: r.payload for r in read_archives(spark, str(tmp_path)).collect()}
    assert got == {0: b"text " * 60, 1: None, 2: None}


def test_every_record_has_the_required_fields(monkeypatch):
    monkeypatch.setattr(warc, "SEGMENT_BYTES", 50)
    records = [*records_of(1, "u", b"text " * 60, "d", None), *records_of(2, "u", b"", "d", 1)]
    read = list(parsed(gzip.compress(b"".join(r + b"\r\n\r\n" for r in records))))
    assert len(read) == len(records) > 4
    for fields, _ in read:
        assert {"warc-type", "warc-record-id", "warc-date", "content-length"} <= set(fields)
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["warc-date"])


def test_chunks():
    for size in (0, 1, 4096, 4097, 20_000):
        assert http_payload(http_response(b"x" * size)) == b"x" * size
    assert http_payload(b"HTTP/1.1 200 OK\r\n\r\nplain") == b"plain"
    head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    assert http_payload(head + b"3;a=b\r\nabc\r\n0\r\n\r\n") == b"abc"
    assert all(http_payload(x) is None for x in (b"", head, head + b"5\r\nabc", head + b"zz\r\nabc\r\n", head + b"3\r\nabc\r\n"))
    assert list(parsed(gzip.compress(b""))) == []


def test_empty_table(spark, tmp_path):
    write_archives(table(spark, []), f"{tmp_path}/a")
    assert read_archives(spark, f"{tmp_path}/a").count() == 0
