"""Round trips of pages through web archives."""

import base64
import hashlib
import os
import random
import zlib

from luxgrid.llm import jobs, warc
from luxgrid.llm.text import table


def expected(rows, least=0):
    largest = {}
    for i, html in rows:
        body = (html or "").encode()
        if len(body) >= least and i is not None:
            largest[body] = max(largest.get(body, i), i)
    out = []
    for i, html in rows:
        body = (html or "").encode()
        first = largest.get(body, i)
        out.append((i, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), "response" if first == i else "revisit", None if first == i else first))
    return sorted(map(str, out))


def test_pages_come_back(spark, folder):
    rows = [(r.page_id, r.html) for r in table(spark, folder, "pages").collect()]
    assert sorted(map(str, map(tuple, jobs.archived_pages(spark, folder).collect()))) == expected(rows)


def test_odd_pages_come_back_whole(spark, tmp_path):
    pages = [
        (1, "http://a/\r\nX: y", "same\r\n\r\nWARC/1.1\r\n"), (2, None, "same\r\n\r\nWARC/1.1\r\n"), (3, "http://c/", None), (4, "http://d/", ""),
        (5, "http://e/é", "é中🙂\x00 " * 9), (6, "http://f/", "x" * 300_000), (6, "http://f/", "x" * 300_000), (None, "http://g/", "own"),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'z' as value").repartition(3)
    path = str(tmp_path / "archives")
    warc.write_archives(df, path, least_bytes=1)
    records = warc.read_records(spark, path)
    assert records.count() == 3 * len(pages)
    got = warc.captures(records).collect()
    bodies = sorted((r.metadata.notes.get("page") or "", bytes(r.response.payload or b"")) for r in got if r.response.type == "response")
    kept = [p for p in pages if p[0] != 1]
    assert bodies == sorted((str(i) if i else "", (h or "").encode()) for i, _, h in kept)
    assert all(r.request.record_id != r.response.record_id != r.metadata.record_id for r in got)
    revisit = next(r for r in got if r.response.type == "revisit")
    assert (revisit.metadata.notes, revisit.response.bytes) == ({"page": "1", "revisits": "2"}, 18)


def members(content: bytes) -> list[bytes]:
    """What each gzip member of a file holds."""
    found = []
    while content:
        one = zlib.decompressobj(wbits=31)
        found.append(one.decompress(content))
        assert one.eof
        content = one.unused_data
    return found


def test_every_record_is_a_member_and_files_are_bounded(spark, tmp_path):
    # payloads made up for the test: random letters, which hardly shrink
    pages = [(i, f"http://a/{i}", base64.b64encode(random.Random(i).randbytes(6_000)).decode()) for i in range(20)] + [(90, "http://b/", "same"), (91, "http://c/", "same")]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path, file_bytes=20_000)
    files = [open(os.path.join(path, f), "rb").read() for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) > 4 and max(map(len, files)) < 20_000 + 8_000
    records = [r for f in files for r in members(f)]
    assert len(records) == 3 * len(pages) and all(r.startswith(b"WARC/1.1\r\n") and r.endswith(b"\r\n\r\n") for r in records)
    fields = [dict(line.split(": ", 1) for line in r.decode().split("\r\n\r\n")[0].split("\r\n")[1:]) for r in records]
    revisit = next(f for f in fields if f["WARC-Type"] == "revisit")
    first = next(f for f in fields if f["WARC-Record-ID"] == revisit["WARC-Refers-To"])
    assert (first["WARC-Type"], first["WARC-Target-URI"], revisit["WARC-Refers-To-Target-URI"]) == ("response", "http://c/", "http://c/")
    assert warc.captures(warc.read_records(spark, path)).count() == len(pages)


def test_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert warc.captures(warc.read_records(spark, str(tmp_path / "none"))).count() == 0
