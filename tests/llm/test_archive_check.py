"""Broken and sound WARC files, all made up for the tests."""

import base64
import gzip
import hashlib

from basketflow.llm import archive_check, jobs


def sha1(data, small=False):
    text = base64.b32encode(hashlib.sha1(data).digest()).decode()
    return "sha1:" + (text.lower() if small else text)


def record(block=b"HTTP/1.1 200 OK\r\n\r\nbody", end=b"\r\n\r\n", length=None, **headers):
    known = {"WARC-Record-ID": "<a>", "WARC-Type": "response", "warc-date": "2024-01-01T00:00:00Z", "Content-Length": str(len(block) if length is None else length)}
    known |= {name.replace("_", "-"): value for name, value in headers.items()}
    return b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in known.items() if v is not None).encode() + b"\r\n" + block + end


def test_problems_of_each_kind(spark):
    block = b"HTTP/1.1 200 OK\r\n\r\nbody"
    good = record(WARC_Block_Digest=sha1(block), WARC_Payload_Digest=sha1(b"body", small=True))
    files = {
        1: (good + record(WARC_Block_Digest=sha1(b"x")) + record(WARC_Payload_Digest=sha1(block)), [None, "block_digest", "payload_digest"]),
        2: (record(WARC_Payload_Digest=sha1(b"x"), **{"WARC-Type": "resource"}) + record(WARC_Block_Digest="md5:abc") + record(**{"warc-date": ""}), [None, None, "missing_header"]),
        3: (good + record(length=5) + good, [None, "broken"]),
        4: (good + b"\0\0\0", [None, "broken"]),
        5: (record(length=""), ["broken"]), 6: (None, ["broken"]), 7: (b"", ["broken"]),
        8: (gzip.compress(good) + gzip.compress(good), [None, None]),
        9: (gzip.compress(good) + gzip.compress(good)[:-9], [None, "broken"]),
        10: (gzip.compress(good) + b"damaged" + gzip.compress(good), [None, "broken"]),
        11: (gzip.compress(good[:40]) + gzip.compress(good[40:]), [None]),
    }
    table = spark.createDataFrame([(i, "x.warc", data) for i, (data, _) in files.items()], "archive_id long, file_name string, content binary").repartition(3)
    rows = archive_check.check_archives(table).orderBy("archive_id", "record_no").collect()
    got = {}
    for r in rows:
        got.setdefault(r.archive_id, []).append(r.problem)
        assert r.record_no == len(got[r.archive_id]) and (r.problem != "broken" or (r.record_id, r.record_type) == (None, None))
    assert got == {i: want for i, (_, want) in files.items()}
    assert archive_check.check_archives(table.where("false")).count() == 0


def test_given_archives_have_all_problems(spark, sf001):
    found = {r.problem: r["count"] for r in jobs.archive_problems(spark, sf001).groupBy("problem").count().collect()}
    assert {"broken", "missing_header", None} <= set(found) and found[None] > 100
