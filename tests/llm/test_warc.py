import hashlib

import zstandard
from corpora import prose
from pyspark.sql import functions as F

from tessera.llm.warc import DICTIONARY_MAGIC, parse_record, plan_records, read_archives, read_frames, record_bytes, write_archives

PAGES = [(i, f"http://example.com/{i}", f"<html><p>{prose(40 + i % 30, i)}</p></html>") for i in range(300)] + [
    (900, "http://a/ b\r\nX: y", PAGE := "<p>" + "same " * 50), (901, None, PAGE), (902, "u", PAGE), (903, "é", None), (904, "", ""),
    (905, "short", "tiny"), (906, "short", "tiny"), (None, "http://no.id/", PAGE), (907, "big", "x" * 3_000_000),
    (901, None, PAGE), (908, "crlf", "\r\n\r\nWARC/1.1\r\n\r\n" * 9)]


def pages(spark, rows=PAGES):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_round_trip(spark, tmp_path):
    write_archives(plan_records(pages(spark).repartition(3)), f"{tmp_path}/archives")
    rows = read_archives(spark, f"{tmp_path}/archives").collect()
    assert not [r["error"] for r in rows if r["error"]]
    found = sorted((r["record_id"], r["record_type"], r["refers_to"], r["payload_digest"], r["payload_bytes"],
                    None if r["payload"] is None else bytes(r["payload"])) for r in rows)
    want = []
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        again = html == PAGE and page_id not in (900, None)
        want.append((f"urn:page:{'' if page_id is None else page_id}", "revisit" if again else "response",
                     "urn:page:900" if again else None, hashlib.sha256(data).hexdigest(), len(data), None if again else data))
    assert [f[:2] for f in found] == [w[:2] for w in sorted(want, key=lambda w: w[:2])]
    assert found == sorted(want, key=lambda w: (w[0], w[1]))


def test_archives_are_plain_zstandard_with_a_dictionary(spark, tmp_path):
    write_archives(plan_records(pages(spark)).coalesce(1), f"{tmp_path}/one")
    data, = [p.read_bytes() for p in (tmp_path / "one").glob("part-*")]
    assert data.startswith(DICTIONARY_MAGIC)
    assert sum(d.startswith(b"WARC/1.1") for d in read_frames(data)) == len(PAGES)


def test_compressed_dictionaries_and_broken_archives(spark, tmp_path):
    record = record_bytes("1", "http://a/", b"hello", hashlib.sha256(b"hello").hexdigest(), None, "2020-01-01T00:00:00Z")
    trained = zstandard.train_dictionary(2000, [prose(30, s).encode() for s in range(300)])
    packed = zstandard.ZstdCompressor().compress(trained.as_bytes())
    frame = zstandard.ZstdCompressor(dict_data=trained).compress(record)
    archive = DICTIONARY_MAGIC + len(packed).to_bytes(4, "little") + packed + frame
    assert list(read_frames(archive)) == [record]
    folder = tmp_path / "broken"
    folder.mkdir()
    (folder / "cut").write_bytes(archive + frame[:-5])
    (folder / "junk").write_bytes(b"not an archive")
    (folder / "empty").write_bytes(b"")
    rows = read_archives(spark, str(folder)).select(F.regexp_extract("archive", "[^/]*$", 0).alias("name"), "record_id", "error").collect()
    assert sorted((r["name"], r["record_id"], r["error"] is None) for r in rows if r["name"] == "cut" and r["record_id"]) == [("cut", "urn:page:1", True)]
    assert {r["name"] for r in rows if r["error"]} == {"cut", "junk"}


def test_bad_records_say_why():
    good = record_bytes("1", "u", b"hello", hashlib.sha256(b"hello").hexdigest(), None, "d")
    assert parse_record(good)["error"] is None
    for bad in (good[:-1], good + b"x", good.replace(b"hello", b"hullo"), good.replace(b"WARC-Type", b"Type"), b"", b"WARC/1.1",
                good.replace(b"Content-Length: 5", b"Content-Length: 6")):
        assert parse_record(bad)["error"]


def test_no_pages(spark, tmp_path):
    write_archives(plan_records(pages(spark, [])), f"{tmp_path}/none")
    assert read_archives(spark, f"{tmp_path}/none").count() == 0
