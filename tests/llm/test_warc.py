"""Archives read back as they were written, and lookups against a plain search."""

import gzip
import hashlib

from pyspark.sql import functions as F

from salesmart.llm import warc
from salesmart.session import scratch_dir

SCHEMA = "page_id long, url string, html string"
LONG = "<p>Grüße\r\n\r\nWARC/1.1\r\n</p>" * 60   # holds what could pass for the end of a record


def archived(spark, rows, partitions=3):
    folder = scratch_dir(spark, "warc-test")
    pages = spark.createDataFrame(rows, SCHEMA).withColumn("digest", F.lit("clash")).withColumn("key", F.lit(1))
    warc.write_archives(pages.repartition(partitions), folder)
    return folder


def test_records_survive_the_round_trip(spark):
    rows = [(1, "https://www.Example.org/a?b#c", LONG), (2, "http://example.org/x y\n", ""), (3, None, None),
            (4, "no scheme", "short"), (5, "http://a.net", LONG), (6, "http://b.net", "short"),
            (7, "http://b.net", "y" * 2_000_000), (None, "http://c.net", LONG), (-8, "http://c.net", LONG)]
    got = {r.page_id: r for r in warc.read_archives(spark, archived(spark, rows)).collect()}
    assert set(got) == {row[0] for row in rows}
    for page_id, _, html in rows:
        revisit = page_id in (1, -8)
        assert got[page_id].record_type == ("revisit" if revisit else "response")
        assert got[page_id].refers_to == (5 if revisit else None)
        assert got[page_id].payload_digest == hashlib.sha1((html or "").encode()).hexdigest()
        assert got[page_id].payload == (None if revisit else (html or "").encode())
    assert got[2].url == "http://example.org/x%20y%20"


def test_archives_are_plain_warc_files(spark):
    folder = warc._Folder(archived(spark, [(1, "http://a.org/", "<p>a</p>"), (2, "http://b.org/", "<p>b</p>")], 1))
    names = [f.path for f in folder.files.get_file_info(warc.pa.fs.FileSelector(folder.path)) if f.path.endswith(".gz")]
    text = b"".join(gzip.decompress(open(name, "rb").read()) for name in names)
    assert text.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == 2 and text.endswith(b"<p>b</p>\r\n\r\n")


def test_lookups_find_what_a_plain_search_finds(spark):
    rows = [(i, f"http://h{i % 7}.org/{i % 50}", f"page {i}") for i in range(4000)]
    folder = archived(spark, rows)
    wanted = [("http://h3.org/10", None), ("http://h0.org/0", 700), ("http://h0.org/0", 1), ("http://none.org/", None),
              ("http://h6.org/49", None), (None, None)]
    found = warc.find_captures(spark.createDataFrame(wanted, "url string, page_id long"), folder)
    plain = [row for url, page_id in wanted for row in rows if row[1] == url and page_id in (None, row[0])]
    assert sorted((r.page_id, r.url, r.payload.decode()) for r in found.collect()) == sorted(plain) and len(plain) > 20
    assert warc.find_captures(spark.createDataFrame([("http://h3.org/10",)], "url string"), folder).count() == sum(
        row[1] == "http://h3.org/10" for row in rows)


def test_repeated_pages_and_an_empty_table(spark):
    rows = [(1, "http://a.org/", LONG)] * 2 + [(0, "http://a.org/", LONG)] * 2
    got = warc.read_archives(spark, archived(spark, rows)).collect()
    assert sorted((r.page_id, r.record_type) for r in got) == [(0, "revisit")] * 2 + [(1, "response")] * 2
    empty = archived(spark, [])
    assert warc.read_archives(spark, empty).collect() == []
    assert warc.find_captures(spark.createDataFrame([("http://a.org/",)], "url string"), empty).collect() == []


def test_keys_sort_by_domain(spark):
    rows = spark.createDataFrame([("https://www.Example.org/a?b",), ("mailto:x",), (None,)], "url string")
    assert [r[0] for r in rows.select(warc.capture_key(F.col("url"))).collect()] == [
        "org,example,www)/a?b", ")mailto:x", ")"]


def test_job_measures_copies_by_their_original(spark, tmp_path):
    rows = [(1, "http://a.org/", LONG), (2, "http://b.org/", LONG), (3, "http://c.org/", "x"), (4, "http://d.org/", "x")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    got = warc.archived_pages(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in got) == [
        (i, len(html.encode()), hashlib.sha1(html.encode()).hexdigest(), "revisit" if i == 1 else "response",
         2 if i == 1 else None) for i, _, html in rows]
