import base64
import gzip
import hashlib
import os
import random

from ledgerlift.llm.warc import archived_pages, archives_in, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, refers_to string, path long"


def pages():
    rng = random.Random(2)
    rows = [(i, f"http://a.example/{i}?q=ü b\n", f"<p>{rng.random()}</p>\r\n\r\nWARC/1.1\r\n" * rng.randint(1, 50)) for i in range(60)]
    rows += [(i, None, "<p>the same page</p>") for i in range(100, 150)]  # a third of the rows may be copies
    rows += [(200, "x", None), (201, "x", ""), (202, "", " "), (203, "long", "ab\x00ü" * 1_000_000), (None, "no id", "<p>the same page</p>"), (None, None, None)]
    return rows + [rows[3], rows[3]]


def expected(rows, least=0):
    out = []
    for page, _, html in rows:
        data = (html or "").encode()
        same = [p for p, _, h in rows if (h or "").encode() == data and p is not None and len(data) >= least]
        first = max(same) if same and page is not None and page < max(same) else None
        out.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if first is None else "revisit", first))
    return sorted(out, key=str)


def found(records):
    return sorted((tuple(r) for r in records.where("record_type != 'warcinfo'").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()), key=str)


def test_round_trip(spark, scratch_dir):
    rows = pages()
    table = spark.createDataFrame([(*r, "clash", -1) for r in rows], SCHEMA).repartition(3)
    records = read_archives(write_archives(table, f"{scratch_dir}/a")).cache()
    assert found(records) == expected(rows)
    assert records.where("problem is not null").count() == 0
    texts = {r.page_id: bytes(r.payload).decode() for r in records.where("record_type = 'response' and page_id is not null").collect()}
    assert texts and all(texts[p] == (h or "") for p, _, h in rows if p in texts)
    assert records.where("page_id = 5").first().url == "http://a.example/5?q=%C3%BC%20b%0A"
    least = read_archives(write_archives(table, f"{scratch_dir}/b", least_bytes=10), payloads=False)
    assert found(least) == expected(rows, 10)
    # Any gzip reader takes the archives, whose records follow one another.
    name = next(f for f in sorted(os.listdir(f"{scratch_dir}/a")) if f.endswith(".gz"))
    text = gzip.open(f"{scratch_dir}/a/{name}").read()
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n") and text.endswith(b"\r\n\r\n")


def test_damaged_records_are_named_and_skipped(spark, scratch_dir):
    rows = [(i, f"u{i}", f"<p>page {i}</p>" * 20) for i in range(5)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), scratch_dir).collect()
    assert read_archives(archives_in(spark, scratch_dir)).count() == 6
    path = next(os.path.join(scratch_dir, f) for f in os.listdir(scratch_dir) if f.endswith(".gz"))
    data = bytearray(open(path, "rb").read())
    records = read_archives(archives_in(spark, scratch_dir)).orderBy("offset").collect()
    places = [r.offset for r in records]
    data[places[2] + 60] ^= 255  # deliberately damaged for the test
    changed = gzip.decompress(bytes(data[places[4] : places[5]])).replace(b"<p>page", b"<p>Page")
    data[places[4] : places[5]] = gzip.compress(changed)
    with open(path, "wb") as file:
        file.write(data[:-5])
    got = read_archives(archives_in(spark, scratch_dir)).orderBy("offset").collect()
    assert [r.page_id for r in got if r.problem is None] == [records[i].page_id for i in (0, 1, 3)]
    problems = [r.problem for r in got if r.problem]
    assert problems[0].startswith("damaged record") and problems[-2:] == ["the block doesn't match its digest", "the archive ends within a record"]


def test_no_pages(spark, scratch_dir):
    assert read_archives(write_archives(spark.createDataFrame([], SCHEMA), scratch_dir)).count() == 0


def test_pages_table(spark, scratch_dir):
    rows = [r for r in dict.fromkeys(pages()) if r[0] is not None]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch_dir}/pages.parquet")
    assert sorted((tuple(r) for r in archived_pages(spark, scratch_dir).collect()), key=str) == expected(rows)
