import gzip
import re
import zlib

import pytest

from lendwise.llm.warc import format_record, inflated, normalise_archives, payload_digest, read_archives, split_records, write_archives

#: Made-up pages: copies, empty ones, line breaks that look like record ends, an address with a break in it.
PAGES = [
    (1, "http://a.example/1", "<p>one</p>", "x"), (2, "http://a.example/2", "<p>two\r\n\r\nWARC/1.1\r\n</p>", "x"),
    (3, None, "<p>one</p>", "x"), (4, "http://a.example/\r\nWARC-Type: none", None, "x"), (5, "http://b.example", "", "x"),
    (6, "http://b.example/é", "é漢" * 70_000, "x"), (7, "", "<p>one</p>", "x"), (7, "", "<p>one</p>", "x"), (None, "u", "<p>two", "x"),
]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("warc")
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, digest string")
    written = write_archives(pages, f"{folder}/streams")
    return written, normalise_archives(written, f"file://{folder}/records")


def test_round_trip(archives):
    records = read_archives(archives[1]).collect()
    largest = {}
    for page_id, _, html, _ in PAGES:
        largest[html or ""] = max(largest.get(html or "") or 0, page_id or 0) or None
    wanted = []
    for page_id, _, html, _ in PAGES:
        payload, first = (html or "").encode(), largest[html or ""]
        same = page_id == first
        wanted.append((str(page_id or ""), "response" if same else "revisit", "" if same else str(first), len(payload), payload_digest(payload), payload if same else None))
    got = [(r["record_id"] or "", r["record_type"], r["refers_to"] or "", r["payload_bytes"], r["payload_digest"], r["payload"] and bytes(r["payload"]) if r["payload_bytes"] else (b"" if r["record_type"] == "response" else None)) for r in records]
    assert sorted(got, key=repr) == sorted(wanted, key=repr)


def test_normalising_keeps_contents_and_separates_records(archives):
    before, after = ([open(re.sub("^file:/+", "/", row["path"]), "rb").read() for row in table.collect()] for table in archives)
    records = lambda files: sorted(record for file in files for record in split_records(inflated(iter([file]))))
    assert records(before) == records(after) and len(records(after)) == len(PAGES)
    for row in archives[1].collect():
        file = open(re.sub("^file:/+", "/", row["path"]), "rb").read()
        for line in open(re.sub("^file:/+", "/", row["index"])):
            offset, length, record_id = line.rstrip("\n").split("\t")
            assert record_id.encode() in gzip.decompress(file[int(offset) : int(offset) + int(length)])


def test_a_cut_archive_is_an_error():
    with pytest.raises(ValueError, match="ends within a record"):
        list(split_records(iter([b"WARC/1.1\r\nContent-Length: 10\r\n\r\nshort"])))


def test_a_cut_gzip_stream_is_an_error():
    """Ten made-up records, cut at every place: between two records the contents alone look whole."""
    packer, packed = zlib.compressobj(1, zlib.DEFLATED, 31), b""
    for i in range(10):
        packed += packer.compress(format_record(str(i), None, b"x" * i, None, "2024-01-01")) + packer.flush(zlib.Z_FULL_FLUSH)
    whole = packed + packer.flush()
    assert len(list(split_records(inflated(iter([whole, whole]))))) == 20
    for end in range(1, len(whole), 7):
        with pytest.raises(ValueError):
            list(split_records(inflated(iter([whole[:end]]))))


def test_no_pages(spark, scratch_dir):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(normalise_archives(write_archives(none, f"{scratch_dir}/a"), f"{scratch_dir}/b")).collect() == []
