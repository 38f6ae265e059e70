import gzip
import hashlib
import io
import random
import zlib
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import Row

from incident_atlas.llm import warc
from incident_atlas.llm.warc import records
from tests.llm.made_up import counted, generate_text

PAGES_SCHEMA = "page_id LONG, url STRING, html STRING, payload STRING, size INT"
DATE = "2024-01-01T00:00:00Z"


def make_gzip_member(page_id, payload):
    return records.build_page_record(
        page_id, "http://example.com/", payload, bytes(16), None, DATE
    )


def read(*members):
    return list(records.read_records(io.BytesIO(b"".join(members))))


def corrupt_record(compressed, old, new):
    """Corrupt a record by replacing bytes while keeping its gzip member valid."""
    return gzip.compress(gzip.decompress(compressed).replace(old, new))


def test_round_trip_with_revisits(spark, tmp_path):
    large = "é" * 500
    small = "x" * 999
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    pages = [(id_, large) for id_ in (None, *range(400), 399)] + [
        (id_, small) for id_ in (500, 501)
    ]
    pages += [
        (600, None),
        (601, ""),
        (602, fake_header),
        (603, generate_text(1, 300_000)),
        (None, "y" * 2000),
        (-7, "\x00😀"),
    ]
    urls = {601: "http://example.com/é 601\r\nX: y", 602: "http://example.com/"}
    rows = [(id_, urls.get(id_), html, "clash", 1) for id_, html in pages]
    output_dir = tmp_path / "with space"
    warc.write_archives(
        spark.createDataFrame(rows, PAGES_SCHEMA).repartition(3), str(output_dir)
    )
    archived = warc.read_archives(spark, str(output_dir)).collect()

    def build_expected_row(id_, html):
        payload = (html or "").encode()
        is_revisit = html == large and id_ != 399
        record_fields = (
            ("revisit", 399, None) if is_revisit else ("response", None, payload)
        )
        return (id_, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields)

    actual = [
        (
            r.page_id,
            r.payload_bytes,
            r.payload_digest,
            r.record_type,
            r.refers_to,
            r.payload,
        )
        for r in archived
    ]
    assert counted(actual) == counted([build_expected_row(*page) for page in pages])
    by_page = {row.page_id: row for row in archived}
    assert by_page[0].refers_to_record == by_page[399].record_id
    assert (by_page[600].url, by_page[601].url) == (
        "about:blank",
        "http://example.com/é%20601%0D%0AX:%20y",
    )
    archive = (output_dir / by_page[602].archive.rpartition("/")[2]).read_bytes()
    assert (
        zlib.decompressobj(31)
        .decompress(archive[by_page[602].offset :])
        .endswith(f"{fake_header}\r\n\r\n".encode())
    )


def test_uncommitted_task_attempt_publishes_no_archive(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        warc.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    page = {
        "page_id": 1,
        "url": None,
        "payload": b"",
        "record_id": bytes(16),
        "original": None,
    }
    batch = pa.RecordBatch.from_pylist([page])
    [completed_attempt] = warc._write_attempt([batch, batch], str(tmp_path), DATE)
    for _ in range(2):
        warc._commit_attempt(Row(**completed_attempt.to_pylist()[0]))
        list(warc._write_attempt([batch], str(tmp_path), DATE))
    assert warc.read_archives(spark, str(tmp_path)).count() == 2


def test_writes_empty_table_and_rejects_existing_directory(spark, tmp_path):
    empty_df = spark.createDataFrame([], PAGES_SCHEMA)
    output_dir = str(tmp_path / "archives")
    warc.write_archives(empty_df, output_dir)
    assert warc.read_archives(spark, output_dir).count() == 0
    with pytest.raises(FileExistsError):
        warc.write_archives(empty_df, output_dir)


@pytest.mark.parametrize("read_bytes", [1, 7, 4096])
def test_reads_gzip_members_across_buffer_boundaries(monkeypatch, read_bytes):
    monkeypatch.setattr(records, "READ_BYTES", read_bytes)
    payloads = [b"", random.Random(1).randbytes(40_000), b"short"]
    assert [
        record["payload"]
        for record in read(*(make_gzip_member(1, payload) for payload in payloads))
    ] == payloads


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"hello", b"jello", "warc-block-digest"),
        (b"Payload-Digest: sha1:V", b"Payload-Digest: sha1:A", "warc-payload-digest"),
        (b"Block-Digest: sha1:", b"Block-Digest: shake_128:", "unknown digest"),
        (b"Page-ID: 1", b"Page-ID: 9223372036854775808", "warc-page-id"),
        (b"hello", b"hello!", "Content-Length"),
        (b"hello", b"hell", "Content-Length"),
        (b"WARC/1.1", b"HTTP/1.1", "no WARC header"),
    ],
)
def test_reports_corrupt_record_and_continues_reading(old, new, complaint):
    corrupt, valid = read(
        corrupt_record(make_gzip_member(1, b"hello"), old, new),
        make_gzip_member(2, b"fine"),
    )
    assert complaint in corrupt["error"] and valid["payload"] == b"fine"


def test_reads_records_from_third_party_writers():
    digest = hashlib.sha256(b"notes").hexdigest()
    header = f"WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Block-Digest: sha256:{digest}\r\ncontent-length: 5"
    [record] = read(gzip.compress(f"{header}\r\n\r\nnotes\r\n\r\n".encode()))
    assert (record["record_type"], record["payload"], record["page_id"]) == (
        "resource",
        b"notes",
        None,
    )


def test_truncated_file_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        make_gzip_member(1, b"whole") + make_gzip_member(2, b"cut off")[:-5]
    )
    with pytest.raises(Exception, match="cut.warc.gz at byte"):
        warc.read_archives(spark, str(tmp_path)).collect()
    valid, truncated = warc.read_archives(spark, str(tmp_path), strict=False).collect()
    assert (
        valid.error is None
        and "cut off" in truncated.error
        and truncated.offset == len(make_gzip_member(1, b"whole"))
    )
