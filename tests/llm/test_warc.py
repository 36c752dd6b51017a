"""Tests that archives conform to the WARC format and round-trip losslessly. All pages are synthetic."""

import hashlib
import struct
from datetime import datetime, timezone

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from company_sync.llm.warc import (
    WarcSettings,
    fetch_record,
    read_archives,
    write_archives,
)
from tests.llm.corpus import make_df, generate_prose
from tests.support import to_multiset

PAGE_SCHEMA = "page_id long, url string, html string"


def page(number):
    html = f"<html><head><title>{generate_prose(0, 40)}</title></head><body>{generate_prose(number + 1, 20)}</body></html>"
    return number, f"https://example.invalid/{number}", html


def test_round_trip_with_revisits_and_edge_cases(spark, scratch, tmp_path):
    shared_html, small_html = "é" * 500, "x" * 999
    payloads = {
        1: shared_html,
        2: shared_html,
        9: shared_html,
        None: shared_html,
        3: small_html,
        4: small_html,
        5: None,
        6: "",
    }
    payloads |= {0: "a\r\n\r\nWARC/1.1\r\n", 8: generate_prose(1, 300_000)}
    rows = [
        (page_id, f"http://example.invalid/{page_id}", html)
        for page_id, html in payloads.items()
    ]
    rows += [rows[0], rows[2]]
    folder = str(tmp_path / "año 1")

    write_archives(
        make_df(spark, rows, PAGE_SCHEMA, clashing=["digest", "payload", "refers_to"]),
        folder,
        scratch,
    )

    def build_expected_record(page_id, url, html):
        payload = (html or "").encode()
        length_and_digest = len(payload), hashlib.sha1(payload).hexdigest()
        if html == shared_html and page_id != 9:
            return page_id, url, "revisit", 9, *length_and_digest, None
        return page_id, url, "response", None, *length_and_digest, payload

    assert to_multiset(read_archives(spark, folder)) == to_multiset(
        build_expected_record(*row) for row in rows
    )


def test_each_file_starts_with_dictionary_and_each_record_is_one_zstd_frame(
    spark, scratch, tmp_path
):
    settings = WarcSettings(dictionary_bytes=4096, file_bytes=20_000)
    captured_at = datetime(2024, 6, 1, tzinfo=timezone.utc)
    pages_df = make_df(spark, map(page, range(400)), PAGE_SCHEMA)
    index = write_archives(
        pages_df, str(tmp_path), scratch, settings, captured_at=captured_at
    ).collect()

    bytes_without_dictionary = 0
    for entry in index:
        data = (tmp_path / entry.file).read_bytes()
        magic, size = struct.unpack_from("<II", data)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + size])
        )
        frame = data[entry.offset : entry.offset + entry.length]
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert (
            magic == 0x184D2A5D
            and zstandard.get_frame_parameters(frame).dict_id
            == dictionary.dict_id()
            != 0
        )
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2024-06-01T00:00:00Z\r\n" in record
        )
        assert record.endswith(page(entry.page_id)[2].encode() + b"\r\n\r\n")
        bytes_without_dictionary += len(zstandard.compress(record, settings.level))

    assert (
        len({entry.file for entry in index}) > 3
        and sum(entry.length for entry in index) < bytes_without_dictionary / 2
    )
    assert (
        fetch_record(str(tmp_path), *index[17][1:])["payload"]
        == page(index[17].page_id)[2].encode()
    )


def test_prevents_header_injection_ignores_orphan_files_and_detects_truncation(
    spark, scratch, tmp_path
):
    pages_df = make_df(
        spark,
        [(1, "http://example.invalid/\r\nWARC-Type: x", "a"), (2, None, "b")],
        PAGE_SCHEMA,
    )
    entry = write_archives(pages_df, str(tmp_path), scratch).first()
    data = (tmp_path / entry.file).read_bytes()
    (tmp_path / "part-00000-lost.warc.zst").write_bytes(data)

    urls_df = read_archives(spark, str(tmp_path)).select("url")
    assert to_multiset(urls_df) == to_multiset(
        [("http://example.invalid/%0D%0AWARC-Type:%20x",), ("about:blank",)]
    )
    with pytest.raises(AnalysisException):
        write_archives(pages_df, str(tmp_path), scratch)

    # Deliberately truncate the file exactly at a frame boundary.
    (tmp_path / entry.file).write_bytes(data[: entry.offset])
    with pytest.raises(PythonException):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input(spark, scratch, tmp_path):
    assert (
        write_archives(make_df(spark, [], PAGE_SCHEMA), str(tmp_path), scratch).count()
        == 0
    )
    assert read_archives(spark, str(tmp_path)).count() == 0
