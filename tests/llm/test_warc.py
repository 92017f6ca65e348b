"""Tests for WARC archives. Pages are synthetic and file corruption is simulated."""

import hashlib
import struct
from datetime import datetime, timezone

import pytest
import zstandard
from pyspark.errors import PythonException

from reelrank.llm.warc import WarcArchive, WarcSettings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_text,
    table,
    make_dirty_df,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
HTML_TEMPLATE = f"<html><nav>{random_text(0, 80)}</nav><p>{{}}</p><footer>{random_text(1, 40)}</footer></html>"


def test_edge_case_pages_round_trip(spark, tmp_path):
    warc_like_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n" * 4
    payloads = [
        *EDGE_CASE_TEXTS,
        "é" * 50,
        "a" * 99,
        warc_like_payload,
        random_text(3, 300_000),
    ] * 2
    urls = [
        None,
        "",
        "http://a.example/é b\r\nWARC-Type: forged",
        "http://a.example/%20?x=1",
    ]
    expected_urls = [
        "about:blank",
        "about:blank",
        "http://a.example/%C3%A9%20b%0D%0AWARC-Type:%20forged",
        urls[3],
    ]
    rows = [(index - 2, urls[index % 4], html) for index, html in enumerate(payloads)]
    archive = WarcArchive.write(
        make_dirty_df(spark, rows, PAGES_SCHEMA),
        str(tmp_path / "a b%"),
        WarcSettings(file_bytes=100_000),
    )

    expected = {}
    for index, html in enumerate(payloads):
        payload = (html or "").encode()
        first_index = payloads.index(html)
        type_and_reference = (
            ("revisit", first_index - 2)
            if len(payload) >= 100 and first_index < index
            else ("response", None)
        )
        stored_payload = payload if type_and_reference[0] == "response" else None
        expected[index - 2] = (
            expected_urls[index % 4],
            *type_and_reference,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            stored_payload,
        )
    assert collect_by_id(archive.read()) == expected
    assert collect_by_id(
        archive.read(table(spark, [(5,), (5,), (None,), (999,)], "page_id bigint"))
    ) == {5: expected[5]}


def test_file_contains_zstd_dictionary_and_one_frame_per_record(spark, tmp_path):
    rows = [
        (
            page_id,
            f"http://a.example/{page_id}",
            HTML_TEMPLATE.format(random_text(page_id + 9, 20)),
        )
        for page_id in range(200)
    ]
    captured_at = datetime(2024, 5, 6, tzinfo=timezone.utc)
    archive = WarcArchive.write(
        table(spark, rows, PAGES_SCHEMA).coalesce(1),
        str(tmp_path),
        captured_at=captured_at,
    )
    (file,) = (tmp_path / "files").iterdir()
    content = file.read_bytes()
    magic, dictionary_size = struct.unpack("<II", content[:8])
    dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + dictionary_size])
    remaining = content[8 + dictionary_size :]
    assert magic == 0x184D2A5D and dictionary.dict_id() != 0

    size_with_dictionary = len(remaining)
    size_without_dictionary = 0
    for _, url, html in rows:
        assert zstandard.get_frame_parameters(remaining).dict_id == dictionary.dict_id()
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        record = decompressor.decompress(remaining)
        remaining = decompressor.unused_data
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            f"{html}\r\n\r\n".encode()
        )
        assert (
            f"WARC-Date: 2024-05-06T00:00:00Z\r\nWARC-Target-URI: {url}\r\n".encode()
            in record
        )
        size_without_dictionary += len(zstandard.compress(record))
    assert not remaining and size_with_dictionary < size_without_dictionary / 2

    file.write_bytes(content[:-1] + bytes([content[-1] ^ 1]))
    with pytest.raises(PythonException, match="does not decompress"):
        archive.read().collect()


def test_single_null_page_has_empty_payload(spark, tmp_path):
    archive = WarcArchive.write(
        table(spark, [(1, None, None)], PAGES_SCHEMA), str(tmp_path)
    )
    assert archive.read().first().payload == b""
