"""Tests for tokenization and token storage. File corruption is simulated."""

import io
import itertools
import os
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard

from reelrank.llm import tokenization, word_memo
from reelrank.llm.queries import get_default_tokenizer_path
from reelrank.llm.seekable import SeekableFile, write_frames
from reelrank.llm.token_store import TokenStore
from reelrank.llm.zstd_files import CorruptFileError
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_text,
    table,
    make_dirty_df,
)

ROWS = [
    (index * 7 - 20, text)
    for index, text in enumerate(
        [*EDGE_CASE_TEXTS, *(random_text(seed, 80) for seed in range(60))]
    )
]


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


@pytest.mark.parametrize(
    ("vocabulary", "end_id"), [("word_bpe_49k.json", 2), ("byte_bpe_50k.json", 70_000)]
)
def test_round_trip_preserves_tokens_and_document_order(
    spark, tmp_path, vocabulary, end_id
):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    store = TokenStore.write(
        make_dirty_df(spark, ROWS),
        str(tmp_path),
        tokenizer_path,
        end_id,
        file_bytes=4000,
    )
    token_ids = plain.encode_texts(dict(ROWS), tokenizer_path, end_id)
    offsets = itertools.accumulate(map(len, token_ids.values()), initial=0)
    expected = {
        doc_id: (offset, pack_token_ids(token_ids[doc_id]))
        for doc_id, offset in zip(token_ids, offsets)
    }
    assert collect_by_id(store.read()) == expected
    requested_ids_df = table(
        spark, [(-20,), (120,), (120,), (2,), (None,)], "doc_id bigint"
    )
    assert collect_by_id(TokenStore(spark, str(tmp_path)).read(requested_ids_df)) == {
        doc_id: expected[doc_id] for doc_id in (-20, 120)
    }

    files = sorted((tmp_path / "files").iterdir())
    concatenated = io.BytesIO(b"".join(file.read_bytes() for file in files))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(concatenated, read_across_frames=True)
        .readall()
    )
    assert len(files) > 2
    assert np.frombuffer(
        decompressed, "<u2" if end_id == 2 else "<u4"
    ).tolist() == list(itertools.chain(*token_ids.values()))


def test_corrupt_frame_does_not_affect_other_frames():
    sink = pa.BufferOutputStream()
    documents = [(5, np.array([1, 2, 3])), (8, np.array([4, 5]))]
    write_frames(sink, iter(documents), 2, 2**20, 3)
    content = bytearray(sink.getvalue())
    assert struct.unpack("<IBI", content[-9:]) == (3, 0x80, 0x8F92EAB1)
    magic, _, first_frame_size, *first_entry = struct.unpack_from(
        "<5I", content, len(content) - 9 - 3 * 12 - 8
    )
    assert (magic, *first_entry) == (
        0x184D2A5E,
        6,
        xxhash.xxh64_intdigest(b"\1\0\2\0\3\0") % 2**32,
    )

    content[first_frame_size - 1] ^= 1
    file = SeekableFile(pa.BufferReader(content))
    assert (file.doc_ids.tolist(), file.starts.tolist(), file.tokens(1).tolist()) == (
        [5, 8],
        [0, 3],
        [4, 5],
    )
    with pytest.raises(CorruptFileError, match="checksum"):
        file.tokens(0)
    for truncated in (content[:-1], b""):
        with pytest.raises(CorruptFileError):
            SeekableFile(pa.BufferReader(truncated))


@pytest.mark.parametrize("memo_bytes", [0, 3000, word_memo.MEMO_BYTES])
def test_cached_word_encoding_matches_full_text_encoding(
    spark, monkeypatch, memo_bytes
):
    monkeypatch.setattr(word_memo, "MEMO_BYTES", memo_bytes)
    batches = [
        pa.record_batch({"doc_id": [doc_id], "text": [text or ""]})
        for doc_id, text in ROWS * 2
    ]
    encoded = tokenization.Encoder.from_file(
        spark, get_default_tokenizer_path(), 1
    ).encode(batches)
    expected = list(
        plain.encode_texts(dict(ROWS), get_default_tokenizer_path(), 1).values()
    )
    assert [tokens.tolist() for _, tokens, _ in encoded] == expected * 2


def test_cached_tokenizer_matches_reference_on_random_text():
    rng = random.Random(1)
    characters = [
        *map(chr, range(400)),
        *"  \n''.,!?ssttaeEÉ" * 25,
        "ẞ",
        "\u0301",
        "</w>",
    ]
    texts = {doc_id: "".join(rng.choices(characters, k=200)) for doc_id in range(500)}
    tokens, offsets = word_memo.CachedTokenizer(
        Path(get_default_tokenizer_path()).read_text()
    ).encode(pa.array(texts.values()))
    expected = plain.encode_texts(texts, get_default_tokenizer_path(), 1)
    assert [
        [*token_ids.tolist(), 1] for token_ids in np.split(tokens, offsets[1:-1])
    ] == list(expected.values())
