"""Test token file round trips, selective reads and corruption detection."""

import io
from itertools import accumulate

import numpy as np
import pytest
import zstandard

from gridledger.llm.seekable import DamagedFileError, TokenFileReader, TokenFileWriter
from gridledger.llm.token_files import read_token_files, write_token_files
from tests.llm.brute_force import encode_text
from tests.llm.corpus import (
    documents,
    generate_edge_case_texts,
    generate_prose,
    create_dirty_documents,
)
from tests.support import create_dataframe, collect_sorted_rows


def test_edge_case_rows_round_trip_across_multiple_files(
    spark, tmp_path, word_tokenizer
):
    texts = generate_edge_case_texts()
    output_dir = tmp_path / "a corpus"
    write_token_files(
        create_dirty_documents(spark, texts),
        str(output_dir),
        word_tokenizer,
        end_id=1,
        files=4,
    )
    expected = [
        np.array([*encode_text(word_tokenizer, text), 1], "<u4")
        for text in texts.values()
    ]
    assert collect_sorted_rows(read_token_files(spark, str(output_dir))) == [
        (doc_id, start, len(token_ids), token_ids.tobytes())
        for doc_id, token_ids, start in zip(
            texts, expected, accumulate(map(len, expected), initial=0)
        )
    ]
    files = sorted(output_dir.glob("*.zst*"))
    concatenated = io.BytesIO(b"".join(path.read_bytes() for path in files))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(concatenated, read_across_frames=True)
        .read()
    )
    assert (
        len(files) == 4
        and decompressed == np.concatenate(expected).astype("<u2").tobytes()
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, {}), str(output_dir), word_tokenizer, end_id=1
        )


def test_decompresses_only_requested_documents(spark, tmp_path, byte_tokenizer):
    texts = {doc_id: generate_prose(50, doc_id) for doc_id in range(5)}
    output_dir = tmp_path / "corpus"
    write_token_files(
        documents(spark, texts), str(output_dir), byte_tokenizer, end_id=70_000, files=1
    )
    # Deliberately corrupt the first document's frame.
    (path,) = output_dir.glob("*.zst")
    path.write_bytes(flip_byte(path.read_bytes(), 40))
    requested_ids = create_dataframe(
        spark, "doc_id bigint", [(3,), (3,), (None,), (99,), (1,)]
    )
    assert collect_sorted_rows(
        read_token_files(spark, str(output_dir), requested_ids), "doc_id", "ids"
    ) == [
        (
            doc_id,
            np.array(
                [*encode_text(byte_tokenizer, texts[doc_id]), 70_000], "<u4"
            ).tobytes(),
        )
        for doc_id in (1, 3)
    ]
    with pytest.raises(Exception, match="DamagedFileError: document 0"):
        read_token_files(spark, str(output_dir)).collect()


def test_reader_detects_corruption():
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, id_bytes=2, level=1)
    writer.add(7, np.random.default_rng(0).integers(1 << 16, size=50))
    writer.finish()
    content = stream.getvalue()
    assert len(TokenFileReader(io.BytesIO(content)).ids(0)) == 50
    # Each input is deliberately corrupted or truncated.
    for corrupted, expected_message in [
        (flip_byte(content, 30), "fails its checksum"),
        (flip_byte(content, 0), "cannot be decompressed"),
        (content[:-3], "does not end in a seek table"),
        (content[5:], "does not fit"),
        (b"", "cut short"),
    ]:
        with pytest.raises(DamagedFileError, match=expected_message):
            TokenFileReader(io.BytesIO(corrupted)).ids(0)


def flip_byte(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 0xFF]) + content[offset + 1 :]
