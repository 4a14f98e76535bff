"""Token ids against the tokenizers library, and token files there and back."""

import os
import struct

import numpy as np
import pytest
from tokenizers import Tokenizer

from factmine.llm.bpe import Vocabulary, add_decoded_text, add_token_ids, read_description
from factmine.llm.jobs import default_tokenizer
from factmine.llm.token_files import file_starts, frame, frames, read_token_files, write_token_files
from tests.llm.rows import documents, odd_documents


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer())


def test_ids_equal_the_library(spark, library):
    got = add_decoded_text(add_token_ids(documents(spark), default_tokenizer()), default_tokenizer())
    assert got.columns == ["doc_id", "text", "keys", "node", "chunk", "ids", "decoded"]
    for row in got.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_white_space_and_apostrophes(library):
    import pyarrow as pa
    texts = ["'s", "it's  'll", "a\n\nB", "x \n 's", "!!'s", "a b  c", "\t\tTab", "  lead", "trail  ", "1'2", "<|endoftext|>", "a  <|endoftext|> b",
             "né à　x", "日本語 text", "end'", "\0 nul\0"]
    words = Vocabulary(read_description(default_tokenizer()))
    for _ in range(2):  # the second time from memory
        for _, _, ids, bounds in words.encode(pa.array(texts)):
            for text, i, j in zip(texts, bounds, bounds[1:]):
                assert ids[i:j].tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_token_files(spark, library, tmp_path):
    folder = f"{tmp_path}/tokens"
    write_token_files(documents(spark), folder, default_tokenizer(), end_id=0)
    found = read_token_files(spark, folder).join(file_starts(spark, folder), "file").collect()
    expected, start = {}, 0
    for i, text in sorted(((i, text or "") for i, text, *_ in odd_documents())):
        ids = library.encode(text, add_special_tokens=False).ids + [0]
        expected.setdefault(i, []).append((start, ids))
        start += len(ids)
    got = {}
    for row in sorted(found, key=lambda r: r.file_start + r.tokens_before):
        got.setdefault(row.doc_id, []).append((row.file_start + row.tokens_before, np.frombuffer(row.ids, "<u4").tolist()))
    assert got == expected
    for row in spark.read.parquet(f"{folder}/index").collect():
        with open(os.path.join(folder, "records", row.file), "rb") as file:
            file.seek(row.offset)
            [(_, payload)] = frames(file.read(row.length))
        assert struct.unpack_from("<q", payload)[0] == row.doc_id


def test_damaged_record_is_reported():
    """The bytes are damaged on purpose."""
    data = bytearray(frame(b"12345678ab") + frame(b"12345678"))
    assert [x for _, x in frames(bytes(data))] == [b"12345678ab", b"12345678"]
    data[14] ^= 1
    with pytest.raises(ValueError):
        list(frames(bytes(data)))


def test_empty_table(spark, tmp_path):
    empty = documents(spark, [])
    assert add_token_ids(empty, default_tokenizer()).count() == 0
    write_token_files(empty, f"{tmp_path}/none", default_tokenizer())
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0
