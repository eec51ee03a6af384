import hashlib
import os

import pytest
import tiktoken

from frostline.llm.byte_bpe import SPLIT_PATTERN, decode, default_ranks, encode, encoded_documents

ROWS = [(1, "Hello  world, it's 2024!\n\n  end "), (2, None), (3, ""), (4, " \t\n "), (5, "añb ß 漢字 \U0001f600\U0001f600"),
        (6, "x" * 5000 + " yes" * 50_000), (7, "<|endoftext|>"), (7, "<|endoftext|>"), (8, "a\r\n\x00b  c"), (9, "'S 's'll")]


@pytest.fixture(scope="module")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return default_ranks()


@pytest.fixture(scope="module")
def whole_text(ranks):
    return tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


@pytest.mark.parametrize("chunk_chars", [1, 40, 10**9])
def test_ids_equal_whole_text_encoding_and_decode_back(documents, ranks, whole_text, chunk_chars):
    frame = documents(ROWS, {"ids": "1", "word": "'w'", "chunk": "2"})
    got = decode(encode(frame, ranks, chunk_chars), ranks).collect()
    assert sorted((r.doc_id, r.ids, bytes(r.decoded)) for r in got) == sorted(
        (i, whole_text(t or ""), (t or "").encode()) for i, t in ROWS)


def test_empty_table(documents, ranks):
    assert decode(encode(documents([]), ranks), ranks).count() == 0


def test_whole_table(spark, odd, ranks, whole_text):
    want = []
    for r in spark.read.parquet(f"{odd}/documents.parquet").collect():
        ids = whole_text(r.text or "")
        want.append((r.doc_id, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                     hashlib.sha256((r.text or "").encode()).hexdigest()))
    assert sorted(tuple(r) for r in encoded_documents(spark, odd).collect()) == sorted(want)
