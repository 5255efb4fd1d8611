"""Byte-level BPE against the tiktoken library, its offsets, and the way back to text."""

import hashlib
import os
import random

import pytest
import tiktoken
from corpus import ODD_TEXTS, documents, read_texts

from shelfwise.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))


@pytest.fixture(scope="module")
def tokenizer(ranks):
    return byte_bpe.byte_tokenizer(ranks)


@pytest.fixture(scope="module")
def plain(ranks):
    return tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def random_texts(count):
    rng = random.Random(5)
    letters = [*"aabnoe  \n\t\r-=.'s1A", *"éñ漢🙂́ 　 \x00\x85\x1c"]
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(count)]


def test_equals_the_plain_encoder_and_comes_back(spark, tokenizer, plain):
    texts = [*ODD_TEXTS, *random_texts(3000), "<|endoftext|>", "word " * 300_000, "x" * 200_000, " " * 100_000]
    table = documents(spark, texts).selectExpr("*", "1 AS ids", "2 AS bytes")
    tokens = byte_bpe.encoded(table, tokenizer)
    ids = {r["doc_id"]: r["ids"] for r in tokens.collect()}
    assert ids == {i: plain.encode_ordinary(text or "") for i, text in enumerate(texts)}
    back = byte_bpe.decoded(tokens.selectExpr("*", "3 AS bytes"), tokenizer).withColumn("text", byte_bpe.valid_text())
    for row in back.collect():
        want = texts[row["doc_id"]] or ""
        assert row["text"] == want and bytes(row["bytes"]) == want.encode()


def test_offsets_cover_the_characters(spark, tokenizer, plain):
    texts = [*ODD_TEXTS, *random_texts(500)]
    for row in byte_bpe.encoded(documents(spark, texts), tokenizer).collect():
        text, at = texts[row["doc_id"]] or "", 0
        bounds = [0]  # character in which each byte stands
        for n, character in enumerate(text):
            bounds += [n] * (len(character.encode()) - 1) + [n + 1]
        for token, start, end in zip(row["ids"], row["starts"], row["ends"], strict=True):
            size = len(plain.decode_single_token_bytes(token))
            assert start == bounds[at] and end == bounds[at + size - 1] + 1
            at += size


def test_cut_characters_and_unknown_ids(spark, tokenizer, plain):
    ids = plain.encode_ordinary("a𓀀b")
    assert len(ids) > 3  # the second character takes several tokens
    rows = [(1, ids), (2, ids[:2]), (3, ids[2:]), (4, None), (5, []), (6, [ids[0], None, -1, 10**9, ids[-1]])]
    table = byte_bpe.decoded(spark.createDataFrame(rows, "doc_id long, ids array<int>"), tokenizer)
    text = {r["doc_id"]: r["text"] for r in table.withColumn("text", byte_bpe.valid_text()).collect()}
    assert text[1] == "a𓀀b" and text[4] == text[5] == "" and text[6] == "ab"
    assert text[2].startswith("a�") and text[3].startswith("�") and text[3].endswith("b")


def test_whole_table(spark, data_root, plain):
    folder = f"{data_root}/sf0.01"
    digest = lambda data: hashlib.sha256(data).hexdigest()
    want = {}
    for doc, text in read_texts(spark, folder)[1].items():
        ids = plain.encode_ordinary(text or "")
        want[doc] = (len(ids), digest(",".join(map(str, ids)).encode()), digest((text or "").encode()))
    assert {r[0]: tuple(r)[1:] for r in byte_bpe.token_round_trip(spark, folder).collect()} == want


def test_empty_table(spark, tokenizer):
    tokens = byte_bpe.encoded(documents(spark, []), tokenizer)
    assert tokens.count() == byte_bpe.decoded(tokens, tokenizer).count() == 0
