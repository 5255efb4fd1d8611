"""Byte-level BPE: texts to token ids and back, with the `tokenizers` library over Arrow batches.

A vocabulary of byte strings is written in the library's alphabet, which has a printable character
for each byte. The ranks of the vocabulary say which pair of neighbours is merged first, and any pair
that forms a token can be merged.

A token never holds white space behind another character, nor anything else behind a letter, so a text
can be cut there without a change of its tokens. Each batch is cut into such pieces and the library sees
every distinct piece once; a text of any length is handled in pieces as well.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from shelfwise.llm.text import IS_SPACE, text_blocks

#: Splits a text into contractions, words, numbers, other characters and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
BLOCK_BYTES = 1 << 23  # text in which the library sees no piece twice
_PIECES = 1 << 14  # pieces that the library encodes at a time

# Kinds of bytes between which a text can be cut.
_SPACE, _LETTER, _SIGN, _LEAD = 1, 2, 3, 4
_KINDS = np.where(IS_SPACE, _SPACE, 0).astype(np.uint8)
_KINDS[0x21:0x7F] = _SIGN
_KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = _LETTER
_KINDS[0xC3:0xE0] = _LEAD  # begins a character of two bytes that isn't white space


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte: itself if it is printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(0x100 + n) for n, b in enumerate(others)}


def byte_tokenizer(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """A tokenizer whose ids are `ranks`; of the pairs that form a token, the lowest rank is merged first."""
    characters = byte_characters()
    spelled = lambda token: "".join(characters[b] for b in token)
    merges = [
        (spelled(token[:cut]), spelled(token[cut:]))
        for token in sorted(ranks, key=ranks.get)
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    vocabulary = {spelled(token): rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocab=vocabulary, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    return tokenizer


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a text file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=4)
def _loaded(stored: str) -> Tokenizer:
    """The tokenizer of a Python worker, which later tasks of the worker use again."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
    return Tokenizer.from_str(stored)


def _pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where to cut texts: at their ends, in front of white space, and between a letter and a sign.

    Only ASCII white space, letters and signs are looked for. What stands before white space must not
    be white space of another script, so it is an ASCII character or one of two bytes.
    """
    kinds = np.frombuffer(data.tobytes().translate(_KINDS.tobytes()), np.uint8)
    before, after = kinds[:-1], kinds[1:]
    solid = (before == _LETTER) | (before == _SIGN)
    solid[1:] |= kinds[:-2] == _LEAD
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (solid & (after == _SPACE)) | ((before == _LETTER) & (after == _SIGN))
    cut[offsets] = True
    return np.flatnonzero(cut)


def _encoded_pieces(library: Tokenizer, pieces: list[str], offsets: bool) -> list[pa.ListArray]:
    """The ids of each piece, and with `offsets` the first and last characters that they cover."""
    sizes, columns = [], [[] for _ in range(3 if offsets else 1)]
    for first in range(0, len(pieces), _PIECES):
        encodings = library.encode_batch(pieces[first : first + _PIECES], add_special_tokens=False)
        sizes.extend(map(len, encodings))
        columns[0].append(np.fromiter(chain.from_iterable(e.ids for e in encodings), np.int32))
        if offsets:
            covered = np.array([*chain.from_iterable(e.offsets for e in encodings)], np.int32).reshape(-1, 2)
            columns[1].append(covered[:, 0])
            columns[2].append(covered[:, 1])
    starts = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    return [pa.ListArray.from_arrays(starts, np.concatenate(c) if c else np.zeros(0, np.int32)) for c in columns]


def encoded(documents: DataFrame, tokenizer: Tokenizer, offsets: bool = True) -> DataFrame:
    """Token ids of whole texts: doc_id, `ids`, and with `offsets` also `starts` and `ends`.

    These are the characters that each token covers. Tokens that share a character, of which each has
    some of the bytes, all cover that character. A null or empty text has no tokens. Each row is
    encoded by itself, so a repeated row gives the same ids again.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer.to_str())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _loaded(shared.value)
        for rows, data, bounds in text_blocks(batches, limit=BLOCK_BYTES):
            cuts = _pieces(data, bounds)
            pieces = pa.Array.from_buffers(
                pa.string(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)]
            ).dictionary_encode()
            found = [lists.take(pieces.indices) for lists in _encoded_pieces(library, pieces.dictionary.to_pylist(), offsets)]
            ends = found[0].offsets.to_numpy()  # tokens before each piece
            columns = [lists.flatten() for lists in found]
            if offsets:
                before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                shift = before[cuts[:-1]] - before[bounds[np.searchsorted(bounds, cuts[:-1], "right") - 1]]
                shift = np.repeat(shift, np.diff(ends)).astype(np.int32)
                columns[1:] = [pa.array(c.to_numpy() + shift) for c in columns[1:]]
            tokens = pa.array(ends[np.searchsorted(cuts, bounds)])
            yield pa.RecordBatch.from_arrays([rows.column(0), *(pa.ListArray.from_arrays(tokens, c) for c in columns)], names)

    names = ["doc_id", "ids", *(["starts", "ends"] if offsets else [])]
    schema = "doc_id long, " + ", ".join(f"{name} array<int>" for name in names[1:])
    return documents.select("doc_id", "text").mapInArrow(encode, schema)


def decoded(tokens: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """`tokens` with `bytes` in place of its column `ids`: the bytes that the ids stand for.

    All other columns stay. Null ids, and ids outside the vocabulary, stand for no bytes. Ids that
    were cut from a longer list can begin or end inside a character; see `valid_text`.
    """
    of_character = {character: byte for byte, character in byte_characters().items()}
    spelled = [tokenizer.id_to_token(i) or "" for i in range(max(tokenizer.get_vocab().values(), default=-1) + 1)]
    table = pa.array([bytes(map(of_character.get, token)) for token in spelled], pa.large_binary())
    shared = tokens.sparkSession.sparkContext.broadcast(table)  # as small as the vocabulary
    others = [c for c in tokens.columns if c not in ("ids", "bytes")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            lists = batch.column(len(others))
            ids = lists.flatten()
            known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(table)))
            pieces = table.take(pc.if_else(known, ids, None))  # their bytes lie end to end
            ends = np.frombuffer(pieces.buffers()[1], np.int64)
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            bounds = ends[np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)]
            texts = pa.Array.from_buffers(
                pa.large_binary(), len(batch), [None, pa.py_buffer(bounds), pieces.buffers()[2]]
            ).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*others, "bytes"])

    schema = tokens.select(*others).schema.add("bytes", "binary")
    return tokens.select(*others, "ids").mapInArrow(decode, schema)


def valid_text(data: str = "bytes"):
    """The decoded bytes as text; what is left of a character that was cut becomes U+FFFD."""
    return F.make_valid_utf8(F.col(data).cast("string"))


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again: number of tokens, digest of the ids, digest of the bytes.

    `tokenizer_dir` holds the rank file; by default it is the folder that TOKENIZER_DIR names.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    tokenizer = byte_tokenizer(ranks)
    tokens = encoded(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer, offsets=False)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    counted = tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), "ids"
    )
    return decoded(counted, tokenizer).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("bytes", 256).alias("decoded_sha256")
    )
