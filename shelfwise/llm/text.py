"""Texts as bytes: vectorised splitting and hashing of words and lines inside Arrow batches.

Texts are handled as UTF-8 bytes, so ASCII white space, ASCII case and line breaks can be found
without decoding. Hashes are 64-bit polynomials over random byte values; they are the same in every
task and session.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_FACTOR = 0x9E3779B97F4A7C13  # odd, and 3 modulo 8
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def byte_values(seed: int, lower: bool = True) -> np.ndarray:
    """A random 64-bit value for each byte; with `lower`, A-Z have the values of a-z."""
    values = np.random.default_rng(seed).integers(1, 2**64, 256, dtype=np.uint64)
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


LOWER_VALUES = byte_values(1)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def text_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with their text bytes and offsets, in blocks of about `limit` bytes or a single row.

    A null text has no bytes.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column))
        _, offsets, data = texts.buffers()
        width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        offsets = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        start = 0
        while start < len(texts):
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            end = min(end, len(texts))
            yield (
                batch.slice(start, end - start),
                data[offsets[start] : offsets[end]],
                offsets[start : end + 1] - offsets[start],
            )
            start = end


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS["up"]) < size:
        for name, factor in (("up", _FACTOR), ("down", pow(_FACTOR, -1, 2**64))):
            powers = np.full(max(size, BLOCK_BYTES + 1), factor, np.uint64)
            powers[0] = 1
            _POWERS[name] = np.multiply.accumulate(powers)
    return _POWERS["up"][:size], _POWERS["down"]


def span_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = LOWER_VALUES
) -> np.ndarray:
    """64-bit hash of each span data[start:end]; equal bytes have equal hashes wherever they stand."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def gram_hashes(data: np.ndarray, size: int, values: np.ndarray = LOWER_VALUES) -> np.ndarray:
    """The hash that `span_hashes` gives, for the span of `size` bytes from each place on."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    hashes = sums[size:] - sums[: len(sums) - size]
    hashes *= down[: len(hashes)]
    hashes += np.uint64(size)
    return mixed(hashes)


def runs(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes of one non-zero kind that stay in one document."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kind = kinds[data]
    change = np.ones(len(data), bool)
    np.not_equal(kind[1:], kind[:-1], out=change[1:])
    firsts = offsets[:-1]
    change[firsts[firsts < len(data)]] = True
    starts = np.flatnonzero(change)
    ends = np.append(starts[1:], len(data))
    real = kind[starts] > 0
    return starts[real], ends[real]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words: runs of bytes other than ASCII white space."""
    return runs(data, offsets, (~IS_SPACE).view(np.uint8))


def owners(offsets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Index of the document that holds each start."""
    return np.searchsorted(offsets[1:], starts, "right")
