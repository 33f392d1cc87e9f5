"""Blocks of documents, and the words of their texts as numbers.

Counting something over a whole corpus and looking the counts up again takes one exchange of
packed arrays: each block of documents sends its distinct keys to the shards that own them,
and each shard sends its answers back to the block. Both stay small at any corpus size, and
a key is sent once per block however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_CHARS = 4_000_000
#: Blocks whose distinct keys one shard can take.
BLOCKS_PER_SHARD = 8
ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Blocks:
    """Documents with the number of their ``block``, and how many blocks and shards there are."""

    docs: DataFrame
    count: int
    shards: int


def in_blocks(docs: DataFrame, *columns: Column | str, chars: int = BLOCK_CHARS) -> Blocks:
    """Deal documents by ``doc_id`` into blocks of about ``chars`` characters."""
    total = docs.agg(F.sum(F.length("text").cast("long") + 1)).first()[0] or 0
    count = max(1, -(-total // chars))
    block = F.pmod(F.xxhash64("doc_id"), F.lit(count)).cast("int").alias("block")
    return Blocks(docs.select(block, "doc_id", *columns, "text"), count, max(1, -(-count // BLOCKS_PER_SHARD)))


_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: A fixed random number for each byte, an odd multiplier and its inverse modulo 2**64.
_BYTE = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)
_INVERSE = np.uint64(pow(int(ODD), -1, 1 << 64))
_CHUNK = 1 << 20


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.full(count - 1, base, np.uint64)]).cumprod(dtype=np.uint64)


def _numbers(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word of a text, and where the words start.

    A word's number is a polynomial of its bytes modulo 2**64. A running sum gives those of
    all words at once, shifted by their places, which the inverse powers take back.
    """
    data = np.frombuffer(text, np.uint8)
    space = np.concatenate([[True], _SPACE[data], [True]])
    edge = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edge[::2], edge[1::2]
    sums, factors = prefix_sums(data)
    return mix((sums[ends] - sums[starts]) * factors[starts]), starts


def word_numbers(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit numbers of the words of all texts, one after the other, and each text's word count.

    White space of ASCII parts words, and A-Z counts as a-z. Equal words have equal numbers in
    every task. A null text has no words.
    """
    numbers, counts, parts, size = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [], 0

    def flush() -> None:
        found, starts = _numbers(b"\n".join(parts))
        borders = np.cumsum([0, *(len(p) + 1 for p in parts)])
        numbers.append(found)
        counts.append(np.diff(np.searchsorted(starts, borders)))

    for text in texts:
        parts.append((text or "").encode("utf-8", "surrogatepass").lower())
        size += len(parts[-1])
        if size >= _CHUNK:
            flush()
            parts, size = [], 0
    if parts:
        flush()
    return np.concatenate(numbers), np.concatenate(counts)


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread numbers over all 64 bits."""
    keys = (keys ^ (keys >> np.uint64(32))) * ODD
    return keys ^ (keys >> np.uint64(29))


def runs(owners: np.ndarray, count: int) -> np.ndarray:
    """Where each owner's part of a sorted array starts, and the end."""
    return np.searchsorted(owners, np.arange(count + 1))



def prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums over bytes, and factors that take a place back out of them.

    ``mix((sums[b] - sums[a]) * factors[a])`` numbers the bytes from ``a`` to ``b``, alike
    wherever they stand.
    """
    size = 1 << max(16, len(data).bit_length())
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[data] * _powers(int(ODD), size)[: len(data)], dtype=np.uint64)])
    return sums, _powers(int(_INVERSE), size)
