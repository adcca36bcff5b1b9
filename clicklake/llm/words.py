"""The words of long texts as numbers, in parts of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clicklake.llm.tables import offsets_of

SLICE_BYTES = 4_000_000  # holds fewer than 2 ** 21 words, so three word numbers fit 63 bits


def word_runs(data: bytes, context: int, before: bytes = b"", limit: int | None = None) -> Iterator[tuple[pa.Array, np.ndarray, int]]:
    """Distinct words, the number of each word in order, and overlap, for each part of words parted by blanks.

    The first words of a part, as many as overlap, are the last ``context``
    words of the part before; ``before`` has those of the first part.
    """
    start, limit = 0, limit or SLICE_BYTES
    while start < len(data):
        end = data.find(b" ", start + limit)
        end = end if end >= 0 else len(data)
        words = pc.split_pattern(pa.array([before + data[start:end]], pa.large_binary()), b" ").values
        words = words.filter(pc.not_equal(words, b""))
        overlap = len(before.split(b" ")) - 1 if before else 0
        before = b" ".join([*words[-context:].to_pylist(), b""]) if len(words) else before
        coded = words.dictionary_encode()
        yield coded.dictionary, coded.indices.to_numpy().astype(np.int64), overlap
        start = end


@lru_cache(maxsize=1)
def _factors(size: int) -> np.ndarray:
    """Random odd factors for the bytes of a word; a longer list starts like a shorter one."""
    return np.random.default_rng(0).integers(0, 2**64, size, np.uint64) | np.uint64(1)


def word_hashes(words: pa.Array, seed: int = 0) -> np.ndarray:
    """64 bits for each word: a sum of its bytes, each times the factor of its place, mixed with ``seed``."""
    words = words.cast(pa.large_binary())
    bounds = offsets_of(words)
    sizes, bounds = np.diff(bounds), bounds - bounds[0]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets_of(words)[0] :][: bounds[-1]]
    place = np.arange(len(data)) - np.repeat(bounds[:-1], sizes)
    factors = _factors(1 << int(sizes.max(initial=1)).bit_length())
    terms = np.append((data + np.uint64(1)) * factors[place], np.uint64(0))
    sums = np.where(sizes > 0, np.add.reduceat(terms, bounds[:-1]), np.uint64(0)) if len(words) else np.empty(0, np.uint64)
    return phrase_hashes([sums ^ np.uint64(seed)])


def phrase_hashes(words: list[np.ndarray]) -> np.ndarray:
    """64 bits for each phrase, from the hashes of its words in order."""
    found = np.zeros(len(words[0]), np.uint64)
    for word in words:
        found = (found ^ word) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(29)
    return found
