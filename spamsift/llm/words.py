"""Words and word shingles of UTF-8 text as 64-bit hashes, computed with numpy for many texts at once.

Texts arrive as Arrow binary arrays, so their bytes are read in place. Every
operator that compares word sequences shares these definitions of a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Bytes that are neither ASCII letters or digits nor part of a non-ASCII character.
PUNCTUATION = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_SEGMENT = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_SHINGLE = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3,
                     0x589965CC75374CC3, 0x1D8E4E27C47D124F, 0xEB44ACCAB455D165, 0x9C6E6877736C46E3], np.uint64)


def lower_ascii(separators: bytes, blank: bytes = b" ") -> bytes:
    """A ``bytes.translate`` table that lower-cases A-Z and turns ``separators`` into ``blank``."""
    table = bytearray(_LOWER)
    for b in separators:
        table[b] = blank[0]
    return bytes(table)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the rolling base and of its inverse, grown on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(n, _BASE), _powers(n, pow(_BASE, -1, 1 << 64))
        return cls.up, cls.down


def pieces(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of at most ``rows`` rows, so that what is computed for a piece takes little memory."""
    for batch in batches:
        for at in range(0, max(batch.num_rows, 1), rows):
            yield batch.slice(at, rows)


class Words(NamedTuple):
    """Words of several texts in order; text i owns ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a binary or string array and the offset of every text (null: empty)."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_binary(column.type) or pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def _segment_end(data: np.ndarray, at: int, edges: np.ndarray, is_word: np.ndarray) -> int:
    """Where a segment that begins at ``at`` may end without cutting a word."""
    end, n = at + _SEGMENT, len(data)
    if end >= n:
        return n
    gaps = np.flatnonzero(~is_word[data[at:end]])
    last = max(at + int(gaps[-1]) + 1 if len(gaps) else at, int(edges[np.searchsorted(edges, end, "right") - 1]))
    if last > at:
        return last
    gaps, later = np.flatnonzero(~is_word[data[end:]]), np.searchsorted(edges, end)  # one word fills the segment
    return min(end + int(gaps[0]) if len(gaps) else n, int(edges[later]) if later < len(edges) else n)


def hash_words(data: np.ndarray, offsets: np.ndarray, separators: bytes, lower: bool = True) -> Words:
    """Hash every maximal run of non-separator bytes; A-Z count as a-z if ``lower``.

    Works through segments of about a megabyte, cut between words, so memory
    stays bounded for very long texts.
    """
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    value = np.frombuffer(_LOWER if lower else bytes(range(256)), np.uint8).astype(np.uint64) + np.uint64(1)
    hashes, starts, at, n = [], [], 0, len(data)
    edges = np.unique(offsets[offsets < n])
    while at < n:
        end = _segment_end(data, at, edges, is_word)
        part = data[at:end]
        word = is_word[part]
        cut = edges[np.searchsorted(edges, at):np.searchsorted(edges, end)] - at
        before, after = np.zeros(len(part), bool), np.zeros(len(part), bool)
        before[1:], after[:-1] = word[:-1], word[1:]
        before[cut] = False
        after[cut[cut > 0] - 1] = False
        first, last = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
        up, down = _Powers.of(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(value[part] * up[:len(part)], out=total[1:])
        hashes.append(mix((total[last] - total[first]) * down[first]))
        starts.append(first + at)
        at = end
    starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    return Words(np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), np.searchsorted(starts, offsets))


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """Sorted distinct hashes of k consecutive words of one text; of a shorter text, its whole sequence."""
    n = len(words)
    if not n:
        return words
    size = min(n, k)
    h = np.full(n - size + 1, size, np.uint64)
    for j in range(size):
        h += words[j:n - size + 1 + j] * _SHINGLE[j]
    return np.unique(mix(h))
