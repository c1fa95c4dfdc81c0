"""Reading words out of Arrow text columns with numpy, about a megabyte at a time.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. Words are identified by a 64-bit
hash of their UTF-8 bytes; nothing here loops over single words or characters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: The word arrays of a piece take some 20 times its size. Small ones also stay in the processor's cache.
PIECE_BYTES = 1 << 20
PIECE_TEXTS = 8192
LONG_WORD = 1024

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: White space and every other ASCII character that is no letter or digit.
PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_MASK = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_SEED = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


class Piece(NamedTuple):
    """Whole consecutive texts: ``data[bounds[i]:bounds[i + 1]]`` is text ``first + i``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Word ``j`` is ``data[starts[j]:ends[j]]``; text ``i`` has words ``bounds[i]`` up to ``bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """Split a text column into runs of whole texts of about ``limit`` bytes; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), first + PIECE_TEXTS, len(texts))
        yield Piece(first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that any of their bits can serve as a hash."""
    x = x ^ (x >> _HALF)
    x *= _SPREAD
    x ^= x >> _HALF
    x *= _SPREAD
    x ^= x >> _HALF
    return x


def words(data: np.ndarray, bounds: np.ndarray, lower: bool = False,
          breaks: np.ndarray = WHITE_SPACE) -> Words:
    """Find and hash the words of each text; with ``lower``, A-Z count as a-z.

    ``breaks`` tells for each byte value whether it separates words.
    """
    inside = ~breaks[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    padded = np.zeros(len(data) + 8, dtype=np.uint8)
    padded[:len(data)] = _LOWER[data] if lower else data
    return Words(_hash(padded, starts, ends - starts), starts, ends, np.searchsorted(starts, bounds))


def _hash(padded: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash byte ranges, eight bytes of every range at a time."""
    eight = np.ndarray(len(padded) - 7, dtype="<u8", buffer=padded, strides=(1,))
    out = mix(sizes.astype(np.uint64) * _SEED)
    out = mix(out ^ (eight[starts] & _MASK[np.minimum(sizes, 8)]))
    long = np.flatnonzero(sizes > LONG_WORD)
    more, done = np.flatnonzero((sizes > 8) & (sizes <= LONG_WORD)), 8
    while len(more):
        part = eight[starts[more] + done] & _MASK[np.minimum(sizes[more] - done, 8)]
        out[more] = mix(out[more] ^ part)
        done += 8
        more = more[sizes[more] > done]
    for j in long:
        digest = hashlib.blake2b(padded[starts[j]:starts[j] + sizes[j]], digest_size=8).digest()
        out[j] = int.from_bytes(digest, "little")
    return out


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte range ``data[starts[j]:ends[j]]``; none is empty."""
    return _hash(np.concatenate([data, np.zeros(8, dtype=np.uint8)]), starts, ends - starts)


def beginnings(data: np.ndarray, found: Words, size: int) -> np.ndarray:
    """Hash of the first ``size`` bytes, 8 at most, of each word, with A-Z as a-z."""
    padded = np.zeros(len(data) + 8, dtype=np.uint8)
    padded[:len(data)] = _LOWER[data]
    eight = np.ndarray(len(padded) - 7, dtype="<u8", buffer=padded, strides=(1,))
    return mix((eight[found.starts] & _MASK[np.minimum(found.ends - found.starts, size)]) + np.uint64(size))


def grams(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and the first word of each run."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    out = hashes[:count].copy()
    for k in range(1, size):
        out = mix(out) + hashes[k:k + count]
    whole = np.ones(count, dtype=bool)
    for k in range(1, size):
        crossing = bounds[1:-1] - k
        whole[crossing[(crossing >= 0) & (crossing < count)]] = False
    at = np.flatnonzero(whole)
    return mix(out[at]), at


def owners(bounds: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The text that each word position belongs to."""
    return np.searchsorted(bounds, at, side="right") - 1


def distinct_sets(owner: np.ndarray, items: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the items of each owner; return them with ``count + 1`` bounds."""
    order = np.argsort(items)
    owner = owner[order].astype(np.uint16 if count <= 1 << 16 else np.int64)
    order = order[np.argsort(owner, kind="stable")]
    items = items[order]
    sizes = np.bincount(owner, minlength=count)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    fresh = np.ones(len(items), dtype=bool)
    fresh[1:] = items[1:] != items[:-1]
    starts = bounds[:-1]
    fresh[starts[starts < len(items)]] = True
    kept = np.concatenate([[0], np.cumsum(fresh)])[bounds]
    return items[fresh], kept


def characters(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, and where each text begins and ends among them."""
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype="<u4")
    if len(points) == len(data):
        return points, bounds
    return points, np.searchsorted(np.flatnonzero((data & 0xC0) != 0x80), bounds)
