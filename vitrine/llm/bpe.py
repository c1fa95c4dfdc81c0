"""Byte-level BPE encoding that encodes a passage shared by many documents once.

Texts are cut into chunks where a rolling hash of the last 32 bytes hits a
fixed pattern, so the same passage gives the same chunks in every document
that holds it. Documents are dealt to tasks by content, which brings copies
together, and a task encodes each distinct chunk once. Cutting changes the
tokens around a cut, so every join is repaired: the text between the last
point where the left chunk's tokens agree with those of the whole text and the
first such point of the right chunk is encoded again. A point agrees when a
token that ends in a visible ASCII character is followed by one that starts
with white space; no token of the whole text can span it. The joined ids equal
those of encoding the whole text.
"""

from __future__ import annotations

import base64
import hashlib
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.scan import pieces

PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
END_OF_TEXT = "<|endoftext|>"
#: White space of this length is encoded on its own: the pattern's search would run out of steps on a million characters.
LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{50000,}")
CHUNK_BITS = 10
WINDOW = 32
REMEMBERED_TOKENS = 8_000_000

_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 32, 256, dtype=np.uint32)
_FACTOR = 0x9E3779B1


class PlainCodec:
    """Encodes texts one by one; ``special`` gives tokens that the pattern doesn't make.

    ``ranks`` is a rank file of a byte-level vocabulary: ``<base64 token> <id>`` lines.
    """

    def __init__(self, ranks: bytes, special: tuple[str, ...] = ()) -> None:
        tokens = {base64.b64decode(token): int(rank)
                  for token, rank in (line.split() for line in ranks.splitlines() if line)}
        extra = {text: max(tokens.values()) + 1 + i for i, text in enumerate(special)}
        self._bpe = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens=extra)
        self._one_piece = tiktoken.Encoding("piece", pat_str="(?s:.+)", mergeable_ranks=tokens, special_tokens={})
        self._special = special
        self.tokens = [b""] * (len(tokens) + len(extra))
        for token, rank in [*tokens.items(), *((text.encode(), i) for text, i in extra.items())]:
            self.tokens[rank] = token

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text. Of a long run of white space, the last character belongs to what follows it."""
        parts, start = [], 0
        for run in LONG_SPACE.finditer(text):
            ends_here = run.end() == len(text) or text.startswith(self._special, run.end())
            stop = run.end() - (not ends_here)
            parts += [self._bpe.encode_to_numpy(text[start:run.start()], allowed_special="all"),
                      self._one_piece.encode_to_numpy(text[run.start():stop])]
            start = stop
        last = self._bpe.encode_to_numpy(text[start:], allowed_special="all")
        return np.concatenate([*parts, last]) if parts else last


class Codec:
    """Encoder and decoder of whole texts; remembers the chunks it has encoded. ``ranks`` as in ``PlainCodec``."""

    def __init__(self, ranks: bytes) -> None:
        self._plain = PlainCodec(ranks, (END_OF_TEXT,))
        self._tokens = self._plain.tokens
        self._opens = bytes(t[:1] in (b" ", b"\t", b"\n", b"\r", b"\v", b"\f") for t in self._tokens)
        self._closes = bytes(0x21 <= t[-1] <= 0x7E if t else False for t in self._tokens)
        self._seen: dict[bytes, tuple[array, int, int, int, int]] = {}
        self._held = 0

    def whole(self, text: bytes) -> array:
        """Encode without chunks."""
        return array("I", self._plain.encode(text.decode()).tobytes())

    def _chunk(self, text: bytes) -> tuple[array, int, int, int, int]:
        """Ids of one chunk with its first and last agreeing points, as token and byte positions.

        The first is -1 where the chunk has no such point.
        """
        key = hashlib.blake2b(text, digest_size=16).digest()
        found = self._seen.get(key)
        if found is None:
            ids = self.whole(text)
            opens, closes = self._opens, self._closes
            agrees = lambda i: opens[ids[i]] and closes[ids[i - 1]]
            head = next((i for i in range(1, len(ids)) if agrees(i)), -1)
            tail = next((i for i in range(len(ids) - 1, 0, -1) if agrees(i)), -1)
            found = (ids, head, tail, sum(len(self._tokens[i]) for i in ids[:max(head, 0)]),
                     len(text) - sum(len(self._tokens[i]) for i in ids[tail:]))
            if self._held > REMEMBERED_TOKENS:
                self._seen.clear()
                self._held = 0
            self._seen[key] = found
            self._held += len(ids)
        return found

    def encode(self, text: bytes, cuts: list[int]) -> array:
        """Ids of ``text`` from those of its chunks, which end at ``cuts``."""
        if not cuts:
            return array("I", self._chunk(text)[0])
        out, open_text, start = array("I"), [], 0
        for end in [*cuts, len(text)]:
            chunk = text[start:end]
            ids, head, tail, head_bytes, tail_bytes = self._chunk(chunk)
            start = end
            if head < 0:
                open_text.append(chunk)
                continue
            out += self.whole(b"".join([*open_text, chunk[:head_bytes]]))
            out += ids[head:tail]
            open_text = [chunk[tail_bytes:]]
        out += self.whole(b"".join(open_text))
        return out

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self._tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


def cut_points(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Positions in ``data`` where a chunk ends: between characters, never near a text's start."""
    rolled, width, factor = _BYTE_VALUES[data], 1, _FACTOR
    while width < WINDOW:
        earlier = rolled[:-width] * np.uint32(factor)
        rolled = rolled.copy()
        rolled[width:] += earlier
        width, factor = 2 * width, factor * factor % (1 << 32)
    cuts = np.flatnonzero(rolled >> np.uint32(32 - CHUNK_BITS) == 0) + 1
    cuts = cuts[cuts < len(data)]
    cuts = cuts[(data[cuts] & 0xC0) != 0x80]
    owner = np.searchsorted(bounds, cuts, side="right") - 1
    return cuts[cuts - bounds[owner] >= WINDOW]


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts: ``(<id_col>, n_tokens, ids)``, one row per input row.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers. A
    null text counts as empty and has no tokens; the text of the special
    end-of-text token becomes that token. Rows are moved once, by their
    smallest line hash and then their id, so that copies meet and a large group
    of copies still spreads over tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    lines = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    rows = rows.repartitionByRange(F.array_min(lines), F.xxhash64("id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in batches:
            for piece in pieces(batch.column("text")):
                cuts = cut_points(piece.data, piece.bounds)
                edges = np.searchsorted(cuts, piece.bounds)
                data, bounds, ids = piece.data.tobytes(), piece.bounds.tolist(), []
                for i, (start, end) in enumerate(zip(bounds, bounds[1:])):
                    ids.append(codec.encode(data[start:end], (cuts[edges[i]:edges[i + 1]] - start).tolist()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(piece.first, len(ids)),
                     pa.array([len(x) for x in ids], pa.int64()),
                     pa.array([x.tobytes() for x in ids], pa.binary())], names=["id", "n_tokens", "ids"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_tokens bigint, ids binary").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks: bytes, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add the text of packed token ids as ``text_col``; null ids give a null text.

    Bytes that are not UTF-8, as where a sequence was cut inside a character,
    become the replacement character.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    kept = [c for c in encoded.columns if c != text_col]
    rows = encoded.select(*kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in batches:
            at = batch.schema.get_field_index(ids_col)
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                texts = [None if x is None else codec.decode(np.frombuffer(x, dtype="<u4"))
                         for x in part.column(at).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=[*kept, text_col])

    return rows.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema),
                                           f"`{text_col}` string"]))
