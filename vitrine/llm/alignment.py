"""Which tokens of two vocabularies stand for the same text, counted over a corpus.

Every text is encoded with a byte-level vocabulary (A) and a vocabulary of word
pieces (B). Tokens are linked where their bytes overlap. The distinct linked
pairs of ids get numbers from a minimal perfect hash, so that tasks count
documents in dense vectors, which are summed up in a tree. A second pass aligns
the documents again and looks up how common each of their links is.

Texts are encoded once; both passes read the stored ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.bpe import PlainCodec
from vitrine.llm.perfect_hash import PerfectHash
from vitrine.llm.scan import pieces
from vitrine.llm.tables import store

#: Distinct pairs whose counts a task holds at a time, 16 bytes each. More are looked up in turns.
PAIRS_AT_ONCE = 8_000_000
PIECE_BYTES = 1 << 20
VECTOR = 1 << 16
BRANCHES = 64


class Vocabularies:
    """Both vocabularies: ``ranks`` is a rank file of A, ``model`` a sentencepiece model of B."""

    def __init__(self, ranks: bytes, model: bytes) -> None:
        self._a = PlainCodec(ranks)
        self._b = sentencepiece.SentencePieceProcessor(model_proto=model)
        as_bytes = lambda i, piece: (bytes([int(piece[3:5], 16)]) if self._b.is_byte(i)
                                     else piece.replace("▁", " ").encode())
        self._b_tokens = [as_bytes(i, self._b.id_to_piece(i)) for i in range(self._b.get_piece_size())]
        self.lengths = [np.array([len(t) for t in tokens], np.int64) for tokens in (self._a.tokens, self._b_tokens)]

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of both vocabularies; none for an empty text or one that B doesn't give back with a space before it.

        A has a token for every byte, so it gives back any text.
        """
        nothing = np.zeros(0, np.uint16)
        for text, b in zip(texts, self._b.encode(texts, num_threads=1)):
            if text and b"".join(map(self._b_tokens.__getitem__, b)) == b" " + text.encode():
                yield self._a.encode(" " + text).astype(np.uint16), np.array(b, np.uint16)
            else:
                yield nothing, nothing


class Aligned(NamedTuple):
    """Tokens of some documents and their links.

    ``ids`` and ``bounds`` hold the ids of A and B of all documents and where each
    document's begin; ``closes`` tells which tokens end a group. Link ``i`` joins
    the ids ``links[0][i]`` and ``links[1][i]``; document ``d`` has the links from
    ``link_bounds[d]`` on.
    """

    ids: list[np.ndarray]
    bounds: list[np.ndarray]
    closes: list[np.ndarray]
    links: list[np.ndarray]
    link_bounds: np.ndarray


def align(columns: list[list[bytes]], lengths: list[np.ndarray]) -> Aligned:
    """Align documents given by their packed ids.

    Laid end to end, both encodings of a document end at the same byte, so one
    pass over all bytes finds the groups and, between each two ends, a link.
    """
    ids = [np.frombuffer(b"".join(c), np.uint16) for c in columns]
    bounds = [np.cumsum([0, *(len(x) // 2 for x in c)]) for c in columns]
    ends = [np.cumsum(size[i]) for size, i in zip(lengths, ids)]
    if not len(ids[0]):
        return Aligned(ids, bounds, [np.zeros(0, bool)] * 2, ids, bounds[0])
    marks = np.zeros((2, ends[0][-1] + 1), bool)
    for mark, end in zip(marks, ends):
        mark[end] = True
    closes = [marks[1][ends[0]], marks[0][ends[1]]]
    cuts = np.flatnonzero(marks[0] | marks[1])
    links = [i[np.cumsum(mark[cuts]) - mark[cuts]] for i, mark in zip(ids, marks)]
    last = np.concatenate([[0], ends[0]])[bounds[0]]
    return Aligned(ids, bounds, closes, links, np.searchsorted(cuts, last, side="right"))


def _repeats(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values, sorted, and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.diff(values, prepend=-1))
    return values[first], np.diff(first, append=len(values))


def _pairs(links: list[np.ndarray]) -> np.ndarray:
    return links[0].astype(np.int64) << 16 | links[1]


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the values between neighbouring bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


class Groups:
    """Writes the groups of documents as ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, lengths: list[np.ndarray]) -> None:
        self._texts = [np.array([f"{i}{mark}" for mark in marks for i in range(len(size))], object)
                       for size, marks in zip(lengths, (",|", ",;"))]

    def __call__(self, found: Aligned) -> list[str]:
        after = [np.concatenate([[0], np.flatnonzero(c) + 1]) for c in found.closes]
        group = [np.cumsum(c) - c for c in found.closes]
        out = np.empty(sum(map(len, found.ids)), object)
        for side, (ids, closes) in enumerate(zip(found.ids, found.closes)):
            texts = self._texts[side]
            out[np.arange(len(ids)) + after[1 - side][group[side] + side]] = texts[ids + closes * (len(texts) // 2)]
        edges = found.bounds[0] + found.bounds[1]
        return ["".join(out[a:b].tolist())[:-1] for a, b in zip(edges, edges[1:])]


def _encoded(docs: DataFrame, ranks: bytes, model: bytes, id_col: str, text_col: str) -> DataFrame:
    """Packed ids of every document: ``(id, a, b)``."""
    shared = docs.sparkSession.sparkContext.broadcast((ranks, model))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = Vocabularies(*shared.value)
        for batch in batches:
            for piece in pieces(batch.column("text"), PIECE_BYTES):
                data, bounds = piece.data.tobytes(), piece.bounds.tolist()
                ids = list(vocabularies.encode([data[a:b].decode() for a, b in zip(bounds, bounds[1:])]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(piece.first, len(ids)),
                     *(pa.array([x[side].tobytes() for x in ids], pa.binary()) for side in (0, 1))], names=["id", "a", "b"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, a binary, b binary")


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[int, list[list[bytes]]]]:
    """Documents of a batch, some ``PIECE_BYTES`` of ids at a time, with the place of the first."""
    size = np.cumsum(pc.binary_length(batch.column("a")).to_numpy(zero_copy_only=False))
    first = 0
    while first < batch.num_rows:
        done = size[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(size, done + PIECE_BYTES, side="right")))
        part = batch.slice(first, last - first)
        yield first, [part.column(c).to_pylist() for c in ("a", "b")]
        first = last


def _counted(encoded: DataFrame, lengths: list[np.ndarray]) -> DataFrame:
    """Every task's distinct pairs and in how many of its documents they are linked: ``(pair, docs)``."""
    def total(pairs: list[np.ndarray], docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        found, at = np.unique(np.concatenate(pairs), return_inverse=True)
        return found, np.bincount(at, np.concatenate(docs), len(found)).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, docs, waiting = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        for batch in batches:
            for _, columns in _parts(batch):
                found = align(columns, lengths)
                owner = np.repeat(np.arange(len(found.link_bounds) - 1), np.diff(found.link_bounds))
                seen, times = _repeats(_repeats(owner << 32 | _pairs(found.links))[0] & 0xFFFFFFFF)
                pairs.append(seen)
                docs.append(times)
                waiting += len(seen)
                if waiting > 2 * len(pairs[0]) + (1 << 20):
                    merged = total(pairs, docs)
                    pairs, docs, waiting = [merged[0]], [merged[1]], 0
        found, times = total(pairs, docs)
        for i in range(0, len(found), 1 << 16):
            yield pa.RecordBatch.from_arrays([pa.array(x[i:i + (1 << 16)]) for x in (found, times)], names=["pair", "docs"])

    return encoded.mapInArrow(run, "pair long, docs long")


def _summed(vectors: DataFrame, *keys: str) -> DataFrame:
    """Add up the vectors with equal keys, one row at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for part, branch, docs in zip(*(batch.column(c).to_pylist() for c in ("part", "branch", "docs"))):
                key = (part, branch if "branch" in keys else 0)
                sums[key] = sums.get(key, 0) + np.frombuffer(docs, np.int64)
        for (part, branch), docs in sums.items():
            yield pa.RecordBatch.from_pylist([{"part": part, "branch": branch, "docs": docs.tobytes()}])

    return vectors.repartition(*keys).mapInArrow(run, vectors.schema)


def _dense(counted: DataFrame, hashed: PerfectHash) -> np.ndarray:
    """Documents of each hashed pair, by its number: each task fills a vector, and a tree adds them up."""
    shared = counted.sparkSession.sparkContext.broadcast(hashed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(-(-shared.value.size // VECTOR) * VECTOR, np.int64)
        for batch in batches:
            at = shared.value(batch.column("pair").to_numpy())
            np.add.at(vector, at[at >= 0], batch.column("docs").to_numpy()[at >= 0])
        for part, docs in enumerate(vector.reshape(-1, VECTOR)):
            if docs.any():
                yield pa.RecordBatch.from_pylist([{"part": part, "docs": docs.tobytes()}])

    vectors = counted.mapInArrow(run, "part long, docs binary").select(
        "part", (F.spark_partition_id() % BRANCHES).cast("long").alias("branch"), "docs")
    out = np.zeros(-(-hashed.size // VECTOR) * VECTOR, np.int64)
    for row in _summed(_summed(vectors, "part", "branch"), "part").toLocalIterator():
        out[row.part * VECTOR:(row.part + 1) * VECTOR] = np.frombuffer(row.docs, np.int64)
    return out[:hashed.size]


def _ranges(counted: DataFrame) -> Iterator[tuple[int, int]]:
    """Ranges of A ids with up to ``PAIRS_AT_ONCE`` distinct pairs each."""
    a = F.shiftright("pair", 16).alias("a")
    first, held = 0, 0
    for row in counted.select("pair").distinct().groupBy(a).count().orderBy("a").toLocalIterator():
        if held and held + row["count"] > PAIRS_AT_ONCE:
            yield first, row.a
            first, held = row.a, 0
        held += row["count"]
    yield first, 1 << 16


def align_documents(docs: DataFrame, ranks: bytes, model: bytes, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Align every document; one row per input row.

    Returns ``<id_col>``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, the
    numbers of tokens, groups and links; ``n_best``, the links that are as common
    as any of their A id; ``count_sum``, the sum over the links of the number of
    documents that have the same link; and ``groups`` as ``a1,a2|b1;a3|b2,b3``.
    Null and empty texts, and texts that B doesn't give back exactly, have no
    tokens: zeros and an empty text. Both vocabularies may have up to 65,536 ids.
    """
    spark = docs.sparkSession
    lengths = Vocabularies(ranks, model).lengths
    encoded = store(_encoded(docs, ranks, model, id_col, text_col))
    counted = store(_counted(encoded, lengths))
    kind = encoded.schema["id"].dataType.simpleString()
    rows = encoded.select("*", *(F.lit(0).cast("long").alias(c) for c in ("n_best", "count_sum")))
    ranges = list(_ranges(counted))
    for low, high in ranges:
        inside = counted.filter((F.col("pair") >= low << 16) & (F.col("pair") < high << 16))
        hashed = PerfectHash(inside.select("pair").distinct().toArrow().column("pair").to_numpy())
        times = _dense(inside, hashed)
        best = np.zeros(1 << 16, np.int64)
        np.maximum.at(best, (hashed.keys() >> np.uint64(16)).astype(np.int64), times)
        shared = spark.sparkContext.broadcast((hashed, times, best))
        last = high == ranges[-1][1]

        def run(batches: Iterator[pa.RecordBatch], shared=shared, last=last) -> Iterator[pa.RecordBatch]:
            hashed, times, best = shared.value
            write = Groups(lengths) if last else None
            for batch in batches:
                for first, columns in _parts(batch):
                    found = align(columns, lengths)
                    at = hashed(_pairs(found.links))
                    known = at >= 0
                    seen = np.where(known, times[at] if len(times) else 0, 0)
                    part = batch.slice(first, len(columns[0]))
                    n_best = _sums(known & (seen == best[found.links[0]]), found.link_bounds)
                    sums = {"n_best": part.column("n_best").to_numpy() + n_best,
                            "count_sum": part.column("count_sum").to_numpy() + _sums(seen, found.link_bounds)}
                    if last:
                        out = {"id": part.column("id"), "n_a": np.diff(found.bounds[0]), "n_b": np.diff(found.bounds[1]),
                               "n_groups": _sums(found.closes[0], found.bounds[0]),
                               "n_links": np.diff(found.link_bounds), **sums, "groups": pa.array(write(found), pa.string())}
                    else:
                        out = {c: part.column(c) for c in ("id", "a", "b")} | sums
                    yield pa.RecordBatch.from_pydict(out)

        if last:
            return rows.mapInArrow(run, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                        "count_sum long, groups string").withColumnRenamed("id", id_col)
        rows = store(rows.mapInArrow(run, rows.schema))
