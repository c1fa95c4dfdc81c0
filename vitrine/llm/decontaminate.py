"""Finding benchmark passages in documents by greedy string tiling.

Runs of ``min_match`` words that a document shares with a benchmark item are
its seeds. Seeds that continue each other form longer matches. Only the first and
the last seed of a match are looked up, those with different words before or after
them in the two texts, so texts that repeat a word or phrase have few. The longest
match is marked in both texts, what it covers is taken away from the others,
and so on until no match of ``min_match`` words is left. The marked share of
the item tells how much of it the document holds, in whatever order.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.scan import Words, grams, mix, owners, pieces, words

MIN_MATCH = 5
MIN_COVERAGE = 0.6
PART_BYTES = 32 << 20

_FILTER_BITS = 20
_DOC_EDGE, _ITEM_EDGE = 0, 1  # stand for the words beyond a text, which are never alike


class Edges(NamedTuple):
    """Word runs of the items by hash and neighbouring word, each with its item and place there.

    ``groups`` are the hashes of a run with its neighbour, and ``begins`` and ``ends`` tell where those runs lie.
    """

    hashes: np.ndarray
    item: np.ndarray
    place: np.ndarray
    groups: np.ndarray
    begins: np.ndarray
    ends: np.ndarray

    def unlike(self, hashes: np.ndarray, beside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a given run and an equal one of the items that has another neighbour, as their numbers."""
        low = np.searchsorted(self.hashes, hashes, side="left")
        high = np.searchsorted(self.hashes, hashes, side="right")
        wanted = _with_neighbour(hashes, beside)
        group = np.minimum(np.searchsorted(self.groups, wanted), len(self.groups) - 1)
        same = self.groups[group] == wanted
        begin, end = np.where(same, self.begins[group], low), np.where(same, self.ends[group], low)
        n = high - low - (end - begin)
        which = np.repeat(np.arange(len(n)), n)
        entry = np.arange(len(which)) + (low - np.cumsum(n) + n)[which]
        return which, entry + np.where(entry >= begin[which], (end - begin)[which], 0)


class Seeds(NamedTuple):
    """Where matches with the items can begin and end."""

    first: Edges
    last: Edges
    ids: pa.Array
    sizes: np.ndarray
    present: np.ndarray


def _with_neighbour(hashes: np.ndarray, beside: np.ndarray) -> np.ndarray:
    return mix(hashes ^ mix(beside))


def _edges(hashes: np.ndarray, beside: np.ndarray, item: np.ndarray, place: np.ndarray) -> Edges:
    order = np.lexsort((beside, hashes))
    hashes, beside = hashes[order], beside[order]
    begins = np.append(0, np.flatnonzero((np.diff(hashes) != 0) | (np.diff(beside) != 0)) + 1)[:len(hashes)]
    ends = np.append(begins[1:], len(hashes))[:len(begins)]
    groups = _with_neighbour(hashes[begins], beside[begins])
    by = np.argsort(groups)
    return Edges(hashes, item[order], place[order], groups[by], begins[by], ends[by])


def _neighbours(w: Words, at: np.ndarray, size: int, edge: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words before and after the runs at ``at``, ``edge`` where their text begins or ends."""
    text = owners(w.bounds, at)
    padded = np.concatenate([[edge], w.hashes, [edge]]).astype(np.uint64)
    return (np.where(at == w.bounds[text], np.uint64(edge), padded[at]),
            np.where(at + size == w.bounds[text + 1], np.uint64(edge), padded[at + size + 1]))


def _seeds(items: pa.Table, min_match: int) -> Seeds:
    found, sizes = [], []
    for piece in pieces(items.column("text")):
        w = words(piece.data, piece.bounds, lower=True)
        hashes, at = grams(w.hashes, w.bounds, min_match)
        item = owners(w.bounds, at)
        found.append((hashes, *_neighbours(w, at, min_match, _ITEM_EDGE), item + piece.first, at - w.bounds[item]))
        sizes.append(np.diff(w.bounds))
    hashes, before, after, item, place = (np.concatenate(x) for x in zip(*found))
    present = np.zeros(1 << _FILTER_BITS, dtype=bool)
    present[hashes >> np.uint64(64 - _FILTER_BITS)] = True
    return Seeds(_edges(hashes, before, item, place), _edges(hashes, after, item, place),
                 items.column("id").combine_chunks(), np.concatenate(sizes), present)


def tiles(at: np.ndarray, place: np.ndarray, sizes: np.ndarray, min_match: int) -> list[tuple[int, int, int]]:
    """Greedy tiling from the matches of one document and one item, each as long as it can be.

    A tile is (first word in the document, first word in the item, words); the
    longest comes first, among equal ones the earliest in the document.
    """
    queue = list(zip((-sizes).tolist(), at.tolist(), place.tolist()))
    heapq.heapify(queue)
    origin = int(at.min())
    in_doc = np.zeros(int((at + sizes).max()) - origin, dtype=bool)
    in_item = np.zeros(int((place + sizes).max()), dtype=bool)
    out = []
    while queue:
        size, i, j = heapq.heappop(queue)
        taken = in_doc[i - origin:i - origin - size] | in_item[j:j - size]
        if not taken.any():
            out.append((i, j, -size))
            in_doc[i - origin:i - origin - size] = in_item[j:j - size] = True
            continue
        ends = np.append(np.flatnonzero(taken), -size)
        starts = np.append(0, ends[:-1] + 1)
        for k in np.flatnonzero(ends - starts >= min_match).tolist():
            heapq.heappush(queue, (int(starts[k] - ends[k]), i + int(starts[k]), j + int(starts[k])))
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH,
                  min_coverage: float = MIN_COVERAGE, id_col: str = "doc_id",
                  item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Every document and benchmark item that it holds at least ``min_coverage`` of.

    Returns ``(<id_col>, <item_col>, item_words, covered_words, coverage, tiles)``.
    Upper and lower case of A-Z are alike. An item of fewer than ``min_match``
    words is never found, nor is one without text; a document without text has
    no match. Copies of an item are reported each. Items reach the tasks in
    parts of about ``PART_BYTES`` of text, with one pass over the documents for
    each, so a large benchmark takes more passes rather than more memory.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).alias("id"), F.col(text_col).alias("text")).filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("text is not null")
    schema = (f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, "
              f"`{item_col}` {items.schema['id'].dataType.simpleString()}, item_words bigint, "
              "covered_words bigint, coverage double, tiles array<struct<doc_word:int,item_word:int,words:int>>")
    arrow_tiles = pa.list_(pa.struct([(n, pa.int32()) for n in ("doc_word", "item_word", "words")]))

    def search(part: int) -> DataFrame:
        table = items.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).toArrow()
        if not table.num_rows:
            return spark.createDataFrame([], schema)
        shared = spark.sparkContext.broadcast(_seeds(table, min_match))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seeds = shared.value
            for batch in batches:
                found = [(piece.first + doc, item, tiling) for piece in pieces(batch.column("text"))
                         for doc, item, tiling in _matches(piece.data, piece.bounds, seeds, min_match, min_coverage)]
                if not found:
                    continue
                doc, item, tiling = zip(*found)
                covered = np.array([sum(t[2] for t in x) for x in tiling])
                whole = seeds.sizes[list(item)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(doc)), seeds.ids.take(pa.array(item)),
                     pa.array(whole, pa.int64()), pa.array(covered, pa.int64()), pa.array(covered / whole),
                     pa.array([[dict(zip(("doc_word", "item_word", "words"), t)) for t in x] for x in tiling],
                              arrow_tiles)],
                    names=[id_col, item_col, "item_words", "covered_words", "coverage", "tiles"])

        return rows.mapInArrow(run, schema)

    return reduce(DataFrame.unionAll, (search(part) for part in range(parts)))


def _matches(data: np.ndarray, bounds: np.ndarray, seeds: Seeds, min_match: int,
             min_coverage: float) -> Iterator[tuple[int, int, list[tuple[int, int, int]]]]:
    """Documents of one piece with the items they hold, and the tiles."""
    w = words(data, bounds, lower=True)
    hashes, at = grams(w.hashes, w.bounds, min_match)
    maybe = np.flatnonzero(seeds.present[hashes >> np.uint64(64 - _FILTER_BITS)])
    hashes, at = hashes[maybe], at[maybe]
    if not len(at) or not len(seeds.first.hashes):
        return

    def ordered(edges: Edges, beside: np.ndarray) -> tuple[np.ndarray, ...]:
        which, entry = edges.unlike(hashes, beside)
        doc = owners(w.bounds, at[which])
        item, inside, place = edges.item[entry], edges.place[entry], at[which] - w.bounds[doc]
        order = np.lexsort((place, place - inside, item, doc))
        return doc[order], item[order], place[order], inside[order]

    # Along two texts laid side by side, first and last seeds take turns.
    before, after = _neighbours(w, at, min_match, _DOC_EDGE)
    doc, item, place, inside = ordered(seeds.first, before)
    size = ordered(seeds.last, after)[2] - place + min_match
    edges = np.flatnonzero((np.diff(doc) != 0) | (np.diff(item) != 0)) + 1
    for start, end in zip(np.append(0, edges).tolist(), np.append(edges, len(doc)).tolist()):
        if start == end:
            continue
        least = min_coverage * seeds.sizes[item[start]]
        if size[start:end].sum() < least:
            continue
        tiling = tiles(place[start:end], inside[start:end], size[start:end], min_match)
        if sum(t[2] for t in tiling) >= least:
            yield int(doc[start]), int(item[start]), tiling
