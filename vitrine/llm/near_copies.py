"""Documents that share nearly all of their word n-grams: an exact Jaccard join.

Every document's set of n-grams is ordered by hash and cut into position
blocks, one more than the items by which two linked sets of its size can
differ. So two linked sets agree on at least one whole block, and an index of
whole blocks skips everything else. An empty block says nothing about a set and is
indexed with what follows it. In each index list the document with the
smallest id is compared with all others. Documents that proved highly similar
to it share its answers: only pairs that this leaves in different groups are
compared, after signatures of their differences have ruled out most of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.llm.scan import distinct_sets, grams, mix, owners, pieces, words
from vitrine.llm.tables import sized, store

MIN_WORDS = 5
MIN_PERCENT = 80

_CLASS_RATIO = 1.5
_LOOK_ON = 2  # how many blocks after an empty one are looked at


def _shingles(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text in ascending order; a shorter text is one n-gram."""
    w = words(data, bounds, lower=True)
    hashes, at = grams(w.hashes, w.bounds, size)
    found, owner = [hashes], [owners(w.bounds, at)]
    counts = np.diff(w.bounds)
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        whole = np.full(len(short), n, dtype=np.uint64)
        for k in range(n):
            whole = mix(whole) + w.hashes[w.bounds[short] + k]
        found.append(mix(whole))
        owner.append(short)
    return distinct_sets(np.concatenate(owner), np.concatenate(found), len(bounds) - 1)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    out = np.zeros(len(bounds) - 1, dtype=np.uint64)
    filled = np.diff(bounds) > 0
    if filled.any():
        out[filled] = np.add.reduceat(values, bounds[:-1][filled])
    return out


def _signatures(items: np.ndarray, bounds: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64 parity bits for each of ``2 ** level`` hash ranges of every set, as numbers, and where each set's begin.

    Two sets differ in at least as many items as bits.
    """
    base = np.concatenate([[0], np.cumsum(1 << levels)])
    out = np.zeros(base[-1], dtype=np.uint64)
    if len(items):
        owner = np.repeat(np.arange(len(levels)), np.diff(bounds))
        lane = base[owner] + (items >> (64 - levels[owner]).astype(np.uint64)).astype(np.int64)
        starts = np.flatnonzero(np.diff(lane, prepend=-1))
        out[lane[starts]] = np.bitwise_xor.reduceat(np.uint64(1) << (items & np.uint64(63)), starts)
    return out.view(np.int64), base


def _bits_apart(a: str, b: str) -> Column:
    """In how many bits two signatures differ; the longer one is folded to half its length first."""
    def halved(x: str, y: str) -> Column:
        pair = lambda i: F.get(x, (2 * i).cast("int")).bitwiseXOR(F.get(x, (2 * i + 1).cast("int")))
        return F.when(F.size(x) > F.size(y), F.transform(F.sequence(F.lit(0), F.expr(f"size({x}) div 2 - 1").cast("int")), pair)
                      ).otherwise(F.col(x))

    x, y = halved(a, b), halved(b, a)
    count = F.aggregate(F.zip_with(x, y, lambda v, w: F.bit_count(v.bitwiseXOR(w))), F.lit(0), lambda total, n: total + n)
    return F.when(F.size(x) == F.size(y), count).otherwise(0)


def _classes(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size classes by their smallest size, with the largest partner's size and the number of blocks."""
    lows = [1]
    while lows[-1] <= largest:
        lows.append(int(np.ceil(lows[-1] * _CLASS_RATIO)))
    lows = np.array([*lows, int(np.ceil(lows[-1] * _CLASS_RATIO))])
    partners = (lows[1:] - 1) * 100 // percent
    return lows[:-1], partners, (lows[1:] - 1 + partners) * (100 - percent) // (100 + percent) + 1


def _spread(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of ranges given by start and length, and the range of each."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner] + starts[owner], owner


def _after_empty(mixed: np.ndarray, counts: np.ndarray, content: np.ndarray, base: np.ndarray,
                 holder: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What to index for empty blocks: the block, how many blocks on to look, and the sum of items there.

    With fewer differences than blocks in a circle, there is a block from which on
    the first k blocks hold fewer than k differences, for every k. If that block is
    empty in both sets, the next one differs by one item at most: both sets without
    up to one item of it have what they share there in common. If they share nothing
    there either, the block after that differs by two items at most, and so on.
    """
    ends = np.cumsum(counts)
    bare = np.flatnonzero(counts == 0)
    cells, steps, sums = [], [], []
    for step in range(1, _LOOK_ON + 1):
        start = base[holder[bare]]
        block = start + (bare - start + step) % np.diff(base)[holder[bare]]
        which, last, rest = np.arange(len(bare)), (ends - counts)[block] - 1, content[block]
        for removed in range(step + 1):
            if removed:
                at, more = _spread(last + 1, ends[block[which]] - last - 1)
                which, last, rest = which[more], at, rest[more] - mixed[at]
            told = (counts[block[which]] > removed) | (step == _LOOK_ON)
            cells.append(bare[which[told]])
            steps.append(np.full(len(cells[-1]), step))
            sums.append(rest[told])
        bare = bare[counts[block] <= step]
    return np.concatenate(cells), np.concatenate(steps), np.concatenate(sums)


def _blocks(items: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index keys of all sets, and the set of each key.

    A set takes part in its own size class, and in the one below if a linked set
    there can be smaller than it.
    """
    sizes = np.diff(bounds)
    lows, partners, blocks = _classes(percent, int(sizes.max(initial=1)))
    own = np.searchsorted(lows, sizes, side="right") - 1
    keys, owner = [], []
    for back in (0, 1):
        group = own - back
        use = np.flatnonzero((sizes > 0) & (group >= 0) & ((back == 0) | (sizes <= partners[np.maximum(group, 0)])))
        if not len(use):
            continue
        number = blocks[group[use]]
        base = np.concatenate([[0], np.cumsum(number)])
        at, member = _spread(bounds[use], sizes[use])
        own_items = items[at]
        mixed = mix(own_items)
        cell = base[member] + ((own_items >> np.uint64(32)) * number[member].astype(np.uint64)
                               >> np.uint64(32)).astype(np.int64)
        counts = np.bincount(cell, minlength=base[-1])
        filled = np.flatnonzero(counts)
        content = np.zeros(base[-1], dtype=np.uint64)
        content[filled] = np.add.reduceat(mixed, (np.cumsum(counts) - counts)[filled])
        holder = np.repeat(np.arange(len(use)), number)
        empty, steps, sums = _after_empty(mixed, counts, content, base, holder)
        cells = np.concatenate([filled, empty])
        place = cells - base[holder[cells]] + (group[use][holder[cells]] << 32)
        place[len(filled):] += steps << 48
        keys.append(mix(mix(np.concatenate([content[filled], sums])) ^ mix(place.astype(np.uint64))))
        owner.append(use[holder[cells]])
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(owner)


def _map(docs: DataFrame, size: int, schema: str, make) -> DataFrame:
    """Apply ``make(ids, items, bounds)`` to the n-gram sets of whole texts, some thousand at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                items, bounds = _shingles(piece.data, piece.bounds, size)
                yield make(batch.column("id").slice(piece.first, len(bounds) - 1), items, bounds)

    return docs.mapInArrow(run, schema)


def _differ_by(percent: int, a: str, b: str) -> Column:
    """By how many items two sets of sizes ``a`` and ``b`` may differ and still be linked."""
    return F.expr(f"(({a} + {b}) * {100 - percent}) div {100 + percent}")


def group(docs: DataFrame, words_: int = MIN_WORDS, percent: int = MIN_PERCENT, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """``(<id_col>, n_shingles, component_id)`` for every document with an id.

    Two documents are linked when 100 times the size of their sets' intersection
    is at least ``percent`` times that of their union; ``component_id`` is the
    smallest id that links lead to. A set holds the distinct runs of ``words_``
    words, A-Z as a-z; a shorter text is one run. Documents without a word are
    linked with nothing. Ids are whole numbers, and rows of an equal id must have
    equal texts (see ``tables.with_own_ids``).
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")

    def describe(ids: pa.Array, items: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        prints = [_sums(mix(items + np.uint64(k)), bounds).view(np.int64) for k in (1, 2)]
        sizes = np.diff(bounds)
        bits = _signatures(items, bounds, np.full(len(sizes), 2))[0].reshape(-1, 4)
        levels = np.maximum(2, np.ceil(np.log2(np.maximum(sizes, 1) / 32))).astype(np.int64)
        wide, base = _signatures(items, bounds, levels)
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(sizes, pa.int64()), *map(pa.array, prints), *(pa.array(bits[:, k].copy()) for k in range(4)),
             pa.ListArray.from_arrays(pa.array(base, pa.int32()), pa.array(wide))],
            names=["id", "size", "p1", "p2", "s0", "s1", "s2", "s3", "wide"])

    sets = store(_map(rows, words_, "id bigint, size bigint, p1 bigint, p2 bigint, "
                                          "s0 bigint, s1 bigint, s2 bigint, s3 bigint, wide array<bigint>", describe))
    same = store(sets.filter("size > 0").groupBy("p1", "p2", "size").agg(
        F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    copies = store(sets.select("id", "p1", "p2", "size").join(sized(same), ["p1", "p2", "size"])
                         .filter("id != first").select("id", "first"))

    def index(ids: pa.Array, items: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        keys, owner = _blocks(items, bounds, percent)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), ids.take(pa.array(owner))], names=["key", "id"])

    keyed = _map(rows, words_, "key bigint, id bigint", index)
    heads = store(keyed.groupBy("key").agg(F.min("id").alias("head"), F.max("id").alias("last"))
                        .filter("head != last").drop("last"))
    lists = store(keyed.join(sized(heads), "key").join(sized(copies.select("id")), "id", "left_anti"))

    marks = sets.select("id", "size", "s0", "s1", "s2", "s3").dropDuplicates(["id"])
    named = lambda side: marks.select(*(F.col(c).alias(f"{side}_{c}") for c in marks.columns))
    apart = sum((F.bit_count(F.col(f"a_s{k}").bitwiseXOR(F.col(f"b_s{k}"))) for k in range(4)), F.lit(0))
    close = ((apart <= _differ_by(percent, "a_size", "b_size"))
             & (100 * F.least("a_size", "b_size") >= percent * F.greatest("a_size", "b_size")))

    members = store(lists.select("id").distinct())
    signs = store(sets.select("id", "size", "wide").join(sized(members), "id", "left_semi").dropDuplicates(["id"]))

    def whole(ids: pa.Array, items: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        lists_ = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(items.view(np.int64)))
        return pa.RecordBatch.from_arrays([ids, lists_], names=["id", "items"])

    def verify(pairs: DataFrame) -> DataFrame:
        """The linked ones of ``pairs``; whole sets are only fetched for pairs whose long signatures allow a link."""
        side = lambda x: signs.select(*(F.col(c).alias(f"{x}_{c}") for c in signs.columns))
        pairs = store(pairs.join(side("a"), "a_id").join(side("b"), "b_id")
                      .filter(_bits_apart("a_wide", "b_wide") <= _differ_by(percent, "a_size", "b_size")).select("a_id", "b_id"))
        ids = store(pairs.select(F.explode(F.array("a_id", "b_id")).alias("id")).distinct())
        tokens = store(_map(rows.join(sized(ids), "id", "left_semi").dropDuplicates(["id"]), words_,
                            "id bigint, items array<bigint>", whole))
        shared = F.size(F.array_intersect("x", "y"))
        return store(
            pairs.join(tokens.select(F.col("id").alias("a_id"), F.col("items").alias("x")), "a_id")
            .join(tokens.select(F.col("id").alias("b_id"), F.col("items").alias("y")), "b_id")
            .filter(100 * shared >= percent * (F.size("x") + F.size("y") - shared))
            .select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))

    to_heads = (lists.filter("id != head").select(F.col("id").alias("a_id"), F.col("head").alias("b_id")).distinct()
                .join(named("a"), "a_id").join(named("b"), "b_id").filter(close).select("a_id", "b_id"))
    links = verify(to_heads)

    groups = store(connected_components(links))
    small = sized(groups)
    placed = store(
        lists.join(small, "id", "left").withColumn("component", F.coalesce("component", "id"))
        .join(small.select(F.col("id").alias("head"), F.col("component").alias("main")), "head", "left")
        .withColumn("main", F.coalesce("main", "head")).join(marks, "id"))
    columns = ["id", "size", "s0", "s1", "s2", "s3", "component"]
    side = lambda name, frame: frame.select("key", *(F.col(c).alias(f"{name}_{c}") for c in columns))
    left = side("a", placed.filter("component != main and id != head"))
    right = side("b", placed.filter("id != head"))
    others = (left.join(right, "key").filter((F.col("a_component") != F.col("b_component")) & close)
              .select(F.least("a_id", "b_id").alias("a_id"), F.greatest("a_id", "b_id").alias("b_id")).distinct())
    links = (links.unionByName(verify(others))
             .unionByName(copies.select(F.col("id").alias("a"), F.col("first").alias("b"))))
    found = store(connected_components(links))
    return (sets.select("id", F.col("size").alias("n_shingles")).join(sized(found), "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")))
