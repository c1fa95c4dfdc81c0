"""Removing lines that repeat earlier ones, word for word or nearly so.

An exact set-similarity join over the lines of all documents. The words of
each line are ordered from rare to frequent; two lines that are alike enough
share a word among the first few of both, which an index of those prefixes
finds. Size, the positions of the shared word and a short signature of the words
rule out most candidates, a longer signature nearly all others that are unlike,
and the Jaccard similarity of the rest is computed.
A first, cheap round compares lines with the earliest one of the same sketch;
what it removes need not be compared with the other variants of that line.
Lines of few words say too little to be compared by their words; of those, only
exact repeats are removed, which a hash of the line finds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.columns import let
from vitrine.llm.scan import distinct_sets, mix, owners, pieces, range_hashes, words
from vitrine.llm.tables import BROADCAST_ROWS, sized, store

MIN_WORDS = 5
MIN_PERCENT = 80

_COUNT_BITS = 22
_RANK_BITS = 7
_LINE_FEED = 10
_SKETCHES = 3
_FACTORS = mix(np.arange(1, 2 * _SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)
_SIGNS = ["s0", "s1", "s2", "s3"]
_SHORT = ["half0", "half1"]  # the four folded into two
_LINE_SCHEMA = ("id bigint, line bigint, size int, print bigint, s0 bigint, s1 bigint, s2 bigint, s3 bigint, "
                "prefix array<int>, sketches array<bigint>")
_ONCE = 4  # the rank of words that occur once in the corpus


class _Lines(NamedTuple):
    """Word hashes and the line of each word; text, number in it from 0, start and end of each line."""

    hashes: np.ndarray
    owner: np.ndarray
    text: np.ndarray
    number: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _line_words(data: np.ndarray, bounds: np.ndarray) -> _Lines:
    feeds = np.flatnonzero(data == _LINE_FEED)
    text_starts = bounds[:-1]
    starts = np.sort(np.concatenate([text_starts, feeds + 1]), kind="stable")
    ends = np.sort(np.concatenate([bounds[1:], feeds]), kind="stable")
    text = np.searchsorted(text_starts, np.concatenate([text_starts, feeds]), side="right") - 1
    text = np.concatenate([np.arange(len(text_starts)), text[len(text_starts):]])
    text.sort()
    number = np.arange(len(text)) - np.searchsorted(text, text)
    w = words(data, bounds)
    owner = np.searchsorted(text, owners(w.bounds, np.arange(len(w.hashes))))
    owner += np.searchsorted(feeds, w.starts) - np.searchsorted(feeds, text_starts)[text[owner]]
    return _Lines(w.hashes, owner, text, number, starts, ends)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _COUNT_BITS)).astype(np.int64)


def _word_counts(docs: DataFrame) -> np.ndarray:
    """How often the words of each hash bucket occur in the corpus; the number of buckets is fixed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _COUNT_BITS, dtype=np.int64)
        for batch in batches:
            for piece in pieces(batch.column("text")):
                np.add.at(counts, _bucket(words(piece.data, piece.bounds).hashes), 1)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(counts[at])], names=["bucket", "n"])

    found = docs.select("text").mapInArrow(run, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << _COUNT_BITS)
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return counts


def _ranked(hashes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Words as numbers that sort from rare to frequent and tell words apart by 57 bits."""
    rank = ranks[_bucket(hashes)].astype(np.uint64)
    return rank << np.uint64(64 - _RANK_BITS) | mix(hashes) >> np.uint64(_RANK_BITS)


def _map(docs: DataFrame, ranks, min_words: int, schema: str, make: Callable[..., pa.RecordBatch],
         make_short: Callable[..., pa.RecordBatch] | None = None) -> DataFrame:
    """Apply ``make(ids, numbers, items, bounds)`` to the word sets of all lines of at least ``min_words`` words.

    ``make_short(ids, numbers, hashes)`` gets the other lines that have a word, with hashes of their whole text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                hashes, owner, text, number, starts, ends = _line_words(piece.data, piece.bounds)
                sizes = np.bincount(owner, minlength=len(text))
                long = sizes >= min_words
                place = np.cumsum(long) - 1
                use = long[owner]
                items, bounds = distinct_sets(place[owner[use]], _ranked(hashes[use], ranks.value), int(long.sum()))
                yield make(batch.column("id").take(pa.array(text[long] + piece.first)), number[long], items, bounds)
                if make_short:
                    short = (sizes > 0) & ~long
                    yield make_short(batch.column("id").take(pa.array(text[short] + piece.first)), number[short],
                                     range_hashes(piece.data, starts[short], ends[short]))

    return docs.select("id", "text").mapInArrow(run, schema)


def _signatures(items: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """256 parity bits for each set, as four numbers: two sets differ in at least as many items as bits."""
    bit = np.uint64(1) << (items & np.uint64(63))
    lane = items >> np.uint64(6) & np.uint64(len(_SIGNS) - 1)
    return [np.bitwise_xor.reduceat(np.where(lane == k, bit, np.uint64(0)), starts).view(np.int64) if len(starts)
            else np.zeros(0, np.int64) for k in range(len(_SIGNS))]


def _describe(percent: int) -> Callable[..., pa.RecordBatch]:
    def make(ids: pa.Array, number: np.ndarray, items: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        count, sizes = len(number), np.diff(bounds)
        owner = np.repeat(np.arange(count), sizes)
        starts = bounds[:-1]
        mixed = mix(items)
        prints = np.add.reduceat(mixed, starts) if count else mixed
        lows = [np.minimum.reduceat(mixed * factor, starts) if count else mixed for factor in _FACTORS]
        signs = _signatures(items, starts)
        sketches = np.stack([mix(lows[2 * k] ^ mix(lows[2 * k + 1])) for k in range(_SKETCHES)], axis=1)
        first = sizes - -(-sizes * percent // 100) + 1
        keep = np.arange(len(items)) - starts[owner] < first[owner]
        once = items[keep] >> np.uint64(64 - _RANK_BITS) == _ONCE
        prefix = np.where(once, 0, np.maximum(mixed[keep].astype(np.uint32), 1)).astype(np.uint32)
        lists = lambda edges, values: pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values))
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(number, pa.int64()), pa.array(sizes, pa.int32()), pa.array(prints.view(np.int64)),
             *map(pa.array, signs), lists(np.concatenate([[0], np.cumsum(first)]), prefix.view(np.int32)),
             lists(np.arange(count + 1) * _SKETCHES, sketches.ravel().view(np.int64))],
            names=["id", "line", "size", "print", *_SIGNS, "prefix", "sketches"])
    return make


def _describe_short(ids: pa.Array, number: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """Rows for lines that are compared as a whole only: without signature, prefix and sketches."""
    count = len(number)
    nothing = pa.array(np.zeros(count, np.int64))
    lists = lambda kind: pa.ListArray.from_arrays(pa.array(np.zeros(count + 1, np.int32)), pa.array([], kind))
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(number, pa.int64()), nothing.cast(pa.int32()), pa.array(hashes.view(np.int64)),
         *[nothing] * len(_SIGNS), lists(pa.int32()), lists(pa.int64())],
        names=["id", "line", "size", "print", *_SIGNS, "prefix", "sketches"])


def _whole(ids: pa.Array, number: np.ndarray, items: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(items.view(np.int64)))
    return pa.RecordBatch.from_arrays([ids, pa.array(number, pa.int64()), lists], names=["id", "line", "items"])


def _columns(frame: DataFrame, side: str, *names: str) -> DataFrame:
    return frame.select(*(c for c in frame.columns if c not in names), *(F.col(c).alias(f"{side}_{c}") for c in names))


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, percent: int = MIN_PERCENT,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, line)`` of every line that is like an earlier one, lines counted from 0.

    Lines are ordered by document id and place. A line counts as repeated when
    the word set of any earlier line of at least ``min_words`` words has a
    Jaccard similarity of ``percent`` or more with its own, whether or not that
    line is repeated itself. A line with fewer words is repeated when an earlier
    line has exactly the same text. Lines without a word part paragraphs and are
    never repeated. Rows with a null id or text have no lines. Ids are whole numbers,
    and rows of an equal id must have equal texts (see ``tables.with_own_ids``).
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).dropna()
    counts = _word_counts(rows)
    ranks = spark.sparkContext.broadcast(np.minimum(4 * np.log2(counts + 1), (1 << _RANK_BITS) - 1).astype(np.uint8))

    lines = store(_map(rows, ranks, min_words, _LINE_SCHEMA, _describe(percent), _describe_short))
    at = F.struct("id", "line")
    groups = store(lines.groupBy("print").agg(F.min(at).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    placed = lines.join(sized(groups), "print", "left")
    is_copy = F.coalesce(at > F.col("first"), F.lit(False))
    firsts = (placed.filter(~is_copy).withColumn("half0", F.col("s0").bitwiseXOR(F.col("s1")))
              .withColumn("half1", F.col("s2").bitwiseXOR(F.col("s3"))))

    key, pairs = ["id", "line"], ["a_id", "a_line", "b_id", "b_line"]

    def only(frame: DataFrame, links: DataFrame) -> DataFrame:
        """The rows of ``frame`` for the lines that ``links`` mentions."""
        side = lambda x: links.select(F.col(f"{x}_id").alias("id"), F.col(f"{x}_line").alias("line"))
        return frame.join(sized(store(side("a").unionByName(side("b")).distinct())), key, "left_semi")

    def with_both(links: DataFrame, frame: DataFrame) -> DataFrame:
        return (links.join(_columns(frame, "a", *frame.columns), pairs[:2])
                .join(_columns(frame, "b", *frame.columns), pairs[2:]))

    def apart(signs: list[str]) -> Column:
        return sum((F.bit_count(F.col(f"a_{s}").bitwiseXOR(F.col(f"b_{s}"))) for s in signs), F.lit(0))

    def verify(found: DataFrame) -> DataFrame:
        """Later lines of the pairs that are alike enough."""
        signs = store(only(lines.select(*key, *_SIGNS), found))
        near = store(with_both(found, sized(signs)).filter(apart(_SIGNS) <= F.col("most")).select(*pairs))
        ids = store(near.select(F.explode(F.array("a_id", "b_id")).alias("id")).distinct())
        texts = rows.join(sized(ids), "id", "left_semi")
        sets = store(only(_map(texts, ranks, min_words, "id bigint, line bigint, items array<bigint>", _whole), near))
        shared = F.size(F.array_intersect("a_items", "b_items"))
        return store(with_both(near, sets)
                     .filter(100 * shared >= percent * (F.size("a_items") + F.size("b_items") - shared))
                     .select(F.col("a_id").alias("id"), F.col("a_line").alias("line")).distinct())

    most = F.expr(f"((a_size + b_size) * {100 - percent}) div {100 + percent}")
    close = ((100 * F.least("a_size", "b_size") >= percent * F.greatest("a_size", "b_size"))
             & (apart(_SHORT) <= most))
    earlier = (F.col("b_id") < F.col("a_id")) | ((F.col("b_id") == F.col("a_id")) & (F.col("b_line") < F.col("a_line")))

    own = [*key, "size", *_SHORT]
    sketched = firsts.select(*own, F.explode("sketches").alias("sketch"))
    heads = store(sketched.groupBy("sketch").agg(F.min(F.struct(*own)).alias("h"), F.count("*").alias("n"))
                  .filter("n > 1").select("sketch", "h.*"))
    to_heads = store(_columns(sketched, "a", *own).join(sized(_columns(heads, "b", *own)), "sketch")
                     .filter(earlier & close).select(*pairs, most.alias("most")).distinct())
    found = verify(to_heads)

    # Both sides of the join read the same columns and rows, so that the index is shuffled once:
    # places of lines that are known to be repeated are stored as negative numbers instead of filtered out.
    own = [*key, "size", *_SHORT, "pos"]
    posted = (firsts.join(sized(found.withColumn("done", F.lit(True))), key, "left")
              .select(*key, "size", *_SHORT, "done", F.posexplode("prefix").alias("pos", "word"))
              .filter("word != 0").withColumn("pos", F.when(F.col("done"), -1 - F.col("pos")).otherwise(F.col("pos"))))
    place = lambda pos: F.greatest(F.col(pos), -1 - F.col(pos))
    others = (_columns(posted.drop("done"), "a", *own).join(_columns(posted.drop("done"), "b", *own), "word")
              .filter((place("a_pos") + place("b_pos") <= F.when(F.col("a_pos") < 0, -1).otherwise(most)) & earlier & close)
              .select(*pairs, most.alias("most")).distinct())
    found = found.unionByName(verify(store(others)))
    similar = store(lines.join(sized(store(found)), ["id", "line"], "left_semi").select("print").distinct())
    gone = placed.join(sized(similar.withColumn("alike", F.lit(True))), "print", "left")
    return gone.filter(is_copy | F.col("alike").isNotNull()).select(F.col("id").alias(id_col), "line")


def remove_lines(docs: DataFrame, repeated: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 count_col: str = "n_removed") -> DataFrame:
    """``docs`` without the ``repeated`` lines in their texts, and the number of lines taken from each.

    A text whose last line goes becomes empty. Other lines keep their order and
    their white space.
    """
    gone = store(repeated.groupBy(F.col(id_col).cast("long").alias("gone_id")).agg(F.collect_set("line").alias("gone")))
    # Eight line numbers take as much memory as a row without them.
    weight = gone.agg(F.sum(1 + F.size("gone") / 8)).first()[0] or 0
    gone = F.broadcast(gone) if weight <= BROADCAST_ROWS else gone
    place = docs.columns.index(text_col)
    kept = [c for c in docs.columns if c not in (text_col, count_col)]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(id_col).cast("long").alias("id"),
                       F.col(text_col).alias("text"))
    text = let(F.split("text", "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0).cast("long"), (F.size(lines) - 1).cast("long")), "gone"),
        lambda i: F.get(lines, i.cast("int"))), "\n"))
    cleaned = F.when(F.col("gone").isNull(), F.col("text")).otherwise(text).alias(text_col)
    columns = [F.col(f"row.`{c}`") for c in kept]
    return rows.join(gone, F.col("id") == F.col("gone_id"), "left").select(
        *columns[:place], cleaned, *columns[place:], F.coalesce(F.size("gone"), F.lit(0)).alias(count_col))
