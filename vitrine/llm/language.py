"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the two- and three-character sequences of every labelled text
in a fixed number of hash buckets. The table of log probabilities, languages by
buckets, has a size that does not depend on the corpus; tasks get a copy and
score whole batches of texts by adding up the entries of the buckets that occur.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.scan import characters, pieces

BUCKET_BITS = 16
SMOOTHING = 0.5
UNKNOWN = "und"

_BLANK = 32


class Model(NamedTuple):
    """``log_probs[k]`` holds the log probability of each bucket in ``languages[k]``."""

    languages: list[str]
    log_probs: np.ndarray
    priors: np.ndarray


@cache
def _letter_table() -> np.ndarray:
    """Lower case of each letter; a blank for all other characters."""
    table = np.full(sys.maxunicode + 1, _BLANK, dtype=np.uint32)
    for c in range(len(table)):
        if chr(c).isalpha():
            low = chr(c).lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


def _grams(letters: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of each n-gram that begins with a letter or a single blank, bounds by text, letters by text."""
    points, edges = characters(data, bounds)
    points = letters[points]
    is_letter = points != _BLANK
    has = np.concatenate([[0], np.cumsum(is_letter)])[edges]
    padded = np.concatenate([points, np.full(2, _BLANK, np.uint32)]).astype(np.uint32)
    ends = edges[1:]
    use = is_letter.copy()
    use[:-1] |= is_letter[1:]
    use[ends[(ends > 0) & (ends > edges[:-1])] - 1] = False
    at = np.flatnonzero(use)
    two = padded[at] * np.uint32(0x01000193) ^ padded[at + 1] * np.uint32(0x9E3779B1)
    last = np.zeros(len(padded), dtype=bool)
    last[ends[ends > 1] - 2] = True
    third = np.where(last[at], np.uint32(_BLANK), padded[at + 2])
    three = (two ^ (two >> np.uint32(15))) * np.uint32(0x85EBCA6B) ^ third * np.uint32(0xC2B2AE35)
    shift = np.uint32(32 - BUCKET_BITS)
    buckets = np.empty(2 * len(at), dtype=np.uint32)
    buckets[0::2] = (two * np.uint32(0xCC9E2D51)) >> shift
    buckets[1::2] = (three * np.uint32(0xCC9E2D51)) >> shift
    return buckets, 2 * np.searchsorted(at, edges), np.diff(has)


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Learn from every row with a text and a language; without one, the model knows no language."""
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, totals = _letter_table(), {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for piece in pieces(batch.column("text")):
                buckets, bounds, _ = _grams(letters, piece.data, piece.bounds)
                names = langs[piece.first:piece.first + len(bounds) - 1]
                for name in set(names):
                    mine = np.repeat([x == name for x in names], np.diff(bounds))
                    found = totals.setdefault(name, [0, np.zeros(1 << BUCKET_BITS, dtype=np.int64)])
                    found[0] += names.count(name)
                    found[1] += np.bincount(buckets[mine], minlength=1 << BUCKET_BITS)
        for name, (texts, counts) in totals.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * (len(at) + 1), pa.string()), pa.array(np.append(at, -1), pa.int32()),
                 pa.array(np.append(counts[at], texts), pa.int64())], names=["lang", "bucket", "n"])

    counted = (rows.mapInArrow(count, "lang string, bucket int, n bigint")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names, buckets, n = (counted.column(c) for c in ("lang", "bucket", "n"))
    languages = sorted(set(names.to_pylist()))
    if not languages:
        return Model([], np.zeros((0, 1 << BUCKET_BITS)), np.zeros(0))
    place = {name: k for k, name in enumerate(languages)}
    row = np.array([place[x] for x in names.to_pylist()])
    column, n = buckets.to_numpy(), n.to_numpy()
    counts = np.zeros((len(languages), 1 << BUCKET_BITS))
    texts = np.zeros(len(languages))
    grams = column >= 0
    counts[row[grams], column[grams]] = n[grams]
    texts[row[~grams]] = n[~grams]
    counts += SMOOTHING
    return Model(languages, np.log(counts / counts.sum(axis=1, keepdims=True)), np.log(texts / texts.sum()))


def identify(docs: DataFrame, model: Model, text_col: str = "text",
             lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """Add the most probable language of each whole text and its posterior probability.

    A null text and one without a letter get ``und`` and the score 0, and so does
    every text if the model knows no language. Of equally probable languages, the
    first by name is taken.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in (lang_col, score_col)]
    rows = docs.select(*kept)
    if not model.languages:
        return rows.select("*", F.lit(UNKNOWN).alias(lang_col), F.lit(0.0).alias(score_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, log_probs, priors = shared.value
        letters, names = _letter_table(), np.array([*languages, UNKNOWN], dtype=object)
        for batch in batches:
            for piece in pieces(batch.column(batch.schema.get_field_index(text_col))):
                buckets, bounds, has = _grams(letters, piece.data, piece.bounds)
                starts, filled = bounds[:-1], np.diff(bounds) > 0
                scores = np.tile(priors, (len(starts), 1))
                for k in range(len(languages) if filled.any() else 0):
                    scores[filled, k] += np.add.reduceat(log_probs[k][buckets], starts[filled])
                best = scores.argmax(axis=1)
                share = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
                best[has == 0], share[has == 0] = len(languages), 0.0
                part = batch.slice(piece.first, len(starts))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names[best], pa.string()), pa.array(share, pa.float64())],
                    names=[*kept, lang_col, score_col])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema]
    return rows.mapInArrow(run, ", ".join([*fields, f"`{lang_col}` string", f"`{score_col}` double"]))


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all rows, chosen by the CRC-32 of the id's text, that training must not see."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0
