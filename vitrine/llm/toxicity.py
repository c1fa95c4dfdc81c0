"""Toxicity by a chain of linear classifiers, one for each labelled category.

A category's model sees the words of a document, their beginnings (which
inflected and compounded forms share) and the probabilities of the categories
before it. Those inputs are made out of fold while training: a
document's earlier probabilities come from models that have not seen it, so
that later models learn from values as unsure as they will be in use.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.scan import PUNCTUATION, beginnings, distinct_sets, owners, pieces, words

MAX_TRAINING_ROWS = 20_000
MAX_WORDS = 512
MIN_DOCUMENTS = 8
FOLDS = 4
THRESHOLD = 0.4
STEM_BYTES = (4, 5)

_BITS = 20
_RIDGE = 0.5
_STEPS = 200
_NEVER = -30.0


class Chain(NamedTuple):
    """``weights[k]`` belongs to ``categories[k]``: constant, words, then earlier categories."""

    categories: list[str]
    place: np.ndarray
    weights: list[np.ndarray]


def _buckets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hash buckets of each text's words and word beginnings.

    Words are lower-cased and free of punctuation.
    """
    w = words(data, bounds, lower=True, breaks=PUNCTUATION)
    owner = owners(w.bounds, np.arange(len(w.hashes)))
    hashes = np.concatenate([w.hashes, *(beginnings(data, w, n) for n in STEM_BYTES)])
    return distinct_sets(np.tile(owner, 1 + len(STEM_BYTES)),
                         (hashes >> np.uint64(64 - _BITS)).astype(np.int32), len(bounds) - 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by accelerated gradient descent; the first column is the constant.

    Without a row nothing speaks for the category, and its probability is next to 0.
    """
    if not len(y):
        return np.array([_NEVER] + [0] * (x.shape[1] - 1), dtype=np.float32)
    ridge = np.full(x.shape[1], _RIDGE, dtype=np.float32)
    ridge[0] = 0
    probe = np.ones(x.shape[1], dtype=np.float32)
    for _ in range(12):
        probe = x.T @ (x @ probe)
        norm = float(np.linalg.norm(probe))
        probe /= max(norm, 1e-12)
    step = 1 / (norm / 4 * 1.05 + _RIDGE)
    weights = ahead = np.zeros(x.shape[1], dtype=np.float32)
    for k in range(_STEPS):
        moved = ahead - step * (x.T @ (_sigmoid(x @ ahead) - y) + ridge * ahead)
        ahead = moved + k / (k + 3) * (moved - weights)
        weights = moved
    return weights


def train(docs: DataFrame, labels: DataFrame, categories: Sequence[str], id_col: str = "doc_id",
          text_col: str = "text", max_rows: int = MAX_TRAINING_ROWS, max_words: int = MAX_WORDS) -> Chain:
    """Fit one model for each category, a 0/1 column of ``labels``, in the given order.

    The models learn from at most ``max_rows`` labelled documents, chosen by a
    hash of their ids, and from the ``max_words`` words most tied to a category
    among those in at least ``MIN_DOCUMENTS`` of them. A null label leaves the
    row out of that category's training; repeated labels of a document count once.
    A category without any label is found in no document.
    """
    chosen = (labels.select(F.col(id_col).alias("id"), *(F.col(c).cast("int").alias(f"y{k}")
                                                         for k, c in enumerate(categories)))
              .dropna(subset=["id"]).dropDuplicates(["id"])
              .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
            .join(F.broadcast(chosen), "id"))
    ys = [f"y{k}" for k in range(len(categories))]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                items, bounds = _buckets(piece.data, piece.bounds)
                part = batch.slice(piece.first, len(bounds) - 1)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(items, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column("id"), *(part.column(y) for y in ys), lists],
                                                 names=["id", *ys, "words"])

    kind = rows.schema["id"].dataType.simpleString()
    sample = (rows.mapInArrow(read, f"id {kind}, {', '.join(f'{y} int' for y in ys)}, words array<int>")
              .checkpoint())
    counts = (sample.select(*ys, F.explode("words").alias("word")).groupBy("word")
              .agg(F.count("*").alias("n"), *(F.count(y).alias(f"n_{y}") for y in ys),
                   *(F.sum(y).alias(y) for y in ys)).filter(F.col("n") >= MIN_DOCUMENTS))
    rates = sample.agg(*(F.avg(y).alias(y) for y in ys)).first().asDict()
    ties = [F.abs(F.col(y) - F.col(f"n_{y}") * rates[y])
            / F.sqrt(F.col(f"n_{y}") * rates[y] * (1 - rates[y]) + 1.0) for y in ys if rates[y] is not None]
    best = counts.select("word", F.greatest(*ties, F.lit(0.0), F.lit(0.0)).alias("tie")).orderBy(F.desc("tie"), "word")
    chosen_words = [r.word for r in best.limit(max_words).collect()]
    place = np.full(1 << _BITS, -1, dtype=np.int16)
    place[chosen_words] = np.arange(len(chosen_words))

    held = sample.select("id", *ys, F.array_intersect("words", F.array(*map(F.lit, chosen_words)).cast("array<int>"))
                         .alias("words")).orderBy("id").toArrow()
    lists = held.column("words").combine_chunks()
    x = np.zeros((held.num_rows, 1 + len(chosen_words) + len(ys)), dtype=np.float32)
    x[:, 0] = 1
    x[np.repeat(np.arange(held.num_rows), lists.value_lengths().to_numpy()),
      1 + place[lists.flatten().to_numpy()]] = 1
    fold, weights = np.arange(held.num_rows) % FOLDS, []
    for k, y in enumerate(ys):
        width = 1 + len(chosen_words) + k
        label = held.column(y).to_numpy().astype(np.float32)
        known, inputs = ~np.isnan(label), x[:, :width]
        weights.append(_fit(inputs[known], label[known]))
        if k + 1 < len(ys):
            for f in range(FOLDS):
                part = _fit(inputs[known & (fold != f)], label[known & (fold != f)])
                x[fold == f, width] = _sigmoid(inputs[fold == f] @ part)
    return Chain(list(categories), place, weights)


def score(docs: DataFrame, chain: Chain, text_col: str = "text", prefix: str = "p_") -> DataFrame:
    """Add the probability of each category, ``<prefix><category>``, from the whole text.

    A text without a known word, an empty one and a null get the probabilities
    of a document about which nothing is known.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    added = [f"{prefix}{c}" for c in chain.categories]
    kept = [c for c in docs.columns if c not in added]
    rows = docs.select(*kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, place, weights = shared.value
        known = len(weights[0]) - 1
        for batch in batches:
            for piece in pieces(batch.column(batch.schema.get_field_index(text_col))):
                items, bounds = _buckets(piece.data, piece.bounds)
                size, at = len(bounds) - 1, place[items]
                owner, at = np.repeat(np.arange(size), np.diff(bounds))[at >= 0], at[at >= 0]
                found: list[np.ndarray] = []
                for own in weights:
                    total = own[0] + np.bincount(owner, own[1 + at], minlength=size)
                    total += sum(p * w for p, w in zip(found, own[1 + known:]))
                    found.append(_sigmoid(total))
                part = batch.slice(piece.first, size)
                yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(p, pa.float64()) for p in found)],
                                                 names=[*kept, *added])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema]
    return rows.mapInArrow(run, ", ".join([*fields, *(f"`{c}` double" for c in added)]))
