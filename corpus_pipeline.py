"""The corpus pipeline: from raw documents to token ids.

Each stage takes the documents that the one before it kept and decides about
them anew. ``run`` writes every stage's result to the shared work folder and
reads it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import bpe, decontaminate, lines, near_copies, queries
from vitrine.llm.tables import sized, store, with_own_ids
from vitrine.runtime import checkpoint_dir
from vitrine.sources.landed import read_landed


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that are not judged toxic."""
    judged = queries.scored_toxicity(docs, docs, read_landed(spark, root, "labels"))
    return judged.filter(~F.col("toxic")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take lines out of the texts that repeat an earlier line; drop documents of which no word is left."""
    rows = with_own_ids(docs)
    changed = F.col("n_removed") > 0
    cleaned = lines.remove_lines(rows, lines.repeated_lines(rows, id_col="id"), id_col="id").filter(
        ~changed | F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(True)))
    updated = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        updated["n_chars"] = F.when(changed, F.length("text").cast("long")).otherwise(F.col("row.n_chars"))
    return cleaned.select(*[updated.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows with own ids in the columns of ``docs``."""
    return rows.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one of its rows with the same text."""
    rows = with_own_ids(docs)
    copies = near_copies.group(rows, id_col="id").filter("id != component_id").select("id")
    kept = rows.join(copies, "id", "left_anti")
    again = store(rows.groupBy("id").count().filter("count > 1").select("id"))
    if not again.isEmpty():
        again = sized(again)
        kept = kept.join(again, "id", "left_anti").unionByName(kept.join(again, "id", "left_semi").dropDuplicates(["id"]))
    return _restored(kept, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold most of a benchmark item."""
    rows = with_own_ids(docs)
    found = decontaminate.find_passages(rows, read_landed(spark, root, "benchmark"), id_col="id")
    return _restored(rows.join(found.select("id").distinct(), "id", "left_anti"), docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every remaining document."""
    return bpe.encode(docs, queries.vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` under ``root``; returns ``(doc_id, n_tokens, ids)``."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_landed(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
