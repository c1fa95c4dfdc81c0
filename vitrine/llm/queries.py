"""Corpus jobs: each reads its tables under ``root`` and returns one row per result.

``root`` holds ``documents``, ``pages``, ``labels`` and ``benchmark`` as
``<name>.parquet``. The operators keep their full outputs; where a job only
has to show what was made, it returns digests of it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (alignment, bpe, decontaminate, language, lines, pii, quality, sharding, toxicity, urls,
                         warc)
from vitrine.llm import near_copies as near_copy_join
from vitrine.runtime import checkpoint_dir
from vitrine.sources.landed import read_landed


def vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The 50,000-entry byte-level vocabulary in ``folder``, or in the folder that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, name), "rb") as file:
        return file.read()


def word_pieces(folder: str | None = None) -> bytes:
    """The 32,000-entry vocabulary of word pieces in the same folder."""
    return vocabulary(folder, "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document with digests of its ids and of the text decoded from them."""
    ranks = vocabulary()
    encoded = bpe.encode(read_landed(spark, root, "documents"), ranks)
    decoded = bpe.decode(encoded, ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the matching passages."""
    return decontaminate.find_passages(read_landed(spark, root, "documents"), read_landed(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out of training."""
    docs = read_landed(spark, root, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.filter(~language.held_out()))
    return language.identify(docs.select("doc_id", language.held_out().alias("held_out"), "text"), model).drop("text")


#: Columns of ``labels`` in the order in which the toxicity models build on each other.
CATEGORIES = ("quality", "toxic")


def scored_toxicity(docs: DataFrame, corpus: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the category probabilities and ``toxic`` to ``docs``, learned from the labelled part of ``corpus``."""
    chain = toxicity.train(corpus, labels, CATEGORIES)
    return toxicity.score(docs, chain).withColumn("toxic", F.col("p_toxic") >= toxicity.THRESHOLD)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document."""
    docs = read_landed(spark, root, "documents").select("doc_id", "text")
    return scored_toxicity(docs, docs, read_landed(spark, root, "labels")).drop("text")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document, with hosts judged as a whole."""
    return quality.judge(read_landed(spark, root, "documents"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data in every document: counts by kind, a digest of the fixed ones, all spans, and secrets."""
    found = pii.find(read_landed(spark, root, "documents"))
    fixed = F.filter("spans", lambda s: s["fixed"])
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.withColumn("fixed", fixed).select(
        "doc_id", *map(count, pii.KINDS), F.sha2(text("fixed"), 256).alias("base_sha256"),
        text(F.filter("spans", lambda s: s["kind"] != pii.SECRET)).alias("spans"),
        text(F.filter("spans", lambda s: s["kind"] == pii.SECRET)).alias("secrets"))


#: Fixed rules on pages, and words in host names whose URLs serve as examples of rejected ones.
URL_RULES = (
    urls.Rule("block", "net", "/"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
)
REJECTED_HOST_WORDS = ("bet", "bets", "betting", "casino", "loan", "loans", "pill", "pills", "poker", "porn", "viagra")


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every page.

    Hosts with one of the words serve as rejected examples and URLs that a rule
    allows as accepted ones; nothing is known of the others.
    """
    words = rf"(^|[.-])({'|'.join(REJECTED_HOST_WORDS)})([.-]|$)"
    example = F.when(F.col("host").rlike(words), True).when(F.col("verdict") == "allow", False)
    return urls.judge(read_landed(spark, root, "pages"), URL_RULES, example)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page in the shared work folder, read the archives back and describe each record.

    The digest of a stored payload is computed from what was read.
    """
    folder = warc.new_folder(checkpoint_dir(spark))
    warc.write(read_landed(spark, root, "pages"), folder)
    digest = F.coalesce(F.sha1("payload"), F.col("digest"))
    return warc.read(spark, folder).select("page_id", "payload_bytes", digest.alias("payload_digest"),
                                           "record_type", "refers_to")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return near_copy_join.group(read_landed(spark, root, "documents"), words_=3, percent=90)


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines that repeat an earlier line of any document."""
    docs = read_landed(spark, root, "documents").select("doc_id", "text")
    return lines.remove_lines(docs, lines.repeated_lines(docs))


#: Shards that training reads side by side.
SHARDS = 24


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and place of every document after a uniform shuffle, with size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffle(read_landed(spark, root, "documents"), SHARDS).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def aligned_vocabularies(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, with a digest of the groups."""
    found = alignment.align_documents(read_landed(spark, root, "documents"), vocabulary(), word_pieces())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
