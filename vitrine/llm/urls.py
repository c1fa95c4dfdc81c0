"""URL filters: fixed host and path rules, and a pair of character language models for the rest.

One model is learned from accepted URLs and one from rejected ones. Each
predicts a character from the longest earlier context it has seen, backing off
to shorter ones. A URL is blocked when the rejected model explains it better
by more than a margin for each character; the margin is set so that only a
given share of the accepted URLs exceed it, on examples that the models have
not seen. All counts are exact and stay in tables, whose size grows with the
variety of the URLs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.tables import sized, store

ORDER = 5
MAX_FALSE_BLOCKS = 0.001

_BACKOFF = 2.0
_MARGIN_STEP = 0.01
_CHARACTERS = 256
_START = "\0"  # stands for what is missing before the first characters


class Rule(NamedTuple):
    """``host`` covers the host of that name and all below it, from ``path`` on."""

    verdict: str
    host: str
    path: str


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z as a-z; empty without it."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host_: Column, path_: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, null where none does."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = (F.concat(F.lit("."), host_).endswith(f".{rule.host}")) & path_.startswith(rule.path)
        text = F.when(fits, rule.host + rule.path).otherwise(text)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


def without_rule_hosts(url: Column, rules: Sequence[Rule]) -> Column:
    """The whole URL, with A-Z as a-z, but without the longest end of its host that a rule names.

    Rules choose examples by these ends. A model that saw them would take them
    for evidence, and block all of a domain that has only rejected examples.
    """
    low = F.translate(url, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    if not rules:
        return low
    ends = "|".join(re.escape(rule.host) for rule in rules)
    return F.regexp_replace(low, rf"(?s)^((?>.*?://)(?:[^/?#]*?\.)?)(?:{ends})(?=[/?#]|\z)", "$1")


def held_out(url: Column) -> Column:
    """A fifth of all URLs, chosen by their CRC-32, that training must not see."""
    return F.crc32(url) % 5 == 0


def _windows(rows: DataFrame, key: str) -> DataFrame:
    """``(<key>, window, n)``: each character of ``text`` with the ``ORDER`` before it, and how often it occurs.

    Windows are counted for each value of ``key`` in a batch of rows, so a value can have several counts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                counts = Counter()
                for value, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    padded = _START * ORDER + text
                    counts.update((value, padded[i:i + ORDER + 1]) for i in range(len(text)))
                values, windows = zip(*counts) if counts else ((), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, part.schema.field(0).type), pa.array(windows, pa.string()),
                     pa.array(counts.values(), pa.int64())], names=[key, "window", "n"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, "text").mapInArrow(run, f"`{key}` {kind}, window string, n bigint")


def _ends(windows: DataFrame) -> DataFrame:
    """``(gram, accepted, rejected)``: counts of all ends of the windows, from one character to the whole."""
    ends = F.array(*(F.substring("window", ORDER + 1 - k, k + 1) for k in range(ORDER + 1)))
    return (windows.select(F.explode(ends).alias("gram"), "accepted", "rejected").groupBy("gram")
            .agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")))


def train(urls: DataFrame, url_col: str = "url", rejected_col: str = "rejected") -> DataFrame:
    """``(gram, accepted, rejected)``: how often each character follows each context in the URLs of either class.

    A gram is a context of up to ``ORDER`` characters and the character after
    it. Null URLs and classes are left out.
    """
    rows = urls.select(F.col(url_col).alias("text"), F.col(rejected_col).cast("boolean").alias("rejected")).dropna()
    count = lambda mine: F.sum(F.when(mine, F.col("n")).otherwise(0))
    return store(_ends(_windows(rows, "rejected").groupBy("window").agg(
        count(~F.col("rejected")).alias("accepted"), count(F.col("rejected")).alias("rejected"))))


def _gains(windows: DataFrame, model: DataFrame) -> DataFrame:
    """``(window, gain)``: log-likelihood of the last character as a rejected URL's less that as an accepted one's."""
    classes = ["accepted", "rejected"]
    asked = _ends(windows.select("window", *(F.lit(0).cast("long").alias(c) for c in classes)))
    after = model.unionByName(asked).groupBy("gram").agg(*(F.sum(c).alias(c) for c in classes))
    same = Window.partitionBy(F.expr("left(gram, length(gram) - 1)"), F.length("gram"))
    grams = store(after.select("gram", F.length("gram").alias("size"), *classes,
                               *(F.sum(c).over(same).alias(f"{c}_context") for c in classes)))
    chances = None
    for order in range(ORDER + 1):
        level = grams.filter(F.col("size") == order + 1)
        if chances is None:
            level = level.select("*", *(F.lit(1 / _CHARACTERS).alias(f"{c}_shorter") for c in classes))
        else:
            shorter = chances.select(F.col("gram").alias("end"), *(F.col(c).alias(f"{c}_shorter") for c in classes))
            # Files of grams are small for their many rows: judged by them, Spark would broadcast millions.
            level = level.hint("merge").join(shorter, F.expr(f"right(gram, {order})") == F.col("end"))
        chances = level.select("gram", *(((F.col(c) + _BACKOFF * F.col(f"{c}_shorter"))
                                          / (F.col(f"{c}_context") + _BACKOFF)).alias(c) for c in classes))
    return chances.select(F.col("gram").alias("window"), F.log(F.col("rejected") / F.col("accepted")).alias("gain"))


def differences(urls: DataFrame, model: DataFrame, url_col: str = "url", score_col: str = "score") -> DataFrame:
    """Add the log-likelihood of each whole URL as a rejected one less that as an accepted one, per character.

    It is 0 for a null or empty URL.
    """
    kept = [c for c in urls.columns if c != score_col]
    rows = store(urls.select(*kept, F.monotonically_increasing_id().alias("_row")))
    places = _windows(rows.select("_row", F.col(url_col).alias("text")).dropna(), "_row")
    gains = store(_gains(places.select("window").distinct(), model))
    scores = (places.hint("merge").join(sized(gains), "window").groupBy("_row")
              .agg((F.sum(F.col("n") * F.col("gain")) / F.sum("n")).alias(score_col)))
    return rows.join(scores, "_row", "left").select(*kept, F.coalesce(score_col, F.lit(0.0)).alias(score_col))


def margin(scored: DataFrame, rejected_col: str = "rejected", score_col: str = "score",
           max_false_blocks: float = MAX_FALSE_BLOCKS) -> float:
    """The smallest margin, at least 0, that no more than this share of the accepted URLs exceed."""
    step = F.ceil(F.greatest(F.col(score_col), F.lit(0.0)) / _MARGIN_STEP)
    counts = dict(scored.filter(~F.col(rejected_col)).groupBy(step).count().collect())
    left = max_false_blocks * sum(counts.values())
    for at in sorted(counts, reverse=True):
        left -= counts[at]
        if left < 0:
            return at * _MARGIN_STEP
    return 0.0


def judge(pages: DataFrame, rules: Sequence[Rule], rejected: Column, id_col: str = "page_id",
          url_col: str = "url") -> DataFrame:
    """``(<id_col>, host, path, rule, verdict, score)`` for every page.

    ``rejected`` tells of each URL, from ``host``, ``path`` and the ``verdict``
    of the rules, whether it serves as an example of a rejected or of an
    accepted one; where it is null the URL is no example. A fifth of the
    examples only serves to set the margin. The longest fitting rule decides; without one, the models do, from the whole URL. A
    page without a URL has no sign against it and is allowed.
    """
    url = F.col(url_col)
    parsed = pages.select(F.col(id_col).alias("id"), host(url).alias("host"), path(url).alias("path"),
                          without_rule_hosts(url, rules).alias("text"), held_out(url).alias("held_out"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    rows = parsed.select("*", rule.alias("rule"), verdict.alias("verdict")).withColumn("rejected", rejected)
    model = train(rows.filter(~F.col("held_out")), "text")
    scored = store(differences(rows, model, "text"))
    bar = margin(scored.filter("held_out"))
    judged = F.coalesce("verdict", F.when(F.col("score") > bar, "block").otherwise("allow"))
    return scored.select(F.col("id").alias(id_col), "host", "path", "rule", judged.alias("verdict"), "score")
