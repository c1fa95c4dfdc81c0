"""Quality rules judged by host: a host that mostly publishes bad text loses all of it.

Each document is measured once. Failures of each rule are counted by host, and
the host's failure rate is drawn towards that of all hosts by a beta prior
fitted to them, so that a host with a few documents needs more than a few
failures to be rejected. The verdicts are joined back to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.columns import let, total
from vitrine.operators.staging import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_RATE = 0.5

#: What a document fails, in terms of its measures.
RULES = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "odd_words": "word_chars < 3 * n_words or word_chars > 12 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "copied_lines": "10 * n_dup_lines > 3 * n_lines",
}

_WINDOW = 3


def _div(a: Column, b: Column) -> Column:
    """Whole-number division, exact for all longs."""
    return F.call_function("div", a, b)


def _repeated(words: Column) -> Column:
    """How many words lie in a window of three that the text holds at least twice.

    Windows are sorted by hash and place in one number each; those next to an
    equal hash are then compared by their words. So the work is that of a sort.
    """
    at = lambda i: [F.get(words, i + k) for k in range(_WINDOW)]
    places = F.sequence(F.lit(0), F.size(words) - _WINDOW)
    count = (F.size(words) - _WINDOW + 1).cast("long")
    room = F.lit((1 << 63) - 1)
    packed = lambda n: F.sort_array(F.transform(
        places, lambda i: F.pmod(F.xxhash64(*at(i)), _div(room - n, n)) * n + i))

    def near(n: Column, sorted_: Column) -> Column:
        key = lambda x: _div(x, n)
        return F.filter(sorted_, lambda x, k: F.coalesce(key(x) == key(F.get(sorted_, k - 1)), F.lit(False))
                        | F.coalesce(key(x) == key(F.get(sorted_, k + 1)), F.lit(False)))

    def equal(found: Column) -> Column:
        text = lambda k: F.get(found, k)["text"]
        return F.filter(found, lambda x, k: F.coalesce(x["text"] == text(k - 1), F.lit(False))
                        | F.coalesce(x["text"] == text(k + 1), F.lit(False)))

    def covered(starts: Column) -> Column:
        return total(F.transform(starts, lambda p, k: F.least(
            F.lit(_WINDOW).cast("long"), F.coalesce(F.get(starts, k + 1) - p, F.lit(_WINDOW).cast("long")))))

    candidates = let(count, lambda n: let(packed(n), lambda s: F.transform(near(n, s), lambda x: x % n)))
    named = F.sort_array(F.transform(candidates, lambda p: F.struct(
        F.concat_ws(" ", *at(p.cast("int"))).alias("text"), p.alias("at"))))
    starts = F.sort_array(F.transform(let(named, equal), lambda x: x["at"]))
    return F.when(F.size(words) > _WINDOW, let(starts, covered)).otherwise(F.lit(0).cast("long"))


def measures(text: Column) -> Column:
    """Measures of one whole text as a struct of longs; a null text has no words.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``; ``n_lines``,
    lines with a word; ``n_dup_lines``, those equal to an earlier one;
    ``n_repeat_words``, words in a three-word window found twice or more.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    by_word = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated(w).alias("n_repeat_words")))
    by_line = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return F.struct(by_word.alias("words"), by_line.alias("lines"),
                    (F.size(F.split(text, SYMBOLS)) - 1).cast("long").alias("n_symbols"))


def host_verdicts(measured: DataFrame, host_col: str, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """``(host, n_docs, <rule>_rate..., host_kept)`` for every host.

    A rate is (failures + a) / (documents + a + b), where the beta prior (a, b)
    has the mean and the spread of all hosts' rates. A host is kept unless one
    of its rates exceeds ``max_rate``.
    """
    hosts = measured.filter(F.col(host_col).isNotNull()).groupBy(F.col(host_col).alias("host")).agg(
        F.count("*").alias("n_docs"),
        *(F.sum(F.expr(f"cast({rule} as long)")).alias(name) for name, rule in RULES.items()))
    hosts = materialize(hosts)
    means = hosts.agg(*(F.coalesce(F.sum(name) / F.sum("n_docs"), F.lit(0.0)).alias(name) for name in RULES)).first()
    spread = hosts.agg(
        F.coalesce(F.avg(1 / F.col("n_docs")), F.lit(1.0)).alias("noise"),
        *(F.coalesce(F.avg(F.pow(F.col(name) / F.col("n_docs") - means[name], 2)), F.lit(0.0)).alias(name)
          for name in RULES)).first()
    rates = []
    for name in RULES:
        chance = means[name] * (1 - means[name])
        between = max(spread[name] - chance * spread["noise"], 1e-4 * chance, 1e-9)
        strength = max(chance / between - 1, 1.0)
        rates.append(((F.col(name) + means[name] * strength) / (F.col("n_docs") + strength)).alias(f"{name}_rate"))
    judged = hosts.select("host", "n_docs", *rates)
    return judged.withColumn("host_kept", F.greatest(*(F.col(f"{name}_rate") for name in RULES), F.lit(0.0)) <= max_rate)


def judge(docs: DataFrame, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text") -> DataFrame:
    """Measures and verdict of every document: ``(<id_col>, n_words, ..., base_failed, kept)``.

    ``base_failed`` marks texts that are too short or repeat themselves; those
    and all documents of a rejected host are not ``kept``. A document without a
    host is judged by itself alone.
    """
    m = F.col("m")
    measured = materialize(
        docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), measures(F.col(text_col)).alias("m"))
        .select("id", "host", m["words"]["n_words"].alias("n_words"), m["words"]["word_chars"].alias("word_chars"),
                m["n_symbols"].alias("n_symbols"), m["lines"]["n_lines"].alias("n_lines"),
                m["lines"]["n_dup_lines"].alias("n_dup_lines"),
                m["words"]["n_repeat_words"].alias("n_repeat_words")))
    rejected = materialize(host_verdicts(measured, "host").filter("not host_kept").select("host", "host_kept"))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (measured.join(rejected, "host", "left")
            .select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & F.coalesce("host_kept", F.lit(True))).alias("kept")))
