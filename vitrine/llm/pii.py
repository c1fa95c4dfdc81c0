"""Personal data in documents: fixed patterns, and looser ones judged by weak supervision.

Fixed patterns find e-mail addresses, IPv4 addresses, payment cards and
international phone numbers; those spans always count. Looser patterns find
candidates such as ``name (at) host.org``, a phone number without a country
code, a card number with a wrong check digit, or a password or access key, for
which there is no fixed pattern. Labelers vote on every span: a valid form, a list of
known words and beginnings, and the words before it. Expectation-maximisation estimates
from the votes how reliable each labeler is, and a naive Bayes classifier learns from the
resulting probabilities which candidates are personal data. Everything runs in
Spark's own functions; only counts of vote patterns and of feature values,
whose number is fixed, reach the driver.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.columns import let, sums_before
from vitrine.operators.staging import materialize

KINDS = ("email", "ip", "card", "phone")
#: Passwords, tokens and access keys; they have loose patterns only.
SECRET = "secret"

#: Each pattern finds the same spans as its plain form: ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+``,
#: ``[0-9]+(\.[0-9]+){3}``, ``[0-9]([\x20-]?[0-9])+`` and ``\+[0-9][\x20().0-9-]+[0-9]``. Beginnings are tied
#: to the start of a run or to the end of the last match, so a long run is read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Forms that people use to avoid the plain ones, or that lack a telling part.
LOOSE_PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{1,63}"
             r"(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]{1,63}){1,8}",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\x20?\[?\.\]\x20?[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9.])[0-9]{4}([\x20./-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
    "phone": r"(?<![0-9+().-])(?<![0-9]\x20)\(?0[0-9]{2,4}\)?[\x20./-][0-9]{3,4}[\x20.-]?[0-9]{3,5}(?![0-9])",
    SECRET: r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]{0,40}[0-9])(?=[0-9_-]{0,40}[A-Za-z])[A-Za-z0-9_-]{16,256}+(?![A-Za-z0-9_-])",
}
#: Text that a span of the kind must hold; most documents are passed over by it.
MARKS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9]", "phone": r"\+[0-9]"}
LOOSE_MARKS = {"email": r"[(\[]at[)\]]", "ip": r"[0-9]\x20?\[?\.\]", "card": r"[0-9]{4}[\x20./-]?[0-9]{4}", "phone": r"0[0-9]{2}",
               SECRET: r"[A-Za-z_-][0-9]|[0-9][A-Za-z_-]"}

#: Words and endings that speak for a kind.
KNOWN = {
    "email": r"(?i)(gmail|yahoo|outlook|hotmail|mail|\.(com|org|net|edu|de|fr|es|uk)$)",
    "ip": r"^(?!0|127\.|255\.)",
    "card": r"^(3[47]|4|5[1-5]|2[2-7]|6)",
    "phone": r"^\+?\(?(0|1|3[0-9]|4[0-9]|5[0-9]|7|8[0-9]|9[0-9])",
    SECRET: r"^(AKIA|ASIA|AIza|gh[opsu]_|glpat-|sk[_-]|xox[abp]-)|^([0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{64})$",
}
CONTEXT = {
    "email": r"(?i)\b(e-?mail|mail|contact|write|address|correo|adresse)\b",
    "ip": r"(?i)\b(ip|host|server|address|adresse|login|from)\b",
    "card": r"(?i)\b(card|visa|master|credit|pay|karte|carte|tarjeta|account)\b",
    "phone": r"(?i)\b(phone|tel|call|fax|mobile|cell|telefon|t[eé]l[eé]phone|tel[eé]fono)\b",
    SECRET: r"(?i)(pass(word|wd|phrase)?|pwd|token|secret|key|bearer|passwort|contraseña)[\x20:=\"']{1,6}$",
}
CONTEXT_CHARS = 40
ACCEPT = 0.5

SPANS = ("array<struct<kind:string,start:bigint,end:bigint,fixed:boolean,valid:boolean,"
         "votes:int,shape:int>>")

_VOTES = 3
_SHAPES = 32
_ROUNDS = 50
#: How often each labeler is expected to vote for false and for real spans, which hardly ever break the
#: rules of their form, and the weight of that expectation as a share of the spans.
_EXPECTED = ((0.2, 0.2, 0.2), (0.99, 0.8, 0.8))
_TRUST = 0.1


class Model(NamedTuple):
    """Log odds by kind: the constant, then one for each vote pattern and each shape."""

    weights: dict[str, list[float]]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the check of payment card numbers."""
    def term(d: Column, i: Column) -> Column:
        twice = d.try_cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return (twice - F.when(twice > 9, 9).otherwise(0)).cast("long")

    split = F.split(F.reverse(digits), "(?<=[0-9])(?=[0-9])")
    return F.aggregate(F.transform(split, term), F.lit(0).cast("long"), lambda s, x: s + x) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    """The rule that a match of a fixed pattern has to pass, and a labeler of the others: numbers, digits, mixture."""
    size = F.length(_digits(value))
    if kind == "ip":
        part = lambda x: F.regexp_replace(x, "^0+(?=[0-9])", "")
        return F.forall(F.split(F.regexp_replace(value, "[^0-9.]", ""), r"\."), lambda x: (F.length(part(x)) <= 3)
                        & (F.substring(part(x), 1, 3).try_cast("int") <= 255))
    if kind == "card":
        return size.between(16, 19) & luhn(_digits(value))
    if kind == SECRET:
        return value.rlike("^([0-9a-f]+|[0-9A-Z]+)$|([0-9]+[A-Za-z]+){3}")
    return size.between(8, 15) if kind == "phone" else F.lit(True)


def _matches(text: Column, kind: str, pattern: str, mark: str, fixed: bool) -> Column:
    """Spans of one pattern in one text, in order: where each starts and ends, its votes and its shape."""
    def spans(found: Column) -> Column:
        return let(F.split(text, pattern), lambda g: let(
            sums_before(F.transform(found, lambda m, i: (F.length(F.get(g, i)) + F.length(m)).cast("long"))),
            lambda before: F.transform(found, lambda m, i: _span(kind, m, F.get(g, i), F.get(before, i), fixed))))

    empty = F.array().cast(SPANS)
    return F.when(text.rlike(mark), let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, F.filter(spans(found), lambda s: s["valid"] | F.lit(not fixed))).otherwise(empty))).otherwise(empty)


def _span(kind: str, value: Column, gap: Column, before: Column, fixed: bool) -> Column:
    start = before + F.length(gap)
    form = F.regexp_replace(F.regexp_replace(value, "[0-9]+", "9"), "[A-Za-z]+", "a")
    valid = _valid(kind, value)
    votes = [valid, value.rlike(KNOWN[kind]),
             F.substring(gap, -CONTEXT_CHARS, CONTEXT_CHARS).rlike(CONTEXT[kind])]
    number = sum((F.when(v, 1 << k).otherwise(0) for k, v in enumerate(votes)), F.lit(0))
    return F.struct(F.lit(kind).alias("kind"), start.cast("long").alias("start"),
                    (start + F.length(value)).cast("long").alias("end"), F.lit(fixed).alias("fixed"),
                    valid.alias("valid"), number.cast("int").alias("votes"),
                    F.pmod(F.hash(form), F.lit(_SHAPES)).alias("shape"))


def candidates(text: Column) -> Column:
    """All spans of the fixed patterns, and loose ones that overlap none of the same kind; secrets come last."""
    text = F.coalesce(text, F.lit(""))

    def with_loose(kind: str) -> Column:
        fixed = _matches(text, kind, PATTERNS[kind], MARKS[kind], True)
        loose = _matches(text, kind, LOOSE_PATTERNS[kind], LOOSE_MARKS[kind], False)
        return let(fixed, lambda known: F.concat(known, F.filter(loose, lambda s: ~F.exists(
            known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))))

    return F.concat(*(with_loose(kind) for kind in KINDS),
                    _matches(text, SECRET, LOOSE_PATTERNS[SECRET], LOOSE_MARKS[SECRET], False))


def estimate_votes(counts: dict[int, int]) -> dict[int, float]:
    """Probability that a span is personal data for each vote pattern, by expectation-maximisation.

    Two classes, in which the labelers err independently. Starts from the share
    of labelers in favour. A prior holds that they are mostly right, without which
    two sorts of real spans could pass for the two classes.
    """
    prior = 1 + _TRUST * sum(counts.values())
    vote = lambda pattern, k: pattern >> k & 1
    real = {p: (0.5 + sum(vote(p, k) for k in range(_VOTES))) / (_VOTES + 1) for p in counts}
    for _ in range(_ROUNDS):
        weight = [1.0 + sum(n * (q if c else 1 - q) for n, q in zip(counts.values(), real.values())) for c in (0, 1)]
        says = [[(prior * _EXPECTED[c][k]
                  + sum(n * vote(p, k) * (real[p] if c else 1 - real[p]) for p, n in counts.items())) / (prior + weight[c])
                 for k in range(_VOTES)] for c in (0, 1)]
        for p in counts:
            log = [math.log(weight[c]) + sum(math.log(says[c][k] if vote(p, k) else 1 - says[c][k])
                                             for k in range(_VOTES)) for c in (0, 1)]
            real[p] = 1 / (1 + math.exp(min(log[0] - log[1], 700)))
    return real


def train(found: DataFrame) -> Model:
    """Fit the span classifier to all ``spans`` of ``found``."""
    counts = (found.select(F.explode("spans").alias("s")).select("s.kind", "s.votes", "s.shape")
              .groupBy("kind", "votes", "shape").count().collect())
    weights = {}
    for kind in (*KINDS, SECRET):
        rows = [r for r in counts if r.kind == kind]
        by_votes: dict[int, int] = {}
        for r in rows:
            by_votes[r.votes] = by_votes.get(r.votes, 0) + r["count"]
        real = estimate_votes(by_votes)
        yes, no = 1.0, 1.0
        features = [[0.5, 0.5] for _ in range((1 << _VOTES) + _SHAPES)]
        for r in rows:
            p, n = real[r.votes], r["count"]
            yes, no = yes + n * p, no + n * (1 - p)
            for at in (r.votes, (1 << _VOTES) + r.shape):
                features[at][0] += n * p
                features[at][1] += n * (1 - p)
        weights[kind] = [math.log(yes / no), *(math.log(a / yes) - math.log(b / no) for a, b in features)]
    return Model(weights)


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", accept: float = ACCEPT) -> DataFrame:
    """``(<id_col>, spans)`` for every document, from its whole text.

    A span is ``(kind, start, end, fixed)`` in characters, the end exclusive,
    ordered by kind as in ``KINDS``, secrets last, and then by start. ``fixed`` tells spans
    of the fixed patterns from those that the classifier added. A null or empty
    text has none.
    """
    found = materialize(docs.select(F.col(id_col).alias("id"), candidates(F.col(text_col)).alias("spans")))
    model = train(found)

    def log_odds(s: Column) -> Column:
        own = F.lit(None).cast("array<double>")
        for kind in model.weights:
            own = F.when(s["kind"] == kind, F.array(*map(F.lit, model.weights[kind]))).otherwise(own)
        return let(own, lambda w: F.get(w, F.lit(0)) + F.get(w, 1 + s["votes"])
                   + F.get(w, 1 + (1 << _VOTES) + s["shape"]))

    bar = math.log(accept / (1 - accept))
    kept = F.filter("spans", lambda s: F.when(s["fixed"], F.lit(True)).otherwise(log_odds(s) >= bar))

    def ordered(kind: str) -> Column:
        return F.sort_array(F.transform(F.filter("kept", lambda s: s["kind"] == kind), lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["fixed"].alias("fixed"))))

    return found.select(F.col("id").alias(id_col), kept.alias("kept")).select(
        id_col, F.concat(*map(ordered, (*KINDS, SECRET))).alias("spans"))
