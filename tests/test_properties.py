"""Property tests: column expressions against plain-Python statements of their rules.

Each example is a batch of values checked in one Spark job, to keep runs short.
"""

import datetime as dt
import string

from hypothesis import given, settings
from hypothesis import strategies as st

from vitrine.functions import surrogate_key, title_case
from vitrine.plans.sessions import whole_seconds_between

PUNCT = set(string.punctuation)


def python_title_case(s: str) -> str:
    out = []
    for i, ch in enumerate(s):
        prev = s[i - 1] if i else None
        start = prev is None or prev.isspace() or prev in PUNCT
        out.append(ch.upper() if start else ch.lower())
    return "".join(out)


texts = st.text(alphabet=st.sampled_from("abcXYZ -/.'_é\t"), max_size=12)


@settings(max_examples=15, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_title_case_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.t for r in df.select(title_case("s").alias("t")).collect()]
    assert got == [python_title_case(v) for v in values]


moments = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2040, 1, 1),
                       timezones=st.just(dt.timezone.utc))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(moments, moments), min_size=1, max_size=40))
def test_whole_seconds_cut_toward_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp, b timestamp")
    got = [r.d for r in df.select(whole_seconds_between(df.a, df.b).alias("d")).collect()]
    for (a, b), d in zip(pairs, got):
        micros = (b - a) // dt.timedelta(microseconds=1)
        want = micros // 1_000_000 if micros >= 0 else -((-micros) // 1_000_000)
        assert d == want


parts = st.one_of(st.none(), st.text(alphabet=st.sampled_from("ab:-1"), max_size=4))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(parts, parts), min_size=1, max_size=40, unique=True))
def test_surrogate_keys_are_injective(spark, pairs):
    df = spark.createDataFrame(pairs, "x string, y string")
    keys = [r.k for r in df.select(surrogate_key("x", "y").alias("k")).collect()]
    assert len(set(keys)) == len(pairs)
