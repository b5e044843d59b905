"""Column functions agree with plain-Python versions on generated strings."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.functions import format_clock, normalize_label, parse_integer

LABELS = st.text(alphabet="abcXYZéü-_ 19", max_size=24)
CLOCKS = st.one_of(st.none(), st.text(alphabet="0123456789:", max_size=5))
INTS = st.one_of(st.none(), st.text(alphabet=" +-0123456789.a", max_size=8))


def py_label(s):
    runs = re.findall(r"[^\W\d_]+|(?:[\W\d_])+", s.replace("-", "_"))
    return "".join(r[:1].upper() + r[1:].lower() if r[:1].isalpha() else r for r in runs)


def py_clock(s):
    return "" if s is None else s[0:2] + ":" + s[2:4]


def py_int(s):
    if s is None:
        return None
    t = s.strip(" ")
    if re.fullmatch(r"[+-]?[0-9]+", t) and -2**31 <= int(t) < 2**31:
        return int(t)
    return None


def _apply(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr.alias("r")).collect()]


@settings(max_examples=5, deadline=None)
@given(st.lists(LABELS, min_size=1, max_size=30))
def test_normalize_label(spark, values):
    assert _apply(spark, values, normalize_label("v")) == [py_label(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(CLOCKS, min_size=1, max_size=30))
def test_format_clock(spark, values):
    assert _apply(spark, values, format_clock("v")) == [py_clock(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(INTS, min_size=1, max_size=30))
def test_parse_integer(spark, values):
    assert _apply(spark, values, parse_integer("v", "int")) == [py_int(v) for v in values]
