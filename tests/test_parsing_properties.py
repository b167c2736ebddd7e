"""Parsing expressions agree with plain-Python statements of the same rules."""

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from churnlake.functions import parsing as P

PLAIN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")

# Made-up cell texts: plain numbers, near-numbers and junk.
numbers = st.one_of(
    st.from_regex(r"[+-]?[0-9]{1,6}(\.[0-9]{1,4})?", fullmatch=True),
    st.sampled_from([" ", "", "abc", "12d", "NaN", "1e5", "12.", ".5", " 12", "-0", "+3", "0.005", "-2.345"]),
    st.text(alphabet="0123456789.-+ eE", max_size=8),
)
words = st.one_of(
    st.sampled_from(["Male", "Female", "male", "FEMALE", " Female", "non-binary", "féminin", "x1y", "Male "]),
    st.text(alphabet="abcXYZé -_'1 ", max_size=10),
)


def money(text, scale=2):
    if text is None or not PLAIN.fullmatch(text):
        return Decimal(0).quantize(Decimal(1).scaleb(-scale))
    try:
        return Decimal(text).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None


def truncated(text):
    if text is None or not PLAIN.fullmatch(text):
        return 0
    return int(Decimal(text))


def title(text):
    return re.sub(r"[^\W\d_]+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), text)


def flag(text):
    if text is None or not PLAIN.fullmatch(text):
        return None
    v = Decimal(text)
    return True if v == 1 else False if v == 0 else None


@settings(max_examples=60, deadline=None)
@given(st.lists(numbers, min_size=1, max_size=40))
def test_numbers_parse_like_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(P.parse_decimal("v", 12, 2).alias("m"), P.parse_truncated_int("v").alias("t"),
                    P.number_flag("v").alias("f")).collect()
    for v, r in zip(values, got):
        assert r.m == money(v), v
        assert r.t == truncated(v), v
        assert r.f == flag(v), v


@settings(max_examples=60, deadline=None)
@given(st.lists(words, min_size=1, max_size=40))
def test_title_case_capitalises_letter_runs(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(P.title_case("v")).collect()]
    assert got == [title(v) for v in values]
