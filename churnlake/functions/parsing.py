"""Lenient, exact parsing of raw CSV text into typed values.

All functions return Spark Columns built from built-in expressions, so they run
inside whole-stage codegen. Numbers are parsed only from plain decimal text
(optional sign, digits, optional point and digits); everything else is treated as
unparseable. Parsing goes straight from text to the target decimal, so money is
rounded half away from zero exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlake.schema import MISSING_TOKENS

PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_INTEGER_PART = r"^([+-]?[0-9]+)"
# A plain decimal whose value is exactly one / exactly zero.
_IS_ONE = r"^\+?0*1(\.0+)?\z"
_IS_ZERO = r"^[+-]?0+(\.0+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c, tokens=MISSING_TOKENS) -> Column:
    """NULL when the text equals one of the missing-value tokens, else the text."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def is_plain_decimal(c) -> Column:
    return _col(c).rlike(PLAIN_DECIMAL)


def parse_decimal(c, precision: int, scale: int, default=0) -> Column:
    """Plain decimal text as decimal(precision, scale), rounded half away from zero.

    Missing, unparseable or overflowing text gives ``default`` (NULL if None).
    """
    c = _col(c)
    parsed = F.when(is_plain_decimal(c), c.try_cast(f"decimal({precision},{scale})"))
    if default is None:
        return parsed
    return F.coalesce(parsed, F.lit(default).cast(f"decimal({precision},{scale})"))


def parse_truncated_int(c, default=0) -> Column:
    """Plain decimal text truncated toward zero to an int: '12.7' gives 12, '-0.5' gives 0."""
    c = _col(c)
    parsed = F.when(is_plain_decimal(c), F.regexp_extract(c, _INTEGER_PART, 1).try_cast("int"))
    if default is None:
        return parsed
    return F.coalesce(parsed, F.lit(default))


def number_flag(c) -> Column:
    """True for a number equal to 1, false for one equal to 0, NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(_IS_ONE), F.lit(True)).when(c.rlike(_IS_ZERO), F.lit(False))


def map_to_boolean(c, trues, falses) -> Column:
    """Exact-text recoding to boolean: listed true texts, listed false texts, else NULL."""
    c = _col(c)
    return F.when(c.isin(*trues), F.lit(True)).when(c.isin(*falses), F.lit(False))


def _capitalize(c: Column) -> Column:
    # First character upper-cased, the rest lower-cased.
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substr(c, F.lit(2))))


def title_case(c) -> Column:
    """Capitalise every run of letters and lower-case the rest of the run.

    A word starts after any non-letter, so 'non-binary' gives 'Non-Binary' and
    ' female' gives ' Female'. NULL stays NULL. Common values and single words
    skip the split into letter runs.
    """
    c = _col(c)
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    titled = F.array_join(F.transform(runs, _capitalize), "")
    return (F.when(c.isin("Male", "Female"), c)
            .when(c.rlike(r"^\p{L}+$"), _capitalize(c))
            .otherwise(titled))


def replace_values(c, mapping: dict) -> Column:
    """Whole-value replacement; values not in the mapping pass through."""
    c = _col(c)
    out = None
    for old, new in mapping.items():
        out = (F.when(c == old, F.lit(new)) if out is None else out.when(c == old, F.lit(new)))
    return c if out is None else out.otherwise(c)


def bucketize(c, edges, labels, other) -> Column:
    """Label by closed-right bins: [e0, e1] -> l0, (e1, e2] -> l1, ...; else ``other``.

    The first bin includes its lower edge. NULL input also gives ``other``.
    """
    c = _col(c)
    out = F.when((c >= edges[0]) & (c <= edges[1]), F.lit(labels[0]))
    for lo, hi, label in zip(edges[1:-1], edges[2:], labels[1:]):
        out = out.when((c > lo) & (c <= hi), F.lit(label))
    return out.otherwise(F.lit(other))


def clamp_min(c, floor) -> Column:
    """Values below ``floor`` become ``floor``; NULL stays NULL."""
    c = _col(c)
    return F.when(c < floor, F.lit(floor).cast("int") if isinstance(floor, int) else F.lit(floor)).otherwise(c)
