"""Rows in a compact form, for steps that sort or shuffle many wide rows.

Columns that nearly always hold one of a few known values share one whole number, three
bits each; any other text is kept beside it. Nothing is lost: equal rows have equal compact
forms, and :func:`restore` gives back every value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CODES, OTHERS = "_codes", "_others"
BITS = 3
#: Code of a text that is not among the known values; 0 is NULL.
OTHER = (1 << BITS) - 1

Values = Mapping[str, Sequence]


def _shared(columns: Sequence[str], values: Values) -> list[str]:
    shared = [c for c in values if c in columns]
    assert len(shared) * BITS < 64 and all(len(values[c]) < OTHER for c in shared)
    return shared


def compact(df: DataFrame, values: Values) -> DataFrame:
    """``df`` with its columns among ``values`` (column -> known values) replaced by two: codes and other texts."""
    shared = _shared(df.columns, values)

    def code(c: str) -> Column:
        known = F.when(F.col(c).isNull(), 0)
        for i, value in enumerate(values[c], 1):
            known = known.when(F.col(c) == F.lit(value), i)
        return known.otherwise(OTHER).cast("bigint")

    codes = reduce(Column.bitwiseOR, [F.shiftleft(code(c), BITS * i) for i, c in enumerate(shared)], F.lit(0).cast("bigint"))
    # Only a code of OTHER has all its bits set.
    lowest = F.lit(sum(1 << BITS * i for i in range(len(shared)))).cast("bigint")
    all_set = reduce(Column.bitwiseAND, [F.shiftright(CODES, i) for i in range(BITS)], lowest)
    others = F.array(*[F.when(_code(i, CODES) == OTHER, F.col(c).cast("string")) for i, c in enumerate(shared)])
    return df.withColumn(CODES, codes).withColumn(OTHERS, F.when(all_set != 0, others)).drop(*shared)


def _code(i: int, codes: str) -> Column:
    return F.shiftright(codes, BITS * i).bitwiseAND(F.lit(OTHER)).cast("int")


def restored(columns: Sequence[str], values: Values, prefix: str = "") -> list[Column]:
    """The ``columns`` of a frame from its compact form, whose column names may have got a ``prefix``."""
    place = {c: i for i, c in enumerate(_shared(columns, values))}

    def value(c: str) -> Column:
        if c not in place:
            return F.col(f"{prefix}{c}")
        code = _code(place[c], f"{prefix}{CODES}")
        known = F.get(F.array(F.lit(None), *map(F.lit, values[c])), code)
        if isinstance(values[c][0], bool):
            return known
        return F.when(code == OTHER, F.get(f"{prefix}{OTHERS}", F.lit(place[c]))).otherwise(known)

    return [value(c).alias(f"{prefix}{c}") for c in columns]


def restore(df: DataFrame, columns: Sequence[str], values: Values) -> DataFrame:
    """Undo :func:`compact`: the frame that had these ``columns``."""
    return df.select(*restored(columns, values))


def differing(columns: Sequence[str], values: Values, left: str, right: str) -> dict[str, Column]:
    """Whether each column differs (NULL equal to NULL) between two joined compact rows, told apart by prefixes."""
    place = {c: i for i, c in enumerate(_shared(columns, values))}

    def differs(c: str) -> Column:
        if c not in place:
            return ~F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
        i = place[c]
        a, b = _code(i, f"{left}{CODES}"), _code(i, f"{right}{CODES}")
        texts = [F.get(f"{side}{OTHERS}", F.lit(i)) for side in (left, right)]
        return (a != b) | ((a == OTHER) & (texts[0] != texts[1]))

    return {c: differs(c) for c in columns}
