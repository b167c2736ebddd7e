"""Run-time stamps: the current time, or a given logical run time.

A naive logical run time (no zone) is read as UTC for zoned timestamp columns
and as wall-clock time for ``timestamp_ntz`` columns, so the same run time gives
the same values whatever the session time zone.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_ZONED = re.compile(r"(Z|[+-]\d\d:?\d\d|UTC)$")


def run_instant(run_ts=None) -> Column:
    """A zoned timestamp: the query's start time, or ``run_ts`` (naive means UTC)."""
    if run_ts is None:
        return F.current_timestamp()
    if isinstance(run_ts, dt.datetime):
        aware = run_ts if run_ts.tzinfo else run_ts.replace(tzinfo=dt.timezone.utc)
        return F.lit(aware.isoformat()).cast("timestamp")
    text = str(run_ts).strip()
    return F.lit(text if _ZONED.search(text) else text + "Z").cast("timestamp")


def run_wall_clock(run_ts=None) -> Column:
    """A ``timestamp_ntz``: the local wall-clock start time, or ``run_ts`` as written."""
    if run_ts is None:
        return F.localtimestamp()
    if isinstance(run_ts, dt.datetime):
        return F.lit(run_ts.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(str(run_ts)).cast("timestamp_ntz")
