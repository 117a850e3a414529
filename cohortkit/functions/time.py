"""Instants as timestamp-without-time-zone literals.

A Python ``datetime`` passed to ``lit`` is read in the Python process's local
zone and a later cast to ``timestamp_ntz`` uses the session zone, so the
wall-clock value can shift between the two.  Casting ISO text instead gives
the same wall-clock instant whatever either zone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value) -> Column:
    """A ``timestamp_ntz`` literal for a ``datetime`` (naive, wall clock) or an ISO string; null for None."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat() + " 00:00:00"
    return F.lit(str(value)).cast("timestamp_ntz")


def full_years(born: Column, on: Column) -> Column:
    """Full years from one date to another, by month and day; null when a date is missing or ``born`` is later."""
    before_birthday = F.date_format(on, "MMdd") < F.date_format(born, "MMdd")
    return F.when(born <= on, F.year(on) - F.year(born) - before_birthday.cast("int"))
