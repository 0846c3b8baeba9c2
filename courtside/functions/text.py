"""Scalar column expressions shared by the operators.

All of them are built from Spark's native functions except ``nfc``, which
needs Unicode normalization that Spark SQL does not offer; it is a vectorized
pandas UDF so it moves data through Arrow in batches.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_text(c: ColumnOrName) -> Column:
    """Integer held as text: outer spaces trimmed, anything else gives NULL.

    ``' 14'`` reads as 14; ``'14.0'``, ``'N/A'``, ``''`` and NULL give NULL.
    """
    return F.when(_col(c).rlike("^ *[+-]?[0-9]+ *$"), F.trim(_col(c)).try_cast("int"))


_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def game_date(c: ColumnOrName) -> Column:
    """Calendar date from the first ten characters of a date text.

    Game days land either as ``YYYY-MM-DD`` or with a ``T00:00:00.000Z``
    suffix; both read as the same date. Invalid dates give NULL.
    """
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(_DATE_TEXT), head.try_cast("date"))


def utc_date(ts: ColumnOrName) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int")
    )


def minutes_to_seconds(c: ColumnOrName) -> Column:
    """Seconds played from the box-score minutes text.

    ``'MM:SS'`` gives MM*60+SS and a bare ``'MM'`` gives MM*60, so ``'00'``
    and ``'0:00'`` give 0. Empty text, NULL, anything else, and more seconds
    than an integer holds give NULL.
    """
    m = _col(c)
    clock = F.regexp_extract(m, r"^([0-9]+):([0-9]{2})$", 1)
    secs = F.regexp_extract(m, r"^([0-9]+):([0-9]{2})$", 2)
    return (
        F.when(m.rlike(r"^[0-9]+:[0-9]{2}$"), F.try_add(F.try_multiply(clock.try_cast("int"), F.lit(60)), secs.try_cast("int")))
        .when(m.rlike(r"^[0-9]+$"), F.try_multiply(m.try_cast("int"), F.lit(60)))
    )


def display_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First and last name joined by one space, skipping NULL parts."""
    return F.concat_ws(" ", _col(first), _col(last))


def display_name_strict(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


@F.pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normal form, so composed and decomposed accents compare equal."""
    return s.str.normalize("NFC")


def _squash(c: Column) -> Column:
    return F.lower(F.regexp_replace(F.trim(c), " +", " "))


def name_key(c: ColumnOrName) -> Column:
    """One name part made comparable: NFC, outer spaces trimmed, inner runs of
    spaces collapsed, lower-cased. NULL stays NULL."""
    return _squash(nfc(_col(c)))
