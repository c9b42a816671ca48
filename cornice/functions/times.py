"""Date and time parsing of raw survey cells, as native Column expressions.

Local wall-clock values are parsed as naive timestamps (the session zone is
UTC) and then shifted to UTC from the zone they were recorded in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import missing_to_null

# Combined date-time shapes found in point files and headers.
DATETIME_PATTERNS = ["yyyy-MM-dd'T'HH:mm", "yyyy-MM-dd-HH:mm", "M/d/yyyy H:mm", "yyyy-MM-dd HH:mm:ss",
                     "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm"]

MICROS_PER_DAY = 86_400_000_000


def parse_datetime(text) -> Column:
    """First combined date-time pattern that parses, else null (``text`` should be a column reference)."""
    t = F.trim(text)
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(p)) for p in DATETIME_PATTERNS])


def parse_date(text) -> Column:
    """Date from 'yyyyMMdd', six-digit 'MMddyy' (20yy), 'dd-Mon-yy' or 'yyyy-MM-dd'."""
    t = F.trim(text)
    return (
        F.when(t.rlike(r"^\d{8}$"), F.try_to_date(t, "yyyyMMdd"))
        .when(t.rlike(r"^\d{6}$"), F.try_to_date(t, "MMddyy"))
        .when(t.rlike(r"^\d{1,2}-[A-Za-z]{3}-\d{2}$"), F.try_to_date(F.initcap(t), "d-MMM-yy"))
        .when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
    )


def _hms_micros(hh: Column, mm: Column, ss: Column) -> Column:
    ok = (hh >= 0) & (hh < 24) & (mm >= 0) & (mm < 60) & (ss >= 0) & (ss < 61)
    return F.when(ok, (hh * 3600 + mm * 60 + ss) * F.lit(1_000_000)).cast("long")


_SEQ = [0]


def _tmp(name: str) -> str:
    _SEQ[0] += 1
    return f"_clk{_SEQ[0]}_{name}"


def add_clock_micros(df: DataFrame, src: str, out: str) -> DataFrame:
    """Add microseconds since midnight parsed from text column ``src``.

    Accepts 'H:mm', 'H:mm:ss[.fff]' and 'HHmmss[.fff]' (the integer part
    left-padded to six digits).  Each part is its own column so the parse
    is computed once per row.
    """
    t, h, m, sec, ok = (_tmp(n) for n in ("t", "h", "m", "s", "ok"))
    df = df.withColumn(t, missing_to_null(F.col(src)))
    tc = F.col(t)
    colon = r"^(\d{1,2}):(\d{2})(?::(\d{2}(?:\.\d*)?))?$"
    compact = r"^(\d{1,6})(\.\d*)?$"
    is_colon = tc.rlike(colon)
    whole = F.lpad(F.regexp_extract(tc, compact, 1), 6, "0")
    frac = F.regexp_extract(tc, compact, 2)
    df = df.withColumn(ok, is_colon | tc.rlike(compact))
    df = df.withColumn(h, F.when(is_colon, F.regexp_extract(tc, colon, 1)).otherwise(F.substring(whole, 1, 2))
                       .try_cast("int"))
    df = df.withColumn(m, F.when(is_colon, F.regexp_extract(tc, colon, 2)).otherwise(F.substring(whole, 3, 2))
                       .try_cast("int"))
    sec_text = F.when(is_colon, F.regexp_extract(tc, colon, 3)).otherwise(
        F.concat(F.substring(whole, 5, 2), F.when(frac == ".", "").otherwise(frac)))
    df = df.withColumn(sec, F.coalesce(F.when(sec_text != "", sec_text.try_cast("double")), F.lit(0.0)))
    hc, mc, sc = F.col(h), F.col(m), F.col(sec)
    valid = F.col(ok) & (hc >= 0) & (hc < 24) & (mc >= 0) & (mc < 60) & (sc >= 0) & (sc < 61)
    df = df.withColumn(out, F.when(valid, F.round((hc * 3600 + mc * 60 + sc) * F.lit(1_000_000)).cast("long")))
    return df.drop(t, h, m, sec, ok)


def at_time(date: Column, micros: Column) -> Column:
    """Naive timestamp of a date plus microseconds since midnight."""
    return F.timestamp_micros(F.unix_micros(date.cast("timestamp")) + micros)


def add_day_of_year_instant(df: DataFrame, year: str, doy: str, tod: str, out: str) -> DataFrame:
    """Add the UTC instant of year, day-of-year and 'HHmmss.fff' time-of-day text columns."""
    y, d, c = (_tmp(n) for n in ("y", "d", "c"))
    df = df.withColumn(y, missing_to_null(F.col(year)).try_cast("double").try_cast("int")) \
        .withColumn(d, missing_to_null(F.col(doy)).try_cast("double").try_cast("int"))
    df = add_clock_micros(df, tod, c)
    yc = F.col(y)
    day = F.when(yc.between(1, 9999) & F.col(d).between(1, 366), F.date_add(F.make_date(yc, F.lit(1), F.lit(1)), F.col(d) - 1))
    df = df.withColumn(out, F.when(F.col(c).isNotNull(), at_time(day, F.col(c))))
    return df.drop(y, d, c)


def local_to_utc(ts: Column, zone: Column) -> Column:
    """Shift a naive local timestamp to UTC; 'MST' is a fixed UTC-7."""
    z = F.when(F.upper(zone) == "MST", F.lit("-07:00")).otherwise(zone)
    return F.when(z.isNotNull(), F.to_utc_timestamp(ts, z))
