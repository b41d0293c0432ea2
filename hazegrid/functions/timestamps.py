"""Observation times from file names and time axes. None depends on the session's time zone."""

from collections.abc import Collection
from datetime import date
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    expr,
    format_string,
    lit,
    regexp_extract,
    second,
    substring_index,
    trunc,
    try_make_timestamp_ntz,
    when,
)

from hazegrid.functions.missing import as_column, quoted
from hazegrid.functions.text import ascii_lower

MONTH_ABBREVIATIONS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# Day, month, year, hour and minute in the second and third fields of a name like X_01FEB2025_0545_Y.h5.
_SCAN_NAME = r"^[^_]*_(\d{2})([A-Za-z]{3})(?!0000)(\d{4})_(\d{2})(\d{2})(?:_|\z)"
_TIME_UNITS = r"since  *((?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) *\z"
_MAX_PRUNING_RANGES = 16


def base_name(path: Column | str) -> Column:
    """The part of a path after its last slash."""
    return substring_index(path, "/", -1)


def timestamp_from_name(path: Column | str) -> Column:
    """The scan time in a satellite file's name; null unless it is a real date and time."""
    name = base_name(path)
    day, month, year, hour, minute = (
        regexp_extract(name, _SCAN_NAME, group) for group in range(1, 6)
    )
    month_no = array_position(lit(list(MONTH_ABBREVIATIONS)), ascii_lower(month))
    return try_make_timestamp_ntz(
        *(part.try_cast("int") for part in (year, month_no, day, hour, minute)), lit(0)
    )


def time_origin(units: Column | str) -> Column:
    """The origin in units like ``minutes since 2025-01-01 00:30:00``; null if there is none."""
    return regexp_extract(units, _TIME_UNITS, 1).try_cast("timestamp_ntz")


def timestamp_from_offset(origin: Column | str, offset: Column | str) -> Column:
    """``origin`` plus ``offset`` minutes, truncated toward zero; null outside the years 1 to 9999."""
    offset = as_column(offset)
    minutes = when(F.abs(offset) < 1e10, offset.cast("bigint"))
    moment = as_column(origin) + expr("INTERVAL 1 MINUTE") * minutes
    return when(F.year(moment).between(1, 9999), moment)


def to_utc_date(moment: Column | str) -> Column:
    """The UTC day of an observation time."""
    return as_column(moment).cast("date")


def month_start(moment: Column | str) -> Column:
    """The first day of the month of a date or an observation time."""
    return trunc(to_utc_date(moment), "month")


def time_of_day(moment: Column | str) -> Column:
    """The time of day as ``HH:mm:ss``."""
    return format_string(
        "%02d:%02d:%02d", F.hour(moment), F.minute(moment), second(moment)
    )


def in_hour_range(moment: Column | str, hours: tuple[int, int]) -> Column:
    """Whether the hour lies in an inclusive range: 14:59 is within (5, 14)."""
    return F.hour(moment).between(*hours)


def date_in_dates(column: str, dates: Collection[date]) -> Column:
    """Whether a date column holds one of ``dates``: a set lookup, which Parquet scans can apply."""
    return _in_list_predicate(quoted(column), dates)


def timestamp_in_dates(moment: str, dates: Collection[date]) -> Column:
    """Whether a time column lies on one of ``dates``. Parquet scans can skip the widest gaps between them."""
    days = sorted(dates)
    if not days:
        return lit(False)
    gaps = [
        (before, after) for before, after in pairwise(days) if (after - before).days > 1
    ]
    widest = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_PRUNING_RANGES - 1]
    edges = sorted([days[0], *(day for gap in widest for day in gap), days[-1]])
    in_range = " OR ".join(
        _date_range_sql(moment, first, last)
        for first, last in zip(edges[::2], edges[1::2])
    )
    return (
        expr(in_range)
        if len(widest) == len(gaps)
        else expr(in_range) & _day_in_list_predicate(moment, days)
    )


def timestamp_not_in_dates(moment: str, dates: Collection[date]) -> Column:
    """Whether a time column lies on none of ``dates``. Parquet scans can skip the longest runs of them."""
    runs: list[list[date]] = []
    for day in sorted(dates):
        if runs and (day - runs[-1][-1]).days == 1:
            runs[-1].append(day)
        else:
            runs.append([day])
    longest = sorted(runs, key=len, reverse=True)[:_MAX_PRUNING_RANGES]
    in_run = " OR ".join(_date_range_sql(moment, run[0], run[-1]) for run in longest)
    return ~expr(in_run or "false") & ~_day_in_list_predicate(moment, dates)


def _date_range_sql(moment: str, first: date, last: date) -> str:
    return f"({quoted(moment)} >= TIMESTAMP_NTZ'{first}' AND {quoted(moment)} <= TIMESTAMP_NTZ'{last} 23:59:59.999999')"


def _day_in_list_predicate(moment: str, dates: Collection[date]) -> Column:
    """Midnights are looked up in a set. Dates would each get a branch, in a method too long for the JVM to compile."""
    return _in_list_predicate(
        f"CAST(date({quoted(moment)}) AS TIMESTAMP_NTZ)", dates, "TIMESTAMP_NTZ"
    )


def _in_list_predicate(
    expression: str, dates: Collection[date], kind: str = "DATE"
) -> Column:
    literals = ", ".join(f"{kind}'{day}'" for day in dates)
    return expr(f"{expression} IN ({literals})") if dates else lit(False)
