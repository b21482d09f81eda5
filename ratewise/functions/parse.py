"""Column expressions that turn raw text into typed values.

All of them are native Spark expressions (no Python UDF), so they run
inside whole-stage code generation, and all of them are safe under ANSI
mode: bad text becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-cell words the catalog uses for a missing value.
SENTINELS = ("UNKNOWN", "Unknown")

# Premiere season to fraction of a year.
SEASON_OFFSETS = {"spring": 0.0, "summer": 0.25, "fall": 0.5, "winter": 0.75}

SECONDS_PER_DAY = 86400
SECONDS_PER_WEEK = 604800


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullify_sentinel(c: Column | str, values: tuple[str, ...] = SENTINELS) -> Column:
    """A whole cell equal to one of ``values`` becomes NULL."""
    c = _col(c)
    return F.when(c.isin(*values), F.lit(None).cast("string")).otherwise(c)


def to_double(c: Column | str) -> Column:
    """Text to double; anything that is not a number becomes NULL."""
    return _col(c).try_cast("double")


def try_date(c: Column | str, fmt: str) -> Column:
    """Parse text with ``fmt``; unparseable text is NULL."""
    return F.try_to_date(_col(c), fmt)


def iso_day(c: Column | str) -> Column:
    """The ``yyyy-MM-dd`` part before the first ``T`` of an ISO timestamp, as a date.

    The UTC offset is ignored on purpose: a birthday is a calendar day, not
    an instant. Text that is not such a date gives NULL.
    """
    day = F.substring_index(_col(c), "T", 1)
    return F.when(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), try_date(day, "yyyy-MM-dd"))


def date_epoch(d: Column) -> Column:
    """A date as seconds since 1970-01-01 at UTC midnight (independent of the session time zone)."""
    return (F.unix_date(d).cast("bigint") * F.lit(SECONDS_PER_DAY)).cast("bigint")


def iso_day_epoch(c: Column | str) -> Column:
    """ISO timestamp text to epoch seconds of its calendar day at UTC midnight."""
    return date_epoch(iso_day(c))


def date_range_part(c: Column | str, part: int) -> Column:
    """Half ``part`` (0 start, 1 end) of ``MMM d, yyyy to MMM d, yyyy`` as a date.

    A missing half, ``?``, a bare year or other text give NULL.
    """
    half = F.trim(F.get(F.split(_col(c), " to "), part))
    return F.when(
        half.rlike(r"^[A-Z][a-z]{2} [0-9]{1,2}, [0-9]{4}\z"), try_date(half, "MMM d, yyyy")
    )


def season_year(c: Column | str) -> Column:
    """``<season> <year>`` to the year plus the season's fraction; else NULL."""
    c = _col(c)
    pattern = r"^(spring|summer|fall|winter) ([0-9]+)\z"
    season = F.regexp_extract(c, pattern, 1)
    year = F.regexp_extract(c, pattern, 2).try_cast("double")
    offsets = F.create_map(*[x for k, v in SEASON_OFFSETS.items() for x in (F.lit(k), F.lit(v))])
    return F.when(c.rlike(pattern), year + F.try_element_at(offsets, season))


def duration_seconds(c: Column | str) -> Column:
    """``[H hr] [M min] [S sec] [per ep]`` to seconds; text with no unit gives NULL."""
    c = _col(c)
    units = ((r"([0-9]+)\s*hr", 3600), (r"([0-9]+)\s*min", 60), (r"([0-9]+)\s*sec", 1))
    parts = [
        F.coalesce(F.regexp_extract(c, rx, 1).try_cast("bigint"), F.lit(0)) * F.lit(mult)
        for rx, mult in units
    ]
    has_unit = F.lit(False)
    for rx, _ in units:
        has_unit = has_unit | c.rlike(rx)
    return F.when(has_unit, (parts[0] + parts[1] + parts[2]).cast("bigint"))


def split_tags(c: Column | str) -> Column:
    """A comma-separated list to an array of trimmed, non-empty, distinct tokens.

    Order of first occurrence is kept; case is kept. NULL stays NULL.
    """
    tokens = F.transform(F.split(_col(c), ","), lambda t: F.trim(t))
    return F.array_distinct(F.filter(tokens, lambda t: t != F.lit("")))


def log_scale(c: Column | str) -> Column:
    """``log10(x + 1)``: base 10, as the feature specs store their bounds."""
    return F.log10(_col(c) + F.lit(1.0))


def min_max(c: Column | str, lo: Column | float, hi: Column | float) -> Column:
    """``(x - lo) / (hi - lo)``, NULL when the range is 0; no clipping."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return F.try_divide(_col(c) - lo_c, hi_c - lo_c)


def is_missing_double(c: Column | str) -> Column:
    c = _col(c)
    return c.isNull() | F.isnan(c)


def is_missing_text(c: Column | str, sentinels: tuple[str, ...] = SENTINELS) -> Column:
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit("")) | c.isin(*sentinels)
