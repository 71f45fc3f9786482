"""Date and time expressions: kick-off timestamps and the match clock."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kick-off text comes with milliseconds, with seconds, or with minutes only.
_KICK_OFF_FORMATS = (
    "yyyy-MM-dd HH:mm:ss.SSS XXX",
    "yyyy-MM-dd HH:mm:ss XXX",
    "yyyy-MM-dd HH:mm XXX",
)

# Minutes added to the period clock to put an event on the match clock,
# for periods 1 to 5 (two halves, two extra-time halves, penalties).
PERIOD_OFFSET_MINUTES = {1: 0, 2: 45, 3: 90, 4: 105, 5: 120}


def concat_date_time(date_col: Column, time_col: Column) -> Column:
    """``date || ' ' || time``; NULL when either side is NULL.

    ``concat`` rather than ``concat_ws``: the latter would skip a NULL side
    and turn a missing kick-off into midnight.
    """
    return F.concat(date_col, F.lit(" "), time_col)


def parse_wall_clock_utc(text: Column) -> Column:
    """Parse zone-less date-time text as a UTC wall-clock ``timestamp``.

    Text that is empty, malformed or not a real calendar date (2021-02-30)
    gives NULL. The UTC offset is appended before parsing, so the result does
    not depend on the session time zone.
    """
    with_zone = F.concat(text, F.lit(" +00:00"))
    return F.coalesce(*[F.try_to_timestamp(with_zone, F.lit(fmt)) for fmt in _KICK_OFF_FORMATS])


def match_datetime(date_col: Column, kick_off_col: Column, strict: bool = False) -> Column:
    """Kick-off timestamp from a match date and a kick-off time.

    With ``strict=True`` a malformed non-NULL pair raises instead of giving
    NULL; a missing date or kick-off is NULL either way.
    """
    text = concat_date_time(date_col, kick_off_col)
    parsed = parse_wall_clock_utc(text)
    if not strict:
        return parsed
    return F.when(text.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("malformed kick-off: "), text))).otherwise(parsed)


_CLOCK_RE = r"^(\d{2}):(\d{2}):(\d{2})\.(\d{3})$"


def clock_ms(clock: Column) -> Column:
    """Milliseconds of an ``HH:MM:SS.mmm`` period clock; NULL if it does not parse."""
    def part(i: int) -> Column:
        return F.regexp_extract(clock, _CLOCK_RE, i).cast("bigint")

    total = part(1) * 3_600_000 + part(2) * 60_000 + part(3) * 1_000 + part(4)
    return F.when(clock.rlike(_CLOCK_RE), total)


def period_offset_ms(period: Column) -> Column:
    """Start of a period on the match clock, in milliseconds."""
    expr = None
    for p, minutes in PERIOD_OFFSET_MINUTES.items():
        expr = (F.when(period == p, F.lit(minutes * 60_000)) if expr is None
                else expr.when(period == p, F.lit(minutes * 60_000)))
    return expr.cast("bigint")


def fifteen_minute_interval(minute: Column, last: int = 6) -> Column:
    """Interval of play: minute div 15, capped so that 90 and later is ``last``."""
    return F.least(F.floor(minute / 15), F.lit(last)).cast("int")


def wall_clock_micros(ts_ntz: Column) -> Column:
    """Microseconds since the epoch of a zone-less timestamp read as UTC wall-clock time.

    The value is formatted and re-parsed with an explicit UTC offset, so the
    session time zone does not shift it.
    """
    text = F.concat(F.date_format(ts_ntz, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit(" +00:00"))
    return F.unix_micros(F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS XXX")))
