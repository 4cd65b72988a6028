"""Calendar arithmetic as Spark column expressions.

Every function here returns a ``Column`` built only from Spark built-ins, so it
stays inside whole-stage code generation and never depends on the session time
zone: epoch seconds are turned into a local wall-clock ``TIMESTAMP_NTZ`` for an
explicit zone and all keys are derived from that.

Period keys
-----------
* day    ``yyyy-MM-dd``
* month  ``yyyy-MMm``
* week   ``yyyy-MMm Ww``: the calendar year and month of the day, then the
  Sunday-start week of the year (week 1 holds 1 January), unpadded. A week that
  crosses a month end therefore has one key per month.

The ``compat`` variants reproduce the legacy job's week-based year: for a day
``d`` let ``s`` be the Saturday that ends ``d``'s Sunday-start week; the year is
``year(s)`` and the week ``(dayofyear(s) - 1) div 7 + 1``, while the month stays
``d``'s. Late-December days can thus carry next year's number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Offices keep India Standard Time unless a job says otherwise.
DEFAULT_TZ = "Asia/Kolkata"


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_utc(tz: str) -> bool:
    return tz.upper() in ("UTC", "Z", "GMT", "+00:00", "ETC/UTC")


def local_wall_seconds(epoch_seconds: ColumnOrName, tz: str = DEFAULT_TZ) -> Column:
    """Seconds since local 1970-01-01 00:00 of the wall-clock time in ``tz`` (``LONG``).

    ``from_utc_timestamp`` adds the zone's offset at that instant (daylight
    saving included) to the instant itself, so the result never depends on
    the session time zone; it is a cheap arithmetic step per row.
    """
    e = _col(epoch_seconds)
    if _is_utc(tz):
        return e.cast("long")
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(e), tz))


def ntz_from_wall_seconds(wall_seconds: ColumnOrName) -> Column:
    """A ``TIMESTAMP_NTZ`` from seconds since 1970-01-01 00:00 wall-clock time."""
    return F.timestamp_add("SECOND", _col(wall_seconds), _epoch_ntz())


def local_time(epoch_seconds: ColumnOrName, tz: str = DEFAULT_TZ) -> Column:
    """Local wall-clock time (``TIMESTAMP_NTZ``) in ``tz`` of an epoch-seconds column."""
    return ntz_from_wall_seconds(local_wall_seconds(epoch_seconds, tz))


def local_day(epoch_seconds: ColumnOrName, tz: str = DEFAULT_TZ) -> Column:
    """Local calendar day (``DATE``) of an epoch-seconds column."""
    return F.date_from_unix_date(F.floor(local_wall_seconds(epoch_seconds, tz) / 86400).cast("int"))


def local_second_of_day(epoch_seconds: ColumnOrName, tz: str = DEFAULT_TZ) -> Column:
    """Wall-clock second of the local day, 0..86399, of an epoch-seconds column."""
    return F.pmod(local_wall_seconds(epoch_seconds, tz), F.lit(86400)).cast("long")


def second_of_day(local_ts: ColumnOrName) -> Column:
    """Wall-clock second of the day, 0..86399, of a local timestamp."""
    ts = _col(local_ts)
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def day_key(day: ColumnOrName) -> Column:
    """``yyyy-MM-dd`` text of a date."""
    return _col(day).cast("string")


def _month_text(year: Column, day: Column) -> Column:
    return F.concat(year.cast("string"), F.lit("-"), F.lpad(F.month(day).cast("string"), 2, "0"), F.lit("m"))


def sunday_week_of_year(day: ColumnOrName) -> Column:
    """Sunday-start week of the calendar year; week 1 holds 1 January."""
    d = _col(day)
    jan1 = F.trunc(d, "year")
    return F.floor((F.dayofyear(d) + F.dayofweek(jan1) - 2) / 7).cast("int") + 1


def week_ending_saturday(day: ColumnOrName) -> Column:
    """The Saturday that closes the Sunday-start week holding ``day``."""
    d = _col(day)
    return F.date_add(d, 7 - F.dayofweek(d))


def month_key(day: ColumnOrName, compat: bool = False) -> Column:
    """``yyyy-MMm``; with ``compat`` the year is the week-based year."""
    d = _col(day)
    year = F.year(week_ending_saturday(d)) if compat else F.year(d)
    return _month_text(year, d)


def week_number(day: ColumnOrName, compat: bool = False) -> Column:
    d = _col(day)
    if compat:
        return F.floor((F.dayofyear(week_ending_saturday(d)) - 1) / 7).cast("int") + 1
    return sunday_week_of_year(d)


def week_key(day: ColumnOrName, compat: bool = False) -> Column:
    """``yyyy-MMm Ww``: month key, a space, the unpadded week number and ``w``."""
    d = _col(day)
    return F.concat(month_key(d, compat), F.lit(" "), week_number(d, compat).cast("string"), F.lit("w"))


def week_start(day: ColumnOrName) -> Column:
    """The Sunday that opens the (whole, unsplit) week holding ``day``."""
    d = _col(day)
    return F.date_sub(d, F.dayofweek(d) - 1)


# --- weekdays ---------------------------------------------------------------
#
# Let n = unix_date(x) + 3, so that n mod 7 == 0 on Mondays (1970-01-01 was a
# Thursday). G(x) = 5 * floor(n / 7) + least(n mod 7, 5) counts the Monday-Friday
# days strictly before x from a fixed Monday origin, so G(b) - G(a) is the
# number of weekdays in [a, b).


def _weekdays_before(day: Column) -> Column:
    n = F.unix_date(day) + 3
    return F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)), F.lit(5))


def is_weekday(day: ColumnOrName) -> Column:
    """True on Monday to Friday."""
    return F.weekday(_col(day)) < 5


def weekday_count(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Monday-Friday days in ``[start, end]``; 0 when ``end`` is before ``start``."""
    s, e = _col(start), _col(end)
    return F.greatest(F.lit(0), _weekdays_before(F.date_add(e, 1)) - _weekdays_before(s)).cast("int")


def weekday_count_compat(start: ColumnOrName, end: ColumnOrName) -> Column:
    """The legacy count: one plus the weekdays in ``[start, end)``; 1 for a backwards range."""
    s, e = _col(start), _col(end)
    return (F.lit(1) + F.greatest(F.lit(0), _weekdays_before(e) - _weekdays_before(s))).cast("int")


def business_day_index(day: ColumnOrName) -> Column:
    """Consecutive integer numbering of weekdays (Friday + 1 = next Monday)."""
    return _weekdays_before(_col(day)).cast("long")


def business_day(index: ColumnOrName) -> Column:
    """The weekday with a number of :func:`business_day_index`."""
    i = _col(index)
    return F.date_from_unix_date((F.floor(i / 5) * 7 + F.pmod(i, F.lit(5)) - 3).cast("int"))


def roll_to_weekday(day: ColumnOrName) -> Column:
    """Move a Saturday or Sunday forward to the next Monday; weekdays stay."""
    d = _col(day)
    wd = F.weekday(d)
    return F.when(wd == 5, F.date_add(d, 2)).when(wd == 6, F.date_add(d, 1)).otherwise(d)


def weekdays_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Array of the Monday-Friday dates in ``[start, end]``; empty when reversed."""
    s, e = _col(start), _col(end)
    days = F.when(e >= s, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))
    return F.filter(days, lambda d: F.weekday(d) < 5)


# --- text ------------------------------------------------------------------

_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def second_of_day_from_text(text: ColumnOrName) -> Column:
    """Second of day of ``yyyy-MM-dd HH:mm:ss`` text; null for any other shape or an invalid value.

    The clock fields are read positionally, so the result never depends on a
    time zone (no daylight-saving gap can swallow a wall-clock time).
    """
    t = _col(text)
    hh = F.substring(t, 12, 2).cast("int")
    mi = F.substring(t, 15, 2).cast("int")
    ss = F.substring(t, 18, 2).cast("int")
    valid = (
        t.rlike(_TIMESTAMP_TEXT)
        & parse_day(F.substring(t, 1, 10)).isNotNull()
        & (hh < 24) & (mi < 60) & (ss < 60)
    )
    return F.when(valid, hh * 3600 + mi * 60 + ss).cast("int")


def parse_day(text: ColumnOrName) -> Column:
    """``yyyy-MM-dd`` text to a date, null when it is not one."""
    t = _col(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
