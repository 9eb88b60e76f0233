"""Date and time rules: strict date parsing, ISO instants and local wall clock."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shop's local time zone; sale dates are stored as its wall-clock text.
SHOP_TIME_ZONE = "Europe/Berlin"

_INSTANT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?"
            r" ?(Z|[+-][0-9]{2}:?[0-9]{2})$")
_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400


def parse_iso_date(text: Column) -> Column:
    """DATE for text that is exactly ``yyyy-MM-dd`` naming a real day, else null.

    ``1990-02-30``, ``2001-13-01``, ``1985``, ``31.12.1985``, empty text and
    ``n/a`` give null; early dates such as ``1899-12-31`` are kept.
    """
    shaped = (F.char_length(text) == 10) & text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shaped, F.try_to_date(text, "yyyy-MM-dd"))


def parse_birth_date(text: Column) -> Column:
    """Birth date as a timestamp without time zone at midnight, or null."""
    return parse_iso_date(text).cast("timestamp_ntz")


def parse_instant(text: Column) -> Column:
    """TIMESTAMP from ISO-8601 text with ``Z`` or a numeric offset.

    Accepts ``2024-07-18T11:37:11Z``, ``2024-07-28T20:48:02.000Z`` and
    ``2024-08-18 05:49:14+00:00``. Null, and text without a full date, time and
    offset (``2024``, ``12:30``), give null.
    """
    return F.when(text.rlike(_INSTANT), text.try_cast("timestamp"))


def local_epoch_seconds(instant: Column, zone: str = SHOP_TIME_ZONE) -> Column:
    """Seconds since 1970-01-01 00:00 of the wall-clock time in ``zone``.

    Computed from the instant alone, so the result does not depend on the
    session time zone.
    """
    shifted = F.from_utc_timestamp(instant, zone)
    return F.floor(F.unix_micros(shifted) / _MICROS_PER_SECOND)


def wall_clock_text(instant: Column, zone: str = SHOP_TIME_ZONE) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` wall-clock text of an instant in ``zone``.

    Whole seconds, truncated. Two instants in a repeated autumn hour give
    the same text, as a clock on the wall shows them.
    """
    secs = local_epoch_seconds(instant, zone)
    day = F.date_from_unix_date(F.floor(secs / _SECONDS_PER_DAY).cast("int"))
    of_day = F.pmod(secs, F.lit(_SECONDS_PER_DAY))

    def two(value: Column) -> Column:
        return F.lpad(value.cast("string"), 2, "0")

    text = F.concat(day.cast("string"), F.lit(" "), two(F.floor(of_day / 3600)), F.lit(":"),
                    two(F.floor(of_day / 60) % 60), F.lit(":"), two(of_day % 60))
    return F.when(instant.isNotNull(), text)


def local_date(instant: Column, zone: str = SHOP_TIME_ZONE) -> Column:
    """Calendar date of an instant in ``zone``."""
    secs = local_epoch_seconds(instant, zone)
    return F.date_from_unix_date(F.floor(secs / _SECONDS_PER_DAY).cast("int"))


def utc_offset_minutes(instant: Column, zone: str = SHOP_TIME_ZONE) -> Column:
    """Offset of ``zone`` from UTC at the instant, in minutes."""
    shifted = F.from_utc_timestamp(instant, zone)
    return ((F.unix_micros(shifted) - F.unix_micros(instant)) / (60 * _MICROS_PER_SECOND)).cast(
        "int")


def wall_clock(text: Column) -> Column:
    """Wall-clock text ``yyyy-MM-dd HH:mm:ss`` as TIMESTAMP_NTZ, or null."""
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    return F.when(shaped, text.try_cast("timestamp_ntz"))
