"""Time conversions for the two feeds.

Station update times are epoch seconds (instants).  Weather times are
zone-less wall-clock text ``yyyy-M-d H:mm``; they become TIMESTAMP_NTZ and,
given a city's IANA zone, UTC instants.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 9999-12-31 23:59:59 UTC, the last instant the star schema accepts.
MAX_EPOCH_SECONDS = 253402300799

WALL_CLOCK_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2})$"


def epoch_seconds_to_timestamp(epoch: Column) -> Column:
    """Epoch seconds as a UTC instant; null outside years 1970 to 9999.

    A value in milliseconds lands tens of thousands of years ahead and is
    therefore null rather than a wrong date.
    """
    return F.when(epoch.between(0, MAX_EPOCH_SECONDS), F.timestamp_seconds(epoch))


def wall_clock(text: Column) -> Column:
    """Parse ``yyyy-M-d H:mm`` (one or two digit month, day and hour) as TIMESTAMP_NTZ.

    Text of another form, or an impossible date, gives null instead of failing.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, WALL_CLOCK_PATTERN, i).cast("int")

    return F.when(
        text.rlike(WALL_CLOCK_PATTERN),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), F.lit(0)),
    )


def local_to_instant(local: Column, zone: Column) -> Column:
    """Read a TIMESTAMP_NTZ as wall-clock time in ``zone`` and return the UTC instant.

    A local time skipped by a clock change moves forward by the gap; a
    repeated one takes the earlier instant.  An unknown zone gives null.
    """
    seconds = F.second(local).cast("decimal(8,6)")
    return F.try_make_timestamp(F.year(local), F.month(local), F.dayofmonth(local),
                                F.hour(local), F.minute(local), seconds, zone)


def known_zone(zone: Column) -> Column:
    """True when ``zone`` names a time zone Spark knows; never fails."""
    return F.try_make_timestamp(F.lit(2000), F.lit(1), F.lit(1), F.lit(0), F.lit(0),
                                F.lit(0), zone).isNotNull()


def instant_in_zone(instant: Column, zone: Column) -> Column:
    """The wall-clock time (TIMESTAMP_NTZ) of an instant in ``zone``; null for an unknown zone."""
    return F.when(known_zone(zone),
                  F.convert_timezone(F.lit("UTC"), zone, utc_clock(instant)))


def utc_clock(instant: Column) -> Column:
    """The UTC wall-clock time (TIMESTAMP_NTZ) of an instant, whatever zone the session uses."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_floor(instant: Column, seconds: int) -> Column:
    """The instant at which the UTC hour, day or other span of ``seconds`` around ``instant`` starts."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def utc_date_text(instant: Column) -> Column:
    return F.date_format(utc_clock(instant), "yyyy-MM-dd")


def minutes_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(60_000_000.0)
