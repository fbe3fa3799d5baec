"""Time parsing and rendering, independent of the session time zone.

Stored times are instants; every rendering here is of the UTC wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as TIMESTAMP_NTZ (safe to format or truncate)."""
    # From the epoch, because a zone's own wall clock repeats an hour when summer time ends.
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")) + F.make_dt_interval(secs=seconds)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.to_date(utc_wall_clock(ts))


def epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch, with microseconds, as DOUBLE."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def _fraction(ts: Column) -> Column:
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    return F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))


def iso_utc(ts: Column, zone_suffix: str = "+00:00") -> Column:
    """YYYY-MM-DDTHH:MM:SS, then .ffffff only when the microseconds are non-zero, then the suffix."""
    wall = utc_wall_clock(ts)
    return F.when(ts.isNotNull(), F.concat(F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss"), _fraction(ts), F.lit(zone_suffix)))


def run_label(ts: Column) -> Column:
    """The run folder stamp, MMddyy'T'HHmmss."""
    return F.date_format(utc_wall_clock(ts), "MMddyy'T'HHmmss")


def display_time(ts: Column) -> Column:
    return F.date_format(utc_wall_clock(ts), "yyyy-MM-dd HH:mm:ss")


def folder_of(path: Column) -> Column:
    """A path without its last component ('' when it has a single component)."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


# The run stamp in a folder path: the last component (or the one before a trailing
# 'results'), whose second '_' piece is exactly six digits, 'T', six digits.
_FOLDER_STAMP = r"(?:^|/)[^/_]*_([0-9]{6}T[0-9]{6})(?:_[^/]*)?(?:/results)?$"


def parse_run_time(folder: Column) -> Column:
    """The UTC time stamped in a run folder name, or NULL.

    Takes the last path component, or the one before it when the last is 'results',
    and reads its second '_' piece as MMddyy'T'HHmmss. Two-digit years 69-99 are 19xx,
    00-68 are 20xx. Invalid dates or times give NULL. One regular expression finds and
    checks the stamp; the fields are fixed-width substrings of it.
    """
    stamp = F.regexp_extract(folder, _FOLDER_STAMP, 1)

    def piece(start: int) -> Column:
        return F.substring(stamp, start, 2).try_cast("int")

    yy = piece(5)
    year = F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)
    second = piece(12)
    return F.when(
        (stamp != "") & (second < 60),
        F.try_make_timestamp(year, piece(1), piece(3), piece(8), piece(10), second.cast("decimal(8,6)"), F.lit("UTC")),
    )


def stamp_folder(prefix: str, ts: Column) -> Column:
    """``prefix`` followed by the run stamp of ``ts``."""
    return F.concat(F.lit(prefix), run_label(ts))
