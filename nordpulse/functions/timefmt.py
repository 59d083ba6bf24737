"""Parsing and formatting of the feeds' time texts, and the forecast run grid.

All functions return Column expressions and assume a UTC session
(see ``nordpulse.session.require_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms used by the feeds.
UTC_Z = "yyyy-MM-dd'T'HH:mm:ss'Z'"        # 2024-11-14T15:00:00Z
PLAIN = "yyyy-MM-dd'T'HH:mm:ss"           # 2024-11-14T15:00:00 (UTC or wall clock)
COMPACT_Z = "yyyy-MM-dd'T'HHmmss'Z'"      # 2024-11-14T150000Z, in grid file names

RUN_STEP_S = 3 * 3600                     # forecast runs every 3 hours
RUN_HORIZON_S = 48 * 3600                 # runs older than 48 hours have expired


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_z(c) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` text to a timestamp; null when unreadable."""
    return F.try_to_timestamp(_col(c), F.lit(UTC_Z))


def parse_utc_plain(c) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` text holding a UTC time to a timestamp."""
    return F.try_to_timestamp(_col(c), F.lit(PLAIN))


def parse_wall_clock(c) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` local wall-clock text to ``timestamp_ntz``.

    Wall-clock hours repeat when daylight saving ends, so they are never keys.
    """
    return parse_utc_plain(c).cast("timestamp_ntz")


def parse_compact_z(c) -> Column:
    """``yyyy-MM-ddTHHmmssZ`` (file-name form) to a timestamp."""
    return F.try_to_timestamp(_col(c), F.lit(COMPACT_Z))


def format_utc_z(c) -> Column:
    """Timestamp to ``yyyy-MM-ddTHH:mm:ssZ`` text."""
    return F.date_format(_col(c), UTC_Z)


def floor_seconds(c, step_s: int) -> Column:
    """Round a timestamp down to a multiple of ``step_s`` seconds since the epoch."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(c)) / step_s) * step_s)


def ceil_seconds(c, step_s: int) -> Column:
    """Round a timestamp up to a multiple of ``step_s`` seconds since the epoch."""
    return F.timestamp_seconds(F.ceil(F.unix_seconds(_col(c)) / step_s) * step_s)


def window_10min(c) -> Column:
    """Start of the 10-minute UTC window holding the timestamp."""
    return floor_seconds(c, 600)


def hours_between(later, earlier) -> Column:
    """Whole hours from ``earlier`` to ``later`` as an int."""
    return ((F.unix_seconds(_col(later)) - F.unix_seconds(_col(earlier))) / 3600).cast("int")


def seconds_between(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later`` as a bigint."""
    return F.unix_seconds(_col(later)) - F.unix_seconds(_col(earlier))


def file_name_token(c, position: int) -> Column:
    """The ``position``-th ``_``-separated token of a file name (1-based); null when absent."""
    parts = F.split(_col(c), "_")
    return F.when(F.size(parts) >= position, F.element_at(parts, position))


def run_from_file_name(c) -> Column:
    """The forecast run encoded as the fourth ``_`` token of a grid file name."""
    return parse_compact_z(file_name_token(c, 4))


def valid_time_from_file_name(c) -> Column:
    """The valid time encoded as the fifth ``_`` token, without ``.grib``."""
    return parse_compact_z(F.regexp_replace(file_name_token(c, 5), r"\.grib$", ""))


def current_model_run(as_of) -> Column:
    """The newest run that can exist at ``as_of``: ``as_of`` floored to 3 hours."""
    return floor_seconds(as_of, RUN_STEP_S)


def earliest_model_run(as_of) -> Column:
    """The oldest run still inside the 48-hour horizon (``as_of - 48 h`` rounded up)."""
    return ceil_seconds(_col(as_of) - F.expr(f"INTERVAL {RUN_HORIZON_S} SECONDS"), RUN_STEP_S)
