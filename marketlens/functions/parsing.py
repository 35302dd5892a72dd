"""Parsing of landed text: wall-clock times, numbers, publish times and tickers.

Every parser is a built-in column expression (regex gate plus ``try_cast``), so it runs
inside whole-stage code generation and never raises on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss, optionally with T, optionally with a trailing Z or +hh:mm offset.
WALL_CLOCK_PATTERN = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?\z"
# A plain decimal number with optional sign, fraction and exponent; spaces around it.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# The provider's strict publish format, zero-padded, in UTC.
STRICT_PUBLISHED_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"
# Lenient publish time: optional padding, optional fraction, optional Z or offset.
LENIENT_PUBLISHED_PATTERN = (
    r"^(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})(\.\d+)?(Z|[+-]\d{2}:?\d{2})?\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_clock(c: Column | str) -> Column:
    """Lenient wall-clock parse: the offset is dropped, not applied; junk gives NULL."""
    c = _col(c)
    text = F.concat_ws(" ", F.regexp_extract(c, WALL_CLOCK_PATTERN, 1),
                       F.regexp_extract(c, WALL_CLOCK_PATTERN, 2))
    return F.when(c.rlike(WALL_CLOCK_PATTERN), text.try_cast("timestamp_ntz"))


def parse_number(c: Column | str) -> Column:
    """Plain decimal number; empty, ``nan``, separators and other junk give NULL."""
    c = _col(c)
    value = F.trim(c).try_cast("double")
    return F.when(c.rlike(NUMBER_PATTERN), F.nanvl(value, F.lit(None).cast("double")))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def parse_published(c: Column | str, fallback: Column | str) -> Column:
    """Strict provider publish time, else ``fallback`` (fractions and offsets included)."""
    c = _col(c)
    strict = F.when(
        c.rlike(STRICT_PUBLISHED_PATTERN),
        F.regexp_replace(F.regexp_replace(c, "T", " "), "Z$", "").try_cast("timestamp_ntz"),
    )
    return F.coalesce(strict, _col(fallback))


def parse_published_lenient(c: Column | str) -> Column:
    """Publish time read leniently for ranking: padding optional, fraction kept."""
    c = _col(c)
    p = LENIENT_PUBLISHED_PATTERN
    parts = [F.regexp_extract(c, p, i).cast("int") for i in range(1, 7)]
    frac = F.regexp_extract(c, p, 7)
    text = F.concat(
        F.format_string("%04d-%02d-%02d %02d:%02d:%02d", *parts),
        frac,
    )
    return F.when(c.rlike(p), text.try_cast("timestamp_ntz"))


def token_of(ticker: Column | str) -> Column:
    """The token of a ticker: its text before the first ``-`` (all of it without one)."""
    return F.substring_index(_col(ticker), "-", 1)


_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less wall clock, independent of session zone."""
    c = _col(c)
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), c)


def as_event_time(c: Column | str) -> Column:
    """A zone-less wall clock as a UTC ``TIMESTAMP``, as event-time watermarks need."""
    return F.timestamp_micros(epoch_micros(c))


def truncate_ntz(c: Column | str, seconds: int) -> Column:
    """Floor a zone-less wall clock to a multiple of ``seconds`` (hour, minute, ...)."""
    step = int(seconds) * 1_000_000
    floored = F.floor(epoch_micros(c) / F.lit(step)) * F.lit(step)
    return F.timestamp_add("MICROSECOND", floored.cast("long"), F.expr(_EPOCH))
