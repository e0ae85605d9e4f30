"""Scalar column expressions used across the jobs.

Every helper returns a ``Column`` built from built-in Spark functions, so the
expressions stay inside whole-stage code generation and never call Python on
the executors.  Time helpers are written so that results do not depend on the
session time zone: instants are bucketed through epoch microseconds, and
wall-clock texts are read with an explicit zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phrase the archive puts in a throttling page, whatever the HTTP status.
THROTTLE_PHRASE = "Request Rate Threshold Exceeded"

# Outcome labels of a landed response, in the order they are tested.
OK = "ok"
THROTTLED = "throttled"
SERVER_ERROR = "server_error"
CLIENT_ERROR = "client_error"
OUTCOMES = (OK, THROTTLED, SERVER_ERROR, CLIENT_ERROR)

_MICROS_PER_DAY = 86_400_000_000

# ISO 8601 instant with a required zone: 2024-03-01T21:05:07[.fff](Z|+hh:mm).
_ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def response_outcome(status: Column | str, body: Column | str) -> Column:
    """Classify a landed HTTP response; the first matching rule wins.

    throttled: status 429, or the throttle phrase anywhere in the body (any
    status); server_error: 500-599; client_error: any other status >= 400;
    else ok.  A null body never contains the phrase.
    """
    status, body = _col(status), _col(body)
    phrase = F.coalesce(body.contains(THROTTLE_PHRASE), F.lit(False))
    return (
        F.when((status == 429) | phrase, F.lit(THROTTLED))
        .when(status.between(500, 599), F.lit(SERVER_ERROR))
        .when(status >= 400, F.lit(CLIENT_ERROR))
        .otherwise(F.lit(OK))
    )


def is_usable(status: Column | str, body: Column | str) -> Column:
    """An ok response with a body (an empty body still counts)."""
    return (response_outcome(status, body) == OK) & _col(body).isNotNull()


def zfill10(c: Column) -> Column:
    """Left-pad a CIK with zeros to 10 characters; longer text is kept whole.

    ``lpad`` alone would truncate an 11-digit CIK.
    """
    return F.when(F.length(c) < 10, F.lpad(c, 10, "0")).otherwise(c)


def dashed_accession(text: Column) -> Column:
    """Insert dashes after the 10th and 12th characters of an accession."""
    return F.concat(
        F.substring(text, 1, 10),
        F.lit("-"),
        F.substring(text, 11, 2),
        F.lit("-"),
        F.substring(text, 13, 1_000_000),
    )


def iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 instant whose zone is required; anything else is null.

    Spark's cast would also accept zone-less text (read in the session zone),
    so the shape is checked first.  Offsets are converted to UTC.
    """
    return F.when(text.rlike(_ISO_INSTANT), text.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def compact_wall_time(text: Column, tz: str) -> Column:
    """Read 14-digit ``yyyyMMddHHmmss`` wall time in zone ``tz`` as an instant.

    Null when the text is not exactly 14 digits or not a real calendar time
    (for example month 13).
    """
    parts = [F.substring(text, s, n).cast("int") for s, n in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2))]
    sec = F.substring(text, 13, 2).cast("decimal(16,6)")
    return F.when(text.rlike("^[0-9]{14}$"), F.try_make_timestamp(*parts, sec, F.lit(tz)))


def date_wall_midnight(text: Column, tz: str) -> Column:
    """Read ``yyyy-MM-dd`` as midnight in zone ``tz``; null if not a real date."""
    y = F.substring(text, 1, 4).cast("int")
    m = F.substring(text, 6, 2).cast("int")
    d = F.substring(text, 9, 2).cast("int")
    zero = F.lit(0)
    sec = F.lit(0).cast("decimal(16,6)")
    return F.when(
        text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        F.try_make_timestamp(y, m, d, zero, zero, sec, F.lit(tz)),
    )


def leading_iso_date(text: Column) -> Column:
    """Date from text that starts with a valid ``yyyy-MM-dd``; else null."""
    prefix = F.regexp_extract(text, "^([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.when(prefix != "", prefix.try_cast("date"))


def exact_cents_ratio(numer: Column, denom: Column) -> Column:
    """``|numer| / |denom|`` rounded once, half away from zero, to cents.

    ``numer`` is a decimal with scale <= 6 and ``denom`` an integral number.
    Spark's decimal ``/`` rounds to 6 places first, which double-rounds ties
    (100501.00 / 100001 would give 1.01 instead of 1.00).  Here the quotient
    and remainder of 100·|numer| by |denom| are exact, and the remainder
    decides the rounding.  Null when ``denom`` is 0 or a step overflows.
    """
    a = F.try_multiply(F.abs(numer).cast("decimal(38,6)"), F.lit(100))
    b = F.abs(denom).cast("decimal(38,0)")
    r = a % b
    q = F.try_divide(F.try_subtract(a, r), b).cast("decimal(38,0)")
    # Compare at one scale: mixed-scale decimal comparison may round the
    # fractional side to the integral one's scale first.
    twice_r = F.try_multiply(r, F.lit(2)).cast("decimal(38,6)")
    bump = F.when(twice_r >= b.cast("decimal(38,6)"), F.lit(1)).otherwise(F.lit(0))
    cents = F.try_add(q, bump)
    return F.when(b != 0, F.try_divide(cents, F.lit(100)).cast("decimal(38,2)"))


def round_cents(value: Column) -> Column:
    """Round a decimal to cents, half away from zero (Spark's decimal HALF_UP)."""
    return F.round(value, 2).cast("decimal(38,2)")


def undashed(accession: Column) -> Column:
    """Accession number without dashes, as used in archive paths."""
    return F.replace(accession, F.lit("-"), F.lit(""))


def trimmed(text: Column) -> Column:
    """``text`` without white space of any kind around it."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")
