"""Column expressions shared by the reports, detectors and jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
EARTH_RADIUS_KM = 6371.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_bucket(key: str | Column, salt: str, n: int) -> Column:
    """Repeatable integer in 0..n-1: the first 15 hex digits of md5(key + '|' + salt), mod n.

    It depends only on the key, so it is the same on every run and partitioning.
    """
    digest = F.md5(F.concat(col(key).cast("string"), F.lit("|" + salt)))
    return (F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % F.lit(n)).cast("int")


def rate_pct(numerator: str | Column, denominator: str | Column, scale: int = 2) -> Column:
    """100 * n / d rounded half-up to ``scale`` places, as an exact decimal; NULL when d is 0.

    Rounds in integers, (2 * n * 100 * 10^scale + d) div (2 * d), so no double rounding
    can move a value across a half.
    """
    n = col(numerator).cast("long")
    d = F.nullif(col(denominator).cast("long"), F.lit(0))
    factor = 2 * 100 * 10 ** scale
    units = F.call_function("div", n * F.lit(factor) + d, d * F.lit(2))
    return (units.cast("decimal(38,0)") / F.lit(10 ** scale)).cast(f"decimal(10,{scale})")


def mean_half_up(total: str | Column, count: str | Column, total_scale: int, scale: int,
                 precision: int) -> Column:
    """total / count rounded half-up (away from zero) to ``scale`` places, exactly.

    ``total`` is a decimal with ``total_scale`` places. NULL when count is 0 or NULL.
    Avoids the intermediate rounding of decimal division.
    """
    t = col(total)
    c = F.nullif(col(count).cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    units = F.abs(t * F.lit(10 ** total_scale)).cast("decimal(38,0)")
    shift = F.lit(2 * 10 ** (scale - total_scale)).cast("decimal(38,0)")
    q = F.call_function("div", units * shift + c, c * F.lit(2).cast("decimal(38,0)"))
    signed = F.when(t < 0, -q).otherwise(q)
    return (signed.cast("decimal(38,0)") / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})")


def ts_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, independent of the session zone."""
    t = col(ts)
    minutes = (F.unix_date(F.to_date(t)).cast("long") * 24 + F.hour(t)) * 60 + F.minute(t)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")


def is_night(ts: str | Column) -> Column:
    """Hours 22:00 up to 06:00."""
    h = F.hour(col(ts))
    return (h >= 22) | (h < 6)


def iso_weekday(ts: str | Column) -> Column:
    """1 = Monday .. 7 = Sunday."""
    return (F.weekday(col(ts)) + 1).cast("int")


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1.cast("double")), F.radians(lat2.cast("double"))
    dp = p2 - p1
    dl = F.radians(lon2.cast("double")) - F.radians(lon1.cast("double"))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def round_half_up(c: Column, places: int) -> Column:
    """Half-up rounding of a double through an exact decimal."""
    return F.round(c.cast("decimal(38,12)"), places).cast("double")


def fraud_flag(is_fraud: str | Column = "is_fraud") -> Column:
    """True only for a true label; NULL and missing labels count as not fraud."""
    return F.coalesce(col(is_fraud), F.lit(False))
