"""Built-in column expressions used throughout the pipeline.

Everything here is plain Spark SQL, computed in the JVM.  Rounding is exact:
money arrives as doubles, and the half-away-from-zero rounding the reports
promise is decided on the double's exact binary value (or on exact integer
ratios), never on a second rounded double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"

def _cents_sql(x: str) -> str:
    """SQL text of :func:`cents_half_away` for the column reference ``x``."""
    p = f"({x} * 100D)"
    # Only reached when x * 100 lands exactly on a half.  The remainder of 200 x by x is
    # exact: it is small where the true product lies below the half, else 0 or close to x.
    below = f"exists(array({x}), v -> (v * 200D) % v / v BETWEEN 1e-300D AND 0.5D)"
    return f"IF(abs({p} - rint({p})) < 0.5D, rint({p}), {p} + signum({x}) * IF({below}, -0.5D, 0.5D))"


def cents_half_away(x: str) -> Column:
    """Whole cents of the double column ``x``, rounded half away from zero on
    its exact value.

    The product ``x * 100`` in floating point is off from the true product
    by less than half a unit in its last place, so whenever its fraction is
    not exactly one half it already tells the right direction.  When it is
    exactly one half, the product may have been rounded onto the half from
    just below (1.115 is really 1.11499999...), and an exact remainder decides.

    That rare case is a lambda function on purpose.  Spark computes columns that
    contain one with many small generated methods instead of a single large one,
    and the JVM compiles only methods of up to 8,000 bytes; the conversion of all
    amounts of a trip would be longer, and interpreted.
    Returns a double holding an integer, or null.
    """
    return F.expr(_cents_sql(_quote(x)))


def to_money(x: str) -> Column:
    """The double column ``x`` as ``decimal(8,2)``, rounded exactly.

    A value too large for ``decimal(8,2)`` fails the job, and so do NaN and
    infinity, which are no whole number of cents (ANSI casts).  Built as one SQL
    expression so that the plan stays small.
    """
    return F.expr(f"CAST(CAST({_cents_sql(_quote(x))} AS BIGINT) / 100D AS DECIMAL(8,2))")


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def double_key_text(x: Column) -> Column:
    """Text of a double as the trip key spells it: shortest round-trip digits,
    plain notation, at least one decimal (``29.75``, ``10.0``, ``0.0001``).

    Spark prints plain shortest digits between 1e-3 and 1e7 and switches to
    scientific notation outside that range; there the value goes through an
    exact decimal and loses its trailing zeros instead.
    """
    ax = F.abs(x)
    tiny = F.regexp_replace(x.cast("decimal(38,37)").cast("string"), "0+$", "")
    huge = F.regexp_replace(x.cast("decimal(38,10)").cast("string"), "0+$", "")
    text = (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x) | (ax == 0) | ((ax >= 1e-3) & (ax < 1e7)), x.cast("string"))
        .when(ax < 1e-3, tiny)
        .otherwise(huge)
    )
    return F.when(text.endswith("."), F.concat(text, F.lit("0"))).otherwise(text)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole-second boundaries crossed from ``start`` to ``end`` (wall clock).

    Both sides are measured from a zoneless epoch, so 00.9s to 01.1s counts as
    one second and no session time zone or daylight-saving change applies.
    """
    epoch = F.lit(_EPOCH).cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", epoch, end) - F.timestamp_diff("SECOND", epoch, start)


def month_start(ts: Column) -> Column:
    """The first instant of the timestamp's month, still zoneless."""
    return F.trunc(F.to_date(ts), "month").cast("timestamp_ntz")


def iso_year_week(ts: Column) -> Column:
    """ISO week-numbering year * 100 + ISO week, as bigint (2024-12-30 -> 202501)."""
    return (F.extract(F.lit("YEAROFWEEK"), ts) * 100 + F.weekofyear(ts)).cast("bigint")


def iso_day_of_week(ts: Column) -> Column:
    """Monday 1 to Sunday 7, as bigint."""
    return (F.weekday(ts) + 1).cast("bigint")


def int_div(a: Column, b: Column) -> Column:
    """Exact truncating division (SQL ``div``) of two exact numbers, as a long."""
    return F.call_function("div", a, b)


def ratio_half_away(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places``.

    Both inputs are exact (counts or decimals); the rounding is done with exact
    decimal integer division, so a ratio sitting exactly on a half always rounds
    away from zero.  Null when either side is null or the denominator is zero.
    Returns a double.
    """
    scale = 10**places
    n = numerator.cast("decimal(38,4)")
    d = denominator.cast("decimal(38,4)")
    an = F.abs(n)
    ad = F.abs(d)
    k = int_div(an * F.lit(2 * scale) + ad, ad * F.lit(2))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -k).otherwise(k)
    return F.when(n.isNull() | d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(
        signed.cast("double") / F.lit(float(scale))
    )


def mean_half_away(total: Column, count: Column, places: int = 2) -> Column:
    """Exact mean ``total / count`` rounded half away from zero; null when count is 0."""
    return ratio_half_away(total, count, places)


def hour_start(ts: Column) -> Column:
    """The zoneless timestamp truncated to its hour.

    Spark's ``date_trunc`` returns a zoned timestamp and would shift wall-clock
    times that fall in a daylight-saving gap of the session time zone, so the
    hour is added to the date instead.
    """
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))
