"""Per-trip metric expressions (Column -> Column), all JVM-side built-ins.

Rounding follows Spark's ``round``: half away from zero on the shortest
decimal form of a double.  Divisions use ``try_divide`` so a zero divisor
gives NULL under ANSI mode instead of failing the query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRES_PER_MILE = 1609.34
SLOT_WIDTH_HOURS = 3


def time_of_day(ts: Column) -> Column:
    """Wall-clock time of a timestamp as 'HH:mm:ss'.

    Built from the hour, minute and second fields, which on a wall-clock
    timestamp involve no time zone, so a time that a session's zone skips (a
    daylight-saving gap) is printed as stored.
    """
    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")
    return F.concat_ws(":", two(F.hour(ts)), two(F.minute(ts)), two(F.second(ts)))


def month_of(ts: Column) -> Column:
    """Calendar month of a wall-clock timestamp as 'yyyy-MM', without any time zone."""
    return F.date_format(F.to_date(ts), "yyyy-MM")


def duration_minutes(start: Column, end: Column) -> Column:
    """Whole-second difference of two wall-clock timestamps in minutes, rounded to 0 places."""
    return F.round((F.unix_timestamp(end) - F.unix_timestamp(start)) / 60, 0)


def miles_to_km(miles: Column) -> Column:
    """Metered miles as kilometres, rounded to 1 place."""
    return F.round((miles * METRES_PER_MILE) / 1000, 1)


def speed_kph(km: Column, minutes: Column) -> Column:
    """Average speed from rounded km and minutes, to 1 place; NULL at zero minutes."""
    return F.round(F.try_divide(km, minutes) * 60, 1)


def price_per_km(total: Column, tip: Column, km: Column) -> Column:
    """Charge without tip per rounded km, to 2 places; NULL at zero km."""
    return F.round(F.try_divide(total - tip, km), 2)


def fare_per_mile(fare: Column, miles: Column) -> Column:
    """Unrounded base fare per metered mile; NULL at zero miles."""
    return F.try_divide(fare, miles)


def slot_start(hour: Column, width: int = SLOT_WIDTH_HOURS) -> Column:
    """Start hour of the left-closed slot of ``width`` hours holding ``hour``."""
    return (hour - hour % F.lit(width)).cast("int")


def slot_label(start: Column, width: int = SLOT_WIDTH_HOURS) -> Column:
    """Label '[a, b)' of the slot starting at ``start``."""
    return F.concat(F.lit("["), start.cast("string"), F.lit(", "),
                    (start + F.lit(width)).cast("string"), F.lit(")"))


def hour_from_clock(text: Column) -> Column:
    """Hour of an 'HH:mm:ss' text."""
    return F.substring(text, 1, 2).cast("int")


def zone_label(zone_id: Column, name: Column) -> Column:
    """'<id>_<name>', or just the id when the name is NULL."""
    return F.when(name.isNull(), zone_id.cast("string")).otherwise(
        F.concat(zone_id.cast("string"), F.lit("_"), name))


def split_zone_label(label: Column) -> tuple[Column, Column]:
    """Inverse of zone_label: split at the first underscore into (int id, name)."""
    parts = F.split(label, "_", 2)
    return parts.getItem(0).try_cast("int"), F.get(parts, 1)


def nan_to_null(value: Column) -> Column:
    """Turn NaN into NULL so comparisons treat it as missing."""
    return F.when(F.isnan(value), F.lit(None)).otherwise(value)


def is_missing(value: Column, floating: bool = False) -> Column:
    """NULL, or NaN for floating columns."""
    return (value.isNull() | F.isnan(value)) if floating else value.isNull()


def bin_values(value: Column, edges) -> Column:
    """Label of the left-closed bin '[a, b)' holding ``value``.

    Repeated edges are dropped; values outside the edges (and NULL) get NULL.
    Labels print the edges as given, so integer edges give '[0, 3)'.
    """
    cuts = sorted(set(edges))
    out = None
    for lo, hi in zip(cuts, cuts[1:]):
        cond = (value >= F.lit(lo)) & (value < F.lit(hi))
        label = F.lit(f"[{lo}, {hi})")
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out if out is not None else F.lit(None).cast("string")


def exact_sum(amount: str) -> Column:
    """Sum of an amount of money, exact to a millionth of a cent; equal sums compare as equal."""
    return F.sum(F.col(amount).cast("decimal(28,8)"))
