"""Column helpers shared by every league operator.

Points arrive as doubles with two decimals. Sums, medians and comparisons are
done in decimal so that results and ties never depend on how Spark split the
work; outputs are cast back to double at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAGUE_KEY = ["league_id", "season"]

POINTS = "decimal(12,2)"
POINTS_SUM = "decimal(22,2)"

# Lineup slot codes of the league's fantasy platform, in code order.
SLOT_CODES = {0: "QB", 2: "RB", 4: "WR", 6: "TE", 16: "DST", 17: "K", 20: "BE", 21: "IR", 23: "FLEX"}
BENCH_SLOT = 20
INJURED_SLOT = 21


def pts(col: str | Column) -> Column:
    """Points as an exact two-place decimal."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(POINTS)


def to_double(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double")


def exact_mean(col: str | Column) -> Column:
    """Mean of exact decimals, kept to 18 places, so that rounding it later is the only rounding."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast("decimal(28,8)") / F.count(c).cast("decimal(10,0)")


def round_half_even(col: Column, places: int) -> Column:
    """R-style rounding: ties go to the even digit (Spark's round is half-up)."""
    return F.bround(col, places)


def exact_median(col: str | Column, window=None) -> Column:
    """Exact median of two-place points as a three-place decimal (over ``window`` when given).

    ``percentile`` interpolates in double; the mean of two two-place values has
    at most three places, so casting to decimal(15,3) recovers it exactly.
    """
    c = F.col(col) if isinstance(col, str) else col
    m = F.percentile(c.cast("double"), 0.5)
    if window is not None:
        m = m.over(window)
    return m.cast("decimal(15,3)")


def slot_code(slot_id: str | Column) -> Column:
    """Text code of a lineup slot id, null for an unknown id."""
    c = F.col(slot_id) if isinstance(slot_id, str) else slot_id
    expr = None
    for code, name in SLOT_CODES.items():
        expr = (F.when(c == code, F.lit(name)) if expr is None else expr.when(c == code, F.lit(name)))
    return expr


def is_bench(rule: str = "BE", slot_id: str = "slot_id") -> Column:
    """Whether a roster row sat out under one of the three bench rules.

    ``BE``: only the bench slot. ``BE_IR``: bench and injured reserve.
    ``legacy``: every slot code from 20 up, which also covers IR and FLEX.
    """
    c = F.col(slot_id)
    if rule == "BE":
        return c == BENCH_SLOT
    if rule == "BE_IR":
        return c.isin(BENCH_SLOT, INJURED_SLOT)
    if rule == "legacy":
        return c >= BENCH_SLOT
    raise ValueError(f"unknown bench rule {rule!r}")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def epoch_millis_date(ms: str | Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.date_from_unix_date(F.floor(c / F.lit(86_400_000)).cast("int"))


def short_number(col: Column) -> Column:
    """A number with at most two decimals and no trailing zeros or point: 40.6, 40, 40.61."""
    return F.call_function("format_number", col.cast("double"), F.lit("0.##"))


def attach_week(df: DataFrame, week, name: str = "_W") -> DataFrame:
    """Add the as-of week of each league-season as column ``name``.

    ``week`` is either one week number for every league or a DataFrame of
    ``league_id, season, week`` giving each league-season its own week; leagues
    missing from it are dropped.
    """
    if isinstance(week, DataFrame):
        w = week.select(*LEAGUE_KEY, F.col("week").cast("int").alias(name))
        return df.join(w, LEAGUE_KEY, "inner")
    return df.withColumn(name, F.lit(int(week)))
