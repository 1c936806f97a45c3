"""Scalar and window helpers over ``pyspark.sql.Column``.

All helpers are expressions built from built-in functions, so they stay in the
JVM and inside whole-stage code generation.
"""

from __future__ import annotations

import decimal
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def idiv(num, den) -> Column:
    """``num div den``: integral division truncating toward zero."""
    return F.call_function("div", _c(num), _c(den))


def div0(num, den) -> Column:
    """Integer division truncating toward zero; 0 when the divisor is 0 (NULL stays NULL)."""
    num, den = _c(num), _c(den)
    return F.when(den == 0, F.lit(0).cast("long")).otherwise(idiv(num, den).cast("long"))


def _div_half_up_sql(num: str, den: str, scale: int, precision: int) -> str:
    unit = format(decimal.Decimal(1).scaleb(-scale), "f") + "BD"
    n, d = f"CAST(({num}) AS BIGINT)", f"CAST(({den}) AS BIGINT)"
    bound = (1 << 62) // (2 * 10 ** scale)
    small = f"({n} BETWEEN {-bound} AND {bound} AND {d} BETWEEN {-(1 << 61)} AND {1 << 61})"
    q = f"((abs({n}) * {2 * 10 ** scale} + abs({d})) div (abs({d}) * 2))"
    fast = (f"CAST(CAST(CASE WHEN ({n} < 0) != ({d} < 0) THEN -{q} ELSE {q} END AS DECIMAL(20,0))"
            f" * {unit} AS DECIMAL({precision},{scale}))")
    dn, dd = f"CAST(({num}) AS DECIMAL(38,0))", f"CAST(({den}) AS DECIMAL(38,0))"
    top = f"(abs({dn}) * CAST({2 * 10 ** scale} AS DECIMAL(38,0)) + abs({dd}))"
    bottom = f"(abs({dd}) * 2)"
    # Exact integer quotient of decimals: subtract the remainder, then divide.
    dq = f"CAST(({top} - {top} % {bottom}) / {bottom} AS DECIMAL(38,0))"
    slow = (f"CAST(CASE WHEN signum({dn}) * signum({dd}) < 0 THEN -{dq} ELSE {dq} END * {unit}"
            f" AS DECIMAL({precision},{scale}))")
    return f"CASE WHEN ({den}) != 0 THEN CASE WHEN {small} THEN {fast} ELSE {slow} END END"


def div_half_up(num, den, scale: int, precision: int = 38) -> Column:
    """Exact ``num / den`` of two integers rounded half up (away from zero) to ``scale`` digits.

    There is no double rounding: the result is what a decimal cast of the
    exact quotient gives.  NULL when ``den`` is 0 or either operand is NULL.
    While no intermediate can pass 2^62 the quotient is found in 64-bit
    integers and only the final value becomes a decimal (one decimal operation
    per row); larger operands take the same steps in 38-digit decimals.

    ``num`` and ``den`` are SQL expressions (a column name is one) or Columns;
    with two expressions the whole result is one parsed expression.
    """
    if isinstance(num, str) and isinstance(den, str):
        return F.expr(_div_half_up_sql(num, den, scale, precision))
    num, den = _c(num), _c(den)
    unit = F.lit(decimal.Decimal(1).scaleb(-scale))
    lnum, lden = num.cast("long"), den.cast("long")
    bound = (1 << 62) // (2 * 10 ** scale)
    small = lnum.between(-bound, bound) & lden.between(-(1 << 61), 1 << 61)
    q = idiv(F.abs(lnum) * (2 * 10 ** scale) + F.abs(lden), F.abs(lden) * 2)
    signed = F.when((lnum < 0) != (lden < 0), -q).otherwise(q)
    fast = (signed.cast("decimal(20,0)") * unit).cast(f"decimal({precision},{scale})")
    dnum, dden = num.cast("decimal(38,0)"), den.cast("decimal(38,0)")
    top = F.abs(dnum) * F.lit(2 * 10 ** scale).cast("decimal(38,0)") + F.abs(dden)
    bottom = F.abs(dden) * 2
    # Exact integer quotient of decimals: subtract the remainder, then divide.
    dq = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    dsigned = F.when(F.signum(dnum) * F.signum(dden) < 0, -dq).otherwise(dq)
    slow = (dsigned * unit).cast(f"decimal({precision},{scale})")
    return F.when(den != 0, F.when(small, fast).otherwise(slow))


def ratio_or_zero(num, den, scale: int = 2, precision: int = 12) -> Column:
    """Half-up rounded ratio, 0 when the divisor is 0."""
    return F.when(_c(den) == 0, F.lit(0).cast(f"decimal({precision},{scale})")).otherwise(
        div_half_up(num, den, scale, precision))


_MINUTE_US = 60_000_000
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 of a zoneless timestamp, independent of the session zone."""
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH_NTZ}, {_name(ts)})")


def _name(ts) -> str:
    if isinstance(ts, str):
        return f"`{ts}`"
    raise TypeError("pass a column name")


def zoneless_seconds(ts: str) -> Column:
    """Whole seconds of a zoneless time since 1970, whatever the session's time zone."""
    c = _name(ts)
    return F.expr(f"unix_date(CAST({c} AS DATE)) * 86400L + hour({c}) * 3600 + minute({c}) * 60 + second({c})")


def as_utc(ts: str) -> Column:
    """The instant at which a zoneless time is that time in UTC, whatever the session's time zone."""
    return F.timestamp_seconds(zoneless_seconds(ts) + F.expr(f"extract(SECOND FROM {_name(ts)}) % 1"))


def from_utc(ts: str) -> Column:
    """The zoneless UTC time of an instant, the reverse of :func:`as_utc`."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({ts}), {_EPOCH_NTZ})")


def trunc_minute(ts: str) -> Column:
    """Zoneless timestamp truncated to its minute (stays ``timestamp_ntz``)."""
    col = _name(ts)
    return F.expr(
        f"timestampadd(MICROSECOND, -pmod(timestampdiff(MICROSECOND, {_EPOCH_NTZ}, {col}), "
        f"{_MINUTE_US}), {col})")


def round_to_minute(ts: str) -> Column:
    """Nearest minute; a remainder of 30 s or more (29.999 s and up) rounds up."""
    col = _name(ts)
    shifted = f"timestampadd(MICROSECOND, 30001000, {col})"
    return F.expr(
        f"timestampadd(MICROSECOND, -pmod(timestampdiff(MICROSECOND, {_EPOCH_NTZ}, {shifted}), "
        f"{_MINUTE_US}), {shifted})")


def minutes_between(start: str, end: str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (both truncated to minutes first)."""
    s, e = _name(start), _name(end)
    return F.expr(
        f"div(timestampdiff(MICROSECOND, {_EPOCH_NTZ}, {e}) - pmod(timestampdiff(MICROSECOND, "
        f"{_EPOCH_NTZ}, {e}), {_MINUTE_US}) - (timestampdiff(MICROSECOND, {_EPOCH_NTZ}, {s}) - "
        f"pmod(timestampdiff(MICROSECOND, {_EPOCH_NTZ}, {s}), {_MINUTE_US})), {_MINUTE_US})")


def hex0x(col) -> Column:
    """Binary as ``0x`` plus lower-case hex; NULL stays NULL."""
    return F.concat(F.lit("0x"), F.lower(F.hex(_c(col))))


def quote_name(col) -> Column:
    """Bracket-quoted identifier body: ``]`` doubled."""
    return F.replace(_c(col), F.lit("]"), F.lit("]]"))


def quote_literal(col) -> Column:
    """String literal body: ``'`` doubled."""
    return F.replace(_c(col), F.lit("'"), F.lit("''"))


def dedupe_rows(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Exact repeated rows count once (on ``keys`` when the table promises copies share them)."""
    return df.dropDuplicates(list(keys)) if keys else df.dropDuplicates()


def top_n(df: DataFrame, partition: Sequence[str], order: Sequence[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each partition under a total order, numbered 1..n.

    Spark plans this as a ``WindowGroupLimit`` below the shuffle, so each task
    keeps at most ``n`` rows per key before anything moves.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def first_by_order(df: DataFrame, partition: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per partition: the first under ``order``."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
