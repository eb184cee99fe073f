"""Scalar expressions with the exact semantics the marts need.

All are built from `pyspark.sql.functions`, so they stay inside whole-stage
code generation and do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ledger transaction types: deposit, buy, sell, withdrawal.
DEPOSIT, BUY, SELL, WITHDRAWAL = "D", "B", "S", "W"
LEDGER_TYPES = (DEPOSIT, BUY, SELL, WITHDRAWAL)
TRADE_TYPES = (BUY, SELL)


def level_as_int(level: Column, strict: bool = True) -> Column:
    """Read a verification level stored as text as an integer.

    Surrounding blanks are allowed.  With `strict`, a non-null text that is
    not an integer raises an error, whatever the session's ANSI setting;
    otherwise it becomes null.
    """
    parsed = level.try_cast("int")
    if not strict:
        return parsed
    return F.when(level.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("verification level is not an integer: "), level))
                  ).otherwise(parsed).cast("int")


def quantity_if_type(kind: Column, code: str, quantity: Column) -> Column:
    """The quantity when the type is exactly `code`, else 0 (null quantity stays null)."""
    return F.when(kind == F.lit(code), quantity).otherwise(F.lit(0))


def signed_quantity(kind: Column, quantity: Column) -> Column:
    """+quantity for deposits and buys, -quantity for sells and withdrawals, null as 0."""
    q = F.coalesce(quantity.cast("long"), F.lit(0).cast("long"))
    return F.when(kind.isin(DEPOSIT, BUY), q).when(kind.isin(SELL, WITHDRAWAL), -q)


def usd_amount(quantity: Column, price_chz: Column, usd_rate: Column) -> Column:
    """Quantity x CHZ price x USD per CHZ, in doubles, left to right."""
    return quantity.cast("double") * price_chz * usd_rate


def round_money(value: Column, scale: int = 2) -> Column:
    """Round to 15 significant digits first, then to `scale` decimals half away from zero.

    0.43499999999999994 becomes 0.44.  NaN, infinities and magnitudes beyond
    the decimal range become null.
    """
    text = F.format_string("%.14e", value)
    exact = F.when(value.isNotNull(), text.try_cast("decimal(38,18)"))
    return F.round(exact, scale).cast("double")


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a Python datetime, independent of any time zone setting."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def start_of_day(ts: Column) -> Column:
    """Midnight of the timestamp's calendar date, as a zone-less timestamp."""
    return ts.cast("date").cast("timestamp_ntz")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Exact seconds from `start` to `end` (microsecond precision), as a decimal."""
    iv = end - start
    return (F.extract(F.lit("DAY"), iv).cast("decimal(20,6)") * 86400
            + F.extract(F.lit("HOUR"), iv).cast("decimal(20,6)") * 3600
            + F.extract(F.lit("MINUTE"), iv).cast("decimal(20,6)") * 60
            + F.extract(F.lit("SECOND"), iv).cast("decimal(20,6)"))


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from `start` to `end`, truncated toward zero (-36h is -1)."""
    return F.extract(F.lit("DAY"), end - start).cast("long")
