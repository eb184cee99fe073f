"""Column expressions shared by the jobs; all JVM-side, none is a Python UDF."""

from fanmart.functions.expressions import (
    elapsed_days,
    elapsed_seconds,
    level_as_int,
    quantity_if_type,
    round_money,
    signed_quantity,
    start_of_day,
    usd_amount,
)

__all__ = [
    "elapsed_days",
    "elapsed_seconds",
    "level_as_int",
    "quantity_if_type",
    "round_money",
    "signed_quantity",
    "start_of_day",
    "usd_amount",
]
