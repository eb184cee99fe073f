"""Declared schemas of the raw, staging and mart tables.

The first column of every raw table is its primary key.  Integer keys are
64-bit so that ids never overflow as the user base grows.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STG_USER = _schema(
    ("user_id", LongType()),
    ("username", StringType()),
    ("residence_country_code", StringType()),
    ("favorite_fan_token", StringType()),
    ("updated_at", TimestampNTZType()),
)

STR_USER_REGISTRATION = _schema(
    ("user_id", LongType()),
    ("registered_at", TimestampNTZType()),
    ("registration_ip", StringType()),
    ("affiliate_key", StringType()),
)

STG_USER_KYC = _schema(
    ("id", LongType()),
    ("user_id", LongType()),
    ("kyc_level", StringType()),
    ("updated_at", TimestampNTZType()),
)

DIM_COUNTRY = _schema(
    ("primary_key", LongType()),
    ("country_code", StringType()),
    ("country_name", StringType()),
)

FACT_TRANSACTION = _schema(
    ("id", StringType()),
    ("transaction_timestamp", TimestampNTZType()),
    ("user_id", LongType()),
    ("transaction_type", StringType()),
    ("token_code", StringType()),
    ("quantity", IntegerType()),
    ("unit_price_chz", DoubleType()),
)

DIM_CONVERSION_RATE = _schema(
    ("primary_key", LongType()),
    ("token_code", StringType()),
    ("valid_from", TimestampNTZType()),
    ("valid_to", TimestampNTZType()),
    ("usd_rate", DoubleType()),
)

LEDGER_ARRIVAL = _schema(
    ("arrival_seq", LongType()),
    ("transaction_id", StringType()),
    ("arrived_at", TimestampNTZType()),
)

# The six raw tables in load order.
RAW_SCHEMAS: dict[str, StructType] = {
    "stg_user": STG_USER,
    "str_user_registration": STR_USER_REGISTRATION,
    "stg_user_kyc": STG_USER_KYC,
    "dim_country": DIM_COUNTRY,
    "fact_transaction": FACT_TRANSACTION,
    "dim_conversion_rate": DIM_CONVERSION_RATE,
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# All tables that jobs read; the arrival log is read in place and not staged.
SOURCE_SCHEMAS: dict[str, StructType] = RAW_SCHEMAS | {"ledger_arrival": LEDGER_ARRIVAL}


def primary_key(table: str) -> str:
    """The key column of a raw table: its first column."""
    return RAW_SCHEMAS[table].fields[0].name


DIM_USER = _schema(
    ("user_id", LongType()),
    ("username", StringType()),
    ("residence_country_code", StringType()),
    ("registration_date", TimestampNTZType()),
    ("favorite_club", StringType()),
    ("current_kyc", IntegerType()),
    ("registration_affiliate", StringType()),
    ("last_updated_at", TimestampNTZType()),
)

USER_METRICS = _schema(
    ("primary_key", LongType()),
    ("username", StringType()),
    ("residency_country", StringType()),
    ("kyc", IntegerType()),
    ("affiliate", StringType()),
    ("conversion_date", TimestampNTZType()),
    ("conversion_token", StringType()),
    ("conversion_amount_usd", DoubleType()),
    ("days_to_convert", DoubleType()),
    ("last_deposit_date", TimestampNTZType()),
    ("most_traded_fan_token", StringType()),
    ("favorite_club", StringType()),
    ("favorite_club_tokens", LongType()),
)

__all__ = [
    "DIM_CONVERSION_RATE",
    "DIM_COUNTRY",
    "DIM_USER",
    "FACT_TRANSACTION",
    "LEDGER_ARRIVAL",
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "SOURCE_SCHEMAS",
    "STG_USER",
    "STG_USER_KYC",
    "STR_USER_REGISTRATION",
    "USER_METRICS",
    "primary_key",
]
