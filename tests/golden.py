"""A seven-user case built by hand, covering each semantic rule of the marts.

All names, ids, addresses and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from fanmart.sources.schemas import (
    DIM_CONVERSION_RATE,
    DIM_COUNTRY,
    FACT_TRANSACTION,
    STG_USER,
    STG_USER_KYC,
    STR_USER_REGISTRATION,
)


def ts(text: str | None):
    if text is None:
        return None
    return dt.datetime.fromisoformat(text)


USERS = [
    (1, "ana", "ES", "BAR", ts("2024-06-01")),
    (2, "ben", "FR", "PSG", ts("2024-06-01")),
    (3, "cy", "ES", "JUV", ts("2024-06-01")),
    (4, "dee", "ZZ", "BAR", ts("2024-06-01")),
    (5, "eli", "FR", None, ts("2024-06-01")),
    (6, "fay", "ES", "BAR", ts("2024-06-01")),
    (7, "gus", "FR", "PSG", None),
]

REGISTRATIONS = [
    (1, ts("2024-01-01 23:00:00"), "192.0.2.1", "AFF1"),
    (2, ts("2024-01-10"), "192.0.2.2", None),
    (3, ts("2024-01-05"), "192.0.2.3", "AFF2"),
    (4, ts("2024-01-01"), "192.0.2.4", "AFF2"),
    (6, ts("2024-04-03 12:00:00"), "192.0.2.6", "AFF1"),
    (7, ts("2024-02-01"), None, None),
]

KYC = [
    (1, 1, "1", ts("2024-01-20")),
    (2, 1, "2", ts("2024-01-05")),
    (3, 1, "2", None),
    (4, 2, "9", ts("2024-01-11")),
    (5, 2, "10", ts("2024-01-12")),
    (6, 3, "3", ts("2024-01-07")),
    (7, 3, None, ts("2024-01-06")),
    (8, 6, "1", None),
]

COUNTRIES = [(1, "ES", "Spain"), (2, "FR", "France")]

RATES = [
    (1, "CHZ", ts("2024-01-01"), ts("2024-02-01"), 0.5),
    (2, "CHZ", ts("2024-02-01"), ts("2024-03-01"), 0.25),
    (3, "CHZ", ts("2024-04-01"), None, 0.2),
]

LEDGER = [
    ("t01", ts("2024-01-02 01:00:00"), 1, "B", "BAR", 3, 0.29),
    ("t02", ts("2024-01-03 10:00:00"), 1, "D", "BAR", 10, 1.0),
    ("t03", ts("2024-01-04 10:00:00"), 1, "S", "BAR", 2, 1.0),
    ("t04", ts("2024-01-05 10:00:00"), 1, "W", "BAR", 4, 1.0),
    ("t05", ts("2024-01-06 10:00:00"), 1, "B", "PSG", 6, 1.0),
    ("t06", ts("2024-01-20 18:30:00"), 1, "D", "CHZ", 100, 1.0),
    ("t07", ts("2024-02-01"), 2, "D", "CHZ", 100, 1.0),
    ("t08", ts("2024-02-02 09:00:00"), 2, "S", "PSG", 5, 2.0),
    ("t09", ts("2024-01-08 12:00:00"), 3, "B", "BAR", 4, 2.5),
    ("t10", ts("2024-01-09"), 4, "D", "BAR", 1, 1.0),
    ("t11", ts("2024-02-10 08:00:00"), 5, "D", "CHZ", 40, None),
    ("t12", ts("2024-04-02"), 6, "D", "BAR", 8, 1.0),
]

SCHEMAS = {
    "stg_user": STG_USER,
    "str_user_registration": STR_USER_REGISTRATION,
    "stg_user_kyc": STG_USER_KYC,
    "dim_country": DIM_COUNTRY,
    "fact_transaction": FACT_TRANSACTION,
    "dim_conversion_rate": DIM_CONVERSION_RATE,
}

ROWS = {
    "stg_user": USERS,
    "str_user_registration": REGISTRATIONS,
    "stg_user_kyc": KYC,
    "dim_country": COUNTRIES,
    "fact_transaction": LEDGER,
    "dim_conversion_rate": RATES,
}

EXPECTED_DIM_USER = [
    (1, "ana", "ES", ts("2024-01-01 23:00:00"), "BAR", 2, "AFF1", ts("2024-01-05")),
    (2, "ben", "FR", ts("2024-01-10"), "PSG", 9, None, ts("2024-01-11")),
    (3, "cy", "ES", ts("2024-01-05"), "JUV", None, "AFF2", ts("2024-01-06")),
    (4, "dee", "ZZ", ts("2024-01-01"), "BAR", None, "AFF2", None),
    (5, "eli", "FR", None, None, None, None, None),
    (6, "fay", "ES", ts("2024-04-03 12:00:00"), "BAR", 1, "AFF1", None),
    (7, "gus", "FR", ts("2024-02-01"), "PSG", None, None, None),
]

EXPECTED_USER_METRICS = [
    (1, "ana", "Spain", 2, "AFF1", ts("2024-01-02"), "BAR", 0.44, 0.0, ts("2024-01-20"), "PSG", "BAR", 7),
    (2, "ben", "France", 9, None, ts("2024-02-01"), "CHZ", 50.0, 22.0, ts("2024-02-01"), "PSG", "PSG", -5),
    (3, "ben", "France", 9, None, ts("2024-02-01"), "CHZ", 25.0, 22.0, ts("2024-02-01"), "PSG", "PSG", -5),
    (4, "cy", "Spain", None, "AFF2", None, None, None, None, None, "BAR", "JUV", None),
    (5, "eli", "France", None, None, ts("2024-02-10"), "CHZ", None, None, ts("2024-02-10"), None, None, None),
    (6, "fay", "Spain", 1, "AFF1", None, None, None, None, None, None, "BAR", 8),
    (7, "gus", "France", None, None, None, None, None, None, None, None, "PSG", None),
]


def frames(spark, **changes):
    """The golden tables as DataFrames; keyword arguments replace a table's rows."""
    out = {}
    for name, schema in SCHEMAS.items():
        out[name] = spark.createDataFrame(changes.get(name, ROWS[name]), schema)
    return out
