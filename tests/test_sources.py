"""Staging, the table store, CSV and workbook reading, and the quarantine split."""

import zipfile

import pytest
from pyspark.sql import functions as F

from fanmart.plans.quality import quarantine_transactions
from fanmart.sources.csv import read_csv_table
from fanmart.sources.raw import conform_schema, lowercase_columns
from fanmart.sources.schemas import FACT_TRANSACTION, STG_USER
from tests import golden
from tests.golden import ts


def test_headers_bind_case_insensitively_and_collisions_fail(spark, tmp_path):
    df = spark.createDataFrame([(1, "ana", "x")], "USER_ID long, UserName string, note string")
    bound = conform_schema(df, STG_USER)
    assert bound.columns == STG_USER.fieldNames() and bound.first()["username"] == "ana"
    clash = spark.createDataFrame([(1, 2)], "User_Id long, user_id long")
    with pytest.raises(ValueError):
        lowercase_columns(clash)
    path = str(tmp_path / "csv")
    (spark.createDataFrame(golden.LEDGER, FACT_TRANSACTION).select([F.col(c).alias(c.upper()) for c in
                                                                    FACT_TRANSACTION.fieldNames()])
     .write.option("header", True).csv(path))
    back = read_csv_table(spark, path, "fact_transaction")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, spark.createDataFrame(
        golden.LEDGER, FACT_TRANSACTION).collect()))


def test_quarantine_puts_every_id_in_one_output(spark):
    # made-up ledger rows, each breaking a different rule
    rows = golden.LEDGER + [
        ("q1", None, 1, "B", "BAR", 1, 1.0), ("q2", golden.ts("2024-01-01"), 1, "b", "BAR", 1, 1.0),
        ("q3", golden.ts("2024-01-01"), 1, "B", "bar", 1, 1.0), ("q4", golden.ts("2024-01-01"), 1, "B", "BAR", 0, 1.0),
        ("q5", golden.ts("2024-01-01"), 1, "B", "BAR", 1, float("nan")), ("q6", golden.ts("2024-01-01"), 99, "B", "BAR", 1, 1.0),
        ("q7", None, None, None, None, None, None)]
    tx = spark.createDataFrame(rows + rows[:3], FACT_TRANSACTION)
    users = spark.createDataFrame(golden.USERS, STG_USER)
    clean, bad = quarantine_transactions(tx, users)
    reasons = {r["id"]: r["reasons"] for r in bad.collect()}
    assert reasons["q1"] == ["null_timestamp"] and reasons["q2"] == ["bad_type"]
    assert reasons["q3"] == ["bad_token"] and reasons["q4"] == ["bad_quantity"]
    assert reasons["q5"] == ["bad_price"] and reasons["q6"] == ["unknown_user"]
    assert reasons["q7"] == ["null_timestamp", "bad_type", "bad_token", "bad_quantity", "bad_price", "unknown_user"]
    clean_ids = [r["id"] for r in clean.collect()]
    assert len(clean_ids) == len(set(clean_ids)) and not set(clean_ids) & set(reasons)
    assert len(clean_ids) + len(reasons) == len({r[0] for r in rows})


def test_csv_files_are_bound_by_their_own_headers(spark, tmp_path):
    from fanmart.sources.csv import read_csv_table

    # made-up countries; the second file orders its columns differently
    folder = tmp_path / "dim_country"
    folder.mkdir()
    (folder / "a.csv").write_text('PRIMARY_KEY,COUNTRY_CODE,COUNTRY_NAME\n1,ES," Spain, ""S"" "\n')
    (folder / "b.csv").write_text("country_name,note,Country_Code,primary_key\nItaly,x,IT,2\n")
    rows = {tuple(r) for r in read_csv_table(spark, str(folder), "dim_country").collect()}
    assert rows == {(1, "ES", ' Spain, "S" '), (2, "IT", "Italy")}
    (folder / "c.csv").write_text("primary_key,country_code,COUNTRY_CODE\n3,FR,FR\n")
    with pytest.raises(ValueError, match="collide"):
        read_csv_table(spark, str(folder), "dim_country")
