"""Staging from CSV files with header rows.

Every column is read as text (no type inference), headers are bound to
the declared columns by case-insensitive name, and values are then cast to
the declared types, so the staged rows equal those staged from Parquet.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fanmart.sources.raw import conform_schema
from fanmart.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from fanmart.sources.staging import StageResult, stage_sources
from fanmart.sources.store import TableStore


def _files_by_header(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The files of a folder, grouped by their first line."""
    lines = spark.read.text(folder).select("value", "_metadata.file_path", "_metadata.file_block_start")
    found: dict[str, list[str]] = {}
    for row in lines.where("file_block_start = 0").groupBy("file_path").agg(F.first("value").alias("header")).collect():
        found.setdefault(row["header"], []).append(row["file_path"])
    return found


def read_csv_table(spark: SparkSession, folder: str, table: str, multi_line: bool = False) -> DataFrame:
    """Read all CSV files of one table folder and bind them to the table's schema.

    Each file is bound by its own header, so files may order their columns
    differently.  Headers that collide once lower-cased are refused; unknown
    columns are dropped.  Empty fields are null; quoted empty text and NaN
    become null in staging; all other text is kept exactly (no trimming).
    `multi_line` allows line feeds inside quoted fields, which keeps Spark
    from splitting large files.
    """
    wanted, parts = RAW_SCHEMAS[table], []
    for header, files in sorted(_files_by_header(spark, folder).items()):
        names = [name.strip().lower() for name in next(csv.reader([header]))]
        if repeated := {name for name in names if names.count(name) > 1}:
            raise ValueError(f"{table}: header names collide: {sorted(repeated)}")
        columns = StructType([StructField(name, StringType()) for name in names])
        rows = (spark.read.schema(columns).option("header", True).option("mode", "FAILFAST")
                .option("multiLine", multi_line).option("escape", '"').csv(files))
        parts.append(conform_schema(rows, wanted))
    if not parts:
        return spark.createDataFrame([], wanted)
    table_rows = parts[0]
    for part in parts[1:]:
        table_rows = table_rows.unionByName(part)
    return table_rows


def read_csv_sources(spark: SparkSession, root: str, multi_line: bool = False) -> dict[str, DataFrame]:
    """The six raw tables from `<root>/<table>/` folders of CSV files."""
    return {t: read_csv_table(spark, f"{root.rstrip('/')}/{t}", t, multi_line) for t in RAW_TABLES}


def stage_csv_sources(spark: SparkSession, root: str, store: TableStore) -> list[StageResult]:
    """Check and stage the six tables read from CSV folders."""
    return stage_sources(read_csv_sources(spark, root), store)
