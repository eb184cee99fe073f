"""Reading raw tables and conforming them to their declared schemas.

Staging keeps values as delivered: only exactly-empty text and NaN are
treated as missing, and nothing is trimmed or re-cased.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType

from fanmart.sources.schemas import RAW_SCHEMAS, SOURCE_SCHEMAS


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case column names, refusing names that collide once lowered."""
    lowered = [c.lower() for c in df.columns]
    seen: dict[str, str] = {}
    for original, low in zip(df.columns, lowered):
        if low in seen:
            raise ValueError(f"columns {seen[low]!r} and {original!r} collide as {low!r}")
        seen[low] = original
    return df.toDF(*lowered)


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind columns to `schema` by case-insensitive name and cast to its types.

    Unknown columns are dropped; declared columns that are absent become null.
    """
    df = lowercase_columns(df)
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def blank_as_null(col: Column) -> Column:
    """Exactly-empty text becomes null; every other value is kept."""
    return F.when(col != F.lit(""), col)


def nan_as_null(col: Column) -> Column:
    """NaN becomes null; every other value is kept."""
    return F.when(~F.isnan(col), col)


def normalize_missing(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn missing-value markers into nulls: '' in text columns, NaN in floats."""
    wanted = set(columns) if columns is not None else None
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if wanted is None or field.name in wanted:
            if isinstance(field.dataType, StringType):
                c = blank_as_null(c)
            elif isinstance(field.dataType, (DoubleType, FloatType)):
                c = nan_as_null(c)
        out.append(c.alias(field.name))
    return df.select(*out)


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one raw table, a Parquet file named after it in `source_dir`, bound to its declared schema."""
    schema = SOURCE_SCHEMAS[table]
    # the declared schema spares footer inference; columns bind by name, case-insensitively
    return conform_schema(spark.read.schema(schema).parquet(f"{source_dir.rstrip('/')}/{table}.parquet"), schema)


def read_sources(spark: SparkSession, source_dir: str, tables: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Read several raw tables from one folder."""
    return {t: read_raw(spark, source_dir, t) for t in (tables or RAW_SCHEMAS)}
