"""Readers for the raw marketplace tables.

Tables are read with their declared schema. A flag column that is absent from
the incoming file gets its declared default (see ``apply_defaults``); any other
absent column is an error, because a report could not be trusted without it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketdeck.schemas import RAW_TABLES, TableSpec


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def apply_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add each absent flag column with its declared default; present columns stay as they are.

    An explicit NULL in a present flag column is kept, so that validation can reject it.
    """
    present = set(df.columns)
    missing = [c for c in spec.defaults if c not in present]
    if not missing:
        return df
    dtypes = {f.name: f.dataType for f in spec.schema.fields}
    return df.withColumns({c: F.lit(spec.defaults[c]).cast(dtypes[c]) for c in missing})


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply defaults, then select the declared columns in declared order and types."""
    df = apply_defaults(df, spec)
    absent = [c for c in spec.columns if c not in df.columns]
    if absent:
        raise ValueError(f"{spec.name}: missing required columns {absent}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema, supplying defaults for absent flags."""
    spec = RAW_TABLES[name]
    path = table_path(root, name)
    file_cols = set(spark.read.parquet(path).columns)
    present = T.StructType([f for f in spec.schema.fields if f.name in file_cols])
    return conform(spark.read.schema(present).parquet(path), spec)


def read_all_raw(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    names = names or ("sellers", "product_listings", "app_sessions", "purchases")
    return {n: read_raw(spark, root, n) for n in names}
