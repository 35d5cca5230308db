"""Raw source tables as typed DataFrames."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import (
    BRONZE_SCHEMAS,
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)


def with_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table (file or folder) with a fixed schema.

    Only ``schema``'s columns are selected, so Spark prunes the scan to them
    and pushes later filters into the Parquet reader.
    """
    return with_schema(spark.read.parquet(path), schema)


@dataclass(frozen=True)
class RawTables:
    """The six raw extracts: three from the CRM, three from the ERP."""

    customers: DataFrame
    products: DataFrame
    sales: DataFrame
    demographics: DataFrame
    locations: DataFrame
    categories: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            CUSTOMERS: self.customers,
            PRODUCTS: self.products,
            SALES: self.sales,
            DEMOGRAPHICS: self.demographics,
            LOCATIONS: self.locations,
            CATEGORIES: self.categories,
        }


class LazyTables:
    """The same six tables, each built when it is first used."""

    by_name = RawTables.by_name

    def __init__(self, **builders: Callable[[], DataFrame]) -> None:
        self._builders = builders

    def __getattr__(self, name: str) -> DataFrame:
        # Python asks here only for attributes that aren't set yet.
        if name.startswith("_") or name not in self._builders:
            raise AttributeError(name)
        table = self._builders[name]()
        setattr(self, name, table)
        return table


def raw_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table stored as ``<source_dir>/<name>.parquet``."""
    return read_parquet_table(spark, f"{source_dir.rstrip('/')}/{name}.parquet", BRONZE_SCHEMAS[name])


def read_raw_tables(spark: SparkSession, source_dir: str) -> RawTables:
    """All six raw tables stored as ``<source_dir>/<name>.parquet``."""
    return RawTables(
        customers=raw_table(spark, source_dir, CUSTOMERS),
        products=raw_table(spark, source_dir, PRODUCTS),
        sales=raw_table(spark, source_dir, SALES),
        demographics=raw_table(spark, source_dir, DEMOGRAPHICS),
        locations=raw_table(spark, source_dir, LOCATIONS),
        categories=raw_table(spark, source_dir, CATEGORIES),
    )
