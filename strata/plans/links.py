"""Find what links the tables: columns that hold the same values, and customer numbers that nearly match."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import DEMOGRAPHICS, LOCATIONS


def linked_columns(tables: Mapping[str, DataFrame], no_value: str = "n/a") -> DataFrame:
    """Pairs of columns of different tables that share values, and how completely.

    One index leads from each value to the columns that hold it; a value has at
    most as many entries as there are columns.  Pairs are counted from these
    entries, so no two columns are ever joined.  Text only matches text, numbers
    numbers and dates dates.  NULL and ``no_value`` are no values.
    """
    def entries(name: str, df: DataFrame) -> DataFrame:
        cells = []
        for f in df.schema.fields:
            kind = "text" if isinstance(f.dataType, T.StringType) else "number" if isinstance(f.dataType, T.NumericType) else "date"
            value = F.nullif(F.col(f.name), F.lit(no_value)) if kind == "text" else F.col(f.name)
            cells.append(F.struct(F.lit(name).alias("table"), F.lit(f.name).alias("column"), F.lit(kind).alias("kind"), value.cast("string").alias("value")))
        return df.select(F.inline(F.array(*cells))).where("value IS NOT NULL")

    held = (reduce(DataFrame.unionByName, [entries(name, df) for name, df in tables.items()])
            .groupBy("kind", "value", "table", "column").agg(F.count(F.lit(1)).alias("n")))
    columns = held.groupBy("kind", "value").agg(F.collect_list(F.struct("table", "column", "n")).alias("holders"))
    pairs = (columns.select("holders", F.explode("holders").alias("a")).select("a", F.explode("holders").alias("b"))
             .where("a.table <> b.table OR a.column = b.column")
             .groupBy(F.col("a.table").alias("from_table"), F.col("a.column").alias("from_column"),
                      F.col("b.table").alias("to_table"), F.col("b.column").alias("to_column"))
             .agg(F.count(F.lit(1)).alias("shared_values"), F.sum("a.n").alias("shared_rows"), F.max("a.n").alias("most")))
    # A column paired with itself gives its own totals.
    itself = (F.col("from_table") == F.col("to_table")) & (F.col("from_column") == F.col("to_column"))
    source, target = Window.partitionBy("from_table", "from_column"), Window.partitionBy("to_table", "to_column")
    return (pairs.withColumns({"from_values": F.max(F.when(itself, F.col("shared_values"))).over(source),
                               "from_rows": F.max(F.when(itself, F.col("shared_rows"))).over(source),
                               "to_is_unique": F.max(F.when(itself, F.col("most"))).over(target) == 1})
            .where(~itself).select("from_table", "from_column", "to_table", "to_column", "from_values", "shared_values",
                                   "from_rows", "shared_rows", "to_is_unique"))


def _shortened(text: Column) -> Column:
    """The text and every text that one removed character leaves.  Texts one edit apart share one of these."""
    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.length(text)), lambda i: F.concat(
        F.substring(text, F.lit(1), F.greatest(i - 1, F.lit(0))), F.substring(text, i + 1, F.length(text)))))


def unlinked_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer numbers of each ERP table that no CRM customer has, with the customers they may belong to.

    Candidates are the customers that the ERP table doesn't know either and
    whose number becomes the ERP's by one edit: a character inserted, removed or
    replaced.  Numbers meet over what is left of them without one character, so
    they aren't all compared with each other.
    """
    def proposals(name: str, erp: DataFrame) -> DataFrame:
        numbers = erp.select("cid").distinct()
        unlinked = numbers.join(customers, F.col("cid") == F.col("cst_key"), "left_anti")
        unknown = customers.select("cst_id", "cst_key").join(numbers, F.col("cid") == F.col("cst_key"), "left_anti")
        near = (unlinked.select("cid", F.explode(_shortened(F.col("cid"))).alias("left"))
                .join(unknown.select("cst_id", "cst_key", F.explode(_shortened(F.col("cst_key"))).alias("left")), "left")
                .where(F.levenshtein("cid", "cst_key") == 1).select("cid", "cst_id", "cst_key").distinct())
        found = near.groupBy("cid").agg(F.collect_list(F.struct("cst_id", "cst_key")).alias("found"))
        return (unlinked.join(found, "cid", "left").select(
            F.lit(name).alias("table_name"), "cid", F.when(F.col("found").isNull(), 0).otherwise(F.size("found")).cast("long").alias("candidates"),
            F.explode_outer("found").alias("c")).select("table_name", "cid", "c.cst_id", "c.cst_key", "candidates"))

    return proposals(DEMOGRAPHICS, demographics).unionByName(proposals(LOCATIONS, locations))
