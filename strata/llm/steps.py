"""Saved intermediate tables and joins to small tables, shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.joins import broadcast_budget, fits_broadcast
from strata.session import run_dir

# Rows that Spark hands to a Python function at once.  Its default of 10,000 is meant for numbers; as many whole
# texts, or pairs of shingle sets, fill both the worker and the executor's buffers.
BATCH_SETTING, DEFAULT_ROWS, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", "10000", "1000"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared scratch space and read it back.

    Later steps start from the files, so neither a lost executor nor a second
    use repeats the work before them.  The files stay as long as the scratch
    space keeps them, because the returned DataFrame is read lazily.

    From the first call on, the session passes ``BATCH_ROWS`` rows at once to
    Python functions, unless it was told another number.
    """
    spark = df.sparkSession
    if spark.conf.get(BATCH_SETTING) == DEFAULT_ROWS:
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)
    path = run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _fits(df: DataFrame) -> bool:
    """True when ``df``, elements of array columns included, provably fits the session's broadcast budget."""
    budget = broadcast_budget(df)
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            width = 16 + 8 * len(getattr(f.dataType.elementType, "fields", [0]))
            # Twice, as the check of the other columns keeps the same headroom.
            budget -= 2 * width * (df.agg(F.sum(F.size(f.name))).first()[0] or 0)
    return budget > 0 and fits_broadcast(df, budget)


def join_small(left: DataFrame, right: DataFrame, on: Column | str | list[str], how: str = "inner") -> DataFrame:
    """Join that broadcasts ``right`` if its measured size allows it, and shuffles otherwise.

    ``right`` is read twice, so pass a saved table.
    """
    return left.join(F.broadcast(right) if _fits(right) else right, on, how)
