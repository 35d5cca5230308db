"""Star-schema key operations: gap-free surrogate keys, source priority, versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from strata.session import shared_dir

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def stable_sort(
    df: DataFrame, order: Sequence[Column], first_of: Sequence[str] = ()
) -> tuple[DataFrame, list[int], dict[int, Row]]:
    """Sort ``df`` globally and pin the result.

    Returns the sorted DataFrame, its rows per partition and, when
    ``first_of`` names columns, each non-empty partition's first row of those
    columns (the columns must be the ascending, NULLs-first sort columns).

    The rows are range-partitioned by ``order`` (Spark samples the
    boundaries, so one key with many rows spreads over several partitions when
    ``order`` has further columns) and checkpointed to the shared checkpoint
    folder, so partition contents and ``spark_partition_id()`` stay fixed from
    here on.  One small aggregate per partition reaches the driver.
    """
    shared_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    aggs = [F.count(F.lit(1)).alias("n")]
    if first_of:
        aggs.append(F.min(F.struct(*[F.col(c) for c in first_of])).alias("first"))
    stats = ordered.groupBy(F.spark_partition_id().alias("pid")).agg(*aggs).collect()
    n_parts = max(r["pid"] for r in stats) + 1 if stats else 0
    counts = [0] * n_parts
    firsts: dict[int, Row] = {}
    for r in stats:
        counts[r["pid"]] = r["n"]
        if first_of:
            firsts[r["pid"]] = r["first"]
    return ordered, counts, firsts


def assign_surrogate_keys(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Number rows 1..n without gaps in a global order, as column ``name`` (first).

    A window without ``partitionBy`` would pull every row into one task.
    Instead the rows are range-partitioned and sorted by ``order`` (Spark
    samples the boundaries), and the sorted result is checkpointed to the
    shared checkpoint folder, so partition contents stay fixed from here on.
    A tiny job counts the rows of each partition; the running sum of those
    counts (one number per partition) is the key offset of each partition, and
    a row's key is its partition's offset plus its position inside the
    partition.  No row moves after the sort.

    ``order`` should end with enough columns to make the order total; rows
    that still tie are identical in every ordering column.
    """
    ordered, counts, _ = stable_sort(df, order)
    pid = F.spark_partition_id()
    offsets, running = [], 0
    for n in counts:
        offsets.append(running)
        running += n
    if not offsets:
        offsets = [0]
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), pid + 1)
    position = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), _PARTITION_SHIFT)
    keyed = ordered.withColumn(name, offset + position + 1)
    return keyed.select(name, *[c for c in ordered.columns if c != name])


def resolve_by_priority(sources: Sequence[Column], unknown: str = "n/a") -> Column:
    """First source value that is neither NULL nor ``unknown``, else ``unknown``."""
    return F.coalesce(*[F.nullif(s, F.lit(unknown)) for s in sources], F.lit(unknown))


def current_versions(df: DataFrame, end: str) -> DataFrame:
    """Keep the open-ended versions: rows whose end date is NULL."""
    return df.where(F.col(end).isNull())
