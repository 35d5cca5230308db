"""Generic data-profiling and data-quality operators.

Each works on any DataFrame and returns a small, typed result table.  Checks
over several columns of one table are fused into one aggregate (one scan),
and results of several columns are long tables built with ``unpivot`` or a
generator, not one query per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import key_shape, parse_yyyymmdd
from strata.operators.keys import stable_sort


def _lit_str(v: str) -> Column:
    return F.lit(v).cast("string")


def preview_with_total(df: DataFrame, n: int | None, order: Sequence[Column], total_name: str = "total_rows") -> DataFrame:
    """The first ``n`` rows in ``order`` (all rows when ``n`` is None), each with the table's row count.

    The count is a scalar subquery, so no join is needed.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    ordered = df.orderBy(*order)
    return (ordered if n is None else ordered.limit(n)).withColumn(total_name, total)


def condition_counts(df: DataFrame, table: str, conditions: Mapping[str, Column]) -> DataFrame:
    """One row per named condition: (table_name, condition, row_count), one scan.

    A condition that evaluates to NULL is not met.
    """
    agg = df.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(name) for name, c in conditions.items()])
    return (agg.unpivot([], list(conditions), "condition", "row_count")
            .select(_lit_str(table).alias("table_name"), "condition", F.col("row_count").cast("long")))


def completeness(df: DataFrame, table: str) -> DataFrame:
    """Share of non-null values for every column: (table_name, column_name, non_null_share)."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(c) for c in cols])
    long = agg.unpivot(["__rows"], cols, "column_name", "__non_null")
    return long.select(
        _lit_str(table).alias("table_name"),
        "column_name",
        F.try_divide(F.col("__non_null").cast("double"), F.col("__rows")).alias("non_null_share"),
    )


def duplicate_keys(df: DataFrame, table: str, key: str, count_nulls: bool = False) -> DataFrame:
    """Key values on more than one row: (table_name, column_name, key_value, occurrences)."""
    src = df if count_nulls else df.where(F.col(key).isNotNull())
    counted = src.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
    return counted.select(
        _lit_str(table).alias("table_name"),
        _lit_str(key).alias("column_name"),
        F.col(key).cast("string").alias("key_value"),
        "occurrences",
    )


def key_cardinality(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """Non-null and exact distinct counts per column, from one aggregate."""
    aggs = []
    for c in cols:
        aggs += [F.count(F.col(c)).alias(f"n__{c}"), F.count_distinct(F.col(c)).alias(f"d__{c}")]
    agg = df.agg(*aggs)
    pairs = [F.struct(_lit_str(c).alias("column_name"), F.col(f"n__{c}").alias("non_null_count"),
                      F.col(f"d__{c}").alias("distinct_count")) for c in cols]
    return agg.select(F.inline(F.array(*pairs))).select(
        _lit_str(table).alias("table_name"), "column_name",
        F.col("non_null_count").cast("long"), F.col("distinct_count").cast("long"))


def row_uniqueness(df: DataFrame, table: str) -> DataFrame:
    """Total rows and distinct whole rows (NULL equals NULL), in one shuffle.

    Most rows of an extract occur once, so combining them before the shuffle
    would save little and hold all rows of a task in memory.  They are dealt by
    content first; a row with very many copies is only counted where it lands.
    """
    groups = df.repartition(*df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    agg = groups.agg(F.sum("__n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return agg.select(_lit_str(table).alias("table_name"),
                      F.coalesce(F.col("total_rows"), F.lit(0)).cast("long").alias("total_rows"),
                      F.col("distinct_rows").cast("long"))


def _expected_range(spark: SparkSession, df: DataFrame, col: str, span: str) -> DataFrame | None:
    """Ids lo .. hi of the expected sequence as a distributed range.

    ``span='rows'`` ends at lo + row count - 1 (row count includes NULL ids and
    repeats); ``span='max'`` ends at the largest id.  Only the two bounds reach
    the driver.
    """
    stats = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if stats is None or stats["lo"] is None:
        return None
    lo = int(stats["lo"])
    hi = lo + int(stats["n"]) - 1 if span == "rows" else int(stats["hi"])
    return spark.range(lo, hi + 1)


def sequence_gaps(df: DataFrame, col: str, span: str = "rows") -> DataFrame:
    """Ids missing from the expected sequence, largest first: (missing_id)."""
    spark = df.sparkSession
    expected = _expected_range(spark, df, col, span)
    if expected is None:
        return spark.createDataFrame([], "missing_id bigint")
    present = df.select(F.col(col).alias("id")).where(F.col("id").isNotNull()).distinct()
    return expected.join(present, "id", "left_anti").select(F.col("id").alias("missing_id")).orderBy(F.desc("missing_id"))


def formatted_key_gaps(df: DataFrame, id_col: str, key_col: str, prefix: str, width: int, span: str = "rows") -> DataFrame:
    """Expected text keys (``prefix`` + id padded to ``width``) that no row carries."""
    spark = df.sparkSession
    expected = _expected_range(spark, df, id_col, span)
    if expected is None:
        return spark.createDataFrame([], "missing_key string")
    number = F.col("id").cast("string")
    # lpad would cut a number that is longer than the width.
    padded = F.when(F.length(number) < width, F.lpad(number, width, "0")).otherwise(number)
    keys = expected.select(F.concat(F.lit(prefix), padded).alias("k"))
    present = df.select(F.col(key_col).alias("k")).where(F.col("k").isNotNull()).distinct()
    return keys.join(present, "k", "left_anti").select(F.col("k").alias("missing_key")).orderBy(F.desc("missing_key"))


def pattern_violations(df: DataFrame, cols: Sequence[str], regex: str) -> DataFrame:
    """Whole rows where any of ``cols`` matches ``regex``; NULL never matches."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.col(c).rlike(regex), F.lit(False))
    return df.where(cond)


def untrimmed_values(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """(table_name, column_name, value) for every value with outer spaces, one scan."""
    pairs = [F.struct(_lit_str(c).alias("column_name"), F.col(c).alias("value")) for c in cols]
    long = df.select(F.inline(F.array(*pairs)))
    return long.where(F.col("value") != F.trim(F.col("value"))).select(
        _lit_str(table).alias("table_name"), "column_name", "value")


def _code(c: Column) -> Column:
    """Comparison form of a code: trailing spaces removed, upper-cased."""
    return F.upper(F.rtrim(c))


def domain_violations(df: DataFrame, allowed: Mapping[str, Sequence[str]]) -> DataFrame:
    """(column_name, value, row_count) for raw values outside the allowed set.

    Values compare without trailing spaces and case; NULL is never reported.
    """
    pairs = [F.struct(_lit_str(c).alias("column_name"), F.col(c).alias("value")) for c in allowed]
    long = df.select(F.inline(F.array(*pairs)))
    bad = None
    for c, values in allowed.items():
        cond = (F.col("column_name") == c) & ~_code(F.col("value")).isin(*values)
        bad = cond if bad is None else bad | cond
    return (long.where(F.col("value").isNotNull() & bad)
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count")))


def lacks_prefix(c: Column, prefixes: Sequence[str]) -> Column:
    """True for a non-null value that starts with none of ``prefixes`` (case-blind)."""
    code = _code(c)
    has = F.lit(False)
    for p in prefixes:
        has = has | code.startswith(p.upper())
    return c.isNotNull() & ~has


def prefix_violations(df: DataFrame, table: str, col: str, prefixes: Sequence[str]) -> DataFrame:
    """(table_name, key_value, row_count) for values with no allowed prefix."""
    return (df.where(lacks_prefix(F.col(col), prefixes))
            .groupBy(F.col(col).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
            .select(_lit_str(table).alias("table_name"), "key_value", "row_count"))


def null_rows(df: DataFrame, col: str) -> DataFrame:
    """Whole rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def non_positive(cols: Sequence[str]) -> Column:
    """True when any of ``cols`` is zero or negative; NULL violates nothing."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.col(c) <= 0, F.lit(False))
    return cond


def range_violations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Whole rows where any of ``cols`` is zero or negative."""
    return df.where(non_positive(cols))


def date_validity_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, total_rows, valid_dates) per integer yyyymmdd column."""
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(parse_yyyymmdd(c)).alias(c) for c in cols])
    return (agg.unpivot(["__rows"], list(cols), "column_name", "valid_dates")
            .select("column_name", F.col("__rows").cast("long").alias("total_rows"), F.col("valid_dates").cast("long")))


def out_of_order(ordered_cols: Sequence[str]) -> Column:
    """True when any earlier column exceeds any later one; NULL compares false.

    Every pair is compared, so a NULL in the middle hides nothing.
    """
    cond = F.lit(False)
    for i, a in enumerate(ordered_cols):
        for b in ordered_cols[i + 1:]:
            cond = cond | F.coalesce(F.col(a) > F.col(b), F.lit(False))
    return cond


def chronology_violations(df: DataFrame, ordered_cols: Sequence[str]) -> DataFrame:
    """Whole rows whose columns are out of their expected order."""
    return df.where(out_of_order(ordered_cols))


def mismatch_rows(df: DataFrame, rules: Mapping[str, tuple[Column, Column]]) -> DataFrame:
    """One row per input row and broken rule: (rule, input columns...).

    A rule is broken where its two expressions differ; NULL is no violation.
    One scan: every row carries the list of rules it breaks.
    """
    broken = [F.when(F.coalesce(left != right, F.lit(False)), _lit_str(name)) for name, (left, right) in rules.items()]
    cols = df.columns
    return (df.withColumn("__rules", F.array_compact(F.array(*broken)))
            .where(F.size("__rules") > 0)
            .select(F.explode("__rules").alias("rule"), *cols))


def exact_median(df: DataFrame, col: str) -> float | None:
    """The median of a column, interpolated between the two middle values; NULLs are ignored.

    Equal values become one row with their count, so a frequent value weighs
    nothing.  The values are sorted over all tasks, and only the partitions
    that hold the middle are searched.
    """
    counts = (df.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("double").alias("value"))
              .agg(F.count(F.lit(1)).alias("n")))
    ordered = stable_sort(counts, [F.col("value")])[0].withColumn("part", F.spark_partition_id())
    sizes = sorted(tuple(r) for r in ordered.groupBy("part").agg(F.sum("n")).collect())
    total = sum(n for _, n in sizes)
    running = F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    middle = []
    for rank in ((total + 1) // 2, total // 2 + 1) if total else ():
        for part, n in sizes:
            if rank <= n:
                found = ordered.where(F.col("part") == part).withColumn("running", running).where(F.col("running") >= rank)
                middle.append(found.agg(F.min("value")).first()[0])
                break
            rank -= n
    return sum(middle) / 2 if middle else None


def numeric_profile(df: DataFrame, table: str, col: str, mean: str = "exact", median: str | None = "exact",
                    accuracy: int = 10000) -> DataFrame:
    """(table_name, column_name, min, mean, median, stddev, max), NULLs ignored.

    ``mean='truncated'`` gives sum div count, as an integer mean;
    ``median='exact'`` interpolates between the two middle values (see
    ``exact_median``; it runs at once), ``median='approx'`` uses a bounded-memory sketch, ``None`` gives NULL.
    """
    c = F.col(col)
    mean_expr = (F.avg(c) if mean == "exact"
                 else F.try_divide(F.sum(c), F.count(c)).cast("long"))
    if median == "exact":
        median_expr = F.lit(exact_median(df, col))
    elif median == "approx":
        median_expr = F.percentile_approx(c, 0.5, accuracy)
    else:
        median_expr = F.lit(None)
    agg = df.agg(
        F.min(c).cast("double").alias("min_value"),
        mean_expr.cast("double").alias("mean_value"),
        median_expr.cast("double").alias("median_value"),
        F.stddev_samp(c).cast("double").alias("stddev_value"),
        F.max(c).cast("double").alias("max_value"),
    )
    return agg.select(_lit_str(table).alias("table_name"), _lit_str(col).alias("column_name"), *agg.columns)


def extreme_values(df: DataFrame, table: str, col: str, n: int) -> DataFrame:
    """The ``n`` lowest and ``n`` highest values, NULL lowest: (table_name, column_name, side, value).

    Each side is a distributed top-k: every task keeps its own ``n`` best.
    """
    low = df.select(F.col(col).alias("value")).orderBy(F.col("value").asc_nulls_first()).limit(n)
    high = df.select(F.col(col).alias("value")).orderBy(F.col("value").desc_nulls_last()).limit(n)

    def tag(part: DataFrame, side: str) -> DataFrame:
        return part.select(_lit_str(table).alias("table_name"), _lit_str(col).alias("column_name"),
                           _lit_str(side).alias("side"), "value")

    return tag(low, "lowest").unionByName(tag(high, "highest"))


def value_frequencies(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """(table_name, column_name, value, row_count) per distinct raw value, NULL included."""
    pairs = [F.struct(_lit_str(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
    long = df.select(F.inline(F.array(*pairs)))
    return (long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
            .select(_lit_str(table).alias("table_name"), "column_name", "value", "row_count"))


def grouped_frequencies(df: DataFrame, group_col: str, col: str, groups: Sequence[str], group_name: str) -> DataFrame:
    """Counts of ``col`` values within each listed code of ``group_col``."""
    code = _code(F.col(group_col))
    return (df.where(code.isin(*groups))
            .groupBy(code.alias(group_name), F.col(col)).agg(F.count(F.lit(1)).alias("row_count")))


def key_format_profile(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """(table_name, column_name, shape, row_count, example) per key shape, one scan.

    Spark sorts all rows of a task to find the smallest text of each group,
    unless the aggregate also collects something.  With a list that stays empty
    a task holds one entry per shape, however many rows it reads.
    """
    pairs = [F.struct(_lit_str(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
    long = df.select(F.inline(F.array(*pairs))).where(F.col("value").isNotNull())
    return (long.groupBy("column_name", key_shape(F.col("value")).alias("shape"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.min("value").alias("smallest"), F.collect_list(F.lit(None).cast("string")).alias("empty"))
            .select(_lit_str(table).alias("table_name"), "column_name", "shape", "row_count",
                    F.coalesce("smallest", F.get("empty", F.lit(0))).alias("example")))
