"""Cleansing transforms.  Each takes column names, so it works on any table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import capitalize_first, decode, parse_yyyymmdd, standardize, trim_spaces, trunc_int
from strata.operators.keys import stable_sort
from strata.schemas import TEXT_WIDTH


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove rows that carry no business key."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond) if cond is not None else df


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first in ``order`` (e.g. newest date first).

    Filtering ``row_number() == 1`` lets Spark apply a partial group limit
    before the shuffle, so each map task forwards at most one row per key and a
    key with very many copies does not land whole on one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__row_in_key"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def trim_text(df: DataFrame, cols: Iterable[str], upper: bool = False) -> DataFrame:
    """Strip outer spaces and optionally upper-case."""
    out = {}
    for c in cols:
        t = trim_spaces(c)
        out[c] = F.upper(t) if upper else t
    return df.withColumns(out)


def capitalize_names(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Capitalize only the first character of each name; blank or NULL gives 'n/a'."""
    return df.withColumns({c: capitalize_first(c) for c in cols})


def decode_codes(df: DataFrame, col: str, labels: Mapping[str, Sequence[str]], default: str = "n/a") -> DataFrame:
    """Replace a code by its label (closed lookup); unknown codes give ``default``."""
    return df.withColumn(col, decode(col, labels, default))


def standardize_aliases(df: DataFrame, col: str, aliases: Mapping[str, Sequence[str]], default: str = "n/a") -> DataFrame:
    """Replace known aliases by their label, keep other values trimmed."""
    return df.withColumn(col, standardize(col, aliases, default))


def split_composite_key(df: DataFrame, col: str, parts: Mapping[str, tuple[int, int | None]]) -> DataFrame:
    """Split one key into several by 1-based position.

    ``parts`` maps each new column to ``(start, length)``; a length of ``None``
    takes the rest of the value.
    """
    out = {}
    for name, (start, length) in parts.items():
        if length is None:
            out[name] = F.substr(F.col(col), F.lit(start))
        else:
            out[name] = F.substring(F.col(col), start, length)
    return df.withColumns(out)


def conform_keys(
    df: DataFrame,
    col: str,
    keep_last: int | None = None,
    replace: tuple[str, str] | None = None,
) -> DataFrame:
    """Align key formats across systems.

    Keep only the last ``keep_last`` characters, and/or replace every
    occurrence of ``replace[0]`` by ``replace[1]`` (an empty string removes it).
    """
    c = F.col(col)
    if keep_last is not None:
        c = F.right(c, F.lit(keep_last))
    if replace is not None:
        c = F.replace(c, F.lit(replace[0]), F.lit(replace[1]))
    return df.withColumn(col, c)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL by a constant, column by column."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def derive_validity(df: DataFrame, keys: Sequence[str], start: str, end: str, ties: Sequence[str] = ()) -> DataFrame:
    """Rebuild version end dates: the day before the next version starts.

    Versions of one key are ordered by ``start``, then ``ties`` (NULLs
    first).  The last version, and any version without a start date, gets a
    NULL end.

    A plain window partitioned by key would put all versions of one key in
    one task.  Instead the rows are sorted globally by (key, start, ties) and
    pinned (``stable_sort``), so a key with very many versions spans several
    partitions.  The next start is looked up inside each (partition, key) run;
    the last row of a partition takes the first row of the next non-empty
    partition when it has the same key.  That boundary table has one row per
    partition and is broadcast.
    """
    spark = df.sparkSession
    order_cols = [*keys, start, *ties]
    ordered, counts, firsts = stable_sort(df, [F.col(c).asc_nulls_first() for c in order_cols], first_of=order_cols)
    tagged = ordered.withColumn("__pid", F.spark_partition_id())

    boundary_rows = []
    following = None
    for p in range(len(counts) - 1, -1, -1):
        if following is not None:
            boundary_rows.append((p, *[following[k] for k in keys], following[start]))
        if counts[p] > 0:
            following = firsts[p]
    key_fields = [f for f in df.schema.fields if f.name in keys]
    start_field = df.schema[start]
    boundary_schema = T.StructType([T.StructField("__bpid", T.IntegerType())]
                                   + [T.StructField(f"__b_{f.name}", f.dataType) for f in key_fields]
                                   + [T.StructField("__b_start", start_field.dataType)])
    boundary = spark.createDataFrame(boundary_rows, boundary_schema)

    w = Window.partitionBy("__pid", *keys).orderBy(*[F.col(c).asc_nulls_first() for c in [start, *ties]])
    local = tagged.withColumns({"__next": F.lead(F.col(start)).over(w), "__last": F.lead(F.lit(True)).over(w).isNull()})
    joined = local.join(F.broadcast(boundary), local["__pid"] == boundary["__bpid"], "left")
    same_key = None
    for k in keys:
        c = joined[k].eqNullSafe(joined[f"__b_{k}"])
        same_key = c if same_key is None else same_key & c
    next_start = F.when(~F.col("__last"), F.col("__next")).when(F.col("__bpid").isNotNull() & same_key, F.col("__b_start"))
    out = joined.withColumn(end, F.when(F.col(start).isNotNull(), F.date_sub(next_start, 1)))
    return out.select(*(df.columns if end in df.columns else [*df.columns, end]))


def parse_int_dates(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Turn integer ``yyyymmdd`` columns into dates; invalid values give NULL."""
    return df.withColumns({c: parse_yyyymmdd(c) for c in cols})


def reconcile_amounts(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Repair amount = quantity x price, computing both outputs from raw values.

    Sales: quantity x |price| when both are known and the recorded amount is
    missing or disagrees; otherwise |amount|.  Price: |price| when known;
    otherwise amount / quantity for a non-zero quantity (negative when the
    amount is); otherwise NULL.  Both are truncated toward zero to integers.
    """
    s, q, p = F.col(amount), F.col(qty), F.col(price)
    expected = q * F.abs(p)
    sales = F.when(p.isNotNull() & q.isNotNull() & (s.isNull() | (s != expected)), expected).otherwise(F.abs(s))
    unit = F.when(p.isNotNull(), F.abs(p)).when(q.isNotNull() & (q != 0), F.try_divide(s, q))
    return df.withColumns({amount: trunc_int(sales), price: trunc_int(unit)})


def null_future_dates(df: DataFrame, cols: Iterable[str], as_of: date) -> DataFrame:
    """Set dates after ``as_of`` to NULL; very old dates stay."""
    return df.withColumns({c: F.when(F.col(c) <= F.lit(as_of), F.col(c)) for c in cols})


def conform_schema(df: DataFrame, schema: T.StructType, text_width: int | None = TEXT_WIDTH) -> DataFrame:
    """Apply a target schema's column order and types.

    Floats truncate toward zero when cast to integers.  Text longer than
    ``text_width`` characters fails the job rather than being cut; ``None`` allows any length.
    """
    cols = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if text_width is not None and isinstance(field.dataType, T.StringType):
            c = F.when(
                F.length(c) > text_width,
                F.raise_error(F.concat(F.lit(f"{field.name} is longer than {text_width} characters: "), c)),
            ).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def stamp_load_time(df: DataFrame, loaded_at: datetime, col: str = "dwh_create_date") -> DataFrame:
    """Add the load timestamp, one literal value for the whole run."""
    stamp = F.lit(loaded_at.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    return df.withColumn(col, stamp)
