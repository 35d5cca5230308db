"""Lookup joins that broadcast only a side whose size is proven small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest lookup side, in bytes, that is shipped whole to every executor.
DEFAULT_BROADCAST_BUDGET = 64 * 1024 * 1024
# Session setting that overrides the budget, in bytes.
BUDGET_SETTING = "strata.lookup.broadcastBytes"
# In a packed lookup, 2**BLOCK_BITS neighbouring integers share a row, or so many texts on average; a row is charged these bytes besides its entries.
BLOCK_BITS, TEXTS_PER_ROW, PACKED_ROW_BYTES = 7, 32, 128


def broadcast_budget(df: DataFrame) -> int:
    """The broadcast budget of ``df``'s session (setting or default)."""
    value = df.sparkSession.conf.get(BUDGET_SETTING, None)
    return int(value) if value else DEFAULT_BROADCAST_BUDGET


def fits_broadcast(df: DataFrame, budget: int | None = None) -> bool:
    """True when ``df`` provably fits ``budget`` bytes once broadcast.

    The size is measured, not estimated: one aggregate counts the rows and
    sums the UTF-8 length of every text value, and each row is charged a
    fixed width for its other columns and its header.  The aggregate runs as
    partial aggregates on every task, so no rows move to measure the side.
    Half the budget is kept as headroom for the hash table built from the rows.
    """
    budget = broadcast_budget(df) if budget is None else budget
    fixed = 16 + 8 * len(df.schema.fields)
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    measured = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.coalesce(F.sum(F.octet_length(F.col(f"`{c}`"))), F.lit(0)).alias(f"t{i}") for i, c in enumerate(texts)],
    ).first()
    total = measured["rows"] * fixed + sum(measured[f"t{i}"] for i in range(len(texts)))
    return 2 * total <= budget


def salted_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "left",
    target_tasks: int | None = None,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Shuffle join that splits hot keys of ``left`` across several tasks.

    A key is hot when it holds more than 1/``target_tasks`` of the left rows
    (``target_tasks`` defaults to ``spark.sql.shuffle.partitions``); there can
    be fewer than ``target_tasks`` such keys, so the hot-key table has a proven
    bound and is broadcast.  A hot key with n rows gets
    ``ceil(n * target_tasks / total)`` salts: its left rows are spread over
    that many salts by a hash of the whole row (deterministic, so a retried
    task writes the same output), and its right rows are copied once per salt.
    The copies add fewer than ``2 * target_tasks`` right rows per right row of
    a hot key.  All other keys keep salt 0, so they join as usual.  The NULL
    key, which orphan rows share, is salted like any hot key.

    Key frequencies are counted on ``key_source`` (default ``left``), a
    DataFrame with the same key column that is cheaper to scan, for example
    the base table before earlier joins; only that column is read.
    """
    spark = left.sparkSession
    configured = spark.conf.get("spark.sql.shuffle.partitions", "200")
    tasks = target_tasks or (int(configured) if configured.isdigit() else 200)
    source = (key_source if key_source is not None else left).select(F.col(left_key).alias("__hot_key"))
    counts = source.groupBy("__hot_key").agg(F.count(F.lit(1)).alias("__n"))
    total = counts.agg(F.sum("__n")).scalar()
    hot = (counts.where(F.col("__n") * tasks > total)
           .select("__hot_key", F.ceil(F.col("__n") * tasks / total).cast("int").alias("__salts")))
    hot = F.broadcast(hot)

    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    salted_left = (left.join(hot, left[left_key].eqNullSafe(hot["__hot_key"]), "left")
                   .withColumn("__salt", F.coalesce(F.pmod(row_hash, F.col("__salts")), F.lit(0)).cast("int"))
                   .drop("__hot_key", "__salts"))
    salted_right = (right.join(hot, right[right_key] == hot["__hot_key"], "left")
                    .withColumn("__salt_r", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("__salts"), F.lit(1)) - 1)))
                    .drop("__hot_key", "__salts"))
    cond = (salted_left[left_key] == salted_right[right_key]) & (salted_left["__salt"] == salted_right["__salt_r"])
    return salted_left.join(salted_right, cond, how).drop("__salt", "__salt_r")


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "left",
    budget: int | None = None,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``left`` to a lookup table ``right`` on ``left_key = right_key``.

    If ``right`` provably fits the broadcast budget it is broadcast, so the
    large side is never shuffled and a hot key on it costs nothing extra.
    Otherwise both sides shuffle on the key with hot keys salted
    (``salted_join``); adaptive execution may still split what remains uneven.
    """
    if fits_broadcast(right, budget):
        return left.join(F.broadcast(right), left[left_key] == right[right_key], how)
    return salted_join(left, right, left_key, right_key, how, key_source=key_source)


def _packed_place(key: Column, text: bool, rows: int) -> tuple[Column, Column]:
    """Row of a packed lookup that holds ``key``, and what stands for the key in that row."""
    if text:
        return F.pmod(F.xxhash64(key), F.lit(rows // TEXTS_PER_ROW + 1)), key
    number = key.cast("long")
    return F.shiftright(number, BLOCK_BITS), number.bitwiseAND(F.lit(2**BLOCK_BITS - 1)).cast("tinyint")


def _packed_rows(lookup: DataFrame, key: str, value: str, text: bool, budget: int) -> int | None:
    """Rows of ``lookup`` if it fits ``budget`` bytes once packed, else None."""
    k = F.col(key)
    extra = F.sum(F.octet_length(k)) if text else F.count_distinct(_packed_place(k, text, 0)[0])
    rows, top, extra = lookup.agg(F.count(F.lit(1)), F.max(value), extra).first()
    size = rows * (20 + PACKED_ROW_BYTES // TEXTS_PER_ROW) + (extra or 0) if text else 6 * rows + PACKED_ROW_BYTES * extra
    return rows if size <= budget and (top or 0) < 2**31 else None


def surrogate_join(left: DataFrame, lookup: DataFrame, left_key: str, right_key: str, surrogate: str, budget: int | None = None,
                   key_source: DataFrame | None = None) -> DataFrame:
    """``left`` with the column ``surrogate``: the number that ``lookup`` gives for ``left_key``, NULL if it has none.

    A key that is repeated in ``lookup`` gives one row for each of its numbers.
    ``right_key`` is an integer or a text, and ``surrogate`` isn't negative.

    A lookup beyond the broadcast budget is packed first: many keys share one
    row, as two arrays, which takes about a tenth of the memory.  So ``left``, by
    far the larger side, stays where it is.  Only a lookup that is too large even
    then is joined by a shuffle, with ``key_source`` as in ``salted_join``.
    """
    budget = broadcast_budget(left) if budget is None else budget
    lookup = lookup.select(right_key, surrogate).where(F.col(right_key).isNotNull())
    if fits_broadcast(lookup, budget):
        return left.join(F.broadcast(lookup), left[left_key] == lookup[right_key], "left").drop(right_key)
    text = isinstance(lookup.schema[right_key].dataType, T.StringType)
    rows = _packed_rows(lookup, right_key, surrogate, text, budget)
    repeated = lookup.groupBy(right_key).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select(right_key)
    several = lookup.join(repeated, right_key, "left_semi").toDF("__key", "__number")
    if rows is None or not fits_broadcast(several, budget):
        return salted_join(left, lookup, left_key, right_key, key_source=key_source).drop(right_key)

    place, entry = _packed_place(F.col(right_key), text, rows)
    packed = (lookup.groupBy(place.alias("__place")).agg(F.collect_list(F.struct(entry.alias("k"), F.col(surrogate).cast("int").alias("v"))).alias("__e"))
              .select("__place", F.col("__e.k").alias("__keys"), F.col("__e.v").alias("__numbers")))
    place, entry = _packed_place(F.col(left_key), text, rows)
    found = F.get("__numbers", F.array_position("__keys", entry).cast("int") - 1)
    number = F.coalesce("__number", found).cast(lookup.schema[surrogate].dataType)
    return (left.join(F.broadcast(packed), place == F.col("__place"), "left")
            .join(F.broadcast(several), F.col(left_key) == F.col("__key"), "left")
            .select(*left.columns, number.alias(surrogate)))
