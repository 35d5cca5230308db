"""What a refresh changed: two publications of the star, compared key by key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans.star import Star

# Compared tables and the column that identifies an entry in any publication.
KEYS = {"dim_customers": "customer_id", "dim_products": "product_number", "fact_sales": "order_number"}
# Surrogate keys are numbered anew by every publication.
RENUMBERED = ("customer_key", "product_key")


def table_changes(earlier: DataFrame, later: DataFrame, key: str, ignored: tuple[str, ...] = ()) -> DataFrame:
    """Keys whose rows differ between two states of a table: ``key_value``, ``change`` and ``changed_columns``.

    A key can have several rows, and repeated rows count.  Equal rows cancel out
    first, and cells are compared only for keys that both states have, so what
    was added or removed is never taken apart.  A key is 'added',
    'removed' or 'changed'; for the last, the columns whose values differ are
    listed in table order, none if the same values are only combined otherwise.
    NULL is a key and a value like any other.
    """
    columns = [c for c in earlier.columns if c != key and c not in ignored]
    both = (earlier.select(F.col(key).alias("__key"), *columns, F.lit(1).alias("__old"), F.lit(0).alias("__new"))
            .unionByName(later.select(F.col(key).alias("__key"), *columns, F.lit(0).alias("__old"), F.lit(1).alias("__new"))))
    rows = both.groupBy("__key", *columns).agg(F.sum("__old").alias("__old"), F.sum("__new").alias("__new"))
    keys = (rows.groupBy("__key").agg(F.sum("__old").alias("old"), F.sum("__new").alias("new"), F.bool_or(F.col("__old") != F.col("__new")).alias("differs"))
            .where("differs"))
    kept = keys.where("old > 0 AND new > 0").select(F.col("__key").alias("__kept"))
    cells = (rows.where("__old <> __new").join(kept, F.col("__key").eqNullSafe(F.col("__kept")), "left_semi")
             .select("__key", (F.col("__new") - F.col("__old")).alias("more"), F.posexplode(F.array(*[F.col(c).cast("string") for c in columns])).alias("at", "value"))
             .groupBy("__key", "at", "value").agg(F.sum("more").alias("more")).where("more <> 0"))
    names = F.array(*map(F.lit, columns))
    changed = (cells.groupBy(F.col("__key").alias("__cell_key")).agg(F.array_sort(F.collect_set("at")).alias("at"))
               .select("__cell_key", F.array_join(F.transform("at", lambda i: F.get(names, i)), ",").alias("names")))
    change = F.when(F.col("old") == 0, "added").when(F.col("new") == 0, "removed").otherwise("changed")
    return (keys.join(changed, F.col("__key").eqNullSafe(F.col("__cell_key")), "left")
            .select(F.col("__key").cast("string").alias("key_value"), change.alias("change"),
                    F.when(change == "changed", F.coalesce("names", F.lit(""))).alias("changed_columns")))


def publication_changes(earlier: Star, later: Star) -> DataFrame:
    """Customers, products and orders that were added, removed or changed from one publication to the next.

    Take ``loads.gold_star(warehouse)`` before a refresh and again after it: a
    refresh writes new folders, so the star read before still shows the earlier rows.
    """
    return reduce(DataFrame.unionByName, [
        table_changes(getattr(earlier, name), getattr(later, name), key, RENUMBERED).select(F.lit(name).alias("table_name"), "*")
        for name, key in KEYS.items()])
