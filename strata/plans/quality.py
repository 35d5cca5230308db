"""Data-quality checks of the raw extracts and the star schema.

The raw checks profile the six extracts the way a data team reads them before
trusting a load: completeness, uniqueness, validity, accuracy, consistency and
integrity.  The star checks confirm that surrogate keys are unique, lookups do
not multiply rows, and every fact row finds both dimensions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import parse_yyyymmdd, resolve_gender
from strata.operators import profile
from strata.operators.joins import lookup_join, surrogate_join
from strata.plans.star import Star
from strata.schemas import CATEGORIES, CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES, SOURCE_TABLES
from strata.sources.raw import RawTables

SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
AMOUNT_COLUMNS = ("sls_sales", "sls_quantity", "sls_price")
NAME_COLUMNS = ("cst_firstname", "cst_lastname")
# Allowed codes, compared without trailing spaces and case.
ALLOWED_CODES = {"cst_marital_status": ("S", "M"), "cst_gndr": ("F", "M")}
# Allowed values once silver has decoded the codes into labels.
ALLOWED_LABELS = {"cst_marital_status": ("SINGLE", "MARRIED", "N/A"), "cst_gndr": ("FEMALE", "MALE", "N/A")}
# Allowed key prefixes per (table, column), compared without trailing spaces and case.
ALLOWED_PREFIXES = {
    (SALES, "sls_ord_num"): ("SO",),
    (DEMOGRAPHICS, "cid"): ("NASA", "AW"),
    (LOCATIONS, "cid"): ("AW",),
}
# Business key of each extract that should identify a row.
KEYS = {CUSTOMERS: "cst_id", PRODUCTS: "prd_id", DEMOGRAPHICS: "cid", LOCATIONS: "cid", CATEGORIES: "id"}
# Columns holding codes or categories, profiled by value frequency.
CODED_COLUMNS = {
    CUSTOMERS: ("cst_marital_status", "cst_gndr"),
    PRODUCTS: ("prd_line",),
    DEMOGRAPHICS: ("gen",),
    LOCATIONS: ("cntry",),
    CATEGORIES: ("cat", "subcat", "maintenance"),
}
# Key columns whose formats are profiled by shape.
KEY_COLUMNS = {
    CUSTOMERS: ("cst_key",),
    PRODUCTS: ("prd_key",),
    SALES: ("sls_ord_num", "sls_prd_key"),
    DEMOGRAPHICS: ("cid",),
    LOCATIONS: ("cid",),
    CATEGORIES: ("id",),
}
# Date columns whose extremes expose outliers.
EXTREME_DATES = ((CUSTOMERS, "cst_create_date"), (PRODUCTS, "prd_start_dt"), (DEMOGRAPHICS, "bdate"))
PRODUCT_LINES = ("M", "R", "S", "T")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview_with_total(raw: RawTables, n: int = 10) -> DataFrame:
    """First customer rows with the table's total row count."""
    df = raw.customers
    return profile.preview_with_total(df, n, [F.col(c).asc_nulls_first() for c in df.columns])


def conditional_counts(raw: RawTables) -> DataFrame:
    """Row counts of order lines and demographics under simple conditions."""
    gen = F.col("gen")
    return _union([
        profile.condition_counts(raw.sales, SALES, {"all": F.lit(True), "quantity_above_1": F.col("sls_quantity") > 1}),
        profile.condition_counts(raw.demographics, DEMOGRAPHICS, {
            "all": F.lit(True),
            "blank_gender": gen.isNotNull() & (F.trim(gen) == ""),
            "one_letter_gender": F.length(F.rtrim(gen)) == 1,
        }),
    ])


def completeness(raw: RawTables) -> DataFrame:
    """Share of non-null values per column of every extract."""
    return _union([profile.completeness(df, name) for name, df in raw.by_name().items()])


def duplicate_keys(raw: RawTables, star: Star) -> DataFrame:
    """Key values on more than one row, in the extracts and the dimensions."""
    tables = raw.by_name()
    parts = [profile.duplicate_keys(tables[t], t, k) for t, k in KEYS.items()]
    parts.append(profile.duplicate_keys(star.dim_customers, "dim_customers", "customer_key", count_nulls=True))
    parts.append(profile.duplicate_keys(star.dim_products, "dim_products", "product_key", count_nulls=True))
    return _union(parts)


def key_cardinality(raw: RawTables) -> DataFrame:
    """Non-null and distinct counts of join keys."""
    return _union([
        profile.key_cardinality(raw.sales, SALES, ["sls_ord_num", "sls_prd_key", "sls_cust_id"]),
        profile.key_cardinality(raw.demographics, DEMOGRAPHICS, ["cid"]),
        profile.key_cardinality(raw.locations, LOCATIONS, ["cid"]),
    ])


def row_uniqueness(raw: RawTables) -> DataFrame:
    """Total and distinct rows per extract."""
    return _union([profile.row_uniqueness(df, name) for name, df in raw.by_name().items()])


def sequence_gaps(raw: RawTables) -> DataFrame:
    """Customer ids missing from the expected sequence."""
    return profile.sequence_gaps(raw.customers, "cst_id")


def formatted_key_gaps(raw: RawTables) -> DataFrame:
    """Expected customer numbers that no customer carries."""
    return profile.formatted_key_gaps(raw.customers, "cst_id", "cst_key", "AW", 8)


def pattern_violations(raw: RawTables) -> DataFrame:
    """Customers whose names contain a digit."""
    return profile.pattern_violations(raw.customers, NAME_COLUMNS, "[0-9]")


def untrimmed_values(raw: RawTables) -> DataFrame:
    """Names with leading or trailing spaces."""
    return _union([
        profile.untrimmed_values(raw.customers, CUSTOMERS, NAME_COLUMNS),
        profile.untrimmed_values(raw.products, PRODUCTS, ["prd_nm"]),
    ])


def domain_violations(raw: RawTables) -> DataFrame:
    """Marital status and gender codes outside their allowed sets."""
    return profile.domain_violations(raw.customers, ALLOWED_CODES)


def prefix_violations(raw: RawTables) -> DataFrame:
    """Order and customer numbers without an allowed prefix."""
    tables = raw.by_name()
    return _union([profile.prefix_violations(tables[t], t, c, p) for (t, c), p in ALLOWED_PREFIXES.items()])


def null_rows(raw: RawTables) -> DataFrame:
    """Customer rows without an id."""
    return profile.null_rows(raw.customers, "cst_id")


def range_violations(raw: RawTables) -> DataFrame:
    """Order lines with a non-positive amount, quantity or price."""
    return profile.range_violations(raw.sales, AMOUNT_COLUMNS)


def date_validity_counts(raw: RawTables) -> DataFrame:
    """Parseable integer dates per order-line date column."""
    return profile.date_validity_counts(raw.sales, SALES_DATES)


def unparseable_dates(raw: RawTables) -> DataFrame:
    """Order lines with a date that cannot be read."""
    parsed = raw.sales.select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt",
        parse_yyyymmdd("sls_order_dt").alias("order_date"),
        parse_yyyymmdd("sls_ship_dt").alias("ship_date"),
        parse_yyyymmdd("sls_due_dt").alias("due_date"),
    )
    return parsed.where(F.col("order_date").isNull() | F.col("ship_date").isNull() | F.col("due_date").isNull())


def chronology_violations(raw: RawTables) -> DataFrame:
    """Order lines whose order, ship and due dates are out of order."""
    return profile.chronology_violations(raw.sales, SALES_DATES)


def version_chronology_violations(raw: RawTables) -> DataFrame:
    """Product versions that end before they start."""
    return profile.chronology_violations(raw.products, ["prd_start_dt", "prd_end_dt"])


def _sales_rules() -> dict[str, tuple[Column, Column]]:
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return {"sales_vs_quantity_price": (s, q * p), "sales_vs_price": (s, p)}


def mismatch_rows(raw: RawTables) -> DataFrame:
    """Order lines whose sales disagree with quantity times price, or with price."""
    return profile.mismatch_rows(raw.sales, _sales_rules())


def numeric_profile(raw: RawTables) -> DataFrame:
    """Min, mean, median, standard deviation and max of cost and quantity."""
    return _union([
        profile.numeric_profile(raw.products, PRODUCTS, "prd_cost", mean="exact", median="exact"),
        profile.numeric_profile(raw.sales, SALES, "sls_quantity", mean="truncated", median=None),
    ])


def approx_numeric_profile(raw: RawTables) -> DataFrame:
    """The same profile of cost, sales and price with a sketch-based median."""
    return _union([
        profile.numeric_profile(raw.products, PRODUCTS, "prd_cost", median="approx"),
        profile.numeric_profile(raw.sales, SALES, "sls_sales", median="approx"),
        profile.numeric_profile(raw.sales, SALES, "sls_price", median="approx"),
    ])


def extreme_values(raw: RawTables, n: int = 5) -> DataFrame:
    """Lowest and highest dates of three date columns, to expose outliers."""
    tables = raw.by_name()
    return _union([profile.extreme_values(tables[t], t, c, n) for t, c in EXTREME_DATES])


def value_frequencies(raw: RawTables) -> DataFrame:
    """Row counts per value of the coded columns."""
    tables = raw.by_name()
    return _union([profile.value_frequencies(tables[t], t, cols) for t, cols in CODED_COLUMNS.items()])


def grouped_frequencies(raw: RawTables) -> DataFrame:
    """Product-name counts within each product line."""
    return profile.grouped_frequencies(raw.products, "prd_line", "prd_nm", PRODUCT_LINES, "product_line")


def key_format_profile(raw: RawTables) -> DataFrame:
    """Key counts by shape, with an example each."""
    tables = raw.by_name()
    return _union([profile.key_format_profile(tables[t], t, cols) for t, cols in KEY_COLUMNS.items()])


def join_fanout(silver: RawTables) -> DataFrame:
    """Business keys that multiply when the dimensions join their lookups.

    Counted without building the join: a customer yields max(1, demographics
    rows) x max(1, location rows) rows, a product version max(1, category
    rows).  Per-key match counts come from partial aggregates, so repeated
    keys never materialise all their pairs.
    """
    def matches(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.groupBy(F.col(key).alias(f"{name}_key")).agg(F.count(F.lit(1)).alias(name))

    demo = matches(silver.demographics, "cid", "n_demo")
    loc = matches(silver.locations, "cid", "n_loc")
    cust = silver.customers.select("cst_id", "cst_key")
    c = (cust.join(demo, cust.cst_key == demo.n_demo_key, "left").join(loc, cust.cst_key == loc.n_loc_key, "left")
         .select("cst_id", (F.greatest(F.coalesce("n_demo", F.lit(0)), F.lit(1))
                            * F.greatest(F.coalesce("n_loc", F.lit(0)), F.lit(1))).alias("n")))
    customers = (c.groupBy("cst_id").agg(F.sum("n").alias("row_count")).where(F.col("row_count") > 1)
                 .select(F.lit("customer").alias("entity"), F.col("cst_id").cast("string").alias("key_value"),
                         F.col("row_count").cast("long")))
    cats = matches(silver.categories, "id", "n_cat")
    current = silver.products.where(F.col("prd_end_dt").isNull()).select("prd_key", "prd_cat_id")
    p = (lookup_join(current, cats, "prd_cat_id", "n_cat_key", "left")
         .select("prd_key", F.greatest(F.coalesce("n_cat", F.lit(0)), F.lit(1)).alias("n")))
    products = (p.groupBy("prd_key").agg(F.sum("n").alias("row_count")).where(F.col("row_count") > 1)
                .select(F.lit("product").alias("entity"), F.col("prd_key").alias("key_value"), F.col("row_count").cast("long")))
    return customers.unionByName(products)


def source_agreement(silver: RawTables) -> DataFrame:
    """Distinct (CRM gender, ERP gender, resolved gender) combinations.

    Both sides are reduced to distinct (key, gender) pairs before the join.
    """
    crm = silver.customers.select("cst_key", F.col("cst_gndr").alias("crm_gender")).distinct()
    erp = silver.demographics.select(F.col("cid").alias("__cid"), F.col("gen").alias("erp_gender")).distinct()
    joined = crm.join(erp, crm.cst_key == erp["__cid"], "left")
    return joined.select("crm_gender", "erp_gender", resolve_gender(F.col("crm_gender"), F.col("erp_gender")).alias("gender")).distinct()


def _flag_missing(fact: DataFrame, dim: DataFrame, key: str, flag: str) -> DataFrame:
    keys = dim.select(F.col(key).alias("__known"), F.col(key).alias("__found")).distinct()
    return surrogate_join(fact, keys, key, "__known", "__found").withColumn(flag, F.col("__found").isNull()).drop("__found")


def orphan_facts(star: Star) -> DataFrame:
    """Fact rows whose customer or product key is NULL or not in its dimension."""
    fact = star.fact_sales
    flagged = _flag_missing(_flag_missing(fact, star.dim_customers, "customer_key", "__no_customer"),
                            star.dim_products, "product_key", "__no_product")
    return flagged.where(F.col("__no_customer") | F.col("__no_product")).select(*fact.columns)


def gold_integrity_checks(star: Star) -> DataFrame:
    """Five star checks as (check_name, violations); zero means the check passes.

    Orphan rows are counted at (customer_key, product_key) grain: the fact is
    pre-aggregated to that grain before the key lookups.
    """
    def repeated(df: DataFrame, key: str, name: str) -> DataFrame:
        groups = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        return groups.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(F.lit(name).alias("check_name"), "violations")

    pairs = star.fact_sales.groupBy("customer_key", "product_key").agg(F.count(F.lit(1)).alias("__rows"))
    flagged = _flag_missing(_flag_missing(pairs, star.dim_customers, "customer_key", "__no_customer"),
                            star.dim_products, "product_key", "__no_product")
    orphans = flagged.agg(
        F.coalesce(F.sum(F.when(F.col("__no_customer") | F.col("__no_product"), F.col("__rows"))), F.lit(0))
        .cast("long").alias("violations")).select(F.lit("orphan_facts").alias("check_name"), "violations")
    return _union([
        repeated(star.dim_customers, "customer_key", "duplicate_customer_key"),
        repeated(star.dim_products, "product_key", "duplicate_product_key"),
        repeated(star.dim_customers, "customer_id", "customer_fanout"),
        repeated(star.dim_products, "product_number", "product_fanout"),
        orphans,
    ])


def _checks_of(df: DataFrame, table: str, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """Row-level checks of one table fused into one aggregate, as long rows."""
    names = [name for _, name, _ in checks]
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for _, name, cond in checks])
    dims = F.create_map(*[x for dim, name, _ in checks for x in (F.lit(name), F.lit(dim))])
    long = agg.unpivot(["__rows"], names, "check_name", "violations")
    return long.select(F.lit(table).alias("table_name"), dims[F.col("check_name")].alias("dimension"), "check_name",
                       F.col("__rows").cast("long").alias("rows_checked"), F.col("violations").cast("long"))


def _uniqueness(df: DataFrame, table: str, key: str | None) -> DataFrame:
    """Duplicate whole rows, and rows whose key repeats, with the table's row count.

    Equal rows that came with different loads are duplicates, too.
    """
    distinct = profile.row_uniqueness(df.drop("dwh_create_date"), table)
    dup_rows = distinct.select(F.lit(table).alias("table_name"), F.lit("uniqueness").alias("dimension"),
                               F.lit("duplicate_rows").alias("check_name"), F.col("total_rows").alias("rows_checked"),
                               (F.col("total_rows") - F.col("distinct_rows")).alias("violations"))
    if key is None:
        return dup_rows
    repeated = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")))
    dup_key = distinct.select(F.lit(table).alias("table_name"), F.lit("uniqueness").alias("dimension"),
                              F.lit("duplicate_key").alias("check_name"), F.col("total_rows").alias("rows_checked"),
                              repeated.select("violations").scalar().alias("violations"))
    return dup_rows.unionByName(dup_key)


def _integrity(raw: RawTables) -> DataFrame:
    """Order lines whose customer or product is unknown.

    Lines are first aggregated by customer id and by product number (partial
    aggregates shrink hot keys), then anti-joined at that grain.
    """
    sales = raw.sales
    total = sales.agg(F.count(F.lit(1)).cast("long").alias("rows_checked"))
    by_cust = sales.where(F.col("sls_cust_id").isNotNull()).groupBy("sls_cust_id").agg(F.count(F.lit(1)).alias("n"))
    ids = raw.customers.select(F.col("cst_id").alias("sls_cust_id")).where(F.col("sls_cust_id").isNotNull()).distinct()
    orphan_c = by_cust.join(ids, "sls_cust_id", "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("v"))
    by_prod = sales.groupBy("sls_prd_key").agg(F.count(F.lit(1)).alias("n"))
    # Bronze product keys carry the category prefix; silver keys are already the product number.
    has_category = "prd_cat_id" not in raw.products.columns
    number = F.substr(F.col("prd_key"), F.lit(7)) if has_category else F.col("prd_key")
    numbers = raw.products.select(number.alias("sls_prd_key")).distinct()
    orphan_p = by_prod.join(numbers, "sls_prd_key", "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("v"))

    def row(name: str, v: DataFrame) -> DataFrame:
        return total.select(F.lit(SALES).alias("table_name"), F.lit("integrity").alias("dimension"),
                            F.lit(name).alias("check_name"), "rows_checked", v.select("v").scalar().alias("violations"))

    return row("orphan_customer", orphan_c).unionByName(row("orphan_product", orphan_p))


def quality_scorecard(raw: RawTables, as_of: date) -> DataFrame:
    """One row per table, quality dimension and check: rows checked and violations.

    Runs on the bronze tables or on the silver ones (where cleaned defects
    should be gone).  Row-level checks of a table share one scan; duplicate
    and integrity checks add one grouped aggregate each.
    """
    tables = raw.by_name()
    row_checks: dict[str, list[tuple[str, str, Column]]] = {
        t: [("completeness", f"null_{c}", F.col(c).isNull()) for c in tables[t].columns] for t in SOURCE_TABLES
    }

    def untrimmed(c: str) -> Column:
        return F.col(c) != F.trim(F.col(c))

    for c in NAME_COLUMNS:
        row_checks[CUSTOMERS].append(("validity", f"untrimmed_{c}", untrimmed(c)))
    decoded = "dwh_create_date" in tables[CUSTOMERS].columns
    for c, allowed in (ALLOWED_LABELS if decoded else ALLOWED_CODES).items():
        row_checks[CUSTOMERS].append(("validity", f"domain_{c}", F.col(c).isNotNull() & ~F.upper(F.rtrim(F.col(c))).isin(*allowed)))
    row_checks[PRODUCTS].append(("validity", "untrimmed_prd_nm", untrimmed("prd_nm")))
    for (t, c), prefixes in ALLOWED_PREFIXES.items():
        row_checks[t].append(("validity", f"prefix_{c}", profile.lacks_prefix(F.col(c), prefixes)))
    sales_types = dict(tables[SALES].dtypes)
    for c in SALES_DATES:
        # Bronze keeps integer yyyymmdd dates; in silver they are already dates or NULL.
        bad = F.col(c).isNull() if sales_types[c] == "date" else parse_yyyymmdd(c).isNull()
        row_checks[SALES].append(("validity", f"unparseable_{c}", bad))
    row_checks[SALES].append(("accuracy", "non_positive_amounts", profile.non_positive(AMOUNT_COLUMNS)))
    row_checks[DEMOGRAPHICS].append(("accuracy", "future_birthdate", F.col("bdate") > F.lit(as_of)))
    left, right = _sales_rules()["sales_vs_quantity_price"]
    row_checks[SALES].append(("consistency", "sales_mismatch", left != right))
    row_checks[SALES].append(("consistency", "order_chronology", profile.out_of_order(SALES_DATES)))
    row_checks[PRODUCTS].append(("consistency", "version_chronology", profile.out_of_order(["prd_start_dt", "prd_end_dt"])))

    parts = [_checks_of(tables[t], t, row_checks[t]) for t in SOURCE_TABLES]
    parts += [_uniqueness(tables[t], t, KEYS.get(t)) for t in SOURCE_TABLES]
    parts.append(_integrity(raw))
    return _union(parts)


def silver_scorecard(bronze: RawTables, silver: RawTables, as_of: date) -> DataFrame:
    """Every check of the scorecard before and after cleaning: what the silver load repairs and what remains.

    A check of a column that only silver has gives no row.  Cleaning can raise
    a count, too: a date that can't be read becomes NULL.
    """
    keys = ["table_name", "dimension", "check_name"]

    def side(tables: RawTables, layer: str) -> DataFrame:
        return quality_scorecard(tables, as_of).select(
            *keys, F.col("rows_checked").alias(f"{layer}_rows"), F.col("violations").alias(f"{layer}_violations"))

    return side(bronze, "bronze").join(side(silver, "silver"), keys, "left")
