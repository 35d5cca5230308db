"""CSV extracts as the source systems deliver them.

An extract is a comma-separated file (or a folder of such files) with one
header line, no quoting, and an empty field for NULL.  Fields bind to the
table's fixed schema by position, so a header that differs in case or
spelling does not matter, and padding inside fields is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import CATEGORIES, CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES

# Where each table's extract lives below the extract folder: source system, then file name.
EXTRACT_FILES = {
    CUSTOMERS: "source_crm/cust_info.csv",
    PRODUCTS: "source_crm/prd_info.csv",
    SALES: "source_crm/sales_details.csv",
    DEMOGRAPHICS: "source_erp/cust_az12.csv",
    LOCATIONS: "source_erp/loc_a101.csv",
    CATEGORIES: "source_erp/px_cat_g1v2.csv",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": "",
    "escape": "\\",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "true",
    "dateFormat": "yyyy-MM-dd",
}


def case_blind_glob(relative: str) -> str:
    """A glob that matches ``relative`` whatever the case of its letters.

    Source systems do not agree on file-name case (``PX_CAT_G1V2.csv`` and
    ``px_cat_g1v2.csv``); a glob works on every file system Spark reads.
    """
    return "".join(f"[{ch.lower()}{ch.upper()}]" if ch.isalpha() else ch for ch in relative)


def extract_path(extract_dir: str, table: str) -> str:
    return f"{extract_dir.rstrip('/')}/{case_blind_glob(EXTRACT_FILES[table])}"


def read_extract(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    mode: str = "FAILFAST",
    corrupt_column: str | None = None,
) -> DataFrame:
    """Typed, positional CSV scan of one extract.

    ``FAILFAST`` stops at the first malformed line.  ``PERMISSIVE`` keeps
    going and reads bad fields as NULL; with ``corrupt_column`` the raw text
    of each malformed line is kept in that extra column for inspection.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("mode", mode)
    if corrupt_column:
        schema = T.StructType(schema.fields + [T.StructField(corrupt_column, T.StringType(), True)])
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return reader.schema(schema).csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The data lines of an extract as they stand in its files, in one column ``line``.

    Each file's header is skipped, and so are blank lines, as in ``read_extract``.
    """
    # Lines are read as a single field.  One that contains the separator all the same is kept whole by Spark as malformed.
    reader = spark.read.options(**CSV_READ_OPTIONS).option("sep", "\x01").option("columnNameOfCorruptRecord", "whole")
    return reader.schema("line string, whole string").csv(path).select(F.coalesce("whole", "line").alias("line"))


def _parsed(text: Column, schema: str) -> Column:
    options = {k: v for k, v in CSV_READ_OPTIONS.items() if k not in ("header", "enforceSchema")}
    return F.from_csv(text, schema, options | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "malformed"})


def _columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def sort_lines(lines: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Typed rows of the sound lines, and the damaged lines with the reason.

    A line is damaged if it hasn't one field for each column of ``schema``
    (reason ``field_count``), or else if a field that isn't empty can't be read
    as its column's type (reason: the first such column).  Damaged lines come
    as ``reason``, ``first_field`` and ``line``, repeated ones each time.
    """
    fields = F.split("line", ",", -1)
    complete = F.size(fields).eqNullSafe(len(schema))
    # As the output of a generator, the parsed row is computed once; a plain column would be computed again in each filter on it.
    row = F.array(_parsed(F.col("line"), f"{_columns(schema)}, malformed string"))
    parsed = lines.select("line", F.inline(row))
    sound = complete & F.col("malformed").isNull()
    unreadable = [
        F.when((fields[i] != "") & _parsed(fields[i], _columns(T.StructType([f])))[f.name].isNull(), F.lit(f.name))
        for i, f in enumerate(schema.fields) if not isinstance(f.dataType, T.StringType)]
    reason = F.when(~complete, F.lit("field_count")).otherwise(F.coalesce(*unreadable, F.lit(None).cast("string")))
    return (parsed.where(sound).select(*schema.names),
            parsed.where(~sound).select(reason.alias("reason"), fields[0].alias("first_field"), "line"))
