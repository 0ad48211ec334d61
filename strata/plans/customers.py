"""Applying customer extracts to the cleaned customer table.

An extract row replaces the silver row of its id, or adds the id if it is new. Among
the extract rows of one id the latest ``cst_create_date`` wins (a NULL date loses) and
remaining ties go to the greatest (``file``, ``line_no``). The choice is a maximum over
an ordering, so applying a delivery file by file, in any batches, gives the same table
as applying it at once, and applying it again changes nothing. To keep that true across
runs the stored table carries the winning extract position in three extra columns
(NULL for rows that came from the CRM load); :func:`public_columns` drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import cleansing as R
from strata.operators.dedup import keep_one
from strata.plans import gold as G
from strata.plans import silver as S
from strata.sources.extract import CUSTOMER_FIELDS, accepted_rows, parse_extract_lines

_FROM_EXTRACT = "_from_extract"
_SRC_FILE = "_src_file"
_SRC_LINE = "_src_line"
TRACKING_COLUMNS = [_FROM_EXTRACT, _SRC_FILE, _SRC_LINE]
QUARANTINE_TABLE = "crm_cust_info_quarantine"


def cleanse_extract_rows(accepted: DataFrame) -> DataFrame:
    """Accepted extract rows with a non-NULL id, cleaned as silver customers are."""
    return accepted.where(F.col("cst_id").isNotNull()).select(
        "cst_id",
        "cst_key",
        R.trim_spaces("cst_firstname").alias("cst_firstname"),
        R.trim_spaces("cst_lastname").alias("cst_lastname"),
        R.decode_marital_status("cst_marital_status").alias("cst_marital_status"),
        R.decode_crm_gender("cst_gndr").alias("cst_gndr"),
        "cst_create_date",
        F.lit(True).alias(_FROM_EXTRACT),
        F.col("file").alias(_SRC_FILE),
        F.col("line_no").alias(_SRC_LINE),
    )


def tracked(customers: DataFrame) -> DataFrame:
    """Silver customers with empty tracking columns (rows from the CRM load)."""
    if _FROM_EXTRACT in customers.columns:
        return customers
    return customers.select(
        *CUSTOMER_FIELDS,
        F.lit(False).alias(_FROM_EXTRACT),
        F.lit(None).cast("string").alias(_SRC_FILE),
        F.lit(None).cast("bigint").alias(_SRC_LINE),
    )


def public_columns(customers: DataFrame) -> DataFrame:
    return customers.select(*CUSTOMER_FIELDS)


def upsert_customers(customers: DataFrame, extract_rows: DataFrame) -> DataFrame:
    """Apply cleaned extract rows to ``customers``; keeps the tracking columns.

    One aggregation per id picks the winner: extract rows beat CRM rows, then the
    latest date, then the greatest (file, line_no). It combines map-side, so an id
    with many extract rows costs one row per task before the shuffle.
    """
    candidates = tracked(customers).unionByName(extract_rows)
    return keep_one(
        candidates,
        ["cst_id"],
        [_FROM_EXTRACT, "cst_create_date", _SRC_FILE, _SRC_LINE],
        keep="last",
    )


def apply_extract(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse extract lines and upsert the accepted rows into ``customers`` (public columns)."""
    rows = cleanse_extract_rows(accepted_rows(parse_extract_lines(lines)))
    return public_columns(upsert_customers(customers, rows))


def changes_by_file(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per extract file, in order of name: new, replaced and unchanged ids, and customers after it.

    Per id and file only the winning row counts. Along an id's files the running winner is its row
    in the table after each file, and compared with the one before it tells what the file changed.
    So one window over the delivered ids stands for applying the files one after another, and the
    customer table is only searched for those ids.
    """
    rows = cleanse_extract_rows(accepted_rows(parse_extract_lines(lines)))
    order = ["cst_create_date", _SRC_FILE, _SRC_LINE]
    per_file = keep_one(rows.withColumn("file", F.col(_SRC_FILE)), ["cst_id", "file"], order, keep="last")
    known = tracked(public_columns(customers)).join(per_file.select("cst_id").distinct(), "cst_id", "left_semi").withColumn("file", F.lit(None).cast("string"))
    values = [c for c in CUSTOMER_FIELDS if c not in ("cst_id", "cst_create_date")]
    states = known.unionByName(per_file).select("cst_id", "file", F.struct(_FROM_EXTRACT, *order, *values).alias("row"))
    upto = Window.partitionBy("cst_id").orderBy(F.col("file").asc_nulls_first())
    content = lambda c: F.struct(*[F.col(c)[v] for v in ["cst_create_date", *values]])
    states = states.withColumns({
        "after": F.max("row").over(upto.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "before": F.max("row").over(upto.rowsBetween(Window.unboundedPreceding, -1)),
    }).where(F.col("file").isNotNull())
    new, same = F.col("before").isNull(), content("before").eqNullSafe(content("after"))
    counted = states.groupBy("file").agg(
        F.count_if(new).alias("new_ids"), F.count_if(~new & ~same).alias("replaced_ids"), F.count_if(~new & same).alias("unchanged_ids")
    )
    # one row per file from here on
    files = lines.select("file").distinct().join(counted, "file", "left").fillna(0, ["new_ids", "replaced_ids", "unchanged_ids"])
    after = F.lit(customers.count()) + F.sum("new_ids").over(Window.orderBy("file"))
    return files.select("file", "new_ids", "replaced_ids", "unchanged_ids", after.alias("customers_after"))


# ---------------------------------------------------------------------------
# SQL statements of the results (DuckDB)
# ---------------------------------------------------------------------------

_FIELDS_SQL = ", ".join(f"nullif(p[{i + 1}], '') AS f{i + 1}" for i in range(len(CUSTOMER_FIELDS)))
_TEXT_OK_SQL = " AND ".join(f"coalesce(length(f{i}) <= 50, true)" for i in range(2, 7))

PARSE_CUSTOMER_EXTRACT_SQL = f"""
WITH b AS (SELECT file, line_no, regexp_replace(line, '\\r$', '') AS t FROM feed_lines WHERE line_no != 1),
c AS (SELECT file, line_no, string_split(t, ',') AS p FROM b WHERE t != ''),
d AS (SELECT file, line_no, len(p) AS n, {_FIELDS_SQL} FROM c),
e AS (SELECT *, coalesce(n = 7
        AND (f1 IS NULL OR (regexp_full_match(f1, '-?[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL))
        AND (f7 IS NULL OR (regexp_full_match(f7, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                            AND try_strptime(f7, '%Y-%m-%d') IS NOT NULL))
        AND {_TEXT_OK_SQL}, false) AS ok
      FROM d)
SELECT file, line_no,
       CASE WHEN ok THEN CAST(f1 AS BIGINT) END AS cst_id, CASE WHEN ok THEN f2 END AS cst_key,
       CASE WHEN ok THEN f3 END AS cst_firstname, CASE WHEN ok THEN f4 END AS cst_lastname,
       CASE WHEN ok THEN f5 END AS cst_marital_status, CASE WHEN ok THEN f6 END AS cst_gndr,
       CASE WHEN ok THEN CAST(try_strptime(f7, '%Y-%m-%d') AS DATE) END AS cst_create_date,
       NOT ok AS rejected
FROM e
"""

UPSERT_CUSTOMERS_FROM_EXTRACT_SQL = f"""
WITH {G._SILVER_CTES},
p AS ({PARSE_CUSTOMER_EXTRACT_SQL}),
a AS (SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
             {S._MARITAL_SQL} AS cst_marital_status, {S._CRM_GENDER_SQL} AS cst_gndr, cst_create_date,
             file, line_no
      FROM p WHERE NOT rejected AND cst_id IS NOT NULL),
w AS (SELECT * EXCLUDE (rn, file, line_no) FROM (
        SELECT *, row_number() OVER (PARTITION BY cst_id
                                     ORDER BY cst_create_date DESC NULLS LAST, file DESC, line_no DESC) AS rn
        FROM a) WHERE rn = 1)
SELECT * FROM sc WHERE cst_id NOT IN (SELECT cst_id FROM w)
UNION ALL
SELECT * FROM w
"""
