"""Declared schemas of the six source feeds and of the silver and gold tables.

Text columns are declared ``VARCHAR(50)``; the limit is enforced when a table is
written (see :func:`strata.sources.storage.enforce_text_limits`). Spark's readers do
not accept ``VARCHAR`` in a read schema, so :func:`read_schema` maps it to ``STRING``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    CharType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

TEXT_LIMIT = 50


TEXT = VarcharType(TEXT_LIMIT)
BIGINT, INT, DATE, TIMESTAMP_NTZ, STRING = LongType(), IntegerType(), DateType(), TimestampNTZType(), StringType()


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw feeds, column order as delivered.
BRONZE: dict[str, StructType] = {
    "crm_cust_info": _schema(
        ("cst_id", BIGINT), ("cst_key", TEXT), ("cst_firstname", TEXT), ("cst_lastname", TEXT),
        ("cst_marital_status", TEXT), ("cst_gndr", TEXT), ("cst_create_date", DATE),
    ),
    "crm_prd_info": _schema(
        ("prd_id", BIGINT), ("prd_key", TEXT), ("prd_nm", TEXT), ("prd_cost", INT), ("prd_line", TEXT),
        ("prd_start_dt", TIMESTAMP_NTZ), ("prd_end_dt", TIMESTAMP_NTZ),
    ),
    "crm_sales_details": _schema(
        ("sls_ord_num", TEXT), ("sls_prd_key", TEXT), ("sls_cust_id", BIGINT), ("sls_order_dt", INT),
        ("sls_ship_dt", INT), ("sls_due_dt", INT), ("sls_sales", INT), ("sls_quantity", INT), ("sls_price", INT),
    ),
    "erp_cust_az12": _schema(("cid", TEXT), ("bdate", DATE), ("gen", TEXT)),
    "erp_loc_a101": _schema(("cid", TEXT), ("cntry", TEXT)),
    "erp_px_cat_g1v2": _schema(("id", TEXT), ("cat", TEXT), ("subcat", TEXT), ("maintenance", TEXT)),
}

SILVER: dict[str, StructType] = {
    "crm_cust_info": BRONZE["crm_cust_info"],
    "crm_prd_info": _schema(
        ("prd_id", BIGINT), ("cat_id", TEXT), ("prd_key", TEXT), ("prd_nm", TEXT), ("prd_cost", INT),
        ("prd_line", TEXT), ("prd_start_dt", DATE), ("prd_end_dt", DATE),
    ),
    "crm_sales_details": _schema(
        ("sls_ord_num", TEXT), ("sls_prd_key", TEXT), ("sls_cust_id", BIGINT), ("sls_order_dt", DATE),
        ("sls_ship_dt", DATE), ("sls_due_dt", DATE), ("sls_sales", INT), ("sls_quantity", INT), ("sls_price", INT),
    ),
    "erp_cust_az12": BRONZE["erp_cust_az12"],
    "erp_loc_a101": _schema(("cid", TEXT), ("cntry", TEXT), ("dwh_create_date", TIMESTAMP_NTZ)),
    "erp_px_cat_g1v2": BRONZE["erp_px_cat_g1v2"],
}

GOLD: dict[str, StructType] = {
    "dim_customers": _schema(
        ("customer_key", BIGINT), ("customer_id", BIGINT), ("customer_number", STRING), ("first_name", STRING),
        ("last_name", STRING), ("country", STRING), ("marital_status", STRING), ("gender", STRING),
        ("birthdate", DATE), ("create_date", DATE),
    ),
    "dim_products": _schema(
        ("product_key", BIGINT), ("product_id", BIGINT), ("product_number", STRING), ("product_name", STRING),
        ("category_id", STRING), ("category", STRING), ("subcategory", STRING), ("maintenance", STRING),
        ("cost", INT), ("product_line", STRING), ("start_date", DATE),
    ),
    "fact_sales": _schema(
        ("order_number", STRING), ("product_key", BIGINT), ("customer_key", BIGINT), ("order_date", DATE),
        ("shipping_date", DATE), ("due_date", DATE), ("sales_amount", INT), ("quantity", INT), ("price", INT),
    ),
}

FEEDS: tuple[str, ...] = tuple(BRONZE)


def _plain(dtype: DataType) -> DataType:
    if isinstance(dtype, (VarcharType, CharType)):
        return StringType()
    return dtype


def read_schema(declared: StructType) -> StructType:
    """The declared schema with ``VARCHAR``/``CHAR`` replaced by ``STRING``, for readers."""
    return StructType([StructField(f.name, _plain(f.dataType), f.nullable) for f in declared.fields])


def text_limits(declared: StructType) -> dict[str, int]:
    """Maximum length in characters of each length-limited text column."""
    return {
        f.name: f.dataType.length
        for f in declared.fields
        if isinstance(f.dataType, (VarcharType, CharType))
    }


def type_name(dtype: DataType) -> str:
    """Lower-case Spark SQL type name, with length-limited text reported as ``string``."""
    return _plain(dtype).simpleString()
