"""Parsing raw customer extract lines into typed customer rows.

A customer extract arrives as text lines (``file``, ``line_no``, ``line``) in the
column order of the CRM customer feed. Line 1 of every file is its header. Fields are
split at every comma with no quoting convention, so quotes and spaces stay part of the
value; an empty field is NULL. A line is accepted only if it fits the declared schema:
exactly seven fields, an optional '-' and digits within 64-bit range for the id, a
real ``yyyy-MM-dd`` date, and text within the declared length. Everything is built
from Spark expressions, so a delivery of any size parses in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.schemas import BRONZE, TEXT_LIMIT

CUSTOMER_FIELDS = [f.name for f in BRONZE["crm_cust_info"].fields]
FIELD_SEPARATOR = ","
HEADER_LINE = 1
_ID_PATTERN = r"^-?[0-9]+\z"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DATE_FORMAT = "yyyy-MM-dd"
_TEXT_FIELDS = CUSTOMER_FIELDS[1:6]


def _field(parts: Column, i: int) -> Column:
    """The i-th field (0-based), NULL when empty or missing."""
    return F.nullif(F.get(parts, i), F.lit(""))


def parse_extract_lines(lines: DataFrame) -> DataFrame:
    """One row per content line: the parsed customer columns, ``rejected`` and ``reason``.

    Header lines and empty lines are skipped; one trailing carriage return is removed
    first. Rejected lines carry NULL in all customer columns and the first rule they
    break in ``reason``.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    body = lines.where(F.col("line_no") != HEADER_LINE).select("file", "line_no", text.alias("_text"))
    body = body.where(F.col("_text") != "")
    parts = F.split(F.col("_text"), FIELD_SEPARATOR, -1)
    fields = {name: _field(parts, i) for i, name in enumerate(CUSTOMER_FIELDS)}
    id_text, date_text = fields["cst_id"], fields["cst_create_date"]

    id_value = id_text.try_cast("bigint")
    date_value = F.try_to_date(date_text, _DATE_FORMAT)
    count_ok = F.size(parts) == len(CUSTOMER_FIELDS)
    id_ok = id_text.isNull() | (id_text.rlike(_ID_PATTERN) & id_value.isNotNull())
    date_ok = date_text.isNull() | (date_text.rlike(_DATE_PATTERN) & date_value.isNotNull())
    text_ok = F.lit(True)
    for name in _TEXT_FIELDS:
        text_ok = text_ok & F.coalesce(F.char_length(fields[name]) <= TEXT_LIMIT, F.lit(True))
    reason = (
        F.when(~count_ok, F.lit("field count"))
        .when(~id_ok, F.lit("cst_id is not a 64-bit integer"))
        .when(~date_ok, F.lit("cst_create_date is not a yyyy-MM-dd date"))
        .when(~text_ok, F.lit(f"text longer than {TEXT_LIMIT} characters"))
    )
    typed = {
        "cst_id": id_value,
        **{name: fields[name] for name in _TEXT_FIELDS},
        "cst_create_date": date_value,
    }
    parsed = body.select("file", "line_no", "_text", reason.alias("reason"), *[typed[n].alias(n) for n in CUSTOMER_FIELDS])
    accepted = F.col("reason").isNull()
    return parsed.select(
        "file",
        "line_no",
        *[F.when(accepted, F.col(n)).alias(n) for n in CUSTOMER_FIELDS],
        (~accepted).alias("rejected"),
        "reason",
        F.col("_text").alias("line"),
    )


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Accepted lines as customer rows (with their ``file`` and ``line_no``)."""
    return parsed.where(~F.col("rejected")).select("file", "line_no", *CUSTOMER_FIELDS)


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Rejected lines with the reason, for the quarantine table."""
    return parsed.where(F.col("rejected")).select("file", "line_no", "line", "reason")
