"""Column-level cleansing rules of the warehouse.

Each rule is a function from columns to a column, built only from Spark's built-in
expressions, so it runs inside whole-stage code generation with no Python in the
data path. The silver builds combine them in one ``select`` per table, so that every
rule sees the raw input values.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label for a code that cannot be decoded.
UNKNOWN = "n/a"

# Code tables of the source systems: code (after trimming and upper-casing) -> label.
MARITAL_STATUS_LABELS = {"S": "Single", "M": "Married"}
CRM_GENDER_LABELS = {"F": "Female", "M": "Male"}
PRODUCT_LINE_LABELS = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# The ERP system also spells genders out in full.
ERP_GENDER_LABELS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
# Country codes of the ERP system (compared case-sensitively after trimming).
COUNTRY_NAMES = {"DE": "Germany", "US": "United States", "USA": "United States"}

# Prefix the ERP system puts before some customer numbers.
ERP_CUSTOMER_PREFIX = "NAS"

# Integer dates are written as yyyyMMdd: eight decimal digits.
INT_DATE_DIGITS = 8
# Days up to the 31st that no year has, as month * 100 + day.
MISSING_DAYS = (230, 231, 431, 631, 931, 1131)


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and no-break spaces stay."""
    return F.trim(col(c))


def untrimmed(c: Column | str) -> Column:
    """True where the value has a leading or trailing space; NULL for NULL input."""
    c = col(c)
    return c != F.trim(c)


def decode(c: Column | str, labels: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Decode a code into its label after trimming spaces and upper-casing.

    Anything not in ``labels``, NULL included, becomes ``default``.
    """
    key = F.upper(trim_spaces(c))
    out = None
    for code, label in labels.items():
        out = F.when(key == code, label) if out is None else out.when(key == code, label)
    return F.lit(default) if out is None else out.otherwise(default)


def decode_marital_status(c: Column | str) -> Column:
    return decode(c, MARITAL_STATUS_LABELS)


def decode_crm_gender(c: Column | str) -> Column:
    return decode(c, CRM_GENDER_LABELS)


def decode_product_line(c: Column | str) -> Column:
    return decode(c, PRODUCT_LINE_LABELS)


def decode_erp_gender(c: Column | str) -> Column:
    return decode(c, ERP_GENDER_LABELS)


def normalize_country(c: Column | str) -> Column:
    """Country code -> name; blank or NULL -> ``n/a``; other values pass through trimmed.

    Codes are matched case-sensitively, so ``de`` stays ``de``.
    """
    t = trim_spaces(c)
    out = F.when(t.isNull() | (t == ""), F.lit(UNKNOWN))
    for code, name in COUNTRY_NAMES.items():
        out = out.when(t == code, name)
    return out.otherwise(t)


def category_id(product_key: Column | str) -> Column:
    """Category id: the first five characters of the raw product key, '-' -> '_'."""
    return F.replace(F.substring(col(product_key), 1, 5), F.lit("-"), F.lit("_"))


def product_number(product_key: Column | str) -> Column:
    """Product number: the raw product key from its 7th character on ('' if shorter)."""
    c = col(product_key)
    return c.substr(F.lit(7), F.length(c))


def default_zero(c: Column | str) -> Column:
    """NULL -> 0; other values, negative ones included, unchanged."""
    return F.coalesce(col(c), F.lit(0))


def date_part(c: Column | str) -> Column:
    """Calendar date of a timestamp without time zone; the time of day is dropped."""
    return col(c).cast("date")


def parse_int_date(c: Column | str, strict: bool = False) -> Column:
    """A ``yyyyMMdd`` integer as a date.

    Only an integer whose decimal text has exactly eight characters and forms a real
    calendar date is parsed; anything else (0, NULL, negative values, other lengths,
    month 13, impossible days such as February 30) gives NULL. There is no range test.
    With ``strict=True`` an eight-digit value that is not a real date raises an error.

    The date is taken apart with integer arithmetic rather than formatted as text and
    parsed. The rule is kept short: a filter repeats it for every use of the date, and
    the JVM never compiles methods that grow too long.
    """
    v = col(c)
    eight_digits = v.between(10 ** (INT_DATE_DIGITS - 1), 10**INT_DATE_DIGITS - 1)
    month_day, day = v % 10000, v % 100
    # a year divisible by 4, and by 400 if it ends a century
    leap = (v % 40000 < 10000) & ((v % 1000000 >= 10000) | (v % 4000000 < 10000))
    real_day = month_day.between(101, 1231) & day.between(1, 31) & ~month_day.isin(*MISSING_DAYS) & ((month_day != 229) | leap)
    valid = eight_digits & real_day
    parsed = F.when(valid, F.make_date((v / 10000).cast("int"), (month_day / 100).cast("int"), day.cast("int")))
    if strict:
        return F.when(eight_digits & ~F.coalesce(valid, F.lit(False)),
                      F.raise_error(F.concat(F.lit("not a yyyyMMdd date: "), v.cast("string")))).otherwise(parsed)
    return parsed


def int_divide(a: Column | str, b: Column | str) -> Column:
    """Integer division truncating toward zero; NULL when ``b`` is 0 or NULL."""
    a, b = col(a), F.nullif(col(b), F.lit(0))
    return ((a - a % b) / b).cast("int")


def repair_sales_amount(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Recompute a missing, non-positive or inconsistent amount as quantity * |price|.

    A positive amount survives when quantity or price is NULL.
    """
    s, q, p = col(sales), col(quantity), col(price)
    expected = q * F.abs(p)
    bad = s.isNull() | (s <= 0) | (s != expected)
    return F.when(bad, expected).otherwise(s)


def repair_price(
    sales: Column | str,
    quantity: Column | str,
    price: Column | str,
    fill_null_price: bool = False,
) -> Column:
    """Derive the unit price as amount / quantity when quantity is NULL or price <= 0.

    Both inputs are the raw values. By default a NULL price with a known quantity is
    kept NULL and a NULL quantity replaces even a good price, as the source system's
    rule does; ``fill_null_price=True`` tests the price for NULL instead.
    """
    s, q, p = col(sales), col(quantity), col(price)
    needs = (p.isNull() if fill_null_price else q.isNull()) | (p <= 0)
    return F.when(needs, int_divide(s, q)).otherwise(p)


def strip_prefix(c: Column | str, prefix: str = ERP_CUSTOMER_PREFIX) -> Column:
    """Remove one leading ``prefix`` (case-sensitive)."""
    c = col(c)
    return F.when(c.startswith(prefix), c.substr(F.lit(len(prefix) + 1), F.length(c))).otherwise(c)


def strip_separators(c: Column | str, separator: str = "-") -> Column:
    """Remove every occurrence of ``separator``."""
    return F.replace(col(c), F.lit(separator), F.lit(""))


def null_after(c: Column | str, as_of: dt.date) -> Column:
    """NULL for values later than ``as_of``; earlier values and ``as_of`` itself stay."""
    c = col(c)
    return F.when(c <= F.lit(as_of), c)


def first_known(primary: Column | str, fallback: Column | str, unknown: str = UNKNOWN) -> Column:
    """``primary`` unless it is unknown, then ``fallback``, then ``unknown``."""
    return F.coalesce(F.nullif(col(primary), F.lit(unknown)), col(fallback), F.lit(unknown))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(col(d), "month")
