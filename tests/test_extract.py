"""Customer extract parsing and the upsert into cleaned customers.

All lines below are made up for the tests.
"""

import datetime as dt

from strata.plans.customers import apply_extract, cleanse_extract_rows, public_columns, upsert_customers
from strata.sources.extract import accepted_rows, parse_extract_lines

HEADER = "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date"
LINES = [
    ("a.csv", 1, HEADER),
    ("a.csv", 2, "1,CU1,Ann,Lee,S,F,2024-01-05"),
    ("a.csv", 3, "2,CU2, Bo ,Ng,m, f,2024-02-01\r"),
    ("a.csv", 4, ""),
    ("a.csv", 5, "3,CU3,Cy,Oz,S,F,2024-02-30"),
    ("a.csv", 6, "x4,CU4,Di,Po,S,F,2024-02-01"),
    ("a.csv", 7, "5,CU5,Ed,Qu,S,F,2024-02-01,EXTRA"),
    ("a.csv", 8, "6,CU6," + "n" * 51 + ",Ru,S,F,2024-02-01"),
    ("a.csv", 9, "99999999999999999999,CU7,Fa,Sa,S,F,2024-02-01"),
    ("a.csv", 10, ',CU8,"Gi",Ta,,,'),
    ("a.csv", 11, "-9,CU9,Ha,Ua,S,M,2024-1-05"),
    ("a.csv", 12, "-9,CU9,Ha,Ua,S,M,"),
    ("b.csv", 1, HEADER),
    ("b.csv", 2, "1,CU1,Ann,Lee,M,F,2023-12-31"),
    ("b.csv", 3, "2,CU2,Bo,Ng,S,M,"),
]
SCHEMA = "file STRING, line_no BIGINT, line STRING"


def test_parse_accepts_and_rejects(spark):
    parsed = {(r.file, r.line_no): r for r in parse_extract_lines(spark.createDataFrame(LINES, SCHEMA)).collect()}
    assert ("a.csv", 1) not in parsed and ("a.csv", 4) not in parsed
    rejected = {k for k, r in parsed.items() if r.rejected}
    assert rejected == {("a.csv", n) for n in (5, 6, 7, 8, 9, 11)}
    assert parsed[("a.csv", 3)].cst_create_date == dt.date(2024, 2, 1)
    assert parsed[("a.csv", 3)].cst_firstname == " Bo "
    quoted = parsed[("a.csv", 10)]
    assert (quoted.cst_id, quoted.cst_firstname, quoted.cst_gndr, quoted.cst_create_date) == (None, '"Gi"', None, None)
    assert parsed[("a.csv", 12)].cst_id == -9
    assert all(r.cst_key is None for k, r in parsed.items() if r.rejected)
    assert parsed[("a.csv", 7)].reason == "field count"


def _customers(spark):
    return spark.createDataFrame(
        [(1, "CU1", "Old", "One", "Single", "Male", dt.date(2020, 1, 1)), (8, "CU8", "Keep", "Me", "n/a", "n/a", None)],
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE",
    )


def test_upsert_latest_date_wins_and_null_dates_lose(spark):
    lines = spark.createDataFrame(LINES, SCHEMA)
    out = {r.cst_id: r for r in apply_extract(_customers(spark), lines).collect()}
    assert set(out) == {1, 2, 8, -9}
    assert out[1].cst_marital_status == "Single" and out[1].cst_create_date == dt.date(2024, 1, 5)
    # the dated line of id 2 beats its later undated one; names are trimmed and codes decoded
    assert (out[2].cst_firstname, out[2].cst_marital_status, out[2].cst_gndr) == ("Bo", "Married", "Female")
    assert out[8].cst_firstname == "Keep"


def test_upsert_is_independent_of_batching_and_idempotent(spark):
    lines = spark.createDataFrame(LINES, SCHEMA)
    whole = sorted(map(tuple, apply_extract(_customers(spark), lines).collect()), key=str)

    def rows_of(part):
        return cleanse_extract_rows(accepted_rows(parse_extract_lines(part)))

    state = _customers(spark)
    for name in ("b.csv", "a.csv"):
        state = upsert_customers(state, rows_of(lines.where(f"file = '{name}'")))
    state = upsert_customers(state, rows_of(lines))
    assert sorted(map(tuple, public_columns(state).collect()), key=str) == whole
