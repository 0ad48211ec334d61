"""Column rules on small hand-made rows, including awkward values."""

import datetime as dt

from pyspark.sql import functions as F

from strata.functions import cleansing as R
from strata.plans.checks import check_sales_date_order_intended
from strata.plans.silver import clean_sales
from strata.sources.schemas import BRONZE, read_schema


def _one_column(spark, values, ddl="v STRING"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def _apply(spark, values, rule, ddl="v STRING"):
    return [r[0] for r in _one_column(spark, values, ddl).select(rule(F.col("v"))).collect()]


def test_trim_spaces_keeps_tabs_and_no_break_spaces(spark):
    got = _apply(spark, ["  Ann ", "Ann\t", " Ann", None, "   "], R.trim_spaces)
    assert got == ["Ann", "Ann\t", " Ann", None, ""]


def test_marital_status_labels(spark):
    got = _apply(spark, ["S", " s ", "m", "Single", " ", None, "X"], R.decode_marital_status)
    assert got == ["Single", "Single", "Married", "n/a", "n/a", "n/a", "n/a"]


def test_crm_gender_labels(spark):
    got = _apply(spark, ["f ", "M", "Female", None, "U", ""], R.decode_crm_gender)
    assert got == ["Female", "Male", "n/a", "n/a", "n/a", "n/a"]


def test_product_line_labels(spark):
    got = _apply(spark, ["M", "R ", "s", "T", " t", "X", None], R.decode_product_line)
    assert got == ["Mountain", "Road", "Other Sales", "Touring", "Touring", "n/a", "n/a"]


def test_erp_gender_labels_accept_words(spark):
    got = _apply(spark, ["F", " female ", "m", "MALE", " ", None, "X"], R.decode_erp_gender)
    assert got == ["Female", "Female", "Male", "Male", "n/a", "n/a", "n/a"]


def test_country_names_case_sensitive_pass_through(spark):
    got = _apply(spark, ["DE", "US", " USA ", " ", None, " France ", "de", "Österreich"], R.normalize_country)
    assert got == ["Germany", "United States", "United States", "n/a", "n/a", "France", "de", "Österreich"]


def test_product_key_split(spark):
    keys = ["AB-CD-XY-100", "AB-CD", None, "HK-BT-BT-00000999", "AB-CD-"]
    df = _one_column(spark, keys).select(R.category_id("v"), R.product_number("v"))
    assert [tuple(r) for r in df.collect()] == [
        ("AB_CD", "XY-100"), ("AB_CD", ""), (None, None), ("HK_BT", "BT-00000999"), ("AB_CD", ""),
    ]


def test_int_dates(spark):
    values = [20101229, 20600101, 0, 5489, 201012290, None, 20230229, -1234567, 20231301]
    got = _apply(spark, values, R.parse_int_date, "v INT")
    assert got == [dt.date(2010, 12, 29), dt.date(2060, 1, 1)] + [None] * 7


def test_int_dates_of_all_days(spark):
    days = [(y, m, d) for y in (1900, 2000, 2023, 2024) for m in range(14) for d in range(33)]
    values = [y * 10000 + m * 100 + d for y, m, d in days]
    real = {int(f"{x:%Y%m%d}"): x for x in (dt.date(y, 1, 1) + dt.timedelta(i) for y in (1900, 2000, 2023, 2024) for i in range(365 + (y in (2000, 2024))))}
    assert _apply(spark, values, R.parse_int_date, "v INT") == [real.get(v) for v in values]


def test_date_order_check_makes_each_date_once(spark):
    # a filter on cleaned lines repeats the date rule wherever it names a date; rules that grow long are never compiled
    raw = spark.createDataFrame([("SO1", "p", 1, 20240105, 20240104, None, 1, 1, 1)], read_schema(BRONZE["crm_sales_details"]))
    late = check_sales_date_order_intended(clean_sales(spark.createDataFrame(raw.rdd, raw.schema)))
    assert late.count() == 1
    plan = late._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("make_date") == 6  # three dates in the filter and three in the rows


def test_strip_prefix_and_separators(spark):
    assert _apply(spark, ["NASCU001", "CUNAS1", "NAS", "nasCU1", None], R.strip_prefix) == [
        "CU001", "CUNAS1", "", "nasCU1", None,
    ]
    assert _apply(spark, ["CU-00-1", "CU 1-", None], R.strip_separators) == ["CU001", "CU 1", None]


def test_null_after(spark):
    as_of = dt.date(2025, 1, 1)
    values = [dt.date(2025, 1, 2), dt.date(2025, 1, 1), dt.date(1910, 1, 1), None]
    got = _apply(spark, values, lambda c: R.null_after(c, as_of), "v DATE")
    assert got == [None, dt.date(2025, 1, 1), dt.date(1910, 1, 1), None]


def test_first_known(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None), (None, "Male")], "a STRING, b STRING")
    assert [r[0] for r in df.select(R.first_known("a", "b")).collect()] == ["Male", "Female", "n/a", "Male"]


# (sales, quantity, price) -> (repaired sales, repaired price, price with fill_null_price)
MEASURE_CASES = [
    ((20, 2, 10), (20, 10, 10)),
    ((None, 2, 10), (20, 10, 10)),
    ((-20, 2, 10), (20, 10, 10)),
    ((25, 2, 10), (20, 10, 10)),
    ((20, 2, -10), (20, 10, 10)),
    ((25, 2, -10), (20, 12, 12)),
    ((-7, 2, -10), (20, -3, -3)),
    ((20, 2, 0), (0, 10, 10)),
    ((20, 2, None), (20, None, 10)),
    ((None, 2, None), (None, None, None)),
    ((20, 0, 10), (0, 10, 10)),
    ((20, 0, -10), (0, None, None)),
    ((20, None, 10), (20, None, 10)),
]


def test_measure_repairs(spark):
    df = spark.createDataFrame([c for c, _ in MEASURE_CASES], "s INT, q INT, p INT")
    out = df.select(
        R.repair_sales_amount("s", "q", "p"),
        R.repair_price("s", "q", "p"),
        R.repair_price("s", "q", "p", fill_null_price=True),
    ).collect()
    assert [tuple(r) for r in out] == [e for _, e in MEASURE_CASES]


def test_int_divide_truncates_toward_zero(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (7, -2), (-7, -2), (1, 0), (None, 3), (3, None)], "a INT, b INT")
    assert [r[0] for r in df.select(R.int_divide("a", "b")).collect()] == [3, -3, -3, 3, None, None, None]


def test_int_dates_strict_raises_on_impossible_day(spark):
    import pytest

    ok = spark.createDataFrame([(20240229,), (0,), (123,)], "v INT")
    assert [r[0] for r in ok.select(R.parse_int_date("v", strict=True)).collect()] == [dt.date(2024, 2, 29), None, None]
    bad = spark.createDataFrame([(20230229,)], "v INT")
    with pytest.raises(Exception, match="yyyyMMdd"):
        bad.select(R.parse_int_date("v", strict=True)).collect()


def test_int_dates_every_day_of_a_leap_cycle(spark):
    # brute force: every integer of 1999-2001 and 2400 that looks like a date
    values = [y * 10000 + m * 100 + d for y in (1999, 2000, 2001, 2400) for m in range(0, 14) for d in range(0, 33)]
    got = _apply(spark, values, R.parse_int_date, "v INT")
    for v, g in zip(values, got):
        try:
            expected = dt.date(v // 10000, v // 100 % 100, v % 100)
        except ValueError:
            expected = None
        assert g == expected, v


def test_load_stamp_ignores_session_time_zone(spark):
    from strata.plans.silver import load_stamp

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = spark.range(1).select(load_stamp(dt.datetime(2025, 1, 1, 0, 0, 0)).alias("t")).collect()[0].t
            assert got == dt.datetime(2025, 1, 1, 0, 0, 0), zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
