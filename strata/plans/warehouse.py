"""Warehouse loads: bronze, silver, gold, the quality report and the whole refresh.

A :class:`Warehouse` lives under one root folder with a versioned table store per layer
(``bronze/``, ``silver/``, ``gold/``, ``reports/``). Every load replaces its tables only
when the new content is complete (see :mod:`strata.sources.storage`), so a failed or
stopped load leaves the previous tables readable, and a reload never adds rows.

:meth:`Warehouse.refresh` runs the layers in dependency order and records each finished
step of a run; started again with the same run id, it resumes after the last finished
step, and since every step is deterministic the result equals one uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import math
import time
import uuid
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.cleansing import month_start, strip_prefix, strip_separators, trim_spaces
from strata.operators.joins import lookup
from strata.plans import checks as C
from strata.plans.catalog import column_profiles
from strata.plans.customers import QUARANTINE_TABLE, cleanse_extract_rows, public_columns, upsert_customers
from strata.plans import gold as G
from strata.plans import reports as A
from strata.plans import silver as S
from strata.sources.extract import CUSTOMER_FIELDS, accepted_rows, parse_extract_lines, quarantine_rows
from strata.sources.schemas import BRONZE, FEEDS, SILVER, read_schema, text_limits, type_name
from strata.sources.storage import TableStore, enforce_text_limits, read_marker, stored_copy, write_marker

GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")
PUBLICATION_VIEW = "gold_publication"
REPORT_TABLE = "quality_report"
HISTORY_TABLE = "load_history"
CATALOG_TABLE = "data_catalog"
AUDIT_TABLE = "delivery_audits"
EXTRACT_TABLE = "crm_cust_info_extract"
#: Size of the files that maintenance merges small ones into. One task writes each, some 23 million sales lines.
FILE_BYTES = 192 * 1024 * 1024
REFRESH_STEPS = ("bronze", "silver", "gold", "report")

# The checks of the quality report, each with the table it reads.
QUALITY_CHECKS: tuple[tuple[str, str], ...] = (
    ("check_customer_pk", "crm_cust_info"),
    ("check_name_spaces", "crm_cust_info"),
    ("profile_gender_marital", "crm_cust_info"),
    ("check_product_pk", "crm_prd_info"),
    ("check_product_name_spaces", "crm_prd_info"),
    ("check_product_cost", "crm_prd_info"),
    ("profile_product_line", "crm_prd_info"),
    ("check_product_date_order", "crm_prd_info"),
    ("check_raw_order_dates", "crm_sales_details"),
    ("check_sales_date_order_intended", "crm_sales_details"),
    ("check_sales_consistency_intended", "crm_sales_details"),
    ("check_birthdate_range", "erp_cust_az12"),
    ("profile_erp_gender", "erp_cust_az12"),
    ("profile_country", "erp_loc_a101"),
    ("check_category_spaces", "erp_px_cat_g1v2"),
    ("profile_maintenance", "erp_px_cat_g1v2"),
    ("check_customer_key_unique", "dim_customers"),
    ("check_product_key_unique", "dim_products"),
    ("check_fact_orphans", "fact_sales"),
)

_COUNTS_SCHEMA = "table_name STRING, row_count BIGINT"


class Warehouse:
    """Bronze, silver and gold layers of versioned tables under one root folder."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        as_of: dt.date | None = None,
        load_time: dt.datetime | None = None,
    ):
        """``load_time`` stamps loaded rows and ``as_of`` bounds birth dates; both default to now, read once."""
        now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
        self.spark = spark
        self.root = root.rstrip("/")
        self.load_time = load_time or now
        self.as_of = as_of or self.load_time.date()
        self.bronze = TableStore(spark, f"{self.root}/bronze")
        self.silver = TableStore(spark, f"{self.root}/silver")
        self.gold = TableStore(spark, f"{self.root}/gold")
        self.reports = TableStore(spark, f"{self.root}/reports")
        self.loads: list[tuple[str, str, int, float]] = []  # layer, table, rows and seconds of each load

    # -- helpers ------------------------------------------------------------

    def _write_counted(self, store: TableStore, df: DataFrame, name: str) -> int:
        """Write ``df`` as a new version of ``name`` and count its rows in the same pass."""
        start = time.monotonic()
        obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:6]}")
        store.write(df.observe(obs, F.count(F.lit(1)).alias("rows")), name)
        rows = int(obs.get["rows"])
        self.loads.append((store.root.rsplit("/", 1)[1], name, rows, time.monotonic() - start))
        return rows

    def _counts(self, counts: list[tuple[str, int]]) -> DataFrame:
        return self.spark.createDataFrame(counts, _COUNTS_SCHEMA)

    # -- bronze ---------------------------------------------------------------

    def load_bronze(self, feeds: Mapping[str, DataFrame], names: tuple[str, ...] = FEEDS) -> DataFrame:
        """Copy the feeds unchanged into typed bronze tables; return row counts.

        Each feed is cast to its declared schema and written in full, so a row that does
        not fit its types or has text over the declared length stops the load before
        that table is replaced. Tables are loaded in feed order.
        """
        counts = []
        for name in names:
            typed = enforce_text_limits(feeds[name], BRONZE[name], name)
            counts.append((name, self._write_counted(self.bronze, typed, name)))
        return self._counts(counts)

    def layer_columns(self) -> DataFrame:
        """One row per column of the six bronze tables as stored, with declared limits."""
        rows = []
        for name in FEEDS:
            stored = self.bronze.read(name).schema
            limits = text_limits(BRONZE[name])
            for i, field in enumerate(stored.fields, start=1):
                rows.append((name, field.name, type_name(field.dataType), limits.get(field.name), i))
        return self.spark.createDataFrame(
            rows, "table_name STRING, column_name STRING, data_type STRING, max_length INT, ordinal INT"
        )

    # -- silver ---------------------------------------------------------------

    def silver_builds(self) -> dict[str, Callable[[], DataFrame]]:
        b = self.bronze.read
        return {
            "crm_cust_info": lambda: S.clean_customers(b("crm_cust_info")),
            "crm_prd_info": lambda: S.clean_products(b("crm_prd_info")),
            "crm_sales_details": lambda: S.clean_sales(b("crm_sales_details")),
            "erp_cust_az12": lambda: S.clean_demographics(b("erp_cust_az12"), self.as_of),
            "erp_loc_a101": lambda: S.clean_locations(b("erp_loc_a101"), self.load_time),
            "erp_px_cat_g1v2": lambda: S.copy_categories(b("erp_px_cat_g1v2")),
        }

    def create_silver(self) -> None:
        """Give every silver table its declared columns, without rows; tables that exist stay as they are."""
        for name, declared in SILVER.items():
            if self.silver.current_path(name) is None:
                self.silver.write(self.spark.createDataFrame([], read_schema(declared)), name)

    def silver_table(self, name: str) -> DataFrame:
        """A silver table as it stands, customers with all changes that extracts brought."""
        changes = self.silver.part_paths(name) if name == "crm_cust_info" else []
        if not changes:
            return self.silver.read(name).select(*SILVER[name].fieldNames())
        base = self.spark.read.parquet(self.silver.current_path(name))
        return public_columns(upsert_customers(public_columns(base), self.spark.read.parquet(*changes)))

    def append_sales(self, lines: DataFrame, part: str | None = None) -> None:
        """Clean raw sales lines and add them to the silver sales table; a named part is added once."""
        cleaned = enforce_text_limits(S.clean_sales(lines), SILVER["crm_sales_details"], "crm_sales_details")
        self.silver.append(cleaned, "crm_sales_details", part)

    def load_silver(self) -> DataFrame:
        """Rebuild the six silver tables from bronze, in order; return row counts.

        The first failing table stops the load; tables before it are already replaced,
        the failing one and those after it keep their previous content.
        """
        counts = []
        for name, build in self.silver_builds().items():
            typed = enforce_text_limits(build(), SILVER[name], name)
            counts.append((name, self._write_counted(self.silver, typed, name)))
        return self._counts(counts)

    def replace_sales_months(self, delivery: DataFrame) -> DataFrame:
        """Put corrected raw sales lines in the place of all silver lines of their order months.

        Lines of other months and those without an order date stay as they are; delivered lines
        without one belong to no month and are left out. The table is replaced once its new content is
        complete, and the star schema is published anew. Applying a delivery again changes nothing.
        Returns the silver sales.
        """
        name = "crm_sales_details"
        delivered = stored_copy(enforce_text_limits(S.clean_sales(delivery), SILVER[name], name), "sales-delivery").where("sls_order_dt IS NOT NULL")
        months = delivered.select(month_start("sls_order_dt").alias("_delivered")).distinct()
        present = self.silver_table(name)
        others = lookup(present.withColumn("_month", month_start("sls_order_dt")), months, "_month", "_delivered", "left_anti")
        self.silver.write(others.select(*present.columns).unionByName(delivered), name, merged=self.silver.part_names(name))
        self.publish_gold()
        return self.silver_table(name)

    def load_with_history(self, feeds: Mapping[str, DataFrame]) -> DataFrame:
        """Load bronze and silver, and add rows and duration of each table to a log that only grows.

        Returns the log rows of this run. ``run_time`` is the warehouse's load time.
        """
        self.loads.clear()
        self.load_bronze(feeds)
        self.load_silver()
        run_time = self.load_time.replace(tzinfo=dt.UTC)
        rows = [(layer, name, n, run_time, seconds) for layer, name, n, seconds in self.loads]
        run = self.spark.createDataFrame(rows, "layer STRING, table_name STRING, row_count BIGINT, run_time TIMESTAMP, seconds DOUBLE")
        self.reports.append(run.coalesce(1), HISTORY_TABLE)
        return run

    # -- gold -----------------------------------------------------------------

    def publish_gold(self) -> DataFrame:
        """Build both dimensions and the fact from silver and publish them together.

        The three versions become current in one commit, and are then registered as views for SQL users.
        """
        paths = self.build_gold()
        self.register_views()
        for name in GOLD_TABLES:
            self.gold.remove_replaced(name)
        return self._counts([(n, self.spark.read.parquet(paths[n]).count()) for n in GOLD_TABLES])

    def build_gold(self) -> dict[str, str]:
        """Build the star schema and make it this warehouse's publication, without naming it for SQL users.

        The fact is built from the dimensions as written, so its keys always agree with them.
        """
        s = self.silver_table
        dim_c = G.build_dim_customers(s("crm_cust_info"), s("erp_cust_az12"), s("erp_loc_a101"))
        dim_p = G.build_dim_products(s("crm_prd_info"), s("erp_px_cat_g1v2"))
        paths = {
            "dim_customers": self.gold.write(dim_c, "dim_customers"),
            "dim_products": self.gold.write(dim_p, "dim_products"),
        }
        written_c = self.spark.read.parquet(paths["dim_customers"])
        written_p = self.spark.read.parquet(paths["dim_products"])
        fact = G.build_fact_sales(s("crm_sales_details"), written_p, written_c)
        paths["fact_sales"] = self.gold.write(fact, "fact_sales")
        self.gold.commit_manifest(paths)
        return paths

    def publish_if_sound(self, feeds: Mapping[str, DataFrame], tolerance: float = 2.0) -> DataFrame:
        """Build and check a delivery apart from the published tables; publish it unless it is faulty.

        A delivery is refused if a check reports more than ``tolerance`` times the violations that it
        reported for the current publication. Profiles only describe values and don't count. Each
        publication keeps its report; one made without a report is replaced in any case. Returns the
        report with both counts, which is also added to a log, for refused deliveries too.
        """
        published = self.gold.published().get(REPORT_TABLE)
        # one row per check
        before = {r.check: r.violations for r in self.spark.read.parquet(published).collect()} if published else {}
        apart = Warehouse(self.spark, f"{self.root}/deliveries/{uuid.uuid4().hex}", self.as_of, self.load_time)
        apart.load_bronze(feeds)
        apart.load_silver()
        paths = apart.build_gold()
        found = {r.check: r.violations for r in apart.quality_report().collect()}
        sound = all(n <= tolerance * before[check] for check, n in found.items() if check in before and not check.startswith("profile_"))
        if sound:
            self.gold.commit_manifest({**paths, REPORT_TABLE: apart.reports.current_path(REPORT_TABLE)})
            self.register_views()
        rows = [(check, n, before.get(check), sound) for check, n in found.items()]
        report = self.spark.createDataFrame(rows, "check STRING, violations BIGINT, published_violations BIGINT, published BOOLEAN")
        self.reports.append(report.withColumn("delivery", F.lit(apart.root)).coalesce(1), AUDIT_TABLE)
        return report

    def register_views(self) -> None:
        """Name the published gold tables in the current database (``dim_customers`` …).

        The views are permanent: every session that uses the same catalog can query them. All of them
        read the view ``gold_publication``, which one statement replaces, so SQL users always see
        tables of one publication.
        """
        tables = {name: (path, self.spark.read.parquet(path).schema) for name, path in self.gold.published().items() if name in GOLD_TABLES}
        if not tables:
            return
        branches = []
        for name, (path, schema) in tables.items():
            row = ", ".join(f"'{c}', `{c}`" for c in schema.fieldNames())
            rows = [f"named_struct({row}) AS {t}" if t == name else f"CAST(NULL AS {x.simpleString()}) AS {t}" for t, (_, x) in tables.items()]
            files = path.replace("`", "``")
            branches.append(f"SELECT '{name}' AS table_name, {', '.join(rows)} FROM parquet.`{files}`")
        self.spark.sql(f"CREATE OR REPLACE VIEW {PUBLICATION_VIEW} AS {' UNION ALL '.join(branches)}")
        for name, (_, schema) in tables.items():
            view = f"SELECT {', '.join(f'{name}.`{c}`' for c in schema.fieldNames())} FROM {PUBLICATION_VIEW} WHERE table_name = '{name}'"
            if not self._shows(name, view):
                self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {view}")

    def _shows(self, name: str, text: str) -> bool:
        """Whether a view of that name and text is there already."""
        if not self.spark.catalog.tableExists(name):
            return False
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'View Text'").first()
        return described is not None and described.data_type == text

    def published_sales(self) -> DataFrame:
        """Each published fact row with its customer and product, NULL where it has none."""
        fact, customers, products = (self.gold_table(t) for t in ("fact_sales", "dim_customers", "dim_products"))
        customers = customers.select(F.col("customer_key").alias("_ck"), "customer_id", "customer_number", "last_name", "country")
        products = products.select(F.col("product_key").alias("_pk"), "product_number", "category")
        rows = lookup(lookup(fact, customers, "customer_key", "_ck"), products, "product_key", "_pk")
        return rows.select(
            "order_number", "order_date", "sales_amount", "quantity", "customer_id", "customer_number", "last_name", "country", "product_number", "category"
        )

    def gold_table(self, name: str) -> DataFrame:
        return self.gold.read_published(name)

    # -- quality report -------------------------------------------------------

    def quality_report(self) -> DataFrame:
        """Violation counts of every check, computed in one job and stored as a table.

        Each count equals the row count of the same-named check. The checks of one table
        share one aggregation (see :func:`strata.plans.checks.violation_counts`), so each
        table is scanned once or twice instead of once per check.
        """
        s, g = self.silver_table, self.gold_table
        parts = C.violation_counts(
            s("crm_cust_info"), s("crm_prd_info"), self.bronze.read("crm_sales_details"),
            s("crm_sales_details"), s("erp_cust_az12"), s("erp_loc_a101"), s("erp_px_cat_g1v2"),
            g("dim_customers"), g("dim_products"), g("fact_sales"), self.as_of,
        )
        table_of = dict(QUALITY_CHECKS)
        order_of = {check: i for i, (check, _) in enumerate(QUALITY_CHECKS)}
        rows = None
        for part in parts:
            long = part.unpivot([], part.columns, "check", "violations").select(
                "check", F.col("violations").cast("bigint").alias("violations")
            )
            rows = long if rows is None else rows.unionByName(long)
        table_col = F.create_map(*[F.lit(x) for pair in table_of.items() for x in pair])[F.col("check")]
        order_col = F.create_map(*[F.lit(x) for pair in order_of.items() for x in pair])[F.col("check")]
        report = rows.select("check", table_col.alias("table_name"), "violations", order_col.alias("_order"))
        self.reports.write(report.coalesce(1).sortWithinPartitions("_order").drop("_order"), REPORT_TABLE)
        return self.reports.read(REPORT_TABLE)

    def refresh_reports(self) -> DataFrame:
        """Store the customer, product and sales-trend reports, all from one publication.

        Each report replaces its stored version once it is complete. Returns, per report, its rows,
        its total sales, and the sales that it leaves out for want of a key or date.
        """
        published = {name: self.spark.read.parquet(path) for name, path in self.gold.published().items()}
        fact, customers, products = (published[n] for n in ("fact_sales", "dim_customers", "dim_products"))
        reports = {
            "customer_behavior": (A.customer_behavior(fact, customers), "customer_key"),
            "product_performance": (A.product_performance(fact, products), "product_key"),
            "sales_trends": (A.sales_trends(fact), "order_date"),
        }
        amount = F.col("sales_amount").cast("bigint")
        left_out = fact.agg(*[F.coalesce(F.sum(F.when(F.col(c).isNull(), amount)), F.lit(0)).alias(n) for n, (_, c) in reports.items()]).first()
        rows = []
        for name, (report, _) in reports.items():
            stored = self.spark.read.parquet(self.reports.write(report, name))
            total = stored.agg(F.count(F.lit(1)), F.coalesce(F.sum("total_sales"), F.lit(0))).first()
            rows.append((name, total[0], total[1], left_out[name]))
        return self.spark.createDataFrame(rows, "report STRING, row_count BIGINT, total_sales BIGINT, left_out_sales BIGINT")

    def data_catalog(self) -> DataFrame:
        """Profile every column of the silver tables and the published star schema; store the catalog.

        SQL users find it under the name ``data_catalog``.
        """
        tables = [("silver", n, self.silver_table(n)) for n in SILVER] + [("gold", n, self.gold_table(n)) for n in GOLD_TABLES]
        profiles = [column_profiles(table, layer, name) for layer, name, table in tables]
        path = self.reports.write(reduce(DataFrame.unionByName, profiles).coalesce(1), CATALOG_TABLE)
        files = path.replace("`", "``")
        self.spark.sql(f"CREATE OR REPLACE VIEW {CATALOG_TABLE} AS SELECT * FROM parquet.`{files}`")
        return self.spark.read.parquet(path)

    # -- upkeep ---------------------------------------------------------------

    def erase_customers(self, requested: DataFrame) -> DataFrame:
        """Erase the customers whose ids the first column of ``requested`` holds from all layers.

        Their entries go from the bronze customers, demographics and locations, as do entries under the same
        customer number. Their sales lines stay without the customer id. Silver and gold are built anew from the rest,
        and the versions that this object wrote before are removed; versions of other runs, and
        rejected lines in quarantine, stay. Returns the rows of each table before and after.
        """
        # kept, since every table is compared with them
        ids = stored_copy(requested.select(F.col(requested.columns[0]).alias("_id")).where("_id IS NOT NULL").distinct(), "requested-ids")
        read, sales = self.bronze.read, "crm_sales_details"
        asked = lookup(read("crm_cust_info"), ids, "cst_id", "_id", "left_semi")
        numbers = stored_copy(asked.select(trim_spaces("cst_key").alias("_erased")).where("_erased != ''").distinct(), "erased-numbers")

        def without(rows: DataFrame, number: F.Column) -> DataFrame:
            return lookup(rows.withColumn("_number", trim_spaces(number)), numbers, "_number", "_erased", "left_anti").drop("_number")

        def sizes() -> dict[tuple[str, str], int]:
            tables = [("bronze", n, read(n)) for n in FEEDS] + [("silver", n, self.silver_table(n)) for n in FEEDS]
            return {(layer, n): df.count() for layer, n, df in tables + [("gold", n, self.gold_table(n)) for n in GOLD_TABLES]}

        before = sizes()
        cleared = {
            (layer, sales): lookup(table, ids, "sls_cust_id", "_id", "left_semi").count()
            for layer, table in (("bronze", read(sales)), ("silver", self.silver_table(sales)))
        }
        lines = lookup(read(sales), ids, "sls_cust_id", "_id")
        lines = lines.withColumn("sls_cust_id", F.when(F.col("_id").isNull(), F.col("sls_cust_id"))).drop("_id")
        # the customers come last: until then, a repeated call still finds their numbers
        remaining = {
            "erp_cust_az12": without(read("erp_cust_az12"), strip_prefix(trim_spaces("cid"))),
            "erp_loc_a101": without(read("erp_loc_a101"), strip_separators("cid")),
            sales: lines,
            "crm_cust_info": without(lookup(read("crm_cust_info"), ids, "cst_id", "_id", "left_anti"), F.col("cst_key")),
        }
        for name, rows in remaining.items():
            self.bronze.write(rows, name)
        self.load_silver()
        self.publish_gold()
        self.remove_unused()
        after = sizes()
        rows = [(*table, n, after[table], cleared.get(table, 0)) for table, n in before.items()]
        return self.spark.createDataFrame(rows, "layer STRING, table_name STRING, rows_before BIGINT, rows_after BIGINT, ids_cleared BIGINT")

    def remove_unused(self) -> dict[tuple[str, str], int]:
        """Remove replaced content that this object wrote, in all layers; bytes freed per bronze and silver table."""
        used = self.gold.published().values()
        for name in (*GOLD_TABLES, "_manifest"):
            self.gold.remove_unused(name, used)
        return {(layer, name): store.remove_unused(name) for layer, store in (("bronze", self.bronze), ("silver", self.silver)) for name in FEEDS}

    def maintain(self, file_bytes: int = FILE_BYTES) -> DataFrame:
        """Merge small files of the bronze and silver tables, then remove replaced content of this object.

        A table is merged if it has more than twice the files that it needs. Streams can resume
        afterwards, since the names of merged batches are kept, but none may write meanwhile. Customers with
        deliveries added to them are not merged: later deliveries are compared with those.
        """
        rows = []
        for layer, store in (("bronze", self.bronze), ("silver", self.silver)):
            for name in FEEDS:
                files, size = store.data_files(name)
                needed = max(1, math.ceil(size / file_bytes))
                if files > 2 * needed and not (name == "crm_cust_info" and store.part_paths(name)):
                    store.write(store.read(name).coalesce(needed), name, merged=store.part_names(name))
                rows.append((layer, name, files))
        freed = self.remove_unused()
        stores = {"bronze": (self.bronze, self.bronze.read), "silver": (self.silver, self.silver_table)}
        done = [(layer, n, stores[layer][1](n).count(), files, stores[layer][0].data_files(n)[0], freed[layer, n]) for layer, n, files in rows]
        return self.spark.createDataFrame(done, "layer STRING, table_name STRING, row_count BIGINT, files_before BIGINT, files_after BIGINT, bytes_freed BIGINT")

    # -- the whole refresh ----------------------------------------------------

    def _step_marker(self, run_id: str, step: str) -> str:
        return f"{self.root}/_runs/{run_id}/{step}.done"

    def refresh(self, feeds: Mapping[str, DataFrame], run_id: str | None = None) -> DataFrame:
        """Bronze, silver, gold, then the quality report; resumable by ``run_id``.

        Without a run id, every call is a new run that loads all feeds. With one, each finished step is recorded under the run id. Started again with the same id
        after a stop or failure, the refresh skips the finished steps; each table is
        replaced only once its new content is complete, so a stopped run leaves the
        previous tables readable and a resumed run ends as one uninterrupted run would.
        """
        actions = {
            "bronze": lambda: self.load_bronze(feeds),
            "silver": self.load_silver,
            "gold": self.publish_gold,
            "report": self.quality_report,
        }
        run_id = run_id or uuid.uuid4().hex
        for step in REFRESH_STEPS:
            marker = self._step_marker(run_id, step)
            if read_marker(self.spark, marker) is not None:
                continue
            actions[step]()
            write_marker(self.spark, marker, step)
        self.register_views()
        return self.reports.read(REPORT_TABLE)

    # -- customer extracts ----------------------------------------------------

    def ingest_customer_extract(self, lines: DataFrame) -> DataFrame:
        """Parse extract lines, quarantine rejected ones, append accepted ones to bronze.

        Returns the parsed lines. The accepted rows are added to the bronze customers together
        with their file and line number, in one write, so a line is loaded once even if a load
        stops halfway and is repeated. Quarantine keeps the rejected lines of all files.
        """
        parsed = parse_extract_lines(lines).select("file", "line_no", "line", "reason", *CUSTOMER_FIELDS, "rejected")
        parsed = self.spark.read.parquet(self.bronze.write(parsed, f"{EXTRACT_TABLE}_delivery"))
        line = ["file", "line_no"]

        def unknown(rows: DataFrame, name: str) -> DataFrame:
            loaded = self.bronze.part_paths(name)
            return rows.join(self.spark.read.parquet(*loaded).select(*line), line, "left_anti").select(*rows.columns) if loaded else rows

        accepted = unknown(accepted_rows(parsed), "crm_cust_info")
        declared = StructType([*BRONZE["crm_cust_info"].fields, *(parsed.schema[c] for c in line)])
        self.bronze.append(enforce_text_limits(accepted, declared, "crm_cust_info"), "crm_cust_info")
        self.bronze.append(unknown(quarantine_rows(parsed), QUARANTINE_TABLE), QUARANTINE_TABLE)
        return parsed.select("file", "line_no", *CUSTOMER_FIELDS, "rejected")

    def apply_customer_extract(self, lines: DataFrame, part: str | None = None) -> DataFrame:
        """Upsert extract lines into the stored silver customers; returns the table.

        Only the delivery itself is written: its accepted rows as changes to the customers, which
        are merged when the table is read, and its rejected lines to quarantine. Applying the
        same lines again leaves both tables with the same content; a named ``part`` is stored once.
        """
        # the parsed lines feed two writes; keep them instead of parsing twice
        parsed = parse_extract_lines(lines).persist()
        try:
            self.silver.append(quarantine_rows(parsed), QUARANTINE_TABLE, part)
            self.silver.append(cleanse_extract_rows(accepted_rows(parsed)), "crm_cust_info", part)
        finally:
            parsed.unpersist()
        return self.silver_table("crm_cust_info")

    def quarantine(self) -> DataFrame:
        """Lines that were rejected on their way into the silver customers, each once."""
        return self.silver.read(QUARANTINE_TABLE).dropDuplicates(["file", "line_no"])

    def replace_table(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Replace a stored table with ``df`` and return the stored content."""
        store = {"bronze": self.bronze, "silver": self.silver, "gold": self.gold, "reports": self.reports}[layer]
        return self.spark.read.parquet(store.write(df, name))


# ---------------------------------------------------------------------------
# SQL statements of the results (DuckDB)
# ---------------------------------------------------------------------------


def _count_union(rows: list[tuple[str, str]], label: str = "table_name", value: str = "row_count") -> str:
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS {label}, (SELECT count(*) FROM ({sql})) AS {value}" for name, sql in rows)


LOAD_BRONZE_SQL = _count_union([(name, f"SELECT * FROM {name}") for name in FEEDS])

LOAD_SILVER_SQL = _count_union(
    [("crm_cust_info", "SELECT DISTINCT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL")]
    + [(name, f"SELECT * FROM {name}") for name in FEEDS if name != "crm_cust_info"]
)

PUBLISH_GOLD_SQL = _count_union(
    [("dim_customers", G.DIM_CUSTOMERS_SQL), ("dim_products", G.DIM_PRODUCTS_SQL), ("fact_sales", G.FACT_SALES_SQL)]
)

QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{check}' AS \"check\", '{table}' AS table_name, "
    f"(SELECT count(*) FROM ({getattr(C, check.upper() + '_SQL')})) AS violations"
    for check, table in QUALITY_CHECKS
)

REFRESH_REPORTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS report, count(*) AS row_count, CAST(coalesce(sum(total_sales), 0) AS BIGINT) AS total_sales,
       (SELECT CAST(coalesce(sum(sales_amount), 0) AS BIGINT) FROM ({G.FACT_SALES_SQL}) WHERE {key} IS NULL) AS left_out_sales
FROM ({sql})"""
    for name, key, sql in (
        ("customer_behavior", "customer_key", A.CUSTOMER_BEHAVIOR_SQL), ("product_performance", "product_key", A.PRODUCT_PERFORMANCE_SQL),
        ("sales_trends", "order_date", A.SALES_TRENDS_SQL),
    )
)

FULL_REFRESH_SQL = "SELECT * FROM crm_sales_details"

TYPED_BRONZE_TABLES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' END AS data_type,
       CASE WHEN data_type = 'VARCHAR' THEN 50 END AS max_length, CAST(ordinal_position AS INTEGER) AS ordinal
FROM information_schema.columns WHERE table_name = '{name}'"""
    for name in FEEDS
)
