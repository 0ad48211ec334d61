"""strata: a layered sales warehouse built on Spark DataFrames.

Raw CRM and ERP extracts are loaded into typed bronze tables, cleaned into silver
tables, combined into a star schema (gold) and checked by data-quality queries.
Every step is a DataFrame -> DataFrame function, so Catalyst plans the whole chain
and the work scales out with the cluster.

Sub-packages:

* ``strata.functions`` - column-level cleansing rules (decoding, trimming, dates, repairs).
* ``strata.operators`` - reusable DataFrame operators (top-1 per key, version end dates,
  dense surrogate keys, size-checked lookups, quality checks).
* ``strata.sources`` - declared schemas, strict feed readers, versioned table storage and
  the customer extract parser.
* ``strata.plans`` - the silver and gold builds, checks, reports and warehouse loads.
* ``strata.streaming`` - Structured Streaming versions of the sales and extract loads.
* ``strata.jobs`` - one function per named job, taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
