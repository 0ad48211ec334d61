"""A catalog of stored tables: what each column holds, from one pass over each table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampNTZType, TimestampType

from strata.sources.schemas import type_name

#: Binary logarithm of the size of the sketch that counts distinct values, for an error of about 0.7 %.
SKETCH_BITS = 14


def _as_text(value: Column, field: StructField) -> Column:
    if isinstance(field.dataType, (TimestampType, TimestampNTZType)):
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss")
    return value.cast("string")


def column_profiles(table: DataFrame, layer: str, name: str) -> DataFrame:
    """One row per column: type, rows, NULLs, estimated distinct values, smallest and largest value.

    Everything comes from one aggregation, which reads the table once. The sketches of all tasks merge.
    """
    fields = table.schema.fields
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        distinct = F.hll_sketch_estimate(F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), F.lit(SKETCH_BITS)))
        aggs += [F.count(c).alias(f"n{i}"), distinct.alias(f"d{i}"), F.min(c).alias(f"a{i}"), F.max(c).alias(f"z{i}")]
    rows = [
        F.struct(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("ordinal"),
            F.lit(type_name(f.dataType)).alias("data_type"), F.col("rows").alias("row_count"), (F.col("rows") - F.col(f"n{i}")).alias("null_count"),
            F.coalesce(f"d{i}", F.lit(0)).cast("double").alias("distinct_values"), _as_text(F.col(f"a{i}"), f).alias("min_value"), _as_text(F.col(f"z{i}"), f).alias("max_value"),
        )
        for i, f in enumerate(fields)
    ]
    return table.agg(*aggs).select(F.inline(F.array(*rows)))
