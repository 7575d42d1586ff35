"""Load raw snapshot exports into day-partitioned catalog tables, and check their fields first.

Exports are read under the declared schema of each snapshot, but only after
their own schema has been checked for every field the documents need, so a
missing field fails the load by name before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_docs.sources.snapshots import (
    REQUIRED_FIELDS,
    SCHEMAS,
    SNAPSHOT_NAMES,
    field_presence,
    open_snapshots,
    require_engine_fields,
    require_fields,
)
from catalog_docs.workspace import new_work_dir


def snapshot_schema_check(spark: SparkSession, source) -> DataFrame:
    """Presence and type of every required field in each snapshot, under the session's name resolution."""
    snaps = open_snapshots(spark, source).by_name()
    rows = []
    for name in SNAPSHOT_NAMES:
        for field, present, data_type in field_presence(snaps[name], REQUIRED_FIELDS[name]):
            rows.append((name, field, present, data_type))
    return spark.createDataFrame(rows, "source string, field string, present boolean, data_type string")


def _export_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def ingest_snapshots(spark: SparkSession, source: str, output_root: str | None = None) -> DataFrame:
    """Write each raw export under ``source`` as a table partitioned by ``p_day``; summarise what was written.

    Fails naming the field, before writing anything, when an export lacks a
    required field.  The tables are new: a folder that already exists under
    ``output_root`` is never replaced.  Returns one row per (snapshot, day): rows written,
    distinct ids and rows that repeat another row.  Rows of one id, day and load time are
    copies, so only these fields are read back.
    """
    raw = {name: spark.read.parquet(_export_path(source, name)) for name in SNAPSHOT_NAMES}
    for name, df in raw.items():
        require_fields(df, name)
        require_engine_fields(df, name)
    root = (output_root or new_work_dir(spark, "catalog_tables")).rstrip("/")
    for name in SNAPSHOT_NAMES:
        typed = spark.read.schema(SCHEMAS[name]).parquet(_export_path(source, name))
        typed.hint("rebalance", "p_day").write.mode("errorifexists").partitionBy("p_day").parquet(f"{root}/{name}")
    parts = []
    for name in SNAPSHOT_NAMES:
        written = spark.read.schema(SCHEMAS[name]).parquet(f"{root}/{name}")
        whole = written.groupBy("p_day", "gdid", "etl_time").agg(F.count(F.lit(1)).alias("_n"))
        summary = whole.groupBy("p_day").agg(
            F.sum("_n").alias("rows"),
            F.count_distinct("gdid").alias("distinct_gdids"),
            (F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows"),
        )
        parts.append(summary.select(F.lit(name).alias("source"), "p_day", "rows", "distinct_gdids", "repeated_rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
