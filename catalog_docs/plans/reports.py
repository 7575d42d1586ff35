"""Catalog reports: sizes, owners, rankings, profiles and coverage.

Reports that count tables use one representing row per table and day (the
latest loaded), so repeats and corrections do not double-count.  Space is
``total_size`` for ``hive`` tables and ``data_length`` for ``mysql`` tables;
other engines and negative sizes have no known space.  Top-k reports order
globally with a bounded ``limit`` (Spark keeps k rows per partition), then
number the k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalog_docs.functions.days import previous_day
from catalog_docs.functions.engine import HIVE, MYSQL
from catalog_docs.functions.text import NULL_TEXT, text_of, trim_white_space
from catalog_docs.operators.latest import representing_tables
from catalog_docs.plans.detail import day_snapshots, resolve_day
from catalog_docs.sources.snapshots import open_snapshots

def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def daily_catalog_summary(spark: SparkSession, source) -> DataFrame:
    """Rows and distinct resources per day, kind and stated engine, over all days."""
    snaps = open_snapshots(spark, source)
    parts = []
    for kind, df in (("db", snaps.db), ("table", snaps.table), ("column", snaps.column)):
        parts.append(
            df.groupBy("p_day", F.coalesce(F.col("db_engine"), F.lit(NULL_TEXT)).alias("engine"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("gdid").alias("distinct_gdids"))
            .select("p_day", F.lit(kind).alias("resource_type"), "engine", "rows", "distinct_gdids")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def storage_by_database(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """Space used by the day's tables per database name, each table counted once."""
    snaps, _ = day_snapshots(spark, source, day)
    rep = representing_tables(snaps.table, "db_name")
    return rep.groupBy("db_name").agg(
        F.count(F.lit(1)).alias("tables"),
        F.count("space").alias("sized_tables"),
        F.sum("space").alias("bytes"),
    )


def top_tables_by_space(spark: SparkSession, source, k: int = 100, day: str | None = None) -> DataFrame:
    """The ``k`` largest tables of the day by space used, ties by id."""
    snaps, _ = day_snapshots(spark, source, day)
    sized = representing_tables(snaps.table, "table_name", "db_name").where(F.col("space").isNotNull())
    ranked = _ranked(sized.select("gdid", "table_name", "db_name", "space"), [F.col("space").desc(), F.col("gdid")], k)
    return ranked.select(F.col("rank").cast("int"), "gdid", "table_name", "db_name", "space")


def table_growth(spark: SparkSession, source, k: int = 50, day: str | None = None) -> DataFrame:
    """The ``k`` tables whose space grew most from the previous calendar day."""
    snaps = open_snapshots(spark, source).checked()
    day = resolve_day(snaps, day)
    before_day = previous_day(day)
    tables = snaps.table.where(F.col("p_day").isin(before_day, day))
    rep = representing_tables(tables).where(F.col("space").isNotNull())
    before = rep.where(F.col("p_day") == before_day).select("gdid", F.col("space").alias("space_before"))
    after = rep.where(F.col("p_day") == day).select("gdid", F.col("space").alias("space_after"))
    both = before.join(after, "gdid").withColumn("growth", F.col("space_after") - F.col("space_before"))
    ranked = _ranked(both, [F.col("growth").desc(), F.col("gdid")], k)
    return ranked.select(F.col("rank").cast("int"), "gdid", "space_before", "space_after", "growth")


def owner_summary(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """Databases, tables and table space per owner on the day."""
    snaps, _ = day_snapshots(spark, source, day)
    dbs = snaps.db.groupBy("owner_name").agg(F.count_distinct("gdid").alias("databases"))
    tabs = representing_tables(snaps.table, "owner_name").groupBy("owner_name").agg(
        F.count(F.lit(1)).alias("tables"), F.sum("space").alias("bytes")
    )
    zero = F.lit(0).cast("bigint")
    stacked = dbs.select("owner_name", "databases", zero.alias("tables"), F.lit(None).cast("bigint").alias("bytes")).unionByName(
        tabs.select("owner_name", zero.alias("databases"), "tables", "bytes")
    )
    return stacked.groupBy("owner_name").agg(
        F.sum("databases").alias("databases"), F.sum("tables").alias("tables"), F.sum("bytes").alias("bytes")
    )


def partition_key_usage(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """Partition column names of the day and how many tables use each."""
    snaps, _ = day_snapshots(spark, source, day)
    cols = snaps.column
    parts = cols.where(text_of(cols, "is_partition_column") == F.lit("1"))
    # A struct is never null, so a null table key counts as one value.
    return parts.groupBy("column_name").agg(
        F.count_distinct(F.struct("table_gdid")).alias("tables"),
        F.count(F.lit(1)).alias("column_rows"),
    )


def base_type(column_type: F.Column) -> F.Column:
    """Declared type folded to its base: trimmed, lower-cased, cut before ``(`` or ``<``."""
    folded = F.lower(trim_white_space(column_type))
    return F.regexp_extract(folded, r"^([^(<]*)", 1)


def column_type_profile(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """Column rows and distinct columns per engine and base type on the day."""
    snaps, _ = day_snapshots(spark, source, day)
    cols = snaps.column
    return cols.groupBy(F.col("db_engine").alias("engine"), base_type(F.col("column_type")).alias("base_type")).agg(
        F.count(F.lit(1)).alias("column_rows"), F.count_distinct("gdid").alias("distinct_columns")
    )


def widest_tables(spark: SparkSession, source, k: int = 20, day: str | None = None) -> DataFrame:
    """The ``k`` table keys with the most column rows on the day, and their share of all rows."""
    snaps, _ = day_snapshots(spark, source, day)
    cols = snaps.column
    per_key = cols.groupBy(text_of(cols, "table_gdid").alias("table_key")).agg(
        F.count(F.lit(1)).alias("column_rows"), F.count_distinct("gdid").alias("distinct_columns")
    )
    # The day's row count is one number; it scales the k ranked rows.
    total = cols.count()
    ranked = _ranked(per_key, [F.col("column_rows").desc(), F.col("table_key")], k)
    return ranked.select(
        F.col("rank").cast("int"), "table_key", "column_rows", "distinct_columns",
        (F.col("column_rows") / F.lit(max(total, 1))).cast("double").alias("share"),
    )


def stale_tables(spark: SparkSession, source, min_idle_days: int = 365, day: str | None = None) -> DataFrame:
    """Tables of the day whose last change is at least ``min_idle_days`` before the day began."""
    snaps, day = day_snapshots(spark, source, day)
    rep = representing_tables(snaps.table, "table_name", "owner_name", "create_time", "update_time")
    start = F.lit(day).cast("date").cast("timestamp_ntz")
    last_change = F.coalesce(F.col("update_time"), F.col("create_time")).cast("timestamp_ntz")
    cutoff = F.date_sub(F.lit(day).cast("date"), min_idle_days).cast("timestamp_ntz")
    stale = rep.select("gdid", "table_name", "owner_name", last_change.alias("last_change")).where(
        F.col("last_change").isNotNull() & (F.col("last_change") < cutoff)
    )
    idle = F.expr("timestampdiff(DAY, last_change, _start)")
    return stale.withColumn("_start", start).select(
        "gdid", "table_name", "owner_name", "last_change", idle.cast("int").alias("idle_days")
    )


def comment_coverage(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """Share of rows with a filled comment per kind and database name on the day."""
    snaps, _ = day_snapshots(spark, source, day)
    parts = []
    for kind, df, comment in (("db", snaps.db, "db_comment"), ("table", snaps.table, "table_comment"),
                              ("column", snaps.column, "column_comment")):
        filled = F.col(comment).isNotNull() & (trim_white_space(F.col(comment)) != F.lit(""))
        parts.append(df.groupBy("db_name").agg(
            F.count(F.lit(1)).alias("rows"), F.count(F.when(filled, F.lit(1))).alias("documented")
        ).select(F.lit(kind).alias("resource_type"), "db_name", "rows", "documented"))
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return stacked.withColumn("share", F.col("documented") / F.col("rows"))


def approx_distinct_column_names(spark: SparkSession, source, day: str | None = None,
                                 relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct column names per engine on the day (HyperLogLog++ sketch), with exact row counts."""
    snaps, _ = day_snapshots(spark, source, day)
    return snaps.column.groupBy(F.col("db_engine").alias("engine")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("column_name", relative_error).cast("double").alias("estimate"),
    )


QUANTILES = (0.5, 0.9, 0.99)


def approx_space_quantiles(spark: SparkSession, source, day: str | None = None, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile table space per engine (Hive and MySQL) on the day.

    ``percentile_approx`` keeps a bounded sketch per engine, so the result
    stays within ``1/accuracy`` of the exact rank however many tables there are.
    """
    snaps, _ = day_snapshots(spark, source, day)
    sized = representing_tables(snaps.table).where(F.col("space").isNotNull() & F.col("db_engine").isin(HIVE, MYSQL))
    per_engine = sized.groupBy(F.col("db_engine").alias("engine")).agg(
        F.count(F.lit(1)).alias("n_tables"),
        F.percentile_approx("space", list(QUANTILES), accuracy).alias("_values"),
    )
    zipped = per_engine.select(
        "engine", "n_tables",
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("_values").alias("value"))).alias("_p"),
    )
    return zipped.select("engine", F.col("_p")["q"].cast("double").alias("q"), "n_tables", F.col("_p")["value"].cast("bigint").alias("value"))
