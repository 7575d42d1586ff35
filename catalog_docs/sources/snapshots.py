"""Daily catalog snapshots: names, declared schemas, required fields, day filters.

A snapshot holds one row per resource per day it exists, keyed by the text day
``p_day``.  Rows are not cleaned: they repeat, a resource can have two
versions on one day (told apart by ``etl_time``), and any field but ``gdid``,
``p_day`` and ``etl_time`` can be null.

Snapshots are read as DataFrames and filtered by ``p_day`` before anything
else, so the predicate reaches the scan (partition pruning on a table
partitioned by day, row-group pruning on plain Parquet).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_docs.workspace import path_exists

# Snapshot names; they also label rows in the audits that cover all three.
DB = "meta_db"
TABLE = "meta_table"
COLUMN = "meta_column"
REGISTRY = "detail_partition_registry"
LINEAGE = "meta_lineage"
SNAPSHOT_NAMES = (DB, TABLE, COLUMN)

# Fields the detail documents read from each snapshot.
REQUIRED_FIELDS: dict[str, tuple[str, ...]] = {
    DB: (
        "gdid", "gdid_md5", "db_name", "category", "db_engine", "status", "db_level",
        "db_comment", "owner_name", "table_number", "p_day",
    ),
    TABLE: (
        "gdid", "gdid_md5", "table_name", "category", "db_engine", "total_size", "data_length",
        "db_name", "status", "table_comment", "owner_name", "create_time", "update_time",
        "table_cols", "p_day",
    ),
    COLUMN: (
        "gdid", "gdid_md5", "table_gdid", "column_name", "column_comment", "column_type",
        "is_partition_column", "db_engine", "column_index", "ordinal_position", "category",
        "db_name", "table_name", "p_day",
    ),
}

# Position fields are read only by rows of their own engine, so a snapshot of
# one engine may lack the other engine's field.
ENGINE_ONLY_FIELDS: dict[str, dict[str, str]] = {COLUMN: {"column_index": "hive", "ordinal_position": "mysql"}}

# Declared types of the snapshot exports.
SCHEMAS: dict[str, T.StructType] = {
    DB: T.StructType([
        T.StructField("gdid", T.StringType()),
        T.StructField("gdid_md5", T.StringType()),
        T.StructField("db_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("db_engine", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("db_level", T.IntegerType()),
        T.StructField("db_comment", T.StringType()),
        T.StructField("owner_name", T.StringType()),
        T.StructField("table_number", T.IntegerType()),
        T.StructField("p_day", T.StringType()),
        T.StructField("etl_time", T.TimestampNTZType()),
    ]),
    TABLE: T.StructType([
        T.StructField("gdid", T.StringType()),
        T.StructField("gdid_md5", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("db_engine", T.StringType()),
        T.StructField("total_size", T.LongType()),
        T.StructField("data_length", T.LongType()),
        T.StructField("db_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("table_comment", T.StringType()),
        T.StructField("owner_name", T.StringType()),
        T.StructField("create_time", T.TimestampNTZType()),
        T.StructField("update_time", T.TimestampNTZType()),
        T.StructField("table_cols", T.LongType()),
        T.StructField("p_day", T.StringType()),
        T.StructField("etl_time", T.TimestampNTZType()),
    ]),
    COLUMN: T.StructType([
        T.StructField("gdid", T.StringType()),
        T.StructField("gdid_md5", T.StringType()),
        T.StructField("table_gdid", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("column_comment", T.StringType()),
        T.StructField("column_type", T.StringType()),
        T.StructField("is_partition_column", T.IntegerType()),
        T.StructField("db_engine", T.StringType()),
        T.StructField("column_index", T.IntegerType()),
        T.StructField("ordinal_position", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("db_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("p_day", T.StringType()),
        T.StructField("etl_time", T.TimestampNTZType()),
    ]),
    REGISTRY: T.StructType([
        T.StructField("p_day", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("registered_at", T.TimestampNTZType()),
    ]),
}


class MissingFieldError(ValueError):
    """A snapshot lacks a field the documents need; raised before any work or write."""


def _case_sensitive(spark: SparkSession) -> bool:
    return str(spark.conf.get("spark.sql.caseSensitive", "false")).lower() == "true"


def _resolve(df: DataFrame, name: str, case_sensitive: bool) -> str | None:
    for field in df.schema.fields:
        if field.name == name or (not case_sensitive and field.name.lower() == name.lower()):
            return field.name
    return None


def field_presence(df: DataFrame, fields: Iterable[str]) -> list[tuple[str, bool, str | None]]:
    """For each field: whether ``df`` has it under the session's name resolution, and its type."""
    sensitive = _case_sensitive(df.sparkSession)
    out = []
    for name in fields:
        actual = _resolve(df, name, sensitive)
        out.append((name, actual is not None, df.schema[actual].dataType.simpleString() if actual else None))
    return out


def require_fields(df: DataFrame, source: str, fields: Iterable[str] | None = None,
                   optional: Iterable[str] | None = None) -> DataFrame:
    """Check that ``df`` carries the required fields of ``source`` and project them.

    Fields are looked up with the session's name resolution and renamed to
    their canonical spelling; ``etl_time`` is kept when present.  Missing
    optional fields are simply left out.  Raises ``MissingFieldError`` naming
    every missing required field.
    """
    fields = tuple(REQUIRED_FIELDS[source] if fields is None else fields)
    optional = set(ENGINE_ONLY_FIELDS.get(source, ()) if optional is None else optional)
    sensitive = _case_sensitive(df.sparkSession)
    resolved = {name: _resolve(df, name, sensitive) for name in fields}
    missing = [name for name, actual in resolved.items() if actual is None and name not in optional]
    if missing:
        raise MissingFieldError(f"{source} lacks required field(s): {', '.join(missing)}")
    cols = [F.col(actual).alias(name) for name, actual in resolved.items() if actual is not None]
    etl = _resolve(df, "etl_time", sensitive)
    if etl is not None and "etl_time" not in fields:
        cols.append(F.col(etl).alias("etl_time"))
    return df.select(cols)


def require_engine_fields(df: DataFrame, source: str) -> None:
    """Fail if ``df`` lacks a field that one engine needs and has rows of that engine.

    Rows are read only where such a field is absent.
    """
    for name, engine in ENGINE_ONLY_FIELDS.get(source, {}).items():
        if _resolve(df, name, _case_sensitive(df.sparkSession)) is None and not df.where(F.col("db_engine") == engine).isEmpty():
            raise MissingFieldError(f"{source} lacks field {name}, which its {engine} rows need")


def day_filter(day: str | None = None, first: str | None = None, last: str | None = None) -> Column:
    """Predicate on ``p_day`` for one day or an inclusive day range."""
    if day is not None:
        return F.col("p_day") == F.lit(day)
    cond = F.col("p_day").isNotNull()
    if first is not None:
        cond = cond & (F.col("p_day") >= F.lit(first))
    if last is not None:
        cond = cond & (F.col("p_day") <= F.lit(last))
    return cond


@dataclass(frozen=True)
class Snapshots:
    """The three catalog snapshots (and optionally the partition registry and table lineage) as DataFrames."""

    db: DataFrame
    table: DataFrame
    column: DataFrame
    registry: DataFrame | None = None
    lineage: DataFrame | None = None

    def by_name(self) -> dict[str, DataFrame]:
        return {DB: self.db, TABLE: self.table, COLUMN: self.column}

    def where(self, cond: Column) -> Snapshots:
        """Apply the same row predicate to the three snapshots."""
        return replace(self, db=self.db.where(cond), table=self.table.where(cond), column=self.column.where(cond))

    def on_day(self, day: str) -> Snapshots:
        return self.where(day_filter(day))

    def between(self, first: str | None, last: str | None) -> Snapshots:
        return self.where(day_filter(first=first, last=last))

    def checked(self) -> Snapshots:
        """Project each snapshot to its required fields, failing fast on a missing one."""
        return replace(
            self,
            db=require_fields(self.db, DB),
            table=require_fields(self.table, TABLE),
            column=require_fields(self.column, COLUMN),
        )


def holds_ingested_tables(spark: SparkSession, root: str) -> bool:
    """Whether ``root`` holds day-partitioned tables written by the ingest job instead of exported files."""
    folder = f"{root.rstrip('/')}/{DB}"
    return path_exists(spark, folder) and not path_exists(spark, f"{folder}.parquet")


def read_snapshot(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read snapshot ``name`` stored as Parquet at ``root/name.parquet``, or as an ingested table at ``root/name``."""
    path = f"{root.rstrip('/')}/{name}"
    if not path_exists(spark, f"{path}.parquet") and path_exists(spark, path):
        return spark.read.schema(schema or SCHEMAS[name]).parquet(path)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{path}.parquet")


def _with_text_day(df: DataFrame) -> DataFrame:
    """``df`` with ``p_day`` as text, also where Spark took partition folders for dates."""
    return df.withColumn("p_day", F.col("p_day").cast("string")) if dict(df.dtypes).get("p_day") == "date" else df


def open_snapshots(spark: SparkSession, source, with_registry: bool = False, with_lineage: bool = False) -> Snapshots:
    """Snapshots from a ``Snapshots`` object, a Parquet folder, or a mapping of snapshot name to
    DataFrame or catalog table name."""
    if isinstance(source, Snapshots):
        return source
    if isinstance(source, Mapping):
        def frame(name):
            value = source.get(name)
            found = spark.table(value) if isinstance(value, str) else value
            return None if found is None else _with_text_day(found)

        return Snapshots(frame(DB), frame(TABLE), frame(COLUMN), frame(REGISTRY), frame(LINEAGE))
    root = str(source)
    registry = read_snapshot(spark, root, REGISTRY) if with_registry else None
    return Snapshots(
        read_snapshot(spark, root, DB),
        read_snapshot(spark, root, TABLE),
        read_snapshot(spark, root, COLUMN),
        registry,
        read_snapshot(spark, root, LINEAGE) if with_lineage else None,
    )


def snapshot_days(snaps: Snapshots) -> DataFrame:
    """Distinct ``p_day`` values present in any of the three snapshots (one column, ``p_day``)."""
    days = [df.select("p_day").distinct() for df in (snaps.db, snaps.table, snaps.column)]
    return days[0].union(days[1]).union(days[2]).distinct()


def latest_day(snaps: Snapshots) -> str | None:
    """The most recent snapshot day present in any snapshot, or ``None`` when all are empty.

    A partial ``max`` per task over the ``p_day`` column alone: one scalar
    comes back, resolved once so every scan, row and path of a run agrees.
    """
    days = snaps.db.select("p_day").union(snaps.table.select("p_day")).union(snaps.column.select("p_day"))
    row = days.agg(F.max("p_day").alias("d")).first()
    return row["d"] if row else None


def _scan(spark: SparkSession, source, name: str, day: str) -> DataFrame:
    if isinstance(source, DataFrame):
        df = source
    elif isinstance(source, str) and "/" not in source and spark.catalog.tableExists(source):
        df = spark.table(source)
    else:
        df = read_snapshot(spark, str(source), name)
    return require_fields(df, name).where(day_filter(day))


def scan_db_snapshot(spark: SparkSession, source, day: str) -> DataFrame:
    """One day of the database snapshot, from a DataFrame, a catalog table or a Parquet folder."""
    return _scan(spark, source, DB, day)


def scan_table_snapshot(spark: SparkSession, source, day: str) -> DataFrame:
    """One day of the table snapshot, from a DataFrame, a catalog table or a Parquet folder."""
    return _scan(spark, source, TABLE, day)


def scan_column_snapshot(spark: SparkSession, source, day: str) -> DataFrame:
    """One day of the column snapshot, from a DataFrame, a catalog table or a Parquet folder."""
    return _scan(spark, source, COLUMN, day)
