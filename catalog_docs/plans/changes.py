"""How the catalog changes over days: diffs, validity histories, a merged index, clean snapshots.

A resource's *content* on a day is the set of its distinct snapshot rows
with ``p_day`` and ``etl_time`` ignored, so exact repeats and reloads of an
unchanged row are not changes.  Comparisons group whole rows first (which
collapses repeats map-side) and then group per resource, so no resource's
rows are ever gathered into one list except in ``resource_history``, which
gathers the digests of a resource's rows on one day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalog_docs.functions.days import previous_day, publish_time, validate_day, wall_clock
from catalog_docs.functions.text import text_of
from catalog_docs.operators.documents import column_documents, db_documents, table_documents
from catalog_docs.operators.latest import latest_rows
from catalog_docs.operators.nesting import attach_columns, column_descriptors, lists_for_tables
from catalog_docs.plans.detail import detail_rows, resolve_day, union_resources
from catalog_docs.sources.snapshots import Snapshots, open_snapshots
from catalog_docs.workspace import new_work_dir, newest_version, next_version

IGNORED = ("p_day", "etl_time")


def _content_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in IGNORED]


def _change(has_new, has_old, same) -> F.Column:
    return (
        F.when(has_new & ~has_old, F.lit("added"))
        .when(has_old & ~has_new, F.lit("removed"))
        .when(~same, F.lit("changed"))
    )


def content_changes(df: DataFrame, old_day: str, new_day: str, key: str = "gdid") -> DataFrame:
    """Keys whose content differs between two days: ``key`` and ``change``."""
    cols = _content_columns(df)
    two = df.where(F.col("p_day").isin(old_day, new_day))
    per_row = two.groupBy(*cols).agg(
        F.max(F.col("p_day") == new_day).alias("_on_new"),
        F.max(F.col("p_day") == old_day).alias("_on_old"),
    )
    per_key = per_row.groupBy(key).agg(
        F.max("_on_new").alias("_has_new"),
        F.max("_on_old").alias("_has_old"),
        F.min(F.col("_on_new") == F.col("_on_old")).alias("_same"),
    )
    return per_key.select(key, _change(F.col("_has_new"), F.col("_has_old"), F.col("_same")).alias("change")).where(
        F.col("change").isNotNull()
    )


def snapshot_diff(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """Resources added, removed or changed on ``day`` against the calendar day before."""
    snaps = open_snapshots(spark, source)
    day = resolve_day(snaps, day)
    before = previous_day(day)
    parts = [
        content_changes(df, before, day).select(F.lit(name).alias("source"), "gdid", "change")
        for name, df in snaps.by_name().items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def validity_runs(df: DataFrame) -> DataFrame:
    """Runs of consecutive days with identical content per ``gdid``: from, to, version.

    Rows are compared by digest, so only ids, days and digests are shuffled,
    and once: every later step keeps the partitioning by ``gdid``.
    """
    # Values become text first, as JSON timestamps would lose their microseconds.
    row = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in _content_columns(df)]))
    digests = df.select("gdid", "p_day", F.sha2(row, 256).alias("_digest")).repartition("gdid")
    daily = digests.groupBy("gdid", "p_day").agg(F.sort_array(F.collect_set("_digest")).alias("_content"))
    w = Window.partitionBy("gdid").orderBy("p_day")
    day = F.expr("try_cast(p_day AS DATE)")
    prev_day = F.lag(day).over(w)
    prev_content = F.lag("_content").over(w)
    starts = (
        prev_day.isNull() | day.isNull() | (F.date_add(prev_day, 1) != day) | (prev_content != F.col("_content"))
    )
    runs = daily.select("gdid", "p_day", F.sum(starts.cast("int")).over(w).alias("version"))
    return runs.groupBy("gdid", "version").agg(
        F.min("p_day").alias("valid_from"), F.max("p_day").alias("valid_to")
    )


def resource_history(spark: SparkSession, source) -> DataFrame:
    """Validity history of every resource across all snapshot days."""
    snaps = open_snapshots(spark, source)
    parts = [
        validity_runs(df).select(
            F.lit(name).alias("source"), "gdid", "valid_from", "valid_to", F.col("version").cast("int")
        )
        for name, df in snaps.by_name().items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def document_changes(detail: DataFrame, old_day: str, new_day: str) -> DataFrame:
    """Resources whose multiset of documents differs between two days of detail rows."""
    per_doc = detail.groupBy("resource_type", "gdid", "json_detail").agg(
        F.count(F.when(F.col("p_day") == new_day, F.lit(1))).alias("_n_new"),
        F.count(F.when(F.col("p_day") == old_day, F.lit(1))).alias("_n_old"),
    )
    per_key = per_doc.groupBy("resource_type", "gdid").agg(
        F.max(F.col("_n_new") > 0).alias("_has_new"),
        F.max(F.col("_n_old") > 0).alias("_has_old"),
        F.min(F.col("_n_new") == F.col("_n_old")).alias("_same"),
    )
    change = _change(F.col("_has_new"), F.col("_has_old"), F.col("_same"))
    return per_key.select("resource_type", "gdid", change.alias("change")).where(F.col("change").isNotNull())


def detail_day_diff(spark: SparkSession, source, old_day: str | None = None, new_day: str | None = None) -> DataFrame:
    """Resources whose published documents appeared, disappeared or changed between two days.

    Defaults: the latest snapshot day against the calendar day before it.
    Documents are generated with a fixed key order, so equal text means
    equal JSON.
    """
    snaps = open_snapshots(spark, source).checked()
    new_day = resolve_day(snaps, new_day)
    old_day = validate_day(old_day) if old_day is not None else previous_day(new_day)
    both = snaps.where(F.col("p_day").isin(old_day, new_day))
    return document_changes(detail_rows(both), old_day, new_day)


def late_document_changes(spark: SparkSession, source, day: str | None = None, delay_hours: float = 6) -> DataFrame:
    """Resources of ``day`` whose document changed because of rows loaded after the scheduled publish.

    Compares the documents built from the rows loaded by the publish time
    (midnight after the day plus ``delay_hours``) with those built from all
    rows of the day: ``added`` resources arrived late, ``changed`` ones got
    late corrections, repeats, or late columns in their lists.
    """
    snaps = open_snapshots(spark, source).checked()
    day = resolve_day(snaps, day)
    checked = snaps.on_day(day)
    cutoff = wall_clock(publish_time(day, delay_hours))
    on_time = detail_rows(checked.where(F.col("etl_time") <= cutoff)).withColumn("p_day", F.lit("published"))
    now = detail_rows(checked).withColumn("p_day", F.lit("current"))
    return document_changes(on_time.unionByName(now), "published", "current")


def _latest_on(df: DataFrame, day: str) -> DataFrame:
    return latest_rows(df.where(F.col("p_day") == F.lit(day)))


def _field_changes(df: DataFrame, old_day: str, new_day: str, field: str, carried: tuple[str, ...]) -> DataFrame:
    """Resources present on both days whose latest-loaded row changed ``field`` (nulls compared as values)."""
    before = _latest_on(df, old_day).select("gdid", F.col(field).alias(f"{field}_before"))
    after = _latest_on(df, new_day).select("gdid", *carried, F.col(field).alias(f"{field}_after"))
    both = after.join(before, "gdid")
    return both.where(~F.col(f"{field}_before").eqNullSafe(F.col(f"{field}_after")))


def column_comment_changes(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """Columns whose comment changed from the calendar day before ``day``, for documentation review."""
    snaps = open_snapshots(spark, source).checked()
    day = resolve_day(snaps, day)
    changed = _field_changes(snaps.column, previous_day(day), day, "column_comment", ("table_gdid", "column_name"))
    return changed.select("gdid", "table_gdid", "column_name",
                          F.col("column_comment_before").alias("comment_before"),
                          F.col("column_comment_after").alias("comment_after"))


def column_type_changes(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """Columns whose declared type changed from the calendar day before ``day`` (schema drift)."""
    snaps = open_snapshots(spark, source).checked()
    day = resolve_day(snaps, day)
    changed = _field_changes(snaps.column, previous_day(day), day, "column_type", ("table_gdid", "column_name"))
    return changed.select("gdid", "table_gdid", "column_name",
                          F.col("column_type_before").alias("type_before"),
                          F.col("column_type_after").alias("type_after"))


def owner_transfers(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """Tables whose owner changed from the calendar day before ``day``."""
    snaps = open_snapshots(spark, source).checked()
    day = resolve_day(snaps, day)
    return _field_changes(snaps.table, previous_day(day), day, "owner_name", ("table_name",)).select(
        "gdid", "table_name", "owner_name_before", "owner_name_after"
    )


INDEX_COLUMNS = ("resource_type", "gdid", "gdid_md5", "resource_name", "category", "json_detail", "last_seen")
_DOC_FIELDS = ("gdid_md5", "resource_name", "category", "json_detail")


def merge_days(index: DataFrame, detail: DataFrame) -> DataFrame:
    """Merge detail rows (with ``p_day`` and ``etl_time``) of one or more days into a current-state index.

    Per resource the newest day wins, and within that day the latest-loaded
    row; resources without rows are kept.  Because the newest day wins,
    merging several days at once gives the same index as merging them one
    by one in ascending order, and merging a day again, or an older day
    later, changes nothing.
    """
    winners = detail.groupBy("resource_type", "gdid").agg(
        F.max_by(F.struct(*_DOC_FIELDS, F.col("p_day").alias("last_seen")), F.struct("p_day", "etl_time")).alias("_w")
    ).select("resource_type", "gdid", *[F.col("_w")[c].alias(c) for c in (*_DOC_FIELDS, "last_seen")])
    return _merged(index, winners)


def _merged(index: DataFrame, winners: DataFrame) -> DataFrame:
    """``index`` with ``winners``, one row for each resource, where they are as new or newer."""
    cur = index.alias("cur")
    new = winners.alias("new")
    same_key = (F.col("cur.resource_type") == F.col("new.resource_type")) & (F.col("cur.gdid") == F.col("new.gdid"))
    joined = cur.join(new, same_key, "full")
    take_new = F.col("new.last_seen").isNotNull() & (
        F.col("cur.last_seen").isNull() | (F.col("cur.last_seen") <= F.col("new.last_seen"))
    )
    return joined.select(*[F.when(take_new, F.col(f"new.{c}")).otherwise(F.col(f"cur.{c}")).alias(c) for c in INDEX_COLUMNS])


def newest_documents(snaps: Snapshots) -> DataFrame:
    """One index row for each resource of ``snaps``, from its latest-loaded row of its newest day.

    Rows are chosen before their documents are built.  The document of a wide
    table is very large, so no task has to hold those of several days.
    """
    newest = []
    for df in snaps.by_name().values():
        keyed = df.withColumns({"_key": text_of(df, "gdid"), "_at": F.struct("p_day", "etl_time")})
        newest.append(latest_rows(keyed, keys=["_key"], order="_at").select(*df.columns))
    dbs, tables, columns = newest
    lists = lists_for_tables(column_descriptors(snaps.column), tables, only_these=True)
    detail = union_resources(db_documents(dbs), table_documents(attach_columns(tables, lists)), column_documents(columns))
    return detail.withColumnRenamed("p_day", "last_seen").select(*INDEX_COLUMNS)


class ResourceIndex:
    """A persistent current-state index of detail documents, one row per resource.

    Each merge writes a new version folder under ``root``.  The newest folder
    that Spark has marked as complete is current, so a stopped merge changes
    nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current(self) -> DataFrame:
        newest = newest_version(self.spark, self.root)
        if newest is None:
            schema = ", ".join(f"{c} string" for c in INDEX_COLUMNS)
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(newest)

    def apply(self, detail: DataFrame) -> None:
        """Merge detail rows of any number of days and make the result current."""
        merge_days(self.current(), detail).write.parquet(next_version(self.spark, self.root))

    def apply_snapshots(self, snaps: Snapshots) -> None:
        """Like ``apply`` with the detail rows of ``snaps``, but builds only the documents that can win."""
        rows = newest_documents(snaps)
        if newest_version(self.spark, self.root) is not None:
            rows = _merged(self.current(), rows)
        rows.write.parquet(next_version(self.spark, self.root))


def resource_index_upsert(spark: SparkSession, source, index_root: str | None = None,
                          days: list[str] | None = None) -> DataFrame:
    """Merge snapshot days (default: all) into a persistent document index and return it."""
    snaps = open_snapshots(spark, source).checked()
    if days is not None:
        snaps = snaps.where(F.col("p_day").isin([validate_day(d) for d in days]))
    index = ResourceIndex(spark, index_root or new_work_dir(spark, "resource_index"))
    index.apply_snapshots(snaps)
    return index.current()


def dedup_snapshots(spark: SparkSession, source, output_root: str | None = None) -> DataFrame:
    """Keep the latest-loaded row per resource and day, write clean snapshots, report what was dropped.

    Each clean snapshot is written as a new folder ``output_root/<snapshot>``
    partitioned by ``p_day``; an existing folder is never replaced.  Returns one row per (snapshot, gdid, p_day) with the kept
    ``etl_time`` and the number of other rows of that key.
    """
    snaps = open_snapshots(spark, source)
    root = (output_root or new_work_dir(spark, "clean_snapshots")).rstrip("/")
    parts = []
    for name, df in snaps.by_name().items():
        kept = latest_rows(df, keys=("gdid", "p_day"), count_as="_rows")
        kept.select(*df.columns).write.mode("errorifexists").partitionBy("p_day").parquet(f"{root}/{name}")
        parts.append(kept.select(
            F.lit(name).alias("source"), "gdid", "p_day", "etl_time", (F.col("_rows") - 1).alias("dropped_rows")
        ))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
