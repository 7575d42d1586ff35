"""Which tables fill which: lineage documents, load order, circles, what depends on a table, and what can go.

The lineage snapshot has one row per load job input: ``upstream_gdid`` fills
``downstream_gdid``.  Rows repeat, tables can read themselves or each other in
circles, and either end can be missing from the table snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalog_docs.functions.days import previous_day
from catalog_docs.functions.text import NULL_TEXT
from catalog_docs.operators.graphs import circles, waves, without_circles
from catalog_docs.operators.latest import latest_rows, representing_tables
from catalog_docs.plans.detail import resolve_day
from catalog_docs.plans.reports import stale_tables
from catalog_docs.sources.snapshots import open_snapshots
from catalog_docs.workspace import new_work_dir, staged


def lineage_links(lineage: DataFrame, day: str) -> DataFrame:
    """Distinct ``upstream`` and ``downstream`` ids of ``day``; reads from outside the catalog are left out."""
    known = (F.col("p_day") == day) & F.col("upstream_gdid").isNotNull()
    return lineage.where(known).select(
        F.col("upstream_gdid").alias("upstream"), F.col("downstream_gdid").alias("downstream")
    ).distinct()


def lineage_documents(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """One JSON document per table of ``day``, naming the tables it is filled from and those it fills."""
    snaps = open_snapshots(spark, source, with_lineage=True)
    day = resolve_day(snaps, day)
    tables = snaps.table.where(F.col("p_day") == day).select("gdid", "etl_time", "table_name")
    names = latest_rows(tables, keys=["gdid"]).select("gdid", F.coalesce("table_name", F.lit(NULL_TEXT)).alias("name"))
    links = lineage_links(snaps.lineage, day)
    ends = links.select(F.explode(F.array(
        F.struct(F.col("downstream").alias("gdid"), F.lit(True).alias("is_upstream"), F.col("upstream").alias("other")),
        F.struct(F.col("upstream").alias("gdid"), F.lit(False).alias("is_upstream"), F.col("downstream").alias("other")),
    )).alias("end")).select("end.*")
    others = names.withColumnsRenamed({"gdid": "other", "name": "other_name"})
    entry = F.struct(F.col("other").alias("gdid"), F.coalesce("other_name", F.lit(NULL_TEXT)).alias("name"))
    listed = ends.join(others, "other", "left").groupBy("gdid").agg(
        F.array_sort(F.collect_list(F.when(F.col("is_upstream"), entry))).alias("upstream"),
        F.array_sort(F.collect_list(F.when(~F.col("is_upstream"), entry))).alias("downstream"),
    )

    def list_of(side: str) -> Column:
        return F.coalesce(F.col(side), F.array().cast("array<struct<gdid:string,name:string>>")).alias(side)

    data = F.struct("gdid", "name", list_of("upstream"), list_of("downstream")).alias("data")
    return names.join(listed, "gdid", "left").select("gdid", F.to_json(F.struct(data)).alias("json_detail"), F.lit(day).alias("p_day"))


def reached_from(links: DataFrame, starts: DataFrame) -> DataFrame:
    """``gdid`` and the fewest ``hops`` of everything that links lead to from ``starts`` (a column ``gdid``).

    Starts themselves have 0 hops.  The search goes level by level; each level
    is written to the shared folder once, so plans stay short, circles end,
    and a lost executor repeats only its own tasks.
    """
    spark = links.sparkSession
    root = new_work_dir(spark, "reached")
    schema = "gdid string"

    def stored(ids: DataFrame, hops: int) -> DataFrame:
        path = f"{root}/levels/hops={hops}"
        ids.write.parquet(path)
        return spark.read.schema(schema).parquet(path)

    links.write.parquet(f"{root}/links")
    links = spark.read.schema(links.schema).parquet(f"{root}/links")
    hops, level = 0, stored(starts.select("gdid").distinct(), 0)
    while not level.isEmpty():
        seen = spark.read.schema(schema).parquet(f"{root}/levels")
        following = links.join(level, F.col("upstream") == F.col("gdid"), "left_semi").select(F.col("downstream").alias("gdid")).distinct()
        hops += 1
        level = stored(following.join(seen.select("gdid"), "gdid", "left_anti"), hops)
    return spark.read.schema(f"{schema}, hops int").parquet(f"{root}/levels")


def dropped_table_impact(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """Tables of ``day`` that depend, at any depth, on a table dropped since the calendar day before, with their owners."""
    snaps = open_snapshots(spark, source, with_lineage=True)
    day = resolve_day(snaps, day)
    before = previous_day(day)
    tables = snaps.table.select("p_day", "gdid", "etl_time", "table_name", "owner_name")
    today = tables.where(F.col("p_day") == day)
    dropped = tables.where(F.col("p_day") == before).select("gdid").join(today.select("gdid"), "gdid", "left_anti")
    reached = reached_from(lineage_links(snaps.lineage, before), dropped).where("hops > 0")
    return latest_rows(today, keys=["gdid"]).join(reached, "gdid").select("gdid", "table_name", "owner_name", "hops")


def _day_links(spark: SparkSession, source, day: str | None) -> tuple[DataFrame, DataFrame]:
    """The ids of the tables of a day (column ``node``), and its links."""
    snaps = open_snapshots(spark, source, with_lineage=True)
    day = resolve_day(snaps, day)
    tables = snaps.table.where(F.col("p_day") == day).select(F.col("gdid").alias("node")).distinct()
    return tables, staged(lineage_links(snaps.lineage, day), "lineage-links")


def lineage_circles(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """Tables of ``day`` that fill each other in circles, which no load schedule can put in order.

    ``group_id`` is the first gdid of the group, and ``tables`` its size.
    """
    _, links = _day_links(spark, source, day)
    found = circles(links)
    sizes = found.groupBy("circle").agg(F.count(F.lit(1)).alias("tables"))
    return found.join(sizes, "circle").select(F.col("node").alias("gdid"), F.col("circle").alias("group_id"), "tables")


def table_load_order(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """The earliest wave in which each table of ``day`` can be loaded, after all tables that it is filled from.

    Tables that fill each other in a circle share a wave.  Ids that only
    lineage rows name are listed too.
    """
    tables, links = _day_links(spark, source, day)
    groups = staged(circles(links), "circles")
    order = waves(without_circles(links, groups)).withColumnRenamed("node", "unit")
    nodes = tables.union(links.select("upstream")).union(links.select("downstream")).distinct()
    units = nodes.join(groups, "node", "left").withColumn("unit", F.coalesce("circle", "node"))
    return units.join(order, "unit", "left").select(F.col("node").alias("gdid"), F.coalesce("wave", F.lit(1)).alias("wave"))


def sketches_below(below: DataFrame, known: DataFrame) -> DataFrame:
    """``unit`` and ``sketch``: for each link of ``below`` (``at``, ``unit``), what ``known`` has of the unit one step below.

    Sketches take far more memory than their compressed files, so they are
    merged with the links; only ids may be copied to every machine.
    """
    needed = known.join(below.select("unit").distinct(), "unit", "left_semi").hint("merge")
    return below.join(needed, "unit").select(F.col("at").alias("unit"), "sketch")


def downstream_reach(spark: SparkSession, source, day: str | None = None, sketch_bits: int = 12) -> DataFrame:
    """Estimated number of other tables of ``day`` that depend on each table, directly or through others.

    Each table, or circle of tables, has a sketch of the distinct tables below
    it.  From the last load wave to the first, it is the union of the sketches
    one step below.  A sketch takes at most ``2**sketch_bits`` bytes however many
    tables it counts; 12 bits have a standard error of 1.6 %, and small numbers are exact.
    """
    tables, links = _day_links(spark, source, day)
    groups = staged(circles(links), "circles")
    units = staged(tables.join(groups, "node", "left").select("node", F.coalesce("circle", "node").alias("unit")), "units")
    between = staged(without_circles(links, groups), "unit-links")
    order = staged(waves(between), "unit-waves")
    placed = staged(between.join(order.select(F.col("node").alias("upstream"), "wave"), "upstream", "left")
                    .withColumn("wave", F.coalesce("wave", F.lit(1))), "unit-links")
    own = staged(units.groupBy("unit").agg(F.hll_sketch_agg("node", F.lit(sketch_bits)).alias("sketch")), "own-sketches")
    root, schema = new_work_dir(spark, "reach"), "unit string, sketch binary"
    # Units that lead nowhere reach only themselves.
    ends = own.join(between.select(F.col("upstream").alias("unit")), "unit", "left_anti")
    ends.write.parquet(f"{root}/wave=0")
    last = placed.agg(F.max("wave")).first()[0] or 0
    for wave in range(last, 0, -1):
        below = placed.where(F.col("wave") == wave).select(F.col("upstream").alias("at"), F.col("downstream").alias("unit"))
        known = spark.read.schema(schema).parquet(root)
        reached = sketches_below(below, known)
        itself = own.join(below.select(F.col("at").alias("unit")), "unit", "left_semi")
        reached.union(itself).groupBy("unit").agg(F.hll_union_agg("sketch").alias("sketch")).write.parquet(f"{root}/wave={wave}")
    counted = spark.read.schema(schema).parquet(root).select("unit", F.hll_sketch_estimate("sketch").alias("n"))
    return units.join(counted.hint("merge"), "unit").select(F.col("node").alias("gdid"), (F.col("n") - 1).alias("reach"))


def removable_tables(spark: SparkSession, source, min_idle_days: int = 365, day: str | None = None) -> DataFrame:
    """Idle tables of ``day`` that no table still in use depends on, at any depth, with the space that they free.

    A table is idle when it has not changed for ``min_idle_days``.
    """
    snaps = open_snapshots(spark, source, with_lineage=True)
    day = resolve_day(snaps, day)
    tables = representing_tables(snaps.table.where(F.col("p_day") == day), "table_name", "owner_name")
    idle = staged(stale_tables(spark, snaps, min_idle_days, day).select("gdid"), "idle-tables")
    in_use = tables.select("gdid").join(idle, "gdid", "left_anti")
    links = lineage_links(snaps.lineage, day)
    # Tables in use are where the search starts, so links that lead to them from each other are not needed.
    upwards = links.select(F.col("downstream").alias("upstream"), F.col("upstream").alias("downstream"))
    needed = reached_from(upwards.join(in_use.withColumnRenamed("gdid", "downstream"), "downstream", "left_anti"), in_use)
    return tables.join(idle, "gdid", "left_semi").join(needed, "gdid", "left_anti").select(
        "gdid", "table_name", "owner_name", F.col("space").alias("bytes"))


def versions_held(versions: DataFrame, moments: DataFrame) -> DataFrame:
    """The latest of ``versions`` (gdid, at, version) at or before each of ``moments`` (gdid, at), if there is one.

    Both are reduced to one row for each id and time before they are sorted
    together, so repeats and busy tables cost no more than their distinct times.
    """
    asked = moments.distinct().withColumn("version", F.lit(None).cast(versions.schema["version"].dataType))
    times = versions.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)))
    merged = times.groupBy("gdid", "at").agg(F.max("version").alias("version"), F.max("asked").alias("asked"))
    held = F.last("version", ignorenulls=True).over(Window.partitionBy("gdid").orderBy("at"))
    return merged.withColumn("version", held).where("asked and version is not null").select("gdid", "at", "version")


def lineage_as_of_load(spark: SparkSession, source) -> DataFrame:
    """Each lineage row of all days, with the version of both its tables that the catalog held when the row was loaded.

    A version is the latest row of a table loaded at or before that time; of
    several days loaded at once, the last day counts.
    """
    snaps = open_snapshots(spark, source, with_lineage=True)
    rows = snaps.lineage.select("downstream_gdid", "upstream_gdid", "p_day", "etl_time")
    version = F.struct("p_day", F.col("etl_time").alias("loaded"), F.col("table_name").alias("name")).alias("version")
    versions = snaps.table.select("gdid", F.col("etl_time").alias("at"), version)
    ends = F.explode(F.array("downstream_gdid", "upstream_gdid")).alias("gdid")
    held = staged(versions_held(versions, rows.select(ends, F.col("etl_time").alias("at")).where("gdid is not null")), "versions-held")
    for side in ("downstream", "upstream"):
        known = held.select(F.col("gdid").alias(f"{side}_gdid"), F.col("at").alias("etl_time"), F.col("version").alias(side))
        rows = rows.join(known, [f"{side}_gdid", "etl_time"], "left")
    return rows.select(
        "downstream_gdid", "upstream_gdid", "p_day", "etl_time", F.col("downstream.name").alias("downstream_name"),
        F.col("downstream.loaded").alias("downstream_loaded"), F.col("upstream.name").alias("upstream_name"),
        F.col("upstream.loaded").alias("upstream_loaded"))
