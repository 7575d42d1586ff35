"""Data-quality audits of the catalog snapshots.

Each audit states one way the exported catalog can be inconsistent: columns
that point at no table, stated counts that disagree with the real ones,
ambiguous names, digests that do not match, repeated rows, unknown engines,
rows that arrived after their day was published, and malformed documents.
Keys follow the documents: a column belongs to table key ``s(table_gdid)``
(``NULL`` for null) and a table's key is ``s(gdid)``.

Join inputs are reduced to distinct keys (or distinct key and engine pairs)
first, aggregates combine partially before their shuffle, and distinct
counts go through Spark's two-phase distinct aggregation, which spreads a
hot key (the very wide table, the ``NULL`` key) over its distinct values.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_docs.functions.engine import HIVE, MYSQL
from catalog_docs.functions.text import NULL_TEXT, text_of, trim_white_space
from catalog_docs.operators.documents import DETAIL_COLUMNS, LAYOUTS
from catalog_docs.operators.fields import position_text
from catalog_docs.operators.nesting import DESCRIPTOR_FIELDS
from catalog_docs.plans.detail import day_snapshots, detail_rows
from catalog_docs.sources.snapshots import REGISTRY, open_snapshots, read_snapshot

# Standard warehouse location of the published detail table.
DEFAULT_DETAIL_ROOT = "/warehouse/catalog_app.db/resource_detail"


def _column_keys(columns: DataFrame) -> DataFrame:
    return columns.select(text_of(columns, "table_gdid").alias("table_key"), "gdid")


def _table_keys(tables: DataFrame) -> DataFrame:
    return tables.select(text_of(tables, "gdid").alias("table_key")).distinct()


def orphan_columns(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """Table keys carried by column rows of the day that match no table row of the day."""
    snaps, _ = day_snapshots(spark, source, day)
    # Counting first keeps the rows of one key, such as the missing one, out of the join.
    counts = _column_keys(snaps.column).groupBy("table_key").agg(
        F.count(F.lit(1)).alias("column_rows"),
        F.count_distinct("gdid").alias("distinct_columns"),
    )
    return counts.join(_table_keys(snaps.table), "table_key", "left_anti")


def tables_without_columns(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """Tables of the day that no column row of the day points at, with their row counts."""
    snaps, _ = day_snapshots(spark, source, day)
    col_keys = _column_keys(snaps.column).select("table_key").distinct()
    tables = snaps.table.select("gdid", text_of(snaps.table, "gdid").alias("table_key"))
    bare = tables.join(col_keys, "table_key", "left_anti")
    return bare.groupBy("gdid").agg(F.count(F.lit(1)).alias("table_rows"))


def column_count_mismatch(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """Tables whose stated column count is null or differs from their distinct listed columns."""
    snaps, _ = day_snapshots(spark, source, day)
    actual = _column_keys(snaps.column).groupBy("table_key").agg(F.count_distinct("gdid").alias("actual_columns"))
    stated = snaps.table.select("gdid", "table_cols", text_of(snaps.table, "gdid").alias("table_key")).distinct()
    joined = stated.join(actual, "table_key", "left").withColumn(
        "actual_columns", F.coalesce(F.col("actual_columns"), F.lit(0).cast("bigint"))
    )
    off = F.col("table_cols").isNull() | (F.col("table_cols") != F.col("actual_columns"))
    return joined.where(off).select("gdid", "table_cols", "actual_columns")


def table_count_mismatch(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """Databases whose stated table count is null or differs from the distinct tables naming them."""
    snaps, _ = day_snapshots(spark, source, day)
    actual = (
        snaps.table.where(F.col("db_name").isNotNull())
        .groupBy("db_name").agg(F.count_distinct("gdid").alias("actual_tables"))
    )
    stated = snaps.db.select("gdid", "db_name", "table_number").distinct()
    joined = stated.join(actual, stated["db_name"] == actual["db_name"], "left").select(
        stated["gdid"], stated["db_name"], stated["table_number"],
        F.coalesce(actual["actual_tables"], F.lit(0).cast("bigint")).alias("actual_tables"),
    )
    off = F.col("table_number").isNull() | (F.col("table_number") != F.col("actual_tables"))
    return joined.where(off)


def column_table_engine_mismatch(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """Column rows whose stated engine differs from the engine of a table row they point at."""
    snaps, _ = day_snapshots(spark, source, day)
    cols = snaps.column.select("gdid", "table_gdid", F.col("db_engine").alias("column_engine")).distinct()
    tabs = snaps.table.select(F.col("gdid").alias("table_gdid"), F.col("db_engine").alias("table_engine")).distinct()
    pairs = cols.join(tabs, "table_gdid")
    differ = ~F.col("column_engine").eqNullSafe(F.col("table_engine"))
    return pairs.where(differ).select("gdid", "column_engine", "table_engine").distinct()


def column_name_case_collisions(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """Tables holding two spellings of one column name that differ only by case or outer white space."""
    snaps, _ = day_snapshots(spark, source, day)
    cols = snaps.column.where(F.col("table_gdid").isNotNull() & F.col("column_name").isNotNull())
    folded = cols.select("table_gdid", F.lower(trim_white_space(F.col("column_name"))).alias("folded_name"), "column_name")
    groups = folded.groupBy("table_gdid", "folded_name").agg(F.sort_array(F.collect_set("column_name")).alias("spellings"))
    return groups.where(F.size("spellings") >= 2)


def ambiguous_database_names(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """Database names of the day carried by two or more database ids."""
    snaps, _ = day_snapshots(spark, source, day)
    names = (
        snaps.db.where(F.col("db_name").isNotNull())
        .groupBy("db_name")
        .agg(
            F.count_distinct("gdid").alias("databases"),
            F.sort_array(F.collect_set("db_engine")).alias("engines"),
        )
        .where(F.col("databases") >= 2)
    )
    tables = snaps.table.where(F.col("db_name").isNotNull()).groupBy("db_name").agg(
        F.count_distinct("gdid").alias("tables")
    )
    joined = names.join(tables, "db_name", "left")
    return joined.select("db_name", "databases", "engines", F.coalesce("tables", F.lit(0).cast("bigint")).alias("tables"))


def database_of_tables(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """Each table of the day with the database ids carrying its ``db_name`` that day.

    A table names its database only by text, so the link can be missing or
    ambiguous.  ``resolution`` is ``unique`` (one id), ``ambiguous`` (several)
    or ``unresolved`` (none, or a null name).  Names are matched exactly.
    """
    snaps, _ = day_snapshots(spark, source, day)
    tables = snaps.table.select("gdid", "db_name").distinct()
    dbs = snaps.db.where(F.col("db_name").isNotNull()).select("db_name", F.col("gdid").alias("database_id")).distinct()
    linked = tables.join(dbs, "db_name", "left").groupBy("gdid", "db_name").agg(
        F.sort_array(F.collect_set("database_id")).alias("database_ids")
    )
    n = F.size("database_ids")
    resolution = F.when(n == 1, F.lit("unique")).when(n > 1, F.lit("ambiguous")).otherwise(F.lit("unresolved"))
    return linked.select("gdid", "db_name", "database_ids", resolution.alias("resolution"))


def column_position_ties(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """Positions shared by two or more different columns of the same table key."""
    snaps, _ = day_snapshots(spark, source, day)
    cols = snaps.column
    keyed = cols.select(
        text_of(cols, "table_gdid").alias("table_key"),
        position_text(cols).alias("col_index"),
        "gdid",
        "column_name",
    ).where(F.col("col_index") != F.lit(NULL_TEXT))
    ties = keyed.groupBy("table_key", "col_index").agg(
        F.count_distinct("gdid").alias("columns"),
        F.sort_array(F.collect_set("column_name")).alias("names"),
    )
    return ties.where(F.col("columns") >= 2)


def _all_snapshots(spark: SparkSession, source):
    return open_snapshots(spark, source).by_name()


def gdid_md5_check(spark: SparkSession, source) -> DataFrame:
    """Every (snapshot, id, digest) whose supplied digest is not the lower-case MD5 of the id.

    ``reason`` is ``missing`` (null digest), ``case`` (right digest, wrong
    letter case) or ``wrong``.  Counts cover all days, repeats included.
    """
    parts = []
    for name, df in _all_snapshots(spark, source).items():
        expected = F.md5(F.col("gdid"))
        bad = df.where(~F.col("gdid_md5").eqNullSafe(expected))
        reason = (
            F.when(F.col("gdid_md5").isNull(), F.lit("missing"))
            .when(F.lower(F.col("gdid_md5")) == expected, F.lit("case"))
            .otherwise(F.lit("wrong"))
        )
        parts.append(
            bad.groupBy("gdid", "gdid_md5").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("source"), "gdid", "gdid_md5", reason.alias("reason"), "rows")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def duplicate_resources(spark: SparkSession, source) -> DataFrame:
    """Ids that occur more than once in one day's snapshot, with their number of distinct versions.

    Rows of one id and day that were loaded at the same time are copies, so
    ``versions`` counts load times; 1 means exact repeats only.
    """
    parts = []
    for name, df in _all_snapshots(spark, source).items():
        # A struct is never null, so a missing load time counts as one.
        per_id = df.groupBy("p_day", "gdid").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct("etl_time")).alias("versions")
        )
        parts.append(per_id.where(F.col("rows") >= 2).select(F.lit(name).alias("source"), "p_day", "gdid", "rows", "versions"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def engine_value_audit(spark: SparkSession, source) -> DataFrame:
    """Every stored engine value per snapshot, flagging those the documents do not recognise."""
    parts = []
    for name, df in _all_snapshots(spark, source).items():
        counted = df.groupBy(F.col("db_engine").alias("engine")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counted.select(
            F.lit(name).alias("source"), "engine", "rows",
            F.coalesce(F.col("engine").isin(HIVE, MYSQL), F.lit(False)).alias("recognized"),
        ))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def publish_deadline(delay_hours: float) -> F.Column:
    """Scheduled publish time of each row's day: midnight after ``p_day`` plus ``delay_hours``."""
    start = F.expr("CAST(try_cast(p_day AS DATE) AS TIMESTAMP_NTZ)")
    seconds = int(round(delay_hours * 3600))
    return start + F.make_dt_interval(F.lit(1), F.lit(0), F.lit(0), F.lit(seconds))


def late_rows(df: DataFrame, delay_hours: float = 6) -> DataFrame:
    """Rows of ``df`` loaded strictly after their day's scheduled publish time."""
    return df.where(F.col("etl_time") > publish_deadline(delay_hours))


def late_snapshot_rows(spark: SparkSession, source, delay_hours: float = 6) -> DataFrame:
    """Per snapshot and day, the rows that landed after the day's scheduled publish time."""
    parts = []
    for name, df in _all_snapshots(spark, source).items():
        late = late_rows(df.select("gdid", "p_day", "etl_time"), delay_hours)
        parts.append(late.groupBy("p_day").agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.count_distinct("gdid").alias("late_gdids"),
            F.max("etl_time").alias("last_etl_time"),
        ).select(F.lit(name).alias("source"), "p_day", "late_rows", "late_gdids", "last_etl_time"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def registry_location_audit(spark: SparkSession, source, root: str = DEFAULT_DETAIL_ROOT) -> DataFrame:
    """Registered detail partitions whose location is not ``root/p_day=<day>``, compared as exact text.

    A day that was published again lies in a later folder and is listed too.
    """
    registry = source if isinstance(source, DataFrame) else read_snapshot(spark, str(source), REGISTRY)
    expected = F.concat(F.lit(root.rstrip("/") + "/p_day="), F.col("p_day"))
    return registry.select("p_day", "location", expected.alias("expected")).where(~F.col("location").eqNullSafe(F.col("expected")))


def detail_count_reconciliation(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """Input rows per snapshot against output rows per kind of the day's detail table."""
    snaps, _ = day_snapshots(spark, source, day)
    kinds = {"db": snaps.db, "table": snaps.table, "column": snaps.column}
    inputs = None
    for kind, df in kinds.items():
        part = df.agg(F.count(F.lit(1)).alias("input_rows")).select(F.lit(kind).alias("resource_type"), "input_rows")
        inputs = part if inputs is None else inputs.unionByName(part)
    outputs = detail_rows(snaps).groupBy("resource_type").agg(F.count(F.lit(1)).alias("output_rows"))
    joined = inputs.join(outputs, "resource_type", "left")
    out = F.coalesce(F.col("output_rows"), F.lit(0).cast("bigint"))
    return joined.select("resource_type", "input_rows", out.alias("output_rows"), (F.col("input_rows") == out).alias("balanced"))


def _expected_schema(kind: str) -> str:
    # Variant object keys come out sorted, so the expected shape of a document
    # is its layout's keys in sorted order, all strings but the tag list.
    keys = sorted(key for key, _ in LAYOUTS[kind])
    body = ", ".join(f"{k}: {'ARRAY<STRING>' if k == 'tags' else 'STRING'}" for k in keys)
    return f"OBJECT<data: OBJECT<{body}>>"


_ENTRY_SCHEMA = "OBJECT<" + ", ".join(f"{k}: STRING" for k in sorted(DESCRIPTOR_FIELDS)) + ">"


#: Lets the JSON reader take texts of any length.
_ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}


def _text_type(kind: str) -> str:
    return ", ".join(f"{key}: {'array<string>' if key == 'tags' else 'string'}" for key, _ in LAYOUTS[kind])


def _as_written(kind: str) -> F.Column:
    """Whether a document reads as its kind's layout and, written again, gives the same text.

    Then its keys and value types are right, however long it is.
    """
    def same(read: F.Column) -> F.Column:
        data = read["data"]
        checks = [data[key].isNotNull() for key, _ in LAYOUTS[kind]]
        checks += [F.size(data["tags"]) == 1, F.get(data["tags"], F.lit(0)).isNotNull(), data["gdid"] == F.col("gdid"),
                   data["name"] == F.col("resource_name"), F.to_json(read) == F.col("json_detail")]
        if kind == "table":
            checks += [_list_as_written(data[key]) for key in ("columns", "partitions")]
        return reduce(and_, checks)

    # Going through an array of one element reads each text only once for all checks.
    read = F.from_json("json_detail", f"struct<data: struct<{_text_type(kind)}>>", _ANY_LENGTH)
    return F.coalesce(F.forall(F.array(read), same), F.lit(False))


def _list_as_written(text: F.Column) -> F.Column:
    def same(entries: F.Column) -> F.Column:
        filled = F.forall(entries, lambda x: reduce(and_, [x[k].isNotNull() for k in DESCRIPTOR_FIELDS]))
        return filled & (F.to_json(entries) == text)

    entries = F.from_json(text, "array<struct<" + ", ".join(f"{k}: string" for k in DESCRIPTOR_FIELDS) + ">>", _ANY_LENGTH)
    return F.forall(F.array(entries), same)


def check_detail_rows(detail: DataFrame) -> DataFrame:
    """Count rows and bad rows per kind of a built detail table.

    A row is bad when a column is null, the document does not parse, its key
    set or value types differ from its kind's layout, ``tags`` is not one
    string, its ``gdid`` or ``name`` disagree with the row, or (for tables)
    an embedded list is not an array of four-string-key objects.

    Documents spelled as the builders spell them are recognised at any
    length.  Only other spellings (white space, another order of keys) are
    parsed into a variant, which holds up to 128 MB.
    """
    kind = F.col("resource_type")
    as_written = F.coalesce(*[F.when(kind == k, _as_written(k)) for k in LAYOUTS], F.lit(False))
    marked = detail.select(*DETAIL_COLUMNS, as_written.alias("_as_written"))
    parsed = marked.withColumn("_doc", F.when(~F.col("_as_written"), F.expr("try_parse_json(json_detail)")))
    doc = F.col("_doc")
    expected = F.when(F.col("resource_type") == "db", F.lit(_expected_schema("db"))) \
        .when(F.col("resource_type") == "table", F.lit(_expected_schema("table"))) \
        .when(F.col("resource_type") == "column", F.lit(_expected_schema("column")))
    tags_ok = F.array_size(F.try_variant_get(doc, "$.data.tags", "array<string>")) == 1
    gdid_ok = F.try_variant_get(doc, "$.data.gdid", "string") == F.col("gdid")
    name_ok = F.try_variant_get(doc, "$.data.name", "string") == F.col("resource_name")

    def list_ok(key: str):
        # Each entry has to match by itself: the schema of a whole list merges those of its entries.
        entries = F.from_json(F.try_variant_get(doc, f"$.data.{key}", "string"), "array<variant>")
        return F.forall(entries, lambda x: F.coalesce(F.schema_of_variant(x) == _ENTRY_SCHEMA, F.lit(False)))

    lists_ok = F.when(F.col("resource_type") == "table", list_ok("columns") & list_ok("partitions")).otherwise(F.lit(True))
    any_null = F.lit(False)
    for c in DETAIL_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    good = F.col("_as_written") | doc.isNotNull() & (F.schema_of_variant(doc) == expected) & tags_ok & gdid_ok & name_ok & lists_ok
    flagged = parsed.select("resource_type", (any_null | ~F.coalesce(good, F.lit(False))).alias("_bad"))
    return flagged.groupBy("resource_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_bad"), F.lit(1))).alias("bad_rows"),
    )


def detail_document_check(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """Validate the day's detail rows; a correct build has no bad rows."""
    snaps, _ = day_snapshots(spark, source, day)
    return check_detail_rows(detail_rows(snaps))
