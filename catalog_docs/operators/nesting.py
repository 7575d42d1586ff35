"""Nest column rows under their tables: descriptors, ordered lists and their JSON text.

A column row points at its table through ``table_gdid``.  Keys are compared
as document text, so a null ``table_gdid`` becomes the key ``NULL`` and also
matches a table whose ``gdid`` is the text ``NULL``.

Lists are ordered deterministically: entries whose position is an integer
come first by that integer, then the rest; ties fall back to the position,
name, type and description as text.

The widest tables grow with the catalog, so their lists are not sorted in one
piece: the entries of each range of positions become JSON text on their own,
and a table's list joins these texts in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_docs.functions.text import NULL_TEXT, text_of
from catalog_docs.operators.fields import position_text

# Fields of one entry of a table's column list, in document order.
DESCRIPTOR_FIELDS = ("col_index", "name", "data_type", "description")

#: Neighbouring positions of a table whose entries are sorted together.
RANGE_POSITIONS = 1024


def column_descriptors(columns: DataFrame) -> DataFrame:
    """Each column row as ``p_day``, table key, four-field descriptor and partition flag.

    The flag is true exactly when the partition marker reads as the text
    ``1``; ``0``, ``2``, null, ``true`` and ``1.0`` are not partition columns.
    """
    return columns.select(
        F.col("p_day"),
        text_of(columns, "table_gdid").alias("table_key"),
        position_text(columns).alias("col_index"),
        text_of(columns, "column_name").alias("name"),
        text_of(columns, "column_type").alias("data_type"),
        text_of(columns, "column_comment").alias("description"),
        (text_of(columns, "is_partition_column") == F.lit("1")).alias("is_partition"),
    )


def _entry(d: DataFrame) -> Column:
    # Sort key first (integer positions before the rest, then by value), then
    # the descriptor, then the flag; sort_array orders structs field by field.
    pos = F.expr("try_cast(col_index AS BIGINT)")
    return F.struct(
        pos.isNull().alias("pos_missing"),
        pos.alias("pos"),
        *[d[c] for c in DESCRIPTOR_FIELDS],
        d["is_partition"],
    )


def _range(d: DataFrame) -> Column:
    # Ranges compare as the entries in them do, field by field.
    pos = F.expr("try_cast(col_index AS BIGINT)")
    return F.struct(
        pos.isNull().alias("pos_missing"),
        F.floor(pos / F.lit(RANGE_POSITIONS)).alias("pos"),
        F.when(pos.isNull(), d["col_index"]).alias("col_index"),
        F.when(pos.isNull(), F.substring(d["name"], 1, 2)).alias("name"),
    )


def _descriptor(x: Column) -> Column:
    return F.struct(*[x[c].alias(c) for c in DESCRIPTOR_FIELDS])


def sorted_entries(descriptors: DataFrame) -> DataFrame:
    """One row per ``(p_day, table_key)`` with all its entries, sorted, repeats kept."""
    return descriptors.groupBy("p_day", "table_key").agg(
        F.sort_array(F.collect_list(_entry(descriptors))).alias("entries")
    )


def columns_of(entries: Column) -> Column:
    """The column list (four-field descriptors) of a sorted entry list."""
    return F.transform(entries, _descriptor)


def partitions_of(entries: Column) -> Column:
    """The partition-column sub-list of a sorted entry list, in the same order."""
    return F.transform(F.filter(entries, lambda x: x["is_partition"]), _descriptor)


def collect_table_columns(descriptors: DataFrame) -> DataFrame:
    """Every descriptor of each table key in one ordered list, with its length."""
    grouped = sorted_entries(descriptors)
    return grouped.select(
        "p_day", "table_key",
        columns_of(grouped["entries"]).alias("columns"),
        F.size("entries").cast("bigint").alias("n_columns"),
    )


def collect_partition_columns(descriptors: DataFrame) -> DataFrame:
    """The partition-column descriptors of each table key (possibly empty), with its length."""
    flagged = F.when(descriptors["is_partition"], _entry(descriptors))
    grouped = descriptors.groupBy("p_day", "table_key").agg(F.sort_array(F.collect_list(flagged)).alias("entries"))
    return grouped.select(
        "p_day", "table_key",
        columns_of(grouped["entries"]).alias("partitions"),
        F.size("entries").cast("bigint").alias("n_partitions"),
    )


def _inner_json(entries: Column) -> Column:
    text = F.to_json(entries)
    return F.substr(text, F.lit(2), F.length(text) - 2)


def _joined_json(pieces: Column) -> Column:
    return F.concat(F.lit("["), F.array_join(F.filter(pieces, lambda x: x != ""), ","), F.lit("]"))


def column_lists_json(descriptors: DataFrame) -> DataFrame:
    """Both lists of each table key as JSON array text, as embedded in table documents."""
    ranges = descriptors.groupBy("p_day", "table_key", _range(descriptors).alias("range")).agg(
        F.sort_array(F.collect_list(_entry(descriptors))).alias("entries")
    )
    pieces = ranges.select("p_day", "table_key", F.struct(
        "range",
        _inner_json(columns_of(F.col("entries"))).alias("columns"),
        _inner_json(partitions_of(F.col("entries"))).alias("partitions"),
    ).alias("piece"))
    lists = pieces.groupBy("p_day", "table_key").agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
    return lists.select(
        "p_day", "table_key",
        _joined_json(F.col("pieces.columns")).alias("columns_json"),
        _joined_json(F.col("pieces.partitions")).alias("partitions_json"),
    )


def lists_for_tables(descriptors: DataFrame, tables: DataFrame, only_these: bool = False) -> DataFrame:
    """``column_lists_json`` for the tables of each day.

    With ``only_these``, lists of other keys are not built; this pays if
    ``tables`` leaves out many tables of the days in ``descriptors``.

    Column rows without a table key all share the key ``NULL``.  They are
    dropped before any shuffle, except on days when a table has this key too.
    The list of these days is broadcast; it has one row for each day at most.
    """
    days = tables.where(text_of(tables, "gdid") == NULL_TEXT).select("p_day", F.lit(True).alias("_has_null_key")).distinct()
    marked = descriptors.join(F.broadcast(days), "p_day", "left")
    wanted = marked.where((F.col("table_key") != NULL_TEXT) | F.col("_has_null_key").isNotNull())
    if only_these:
        wanted = wanted.join(tables.select("p_day", text_of(tables, "gdid").alias("table_key")), ["p_day", "table_key"], "left_semi")
    return column_lists_json(wanted.drop("_has_null_key"))


def default_empty_lists(joined: DataFrame) -> DataFrame:
    """Give table rows that matched no list the empty list ``[]`` for both ``columns`` and ``partitions``."""
    return joined.withColumns({
        "columns": F.coalesce(joined["columns"], F.lit("[]")),
        "partitions": F.coalesce(joined["partitions"], F.lit("[]")),
    })


def attach_columns(tables: DataFrame, lists: DataFrame) -> DataFrame:
    """Left join of table rows to their lists on ``(p_day, s(gdid))``; tables without columns get ``[]``.

    The list side holds one row per key, so the table row count is unchanged.
    Adds ``columns`` and ``partitions`` to every table row.
    """
    keyed = tables.withColumn("_table_key", text_of(tables, "gdid"))
    joined = keyed.join(
        lists.withColumnRenamed("table_key", "_table_key"), ["p_day", "_table_key"], "left"
    )
    return default_empty_lists(joined.select(
        *[joined[c] for c in tables.columns],
        joined["columns_json"].alias("columns"),
        joined["partitions_json"].alias("partitions"),
    ))
