"""The three document kinds and the seven-column detail row.

Every resource becomes a row of the detail table::

    gdid, gdid_md5, resource_name, resource_type, category, json_detail, p_day

where ``json_detail`` is ``{"data": {...}}``.  The keys of ``data`` and where
each value comes from are declared once, in ``LAYOUTS``; the three builders
only differ in the layout they apply.  All values are JSON strings except
``tags``, a one-element list holding the category.  A table document also
carries its column list and partition-column list as *strings holding JSON*.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_docs.functions.text import NULL_TEXT, text_of
from catalog_docs.operators.fields import category_tags, space_used_text

DETAIL_COLUMNS = ("gdid", "gdid_md5", "resource_name", "resource_type", "category", "json_detail", "p_day")


@dataclass(frozen=True)
class Field:
    """The document text of an input field."""

    name: str


@dataclass(frozen=True)
class Const:
    """A fixed text."""

    text: str


@dataclass(frozen=True)
class Given:
    """A column computed before the document is built (space, embedded lists)."""

    name: str


TAGS = "tags"
NULL = Const(NULL_TEXT)

# Keys of each document kind, in output order, and the source of each value.
LAYOUTS: dict[str, tuple[tuple[str, object], ...]] = {
    "db": (
        ("gdid", Field("gdid")),
        ("name", Field("db_name")),
        ("tags", TAGS),
        ("type", Const("database")),
        ("store_engine", Field("db_engine")),
        ("database", Field("db_name")),
        ("online_status", Field("status")),
        ("level", Field("db_level")),
        ("description", Field("db_comment")),
        ("creator_name", NULL),
        ("owner_name", Field("owner_name")),
        ("updater_name", NULL),
        ("create_time", NULL),
        ("update_time", NULL),
        ("space_used", NULL),
        ("table_count", Field("table_number")),
    ),
    "table": (
        ("gdid", Field("gdid")),
        ("name", Field("table_name")),
        ("tags", TAGS),
        ("type", Const("table")),
        ("store_engine", Field("db_engine")),
        ("database", Field("db_name")),
        ("online_status", Field("status")),
        ("level", NULL),
        ("description", Field("table_comment")),
        ("creator_name", NULL),
        ("owner_name", Field("owner_name")),
        ("updater_name", NULL),
        ("create_time", Field("create_time")),
        ("update_time", Field("update_time")),
        ("space_used", Given("space_used")),
        ("column_count", Field("table_cols")),
        ("columns", Given("columns")),
        ("partitions", Given("partitions")),
    ),
    "column": (
        ("gdid", Field("gdid")),
        ("name", Field("column_name")),
        ("tags", TAGS),
        ("type", Const("field")),
        ("store_engine", Field("db_engine")),
        ("database", Field("db_name")),
        ("table", Field("table_name")),
        ("online_status", NULL),
        ("level", NULL),
        ("description", Field("column_comment")),
        ("creator_name", NULL),
        ("owner_name", NULL),
        ("updater_name", NULL),
        ("create_time", NULL),
        ("update_time", NULL),
    ),
}

# Input field that names each kind of resource.
NAME_FIELDS = {"db": "db_name", "table": "table_name", "column": "column_name"}


def _value(df: DataFrame, spec) -> Column:
    if spec == TAGS:
        return category_tags(df)
    if isinstance(spec, Field):
        return text_of(df, spec.name)
    if isinstance(spec, Given):
        return df[spec.name]
    return F.lit(spec.text)


def document(df: DataFrame, kind: str) -> Column:
    """The ``json_detail`` text of each row of ``df`` for resource ``kind``."""
    data = F.struct(*[_value(df, spec).alias(key) for key, spec in LAYOUTS[kind]])
    return F.to_json(F.struct(data.alias("data")))


def resource_envelope(df: DataFrame, kind: str, extra: tuple[str, ...] = (), day: str | None = None) -> DataFrame:
    """Project resources of ``kind`` to the seven detail columns, plus any ``extra`` input columns.

    With ``day``, ``p_day`` is that run day for every row; otherwise each
    row keeps its own ``p_day``.
    """
    return df.select(
        text_of(df, "gdid").alias("gdid"),
        text_of(df, "gdid_md5").alias("gdid_md5"),
        text_of(df, NAME_FIELDS[kind]).alias("resource_name"),
        F.lit(kind).alias("resource_type"),
        text_of(df, "category").alias("category"),
        document(df, kind).alias("json_detail"),
        (F.lit(day) if day is not None else F.col("p_day").cast("string")).alias("p_day"),
        *[F.col(c) for c in extra],
    )


def stamp_run_day(df: DataFrame, day: str) -> DataFrame:
    """Set ``p_day`` of every row to the run day, resolved once for scans, rows and output path.

    The detail builders take the day directly (``resource_envelope(day=...)``),
    which costs nothing; this is for other frames that need the stamp.
    """
    return df.withColumn("p_day", F.lit(day))


def db_documents(dbs: DataFrame, extra: tuple[str, ...] = (), day: str | None = None) -> DataFrame:
    """Detail rows of database snapshot rows, one per input row."""
    return resource_envelope(dbs, "db", extra, day)


def column_documents(columns: DataFrame, extra: tuple[str, ...] = (), day: str | None = None) -> DataFrame:
    """Detail rows of column snapshot rows, one per input row, with or without a parent table."""
    return resource_envelope(columns, "column", extra, day)


def table_documents(tables_with_lists: DataFrame, extra: tuple[str, ...] = (), day: str | None = None) -> DataFrame:
    """Detail rows of table rows that already carry ``columns`` and ``partitions`` JSON text."""
    with_space = tables_with_lists.withColumn("space_used", space_used_text(tables_with_lists))
    return resource_envelope(with_space, "table", extra, day)
