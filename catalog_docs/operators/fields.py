"""Per-row field rendering: stringified fields, positions, sizes and tags."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_docs.functions.engine import by_engine
from catalog_docs.functions.text import text_of


def stringify_fields(df: DataFrame, fields: Iterable[str], keep: Iterable[str] = ()) -> DataFrame:
    """Project ``fields`` as document text (``NULL`` for null), keeping ``keep`` columns as they are."""
    keep = [c for c in keep if c in df.columns]
    return df.select(*keep, *[text_of(df, f).alias(f) for f in fields])


def _field_or_error(df: DataFrame, name: str, engine: str) -> Column:
    # A snapshot of a single engine may lack the other engine's position
    # field.  The error then fires only if a row of that engine shows up.
    if name in df.columns:
        return text_of(df, name)
    return F.raise_error(F.lit(f"{engine} rows need field {name}, which the column snapshot lacks"))


def position_text(columns: DataFrame) -> Column:
    """Position text of a column row: Hive numbering for ``hive`` rows, MySQL numbering for ``mysql`` rows."""
    return by_engine(
        columns["db_engine"],
        _field_or_error(columns, "column_index", "hive"),
        _field_or_error(columns, "ordinal_position", "mysql"),
    )


def column_position(columns: DataFrame) -> DataFrame:
    """Each column row with its key, engine and position text (``col_index``)."""
    return columns.select(
        text_of(columns, "gdid").alias("gdid"),
        text_of(columns, "table_gdid").alias("table_key"),
        text_of(columns, "db_engine").alias("engine"),
        position_text(columns).alias("col_index"),
    )


def space_used_text(tables: DataFrame) -> Column:
    """Space text of a table row: ``total_size`` for ``hive``, ``data_length`` for ``mysql``, else ``NULL``."""
    return by_engine(tables["db_engine"], text_of(tables, "total_size"), text_of(tables, "data_length"))


def table_space_used(tables: DataFrame) -> DataFrame:
    """Each table row with its id, engine and space text."""
    return tables.select(
        text_of(tables, "gdid").alias("gdid"),
        text_of(tables, "db_engine").alias("engine"),
        space_used_text(tables).alias("space_used"),
    )


def category_tags(df: DataFrame) -> Column:
    """The one-element tag list of a resource: its category text, never split."""
    return F.array(text_of(df, "category"))
