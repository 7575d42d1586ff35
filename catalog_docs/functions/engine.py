"""Choose a value by storage engine.

Position and size are stored twice, once as Hive reports them and once as
MySQL does.  The documents pick one by the row's engine text, matched exactly
and case-sensitively (``Hive`` or `` hive`` match neither), and never convert
between the two numberings or units.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from catalog_docs.functions.text import NULL_TEXT

# Engine texts the documents recognise.
HIVE = "hive"
MYSQL = "mysql"


def by_engine(engine: Column, hive_value: Column, mysql_value: Column, other: Column | None = None) -> Column:
    """``hive_value`` for engine ``hive``, ``mysql_value`` for ``mysql``, else ``other``.

    ``other`` defaults to the text ``NULL``; pass ``F.lit(None)`` for typed
    numeric results.  A null engine takes the ``other`` branch.
    """
    if other is None:
        other = F.lit(NULL_TEXT)
    return F.when(engine == F.lit(HIVE), hive_value).when(engine == F.lit(MYSQL), mysql_value).otherwise(other)


def sized_space(engine: Column, total_size: Column, data_length: Column) -> Column:
    """Typed space in bytes by engine: null for other engines and for negative sizes."""
    space = by_engine(engine, total_size.cast("bigint"), data_length.cast("bigint"), F.lit(None).cast("bigint"))
    return F.when(space >= 0, space)
