"""Render any input value as the text the resource documents carry.

Every value in a document is text.  A null becomes the four-letter text
``NULL`` (so a stored ``NULL`` string and a real null look the same), numbers
print in decimal, and timestamps print as ``yyyy-MM-dd HH:mm:ss`` followed by
a fraction that keeps at least one digit (``08:00:00.0``), which is how the
JVM prints a ``java.sql.Timestamp``.  Empty strings stay empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that stands for a null value everywhere in the documents.
NULL_TEXT = "NULL"


def _timestamp_text(c: Column) -> Column:
    # Spark prints timestamps without a fraction when it is zero and with the
    # trailing zeros of the fraction dropped otherwise; only the zero case
    # needs the single ".0" digit added.
    s = c.cast("string")
    return F.when(s.contains("."), s).otherwise(F.concat(s, F.lit(".0")))


def as_text(c: Column, data_type: T.DataType) -> Column:
    """Render column ``c`` of type ``data_type`` as never-null document text."""
    if isinstance(data_type, T.StringType):
        rendered = c
    elif isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        rendered = _timestamp_text(c)
    else:
        rendered = c.cast("string")
    return F.coalesce(rendered, F.lit(NULL_TEXT))


def text_of(df: DataFrame, name: str) -> Column:
    """``as_text`` for field ``name`` of ``df``, dispatching on its actual type.

    The column is referenced by name, which resolves when the expression is
    used on ``df``; that saves a round trip to the JVM per field.
    """
    return as_text(F.col(name), df.schema[name].dataType)


def trim_white_space(c: Column) -> Column:
    """``c`` without Unicode white space at either end (``trim`` removes only ASCII spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
