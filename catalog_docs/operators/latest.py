"""Pick one version of each resource and day: the most recently loaded row.

A resource can appear on one day as exact repeats and as a later correction
with a newer ``etl_time``.  Rows equal in ``gdid``, ``p_day`` and
``etl_time`` are copies, so the latest row is unique up to copies.  The
choice is an aggregate (``max_by``), which Spark computes partially before
the shuffle, instead of a window that would shuffle and sort every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_docs.functions.engine import sized_space


def latest_rows(df: DataFrame, keys: Sequence[str] = ("p_day", "gdid"), order: str = "etl_time",
                count_as: str | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order``, all columns kept.

    With ``count_as``, also adds how many rows the key had.
    """
    others = [c for c in df.columns if c not in keys]
    aggs = [F.max_by(F.struct(*others), F.col(order)).alias("_row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    picked = df.groupBy(*keys).agg(*aggs)
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in others], *([count_as] if count_as else []))


def representing_tables(tables: DataFrame, *fields: str) -> DataFrame:
    """``fields`` of the latest row of each table and day, with its typed ``space`` (null when unknown or negative).

    Other fields, such as long comments, are neither read nor shuffled.
    """
    rep = latest_rows(tables.select("p_day", "gdid", "etl_time", "db_engine", "total_size", "data_length", *fields))
    return rep.withColumn("space", sized_space(rep["db_engine"], rep["total_size"], rep["data_length"]))
