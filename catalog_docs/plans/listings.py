"""Column listings and comment suggestions for people who document the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalog_docs.functions.text import trim_white_space
from catalog_docs.operators.latest import latest_rows
from catalog_docs.operators.nesting import DESCRIPTOR_FIELDS
from catalog_docs.plans.detail import resolve_day, resource_detail
from catalog_docs.sources.snapshots import open_snapshots

#: Documents of any length are read, and one that cannot be read stops the job.
_WHOLE = {"maxStringLen": str(2**31 - 1), "mode": "FAILFAST"}
_ENTRIES = f"array<struct<{','.join(f'{name}:string' for name in DESCRIPTOR_FIELDS)}>>"


def listed_columns(detail: DataFrame) -> DataFrame:
    """One row per entry of the column list in each table document of ``detail``.

    An entry is a partition column if the document's partition list has an
    equal one.  Both lists are laid out as rows and meet by content, so a very
    wide table is spread over tasks and its lists are never compared with each
    other entry by entry.  Rows of entries carry no text of the document, which
    would be copied for each of them.
    """
    document = F.from_json("json_detail", "data struct<database:string,columns:string,partitions:string>", _WHOLE)["data"]
    tables = detail.where(F.col("resource_type") == "table").select(
        F.col("gdid").alias("table_gdid"), F.col("resource_name").alias("table_name"),
        F.xxhash64("json_detail").alias("document"), document.alias("data"),
    )
    columns, partitions = (F.from_json(F.col("data")[side], _ENTRIES, _WHOLE) for side in ("columns", "partitions"))
    # Entries of the partition list have position 0.
    entries = F.concat(
        F.transform(columns, lambda x, i: F.struct((i + 1).alias("position"), x.alias("entry"))),
        F.transform(partitions, lambda x: F.struct(F.lit(0).alias("position"), x.alias("entry"))),
    )
    lists = tables.select("table_gdid", "table_name", F.col("data.database").alias("db_name"), "document", entries.alias("entries"))
    rows = lists.select("table_gdid", "table_name", "db_name", "document", F.explode("entries").alias("x"))
    rows = rows.select("table_gdid", "table_name", "db_name", "document", "x.position", "x.entry.*")
    equal = Window.partitionBy("table_gdid", "document", *DESCRIPTOR_FIELDS)
    return rows.withColumn("is_partition", F.min("position").over(equal) == 0).where("position > 0").drop("document")


def columns_from_documents(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """The columns of every table of ``day``, read back from its published documents alone."""
    return listed_columns(resource_detail(spark, source, day))


def suggest_column_comments(spark: SparkSession, source, day: str | None = None) -> DataFrame:
    """For each column of ``day`` without a comment, the one most used for columns of the same name.

    ``support`` is the number of columns that carry the suggestion; of equally
    common comments, the first in code-point order is suggested.
    """
    snaps = open_snapshots(spark, source)
    day = resolve_day(snaps, day)
    rows = snaps.column.where(F.col("p_day") == day).select("gdid", "etl_time", "table_gdid", "column_name", "column_comment")
    columns = latest_rows(rows, keys=["gdid"]).where("column_name is not null")
    filled = F.coalesce(trim_white_space(F.col("column_comment")) != "", F.lit(False))
    used = columns.where(filled).groupBy("column_name", "column_comment").agg(F.count("*").alias("support"))
    best = used.groupBy("column_name").agg(F.min(F.struct((-F.col("support")).alias("less"), "column_comment")).alias("best"))
    return columns.where(~filled).join(best, "column_name").select(
        "gdid", "table_gdid", "column_name", F.col("best.column_comment").alias("suggested_comment"), (-F.col("best.less")).alias("support"))
