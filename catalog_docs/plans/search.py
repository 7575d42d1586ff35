"""Search the resources of a day by the words of their names and comments.

A day's words are written once as an index: one row for each resource and
word, in the order of words.  A search then reads only the parts of the files
that hold the words asked for.  Common words lie in many files, so no task has
to read all resources of one word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalog_docs.functions.text import text_of
from catalog_docs.operators.documents import NAME_FIELDS
from catalog_docs.operators.latest import latest_rows
from catalog_docs.plans.detail import day_snapshots
from catalog_docs.workspace import new_work_dir, newest_version, next_version, staged

#: A Han character, or a run of other letters and decimal digits.
WORD = r"\p{IsHan}|[\p{L}\p{Nd}&&[^\p{IsHan}]]+"
#: How soon further mentions of a word stop to count, and how much long texts are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def words_of(text: Column) -> Column:
    """The words of ``text`` in lower case, repeats kept."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def write_word_index(spark: SparkSession, source, root: str, day: str | None = None) -> str:
    """Write the word index of ``day`` as a new version under ``root`` and return its folder.

    Each row has a ``word``, a resource (``resource_type``, ``gdid``, ``resource_name``),
    how often the word ``occurs`` there, the resource's ``length`` in words, and two
    figures of the whole day: ``resources`` that have words, and their ``mean_length``.
    """
    snaps, _ = day_snapshots(spark, source, day)
    kinds = []
    for kind, df in (("db", snaps.db), ("table", snaps.table), ("column", snaps.column)):
        name, comment = NAME_FIELDS[kind], f"{kind}_comment"
        rows = latest_rows(df.select("gdid", "etl_time", name, comment), keys=["gdid"])
        kinds.append(rows.select(F.lit(kind).alias("resource_type"), "gdid", text_of(rows, name).alias("resource_name"),
                                 words_of(F.concat_ws(" ", name, comment)).alias("words")))
    texts = staged(kinds[0].union(kinds[1]).union(kinds[2]).where(F.size("words") > 0), "resource-words")
    resources, mean_length = texts.agg(F.count(F.lit(1)), F.avg(F.size("words"))).first()
    resource = ["resource_type", "gdid", "resource_name", "length"]
    each = texts.withColumn("length", F.size("words")).select(*resource, F.explode("words").alias("word"))
    order = ["word", "resource_type", "gdid"]
    path = next_version(spark, root)
    each.groupBy("word", *resource).agg(F.count(F.lit(1)).alias("occurs")).withColumns(
        {"resources": F.lit(resources), "mean_length": F.lit(mean_length).cast("double")}
    ).repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)
    return path


def search_index(spark: SparkSession, root: str, text: str, k: int = 50) -> DataFrame:
    """The ``k`` resources that the newest index under ``root`` ranks highest for the words of ``text``.

    A word counts more the fewer resources have it (BM25).  Ties go by kind, then gdid.
    """
    path = newest_version(spark, root)
    if path is None:
        raise ValueError(f"no word index at {root}")
    asked = spark.range(1).select(F.array_distinct(words_of(F.lit(text)))).first()[0]
    found = spark.read.parquet(path).where(F.col("word").isin(asked))
    # One row for each word asked for.
    spread = F.broadcast(found.groupBy("word").agg(F.count(F.lit(1)).alias("having")))
    rarity = F.log(1 + (F.col("resources") - F.col("having") + 0.5) / (F.col("having") + 0.5))
    held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.col("mean_length"))
    weight = rarity * (SATURATION + 1) * F.col("occurs") / (F.col("occurs") + held_back)
    scored = found.join(spread, "word").groupBy("resource_type", "gdid", "resource_name").agg(F.round(F.sum(weight), 6).alias("score"))
    order = [F.col("score").desc(), F.col("resource_type"), F.col("gdid")]
    return scored.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "resource_type", "gdid", "resource_name", "score")


def catalog_search(spark: SparkSession, source, text: str = "order amount", k: int = 50, day: str | None = None,
                   root: str | None = None) -> DataFrame:
    """Index the words of ``day`` under ``root`` and rank its resources for the words of ``text``.

    Later searches of the same day can call ``search_index`` alone.
    """
    root = root or new_work_dir(spark, "word-index")
    write_word_index(spark, source, root, day)
    return search_index(spark, root, text, k)
