"""Column names that look like misspellings of a much more common name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_docs.functions.text import trim_white_space
from catalog_docs.operators.latest import latest_rows
from catalog_docs.plans.detail import day_snapshots
from catalog_docs.workspace import staged

#: Names of more characters are compared by thirds, since a name has about half the square of its length in shortened forms.
LONG = 64
EDITS = 2


def _without(text: Column, at: Column) -> Column:
    """``text`` without its character number ``at``, counted from 1."""
    return F.concat(text.substr(F.lit(1), at - 1), text.substr(at + 1, F.length(text)))


def shortened_forms(name: Column) -> Column:
    """``name`` and all that is left of it without one or two characters.

    Two names that are at most two edits apart have one of these in common.
    """
    places = F.sequence(F.lit(1), F.length(name))
    once = F.transform(places, lambda at: F.struct(at.alias("at"), _without(name, at).alias("rest")))
    twice = F.flatten(F.transform(once, lambda form: F.transform(
        F.filter(places, lambda at: (at >= form["at"]) & (at < F.length(name))), lambda at: _without(form["rest"], at))))
    return F.concat(F.array(name), once["rest"], twice)


def _third(name: Column, length: Column, part: int, shift: int = 0) -> Column:
    """Third number ``part`` of a name of ``length`` characters, looked up ``shift`` characters further on in ``name``."""
    start, end = (F.floor(length * n / 3).cast("int") for n in (part, part + 1))
    return F.concat_ws(" ", length, F.lit(part), name.substr(start + 1 + shift, end - start))


def thirds(name: Column) -> Column:
    """The three parts of a long name; two edits leave one of them whole."""
    return F.array(*[_third(name, F.length(name), part) for part in range(3)])


def possible_thirds(name: Column) -> Column:
    """All parts that a name at most two edits from ``name`` can have in common with it."""
    moves = range(-EDITS, EDITS + 1)
    return F.array(*[_third(name, F.length(name) + more, part, shift) for more in moves for part in range(3) for shift in moves])


def _keyed(names: DataFrame, parts) -> DataFrame:
    """``names`` once for each hash under which it meets similar names with the same digits."""
    name, length = F.col("name"), F.length("name")
    none = F.array().cast("array<string>")
    forms = F.concat(F.when(length <= LONG + EDITS, shortened_forms(name)).otherwise(none), F.when(length > LONG, parts(name)).otherwise(none))
    keys = F.array_distinct(F.transform(forms, lambda form: F.xxhash64(form, F.col("digits"))))
    return names.select("*", F.explode(keys).alias("key"))


def near_names(names: DataFrame, factor: float) -> DataFrame:
    """For each of ``names`` (``name``, ``columns``) the nearest name that at least ``factor`` times as many columns carry.

    Names are at most two edits apart and hold the same digits in the same
    order.  Ties go to the more common name, then to the first in order.
    """
    names = staged(names.withColumn("digits", F.regexp_replace("name", "[^0-9]", "")), "column-names")
    common = _keyed(names.where(F.col("columns") >= factor), thirds).select(
        "key", F.col("name").alias("suggestion"), F.col("columns").alias("suggestion_columns"), F.col("digits").alias("same_digits"))
    met = _keyed(names, possible_thirds).join(common, "key").where(
        (F.col("suggestion_columns") >= F.col("columns") * factor) & (F.col("digits") == F.col("same_digits")))
    near = met.withColumn("edits", F.levenshtein("name", "suggestion", EDITS)).where(F.col("edits") > 0)
    best = F.min(F.struct("edits", (-F.col("suggestion_columns")).alias("less"), "suggestion")).alias("best")
    return near.groupBy("name", "columns").agg(best).select(
        F.col("name").alias("column_name"), "columns", "best.suggestion", (-F.col("best.less")).alias("suggestion_columns"), "best.edits")


def misspelled_column_names(spark: SparkSession, source, factor: float = 10, day: str | None = None) -> DataFrame:
    """Rare column names of ``day`` that are one or two edits from a name that is ``factor`` times as common.

    Case and white space at the ends don't matter, and each column counts once.
    """
    snaps, _ = day_snapshots(spark, source, day)
    columns = latest_rows(snaps.column.select("gdid", "etl_time", "column_name"), keys=["gdid"])
    named = columns.select(F.lower(trim_white_space(F.col("column_name"))).alias("name")).where("name <> ''")
    return near_names(named.groupBy("name").agg(F.count(F.lit(1)).alias("columns")), factor)
