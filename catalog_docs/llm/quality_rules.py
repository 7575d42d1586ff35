"""Quality rules whose cutoffs are chosen so that few good documents are rejected.

Each document gets word, symbol and repetition counts.  A document fails the
base rules if it is very short or mostly repeats itself.  For the others there
is a ladder of cutoffs from lenient to strict.  In each stratum (a language),
labelled good documents show how many a step would wrongly reject, and an exact
binomial test tells whether the true share is below the allowed one.  Steps are
tested in order and the first failure ends the climb, so several steps need no
correction; the error level is divided by the number of strata.  A stratum with
too few labels to prove anything keeps every document.

Only DataFrame functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_docs.workspace import staged

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Largest allowed values (``repeated_lines`` is for each ten words), from the most lenient step to the strictest.
LADDER = [
    {"symbols_per_word": 2.0, "repeated_words": 0.50, "repeated_lines": 0.90, "word_length": 25.0},
    {"symbols_per_word": 1.0, "repeated_words": 0.45, "repeated_lines": 0.75, "word_length": 20.0},
    {"symbols_per_word": 0.5, "repeated_words": 0.40, "repeated_lines": 0.60, "word_length": 17.0},
    {"symbols_per_word": 0.3, "repeated_words": 0.35, "repeated_lines": 0.50, "word_length": 15.0},
    {"symbols_per_word": 0.2, "repeated_words": 0.30, "repeated_lines": 0.40, "word_length": 14.0},
]
#: Largest share of good documents that a stratum may lose, and the chance that the promise fails anywhere.
FALSE_REJECTIONS = 0.02
ERROR_LEVEL = 0.05


def with_measures(documents: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    Words are runs of anything but ASCII white space.  ``n_repeat_words``
    counts the words inside three-word windows that occur twice or more.  A
    null text has zero of everything.  Columns with these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    first = documents.withColumns({
        "_words": F.array_remove(F.split(text, SPACE), ""),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "_lines": lines,
    })
    windows = F.when(F.size("_words") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("_words") - 3),
        lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(3)]),
    )).otherwise(F.array().cast("array<bigint>"))
    second = first.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": windows,
    }).drop("_words", "_lines")
    third = second.withColumn("_places", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda x, i: F.struct(x.alias("window"), i.alias("at")))),
    )).drop("_windows")

    def repeated(x: Column, i: Column) -> Column:
        same = lambda j: F.coalesce(F.get("_places", j)["window"] == x["window"], F.lit(False))
        return same(i - 1) | same(i + 1)

    fourth = third.withColumn("_starts", F.sort_array(
        F.transform(F.filter("_places", repeated), lambda x: x["at"]))).drop("_places")
    # A window covers three words, or fewer new ones if the next repeated window starts inside it.
    covered = F.aggregate(
        F.transform("_starts", lambda x, i: F.least(F.lit(3), F.coalesce(F.get("_starts", i + 1) - x, F.lit(3)))),
        F.lit(0), lambda total, x: total + x,
    )
    return fourth.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_starts")


def base_failed() -> Column:
    """True for documents that are very short or mostly repeat themselves."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def failed_step() -> Column:
    """Number of the first step of the ladder that rejects a measured document, from 1; null if none does."""
    words = F.greatest("n_words", F.lit(1))
    values = {
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_words": F.col("n_repeat_words") / words,
        "repeated_lines": F.col("n_dup_lines") / words * F.lit(10),
        "word_length": F.col("word_chars") / words,
    }
    steps = [
        F.when(F.greatest(*[(values[name] > most).cast("int") for name, most in step.items()]) == 1, F.lit(i))
        for i, step in enumerate(LADDER, 1)
    ]
    return F.coalesce(*steps)


def binomial_tail(n: Column, k: Column, share: float) -> Column:
    """P(X <= k) for n trials of probability ``share``; 1 where k is above the mean, as no test needs it there."""
    odds = math.log(share / (1 - share))
    start = F.struct((n * math.log1p(-share)).alias("term"), (n * math.log1p(-share)).alias("total"))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i) + odds
        larger, smaller = F.greatest(term, state["total"]), F.least(term, state["total"])
        return F.struct(term.alias("term"), (larger + F.log1p(F.exp(smaller - larger))).alias("total"))

    terms = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.when(k > n * share, F.lit(1.0)).otherwise(F.exp(F.aggregate(terms, start, add)["total"]))


def proven_steps(measured: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The strictest proven step of the ladder in each stratum: columns ``stratum`` and ``step``.

    ``labels`` has ``doc_id`` and ``quality``; a document counts as good if all
    its labels are 1.  Strata without a proven step are left out.
    """
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    failed = (
        measured.where(~base_failed()).select("doc_id", F.col(stratum).alias("stratum"), failed_step().alias("failed"))
        .join(good, "doc_id", "left_semi")
    )
    rejected = [F.count(F.when(F.col("failed") <= i, 1)).alias(f"step_{i}") for i in range(1, len(LADDER) + 1)]
    counts = failed.groupBy("stratum").agg(F.count("*").alias("n"), *rejected)
    level = counts.select(F.lit(ERROR_LEVEL) / F.greatest(F.count("*"), F.lit(1))).scalar()
    proven = F.array(*[
        binomial_tail(F.col("n"), F.col(f"step_{i}"), FALSE_REJECTIONS) <= level for i in range(1, len(LADDER) + 1)
    ])
    failure = F.array_position(proven, False)
    step = F.when(failure == 0, F.lit(len(LADDER))).otherwise(failure - 1).cast("int")
    return staged(counts.select("stratum", step.alias("step")).where("step > 0"), "cutoffs")


def with_verdicts(measured: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    The table of cutoffs has one row for each stratum.
    """
    steps = proven_steps(measured, labels, stratum).withColumnsRenamed({"stratum": "_stratum", "step": "_step"})
    judged = measured.join(steps, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
    passed = F.coalesce(failed_step() > F.col("_step"), F.lit(True))
    return judged.withColumns({"base_failed": base_failed(), "kept": ~base_failed() & passed}).drop("_stratum", "_step")


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that pass all rules, with their columns."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = documents.select("doc_id", "lang", "text", F.struct(*documents.columns).alias("_row"))
    measured = staged(with_measures(rows).select("doc_id", "lang", "_row", *measures), "measures")
    return with_verdicts(measured, labels).where("kept").select("_row.*")


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's counts, whether it fails the base rules, and whether it is kept."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang", "text")
    measured = staged(with_measures(documents).drop("text"), "measures")
    return with_verdicts(measured, spark.read.parquet(f"{sf_dir}/labels.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
