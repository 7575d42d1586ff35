"""Document quality from a conditional random field over lines.

Every line is good or bad.  A linear chain ties a line's label to its own
features, to those of the lines before and after it, and to the label of the line
before.  Training takes labelled documents, whose lines all carry the document's
label.  A document's score is the mean chance that its lines are good, weighted
by their length.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Most labelled documents that the model is fitted to, chosen by a hash of their id, and the most lines in all of them.
#: A document with over a hundredth of these lines takes no part in training, so that it can't displace the others.
TRAINING_DOCUMENTS = 3000
TRAINING_LINES = 300_000
#: Every document whose hashed id leaves 0 when divided by this is held out of training.
HELD_OUT = 5
GOOD_FROM = 0.3

#: Character classes whose share of a line is a feature.
CLASSES = [b"#*$%&<>", b"|", b"!?", b".,;:", b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" \t\r\v\f"]
_LINE_FEATURES = len(CLASSES) + 5
#: Features of a line with its two neighbours, and a constant.
FEATURES = 3 * _LINE_FEATURES + 1

_TABLES = np.zeros((len(CLASSES), 256), dtype=np.uint8)
for _row, _characters in zip(_TABLES, CLASSES):
    _row[list(_characters)] = 1


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line of a text, and each line's weight: its bytes plus one.

    An empty or null text is one empty line.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    lines = raw.split(b"\n")
    sizes = np.array([len(x) for x in lines])
    own = np.zeros((len(lines), _LINE_FEATURES))
    data = np.frombuffer(raw + b"\n", dtype=np.uint8)
    starts = np.concatenate(([0], np.cumsum(sizes + 1)[:-1]))
    long = np.maximum(sizes, 1)
    for i, table in enumerate(_TABLES):
        own[:, i] = np.minimum(np.add.reduceat(table[data], starts, dtype=np.int64) / long * 4, 1)
    seen: set[bytes] = set()
    for i, line in enumerate(lines):
        words = line.split()
        if words:
            own[i, -5] = 1 - len(set(words)) / len(words)
            own[i, -4] = min(len(line) / len(words) / 20, 2)
            own[i, -3] = line in seen
            seen.add(line)
        else:
            own[i, -2] = 1
    own[:, -1] = np.log1p(sizes) / 10
    beside = np.zeros((len(lines), FEATURES))
    beside[:, :_LINE_FEATURES] = own
    beside[1:, _LINE_FEATURES : 2 * _LINE_FEATURES] = own[:-1]
    beside[:-1, 2 * _LINE_FEATURES : -1] = own[1:]
    beside[:, -1] = 1
    return beside, sizes + 1


def good_chances(scores: np.ndarray, stay: float) -> np.ndarray:
    """Forward-backward: the chance of each line to be good.

    ``scores`` is the log-odds of good that a line has by itself, and ``stay``
    the reward of a line that has the label of the one before.
    """
    same, count = math.exp(-abs(stay)), len(scores)
    keep, change = (1.0, same) if stay >= 0 else (same, 1.0)
    odds = np.exp(np.clip(scores, -30, 30)).tolist()
    ahead, state = [], 1.0
    for i, own in enumerate(odds):
        state = own * ((keep * state + change) / (change * state + keep) if i else 1.0)
        ahead.append(state)
    chances, after = np.empty(count), 1.0
    for i in range(count - 1, -1, -1):
        both = ahead[i] * after
        chances[i] = both / (1 + both)
        after = after * odds[i]
        after = (keep * after + change) / (change * after + keep)
    return chances


def _padded(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Places of all lines in a grid of documents, longest first."""
    order = np.argsort([-len(d) for d in documents], kind="stable")
    return order, np.array([len(documents[i]) for i in order])


def fitted(documents: list[np.ndarray], labels: np.ndarray, rounds: int = 150, ridge: float = 1e-3) -> tuple[np.ndarray, float]:
    """Line weights and the reward for staying, by gradient ascent on the mean log-likelihood of a line.

    Without documents, nothing is known and all weights are zero.
    """
    weights, stay = np.zeros(FEATURES), 0.0
    if not documents:
        return weights, stay
    order, sizes = _padded(documents)
    lines = np.concatenate([documents[i] for i in order])
    first = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    good = np.repeat(labels[order].astype(float), sizes)
    share = np.repeat(1.0 / sizes, sizes) / len(sizes)
    links = np.maximum(sizes - 1, 0)
    longest = int(sizes[0])
    active = [int((sizes > t).sum()) for t in range(longest)]
    moment, spread = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for step in range(1, rounds + 1):
        own = np.clip(lines @ weights, -30, 30)
        ahead, after = np.zeros(len(own)), np.zeros(len(own))
        passed = lambda x: np.logaddexp(x + stay, 0) - np.logaddexp(x, stay)
        for t in range(longest):
            at = first[: active[t]] + t
            ahead[at] = own[at] + (passed(ahead[at - 1]) if t else 0)
        for t in range(longest - 2, -1, -1):
            at = first[: active[t + 1]] + t
            after[at] = passed(own[at + 1] + after[at + 1])
        chance = 1 / (1 + np.exp(-np.clip(ahead + after, -500, 500)))
        # A pair of neighbours has one label with the chance that their joint odds give.
        second = np.ones(len(own), dtype=bool)
        second[first] = False
        at = np.flatnonzero(second)
        left, right = ahead[at - 1], own[at] + after[at]
        equal = np.logaddexp(left + right, 0) + stay
        together = 1 / (1 + np.exp(np.clip(np.logaddexp(left, right) - equal, -500, 500)))
        gradient = np.append(lines.T @ ((good - chance) * share), ((1 - together) * share[at]).sum()) - ridge * np.append(weights, stay * 10)
        moment = 0.9 * moment + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        move = 0.15 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights, stay = weights + move[:-1], stay + float(move[-1])
    return weights, stay


def quality_of(text: str | None, weights: np.ndarray, stay: float) -> float:
    """Length-weighted mean chance of a text's lines to be good."""
    lines, sizes = line_features(text)
    return float(np.average(good_chances(lines @ weights, stay), weights=sizes))


def held_out(doc_id: str = "doc_id") -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT == 0, F.lit(False))


def trained(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS,
            lines: int = TRAINING_LINES) -> tuple[np.ndarray, float]:
    """Fit the field to at most ``most`` documents with a label, held-out ones excepted, and at most ``lines`` lines.

    Documents whose labels are missing or disagree are left out.
    """
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("most"))
    chosen = known.where(F.col("label").isNotNull() & (F.col("label") == F.col("most")) & ~held_out())
    draw = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = chosen.orderBy(*draw).limit(most).select("doc_id", "label")
    # The chosen rows are bounded by ``most``, so they can be sent to every task.
    breaks = F.length(F.regexp_replace("text", "[^\n]+", ""))
    sizes = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(
        F.sum(F.coalesce(breaks, F.lit(0)) + 1).alias("size"))
    upto = F.sum("size").over(Window.orderBy(*draw))
    chosen = sizes.where(F.col("size") <= lines / 100).withColumn("upto", upto).where(F.col("upto") <= lines).select("doc_id", "label")

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([line_features(t)[0].ravel() for t in texts])

    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", features("text").alias("lines"))
    found = sorted(rows.collect(), key=lambda r: (r["doc_id"], len(r["lines"])))
    return fitted([np.array(r["lines"]).reshape(-1, FEATURES) for r in found], np.array([r["label"] for r in found]))


def scored(documents: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``doc_id`` and ``score`` of every row; only the text counts."""
    weights, stay = model

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([quality_of(t, weights, stay) for t in texts], dtype="float64")

    return documents.select("doc_id", score("text").alias("score"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, from a model that never sees the held-out ones."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = trained(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
