"""Turn a table of web documents into token ids, ready for training.

Each stage takes what the one before it kept, as a table of documents:

1. documents that fail the quality rules go;
2. one document of each group of near copies stays;
3. passages that repeat anywhere go;
4. documents are put in an order in which sources follow their target weights;
5. texts become token ids, in that order, with their position in it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_docs.llm.byte_pairs import RANK_FILE, encoded_and_decoded
from catalog_docs.llm.mixing import in_mixed_order
from catalog_docs.llm.near_copies import without_near_copies
from catalog_docs.llm.quality_rules import good_documents
from catalog_docs.llm.repeats import with_unique_text
from catalog_docs.workspace import staged


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_copies(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return with_unique_text(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return in_mixed_order(docs)


def place_in_files() -> Column:
    """Where a row is in the files of its table: readers take files in any order."""
    name = F.col("_metadata.file_name")
    part = F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("long")
    return F.struct(part.alias("part"), name.alias("file"), F.col("_metadata.row_index").alias("row"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token rows sorted by ``position``, the place of each document in the mixture; ``docs`` is read from files."""
    ordered = docs.select("doc_id", "text", place_in_files().alias("position")).orderBy("position")
    return encoded_and_decoded(ordered, f"{os.environ['TOKENIZER_DIR']}/{RANK_FILE}", ["position"])


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near copies", drop_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("source mixing", mix_sources),
    ("byte-pair encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of the last stage for the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
