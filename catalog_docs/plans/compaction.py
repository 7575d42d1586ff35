"""Rewrite published days that lie in many small files into few large ones.

The large files form a new publication of the day.  It gets its success file, which
readers go by, only after its rows have been compared with the old ones, so a
reader sees one publication or the other, whole.  Old files stay for readers that
have begun with them.  A run that stops leaves a folder that nobody reads; the
next run compacts the day anew.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_docs.plans.publish import (
    DAY_OF_FILE,
    DETAIL_SCHEMA,
    PartitionRegistry,
    folder_sizes,
    new_publication,
    published_folders,
    row_bags,
)
from catalog_docs.workspace import new_marker

TARGET_BYTES = 128 * 1024 * 1024
RESULT_SCHEMA = "p_day string, files_before bigint, files_after bigint, rows bigint"


class ChangedRowsError(RuntimeError):
    """The new files of a day do not hold the rows of the old ones; readers never see them."""


def is_compact(files: int, size: int, target_bytes: int = TARGET_BYTES) -> bool:
    """Whether ``files`` files are few enough for ``size`` bytes: on average about half the target size or more."""
    return files <= 1 + 2 * size / target_bytes


def _sizes(spark: SparkSession, folders: list[str]) -> dict[str, tuple[int, int]]:
    """Files and bytes of each day; one small row a day comes back."""
    return {r.p_day: (r.files, r.bytes) for r in folder_sizes(spark, folders).collect()} if folders else {}


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(DETAIL_SCHEMA).parquet(folder)


def compact_day(spark: SparkSession, root: str, day: str, folder: str, size: int, target_bytes: int = TARGET_BYTES) -> str:
    """Write the rows in ``folder``, ``size`` bytes in all, to files of about ``target_bytes``; return their folder.

    A day that is published anew in the meantime keeps its new content.
    """
    files = None
    while files is None or not is_compact(files, size, target_bytes):
        # Large files compress better than small ones, so the first number of files can turn out too high.
        path = new_publication(spark, root, day)
        (
            _rows(spark, folder).coalesce(max(1, -(-size // target_bytes)))
            .write.mode("append").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
        )
        files, size = _sizes(spark, [path]).get(day, (0, 0))
    old, new = (row_bags(_rows(spark, f).withColumn("_day", F.lit(day)), parsed=False) for f in (folder, path))
    if old != new:
        raise ChangedRowsError(f"{path} does not hold the rows of {folder}")
    newest = published_folders(spark, root)[day]
    if newest != folder:
        return newest
    new_marker(spark, f"{path}/_SUCCESS")
    return path


def compact_published_days(spark: SparkSession, root: str, target_bytes: int = TARGET_BYTES,
                           registry: PartitionRegistry | None = None, max_parallel_days: int = 8) -> DataFrame:
    """Compact every day under ``root`` that needs it; return each day's files before and after, and its rows.

    Days that are compact keep their files, so a second run writes nothing.
    ``registry`` and its catalog table, if given, follow the days that they know
    under ``root``.  Do not publish a day while this runs: a publication that
    started earlier and ends later would be passed over.
    """
    folders = published_folders(spark, root)
    if not folders:
        return spark.createDataFrame([], RESULT_SCHEMA)
    before = _sizes(spark, list(folders.values()))
    scattered = sorted(day for day, sizes in before.items() if not is_compact(*sizes, target_bytes))

    def compact(day: str) -> str:
        return compact_day(spark, root, day, folders[day], before[day][1], target_bytes)

    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel_days, len(scattered)))) as pool:
        now = folders | dict(zip(scattered, pool.map(compact, scattered)))
    if scattered:
        spark.catalog.refreshByPath(root)
    if registry is not None:
        # Also days that an earlier run compacted and then stopped before it came here.
        known = {r.p_day for r in registry.partitions().select("p_day").collect()}
        registry.register_many({day: path for day, path in now.items() if day in known}, root)
    after = _sizes(spark, list(now.values()))
    counts = {r.p_day: r["count"] for r in (
        spark.read.schema(DETAIL_SCHEMA).parquet(*now.values())
        .groupBy(F.regexp_extract("_metadata.file_path", DAY_OF_FILE, 1).alias("p_day")).count().collect())}
    none = (0, 0)
    return spark.createDataFrame(
        [(day, before.get(day, none)[0], after.get(day, none)[0], counts.get(day, 0)) for day in sorted(now)], RESULT_SCHEMA)
