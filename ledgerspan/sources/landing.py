"""Landing directory: which CSV extracts are ready to load.

An extract ``x.csv`` is ready when a file ``x.csv.done`` exists beside it, at
any depth. The marker's size and content do not matter. The listing is a
DataFrame ``(file_id, path, bytes, modified_ts)``; it can come from a table
(as supplied by an upstream file inventory) or from ``list_files``, which
lists a real directory with the Hadoop file system API.
"""

from __future__ import annotations

import datetime as _dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATA_SUFFIX = ".csv"
MARKER_SUFFIX = ".done"
LIST_THREADS = 8

LISTING_SCHEMA = "file_id bigint, path string, bytes bigint, modified_ts timestamp_ntz"


def _data_files(listing: DataFrame) -> DataFrame:
    return listing.where(F.col("path").endswith(DATA_SUFFIX))


def _markers(listing: DataFrame) -> DataFrame:
    return listing.where(F.col("path").endswith(DATA_SUFFIX + MARKER_SUFFIX)).select(
        F.col("path").alias("marker_path"), F.col("modified_ts").alias("marker_ts")
    )


def ready_files(listing: DataFrame) -> DataFrame:
    """Data files with a sibling ``.done`` marker: file_id, path, marker_ts."""
    data = _data_files(listing)
    markers = _markers(listing)
    joined = data.join(markers, F.concat(data["path"], F.lit(MARKER_SUFFIX)) == markers["marker_path"])
    return joined.select("file_id", "path", "marker_ts")


def not_ready_files(listing: DataFrame) -> DataFrame:
    """Data files still without their marker: file_id, path, modified_ts."""
    data = _data_files(listing)
    markers = _markers(listing)
    missing = data.join(
        markers, F.concat(data["path"], F.lit(MARKER_SUFFIX)) == markers["marker_path"], "left_anti"
    )
    return missing.select("file_id", "path", "modified_ts")


def _local_entries(folder: str):
    """Files of a folder on a mounted disk, and the folders in it."""
    files, folders = [], []
    with os.scandir(folder) as found:
        for entry in found:
            if entry.is_dir():
                folders.append(entry.path)
            elif os.path.exists(entry.path) and not (entry.name.startswith(".") and entry.name.endswith(".crc")):
                files.append((entry.path, entry.stat().st_size, entry.stat().st_mtime_ns // 1_000_000))
    return files, folders


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List every file under ``root`` (all depths) as a landing listing.

    Only file names, sizes and times reach the driver, as with any Spark file
    source; ``file_id`` is a 64-bit hash of the path. Zero-byte files are
    listed too, which matters for empty ``.done`` markers. Folders are listed
    without the files' permissions and block locations, which cost a call each.
    Mounted folders are listed by the operating system, others by Hadoop, which
    takes several calls for each file. Hadoop's checksum files are left out.
    """
    root_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = root_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def entries(folder):
        """Files of one folder, and the folders in it."""
        files, folders = [], []
        for status in fs.listStatus(folder):
            if status.isDirectory():
                folders.append(status.getPath())
                continue
            files.append((status.getPath().toUri().getPath(), int(status.getLen()), status.getModificationTime()))
        return files, folders

    rows, level = [], [root_path] if fs.exists(root_path) else []
    if fs.getUri().getScheme() == "file":
        entries, level = _local_entries, [os.path.abspath(path.toUri().getPath()) for path in level]
    with ThreadPoolExecutor(LIST_THREADS) as pool:
        while level:
            found = list(pool.map(entries, level))
            rows += [(path, size, _utc(millis)) for files, _ in found for path, size, millis in files]
            level = [folder for _, folders in found for folder in folders]
    listing = spark.createDataFrame(rows, "path string, bytes bigint, modified_ts timestamp_ntz")
    return listing.select(F.xxhash64("path").alias("file_id"), "path", "bytes", "modified_ts")


def _utc(millis: int) -> _dt.datetime:
    return _dt.datetime.fromtimestamp(millis / 1000, _dt.UTC).replace(tzinfo=None)
