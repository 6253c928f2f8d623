"""Read and write Parquet tables and small text files on any Hadoop-compatible file system. Writes never overwrite."""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Produces much smaller files than Spark's default codec, Snappy.
COMPRESSION = "zstd"


def join_path(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return a DataFrame that reads it back."""
    df.write.parquet(path, partitionBy=partition_by, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared scratch directory and read it back.

    This truncates the lineage, survives executor loss and gives the planner accurate size statistics.
    """
    return write_table(df, new_scratch_path(df.sparkSession))


def new_scratch_path(spark: SparkSession) -> str:
    """An unused path in the shared folder that ``spark.checkpoint.dir`` names, or else in the warehouse."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    root = root or spark.conf.get("spark.sql.warehouse.dir")
    return join_path(root, "giftferry", uuid.uuid4().hex)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint_files(spark: SparkSession, paths: list[str]) -> str:
    """Hash the path, size and modification time of every file under ``paths``, without opening any file."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return str(
        files_df.selectExpr(
            "sum(CAST(xxhash64(path, length, modificationTime) AS decimal(38, 0)))"
        ).first()[0]
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """The names in ``folder``; none if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a new file, failing if ``path`` already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Atomically rename a file within one file system, failing if ``new_path`` already exists."""
    (fs, src), (_, dst) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, new_path)
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"{path} cannot be moved to {new_path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_files(spark: SparkSession, *paths: str) -> list[str]:
    """Recursively list the URIs of non-hidden files under ``paths``, using Spark's parallel file listing."""
    files_df = spark.read.load(
        [escape_glob(path) for path in paths], "binaryFile", recursiveFileLookup=True
    )
    return sorted(files_df.inputFiles())


def uri_to_path(uri: str) -> str:
    """Convert a file URI to a URL-decoded, glob-escaped path for Spark's readers."""
    return escape_glob(unquote(uri))


def build_folder_regex(spark: SparkSession, folder: str) -> str:
    """Build a regex matching the ``folder`` prefix of any file URI under it, regardless of URL encoding."""
    scheme_authority_regex = "^[^:/]+:(?://[^/]*)?"
    depth = (
        re.sub(scheme_authority_regex, "", qualify_path(spark, folder))
        .rstrip("/")
        .count("/")
    )
    return f"{scheme_authority_regex}(?:/[^/]+){{{depth}}}/"


def get_relative_path(spark: SparkSession, folder: str, uri: str) -> Column:
    """Convert the file URI in column ``uri`` to a URL-decoded path relative to ``folder``."""
    encoded_path = F.regexp_replace(uri, build_folder_regex(spark, folder), "")
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
