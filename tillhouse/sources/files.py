"""File utilities that use the Hadoop FileSystem API to support any path Spark can read."""

import re
from contextlib import closing

from pyspark.sql import SparkSession

# IDs make up most of the stored data. Snappy, Spark's default, only compresses repeated byte
# sequences, so it leaves them uncompressed.
PARQUET_CODEC = "zstd"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark readers treat every path as a glob."""
    return re.sub(r"[][{}*?]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    return _resolve_filesystem(spark, path)[1].toString()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_completed_writes(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of subfolders that contain a ``_SUCCESS`` marker."""
    fs, pattern = _resolve_filesystem(spark, f"{escape_glob(folder)}/*/_SUCCESS")
    return [
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(pattern) or ()
    ]


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the subfolder names, or an empty list if ``folder`` does not exist."""
    fs, pattern = _resolve_filesystem(spark, f"{escape_glob(folder)}/*")
    statuses = fs.globStatus(pattern) or ()
    return [status.getPath().getName() for status in statuses if status.isDirectory()]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file with ``content``."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Only pass a folder that the caller created in this run."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)
