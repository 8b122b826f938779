"""Binary file I/O on shared storage for Spark tasks.

Each task attempt writes uniquely named files and reports them as rows, which Spark commits as a
manifest table. A file is committed only once the manifest lists it, so a lost executor leaves at
worst an orphan file.
"""

import re
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillhouse.sources.files import escape_glob


def create_unique_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Return the path and stream of a new file unique to this attempt. ``folder`` must be a URI."""
    path = f"{folder}/part-{TaskContext.get().partitionId():05d}-{uuid4().hex}{suffix}"
    fs, fs_path = _resolve_filesystem(path)
    fs.create_dir(fs_path.rpartition("/")[0])
    return path, fs.open_output_stream(fs_path, compression=None, buffer_size=2**20)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access reads. ``path`` must include a URI scheme."""
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


def commit_manifest(manifest: DataFrame, path: str) -> DataFrame:
    """Write the file manifest and read it back. Fails if ``path`` already exists."""
    manifest.write.mode("errorifexists").parquet(path)
    return manifest.sparkSession.read.schema(manifest.schema).parquet(escape_glob(path))


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    if path.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/+", "/", path)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
