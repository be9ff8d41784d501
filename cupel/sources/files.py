"""Small metadata operations on any Hadoop file system."""

import json
import re
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

# Make Spark write a _SUCCESS marker regardless of the cluster's default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def arrow_location(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a qualified local, HDFS, S3 or GCS path, as tasks cannot use Hadoop."""
    remote_match = re.fullmatch(r"(?!file:)(\w+)://([^/]*)(/.*)", path)
    if not remote_match:
        return fs.LocalFileSystem(), path.removeprefix("file:")
    scheme, authority, uri_path = remote_match.groups()
    file_system, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return file_system, root.rstrip("/") + uri_path


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or folder. Raises if ``target`` already exists."""
    file_system, hadoop_path = resolve_path(spark, target)
    if file_system.exists(hadoop_path) or not file_system.rename(
        resolve_path(spark, path)[1], hadoop_path
    ):
        raise FileExistsError(f"{target} was written by another job")


def hidden_sibling_path(path: str, prefix: str) -> str:
    """Return a hidden sibling of ``path``, which readers of the parent folder ignore."""
    folder, slash, name = path.rstrip("/").rpartition("/")
    return f"{folder}{slash}_{prefix}-{name}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a folder, excluding those Spark treats as hidden. A missing folder counts as empty."""
    return [path.rpartition("/")[2] for path in _glob(spark, folder, "[!_.]*")]


def list_committed_folders(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """Return the sorted folders under ``parent`` that match ``pattern`` and contain a ``_SUCCESS`` marker."""
    return [
        marker.rpartition("/")[0]
        for marker in _glob(spark, parent, f"{pattern}/_SUCCESS")
    ]


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Return a path for a file stream source: a folder unchanged, or a single file as a glob matching only it."""
    file_system, hadoop_path = resolve_path(spark, path)
    folder, slash, name = path.rpartition("/")
    return (
        f"{folder}{slash}{{{_escape_glob(name)}}}"
        if file_system.isFile(hadoop_path)
        else path
    )


def write_once(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` as a Parquet folder unless it is already committed. Readers never see partial files.

    Staged output is moved in file by file, ``_SUCCESS`` last, since object stores cannot rename a folder atomically.
    A retry resumes from the same staged output to avoid duplicates. Partial output with nothing staged is moved aside.
    """
    spark = rows.sparkSession
    staging_root = hidden_sibling_path(folder, "draft")
    if exists(spark, f"{folder}/_SUCCESS"):
        return
    if not list_committed_folders(spark, staging_root, "*"):
        if exists(spark, folder):
            move(
                spark,
                folder,
                hidden_sibling_path(folder, f"abandoned-{uuid.uuid4().hex}"),
            )
        rows.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            f"{staging_root}/{uuid.uuid4().hex}"
        )
    (staging_path,) = list_committed_folders(spark, staging_root, "*")
    make_folder(spark, folder)
    for name in [
        *set(list_names(spark, staging_path)) - set(list_names(spark, folder)),
        "_SUCCESS",
    ]:
        move(spark, f"{staging_path}/{name}", f"{folder}/{name}")


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file that readers see whole or not at all. Raises if it already exists."""
    staging_path = hidden_sibling_path(path, f"draft-{uuid.uuid4().hex}")
    file_system, hadoop_path = resolve_path(spark, staging_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, staging_path, path)


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a small JSON file. Raises if it already exists."""
    create_text(spark, path, json.dumps(content, indent=1))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_text(spark, path))


def _glob(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    file_system, hadoop_path = resolve_path(spark, f"{_escape_glob(parent)}/{pattern}")
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def _escape_glob(path: str) -> str:
    return re.sub(r"([{}\[\]*?,\\])", r"\\\1", path)
