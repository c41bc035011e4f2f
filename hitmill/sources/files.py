"""Utilities for small JSON files and directories on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterable
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories of `folder`."""
    fs, hadoop_path = _resolve(spark, folder)
    entries = fs.listStatus(hadoop_path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names visible to Spark readers, or [] if `folder` is missing."""
    fs, hadoop_path = _resolve(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in names if not name.startswith(("_", ".")))


def move(spark: SparkSession, names: Iterable[str], source: str, target: str) -> None:
    """Move the named entries from `source` to `target`, creating `target` if needed."""
    fs, target_dir = _resolve(spark, target)
    fs.mkdirs(target_dir)
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    for name in names:
        target_path = path_cls(f"{target}/{name}")
        if fs.exists(target_path) or not fs.rename(
            path_cls(f"{source}/{name}"), target_path
        ):
            raise OSError(f"{source}/{name} cannot be moved to {target}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat `path` literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def format_json(document: Any) -> str:
    """Serialize a document to JSON with sorted keys and four-space indentation."""
    return json.dumps(document, sort_keys=True, indent=4)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Create or overwrite a JSON file, serialized with `format_json`.

    The document is written to a hidden temp file and renamed, so readers never see a partial write.
    """
    fs, hadoop_path = _resolve(spark, path)
    if fs.isDirectory(hadoop_path):
        raise IsADirectoryError(f"{path} is a folder; give the path of a file")
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(hadoop_path.getParent(), f".{uuid.uuid4().hex}.draft")
    _create_json_file(fs, temp_path, document)
    if not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path):
        return
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(hadoop_path.toUri(), fs.getConf())
    context.rename(temp_path, hadoop_path, options)


def write_json_if_absent(spark: SparkSession, path: str, document: Any) -> bool:
    """Create a document together with its folder; false if another writer's is there instead.

    Renaming a file may silently replace another, but no file system replaces a folder that holds
    something. So the folder is what is renamed, and the document in it then tells who won.
    """
    fs, hadoop_path = _resolve(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    target_dir = hadoop_path.getParent()
    temp_dir = hadoop.Path(target_dir.getParent(), f".{uuid.uuid4().hex}.draft")
    _create_json_file(fs, hadoop.Path(temp_dir, hadoop_path.getName()), document)
    fs.rename(temp_dir, target_dir)
    return format_json(read_json(spark, path)) == format_json(document)


def _create_json_file(fs: JavaObject, hadoop_path: JavaObject, document: Any) -> None:
    stream = fs.create(hadoop_path)
    try:
        stream.write(f"{format_json(document)}\n".encode())
    finally:
        stream.close()


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)
