"""Helpers for folder listings, small marker files and publishing output on any Hadoop-compatible file system."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyspark.sql import SparkSession

_GLOB_ESCAPES = str.maketrans({character: f"\\{character}" for character in "\\*?[]{}"})


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark reads the path literally."""
    return path.translate(_GLOB_ESCAPES)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute URI, so that it resolves to the same location on every machine."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return f"{uri.getScheme()}://{uri.getRawAuthority() or ''}{quote(uri.getPath())}"


def is_subpath(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether `path` is under `folder`. Uses the file system only if a string prefix check does not match."""
    if path.removeprefix("file:").startswith(f"{folder.rstrip('/')}/"):
        return True
    return to_absolute_uri(spark, path).startswith(
        f"{to_absolute_uri(spark, folder).rstrip('/')}/"
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if there is no such folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    # Concatenate the paths in the JVM, because fetching them one by one costs several Py4J calls each.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Cannot create the folder {path}")


@contextmanager
def draft_folder(
    spark: SparkSession, parent: str, prefix: str = ".draft"
) -> Iterator[str]:
    """Yield a unique temporary path under `parent`, and delete it recursively on exit."""
    temp_path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    try:
        yield temp_path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
        fs.delete(hadoop_path, True)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def publish_bytes(spark: SparkSession, folder: str, name: str, content: bytes) -> None:
    """Atomically create a new small file, so that readers never see a partial write."""
    fs, temp_path = _resolve_hadoop_path(spark, f"{folder}/.draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    _, target = _resolve_hadoop_path(spark, f"{folder}/{name}")
    if fs.exists(target) or not fs.rename(temp_path, target):
        raise FileExistsError(f"{folder}/{name} was created by another writer")


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise unless `publish_output` can safely write to `path`: it must be unused, a file, or a Spark output folder."""
    fs, target = _resolve_hadoop_path(spark, path)
    parent = fs.makeQualified(target).getParent()
    while parent is not None and not fs.exists(parent):
        parent = parent.getParent()
    if parent is None or not fs.isDirectory(parent):
        raise NotADirectoryError(f"Cannot write {path}, which does not lie in a folder")
    names = list_names(spark, path)
    unexpected_names = [
        name
        for name in names
        if not (name.startswith(("part-", "_", ".")) or "=" in name)
    ]
    if unexpected_names or names and "_SUCCESS" not in names:
        raise FileExistsError(
            f"Will not replace {path}, which holds other things, such as {(unexpected_names or names)[0]}"
        )


def publish_output(
    spark: SparkSession, path: str, write_folder: Callable[[str], None], as_file: bool
) -> None:
    """Move the folder written by `write_folder(folder)` to `path`, or only its single part file if `as_file` is set.

    Existing output stays in place until the new output is complete. A file replaces an existing file atomically. In
    every other case the existing output is archived in the sibling folder `_<name>.superseded`, which readers ignore.
    """
    require_replaceable(spark, path)
    fs, target = _resolve_hadoop_path(spark, path)
    target = fs.makeQualified(target)
    parent = target.getParent().toString()
    with draft_folder(spark, parent) as temp_folder:
        write_folder(temp_folder)
        if as_file:
            (part_file,) = (
                name
                for name in list_names(spark, temp_folder)
                if name.startswith("part-")
            )
            # A local checksum file would be moved too, and make the output unreadable once another tool edits it.
            fs.delete(
                _resolve_hadoop_path(spark, f"{temp_folder}/.{part_file}.crc")[1], False
            )
        else:
            fs.createNewFile(_resolve_hadoop_path(spark, f"{temp_folder}/_SUCCESS")[1])
        if fs.isDirectory(target) or fs.exists(target) and not as_file:
            archive_folder = f"{parent}/_{target.getName()}.superseded"
            make_folder(spark, archive_folder)
            _rename(
                spark,
                path,
                f"{archive_folder}/{time.strftime('%Y%m%d-%H%M%S')}-{uuid.uuid4().hex[:8]}",
            )
        _rename(spark, f"{temp_folder}/{part_file}" if as_file else temp_folder, path)


def _rename(spark: SparkSession, source: str, destination: str) -> None:
    hadoop, (fs, target) = spark._jvm.org.apache.hadoop.fs, _resolve_hadoop_path(
        spark, destination
    )
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        fs.makeQualified(target).toUri(), spark._jsc.hadoopConfiguration()
    )
    file_context.rename(
        fs.makeQualified(_resolve_hadoop_path(spark, source)[1]),
        fs.makeQualified(target),
        options,
    )
