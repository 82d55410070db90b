"""Utilities for folders and small metadata files on any Hadoop-compatible file system."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def list_matching_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths, relative to `folder`, that match a glob such as `*/*.json`."""
    jvm = spark._jvm
    paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        _glob(spark, folder, pattern)
    )
    # Fetch all paths as one "{path,path}" string to avoid three Py4J calls per path.
    paths_str = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return sorted(f",{paths_str[1:-1]}".split(f",{qualify_path(spark, folder)}/")[1:])


def count_matching_paths(spark: SparkSession, folder: str, pattern: str) -> int:
    return len(_glob(spark, folder, pattern) or ())


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path with its scheme, so that it resolves the same way everywhere."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a file atomically by renaming a temporary file. Never overwrites an existing file."""
    file_system, path = _get_filesystem_and_path(spark, location)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{path.getParent().toString()}/.draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path.toString(), location)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. The target must not already exist."""
    file_system, path = _get_filesystem_and_path(spark, target)
    if file_system.exists(path) or not file_system.rename(
        _get_filesystem_and_path(spark, source)[1], path
    ):
        raise FileExistsError(target)


def write_folder_if_absent(
    spark: SparkSession, folder: str, write_fn: Callable[[str], object]
) -> None:
    """Atomically create a folder populated by `write_fn`, unless it already exists."""
    if not exists(spark, folder):
        staging_folder = f"{folder}-draft-{uuid.uuid4().hex}"
        write_fn(staging_folder)
        rename(spark, staging_folder, folder)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder, reachable from every executor, that `spark.checkpoint.dir` names.

    Where it is unset, a single-machine session gets a temporary folder. On a cluster such a folder
    would be a different one on every machine, so there the setting is required.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="legwork-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/legwork/{purpose}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new folder path, deleted when the enclosing `scratch_scope` or application exits."""
    if scope_folder := _scratch_scope.get():
        return f"{scope_folder}/{purpose}-{uuid.uuid4().hex}"
    folder = new_folder_path(spark, purpose)
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder inside the shared folder and delete it on exit."""
    folder = new_folder_path(spark, purpose)
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created in this context so they do not accumulate."""
    with temporary_folder(spark, "scratch") as folder:
        token = _scratch_scope.set(folder)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def _glob(spark: SparkSession, folder: str, pattern: str):
    file_system, path = _get_filesystem_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return file_system.globStatus(path)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
