"""Folders that appear whole: written beside their place, then renamed into it."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, target = _file_system(spark, path)
    return fs.exists(target)


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders under ``path``, sorted; hidden ones left out."""
    fs, folder = _file_system(spark, path)
    found = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(n for n in found if not n.startswith(("_", ".")))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, making the folder above its new place."""
    fs, old = _file_system(spark, source)
    new = spark._jvm.org.apache.hadoop.fs.Path(target)
    fs.mkdirs(new.getParent())
    if fs.exists(new) or not fs.rename(old, new):
        raise FileExistsError(f"{source} can't be moved to {target}")


def write_whole(spark: SparkSession, path: str, write: Callable[[str], None]) -> bool:
    """Have ``write`` fill a hidden folder, then rename it to ``path``.

    Readers see all of it or nothing. A ``path`` that is there already is complete, so it is
    left as it is and false is returned. What a stopped run leaves stays hidden.
    """
    if exists(spark, path):
        return False
    parent, name = path.rstrip("/").rsplit("/", 1)
    hidden = f"{parent}/_unfinished-{name}-{uuid.uuid4().hex[:12]}"
    write(hidden)
    move(spark, hidden, path)
    return True
