"""Files that tasks write under temporary names and a manifest makes valid."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def _place(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if ":/" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


@contextmanager
def new_file(folder: str, name: str) -> Iterator[BinaryIO]:
    """Write ``folder/name``, which appears only when complete.

    Tasks that write the same name, as after a lost executor, write the same
    bytes, so whichever comes last may replace the others.
    """
    filesystem, place = _place(folder)
    filesystem.create_dir(place, recursive=True)
    temporary = f"{place}/_temporary-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temporary) as out:
        yield out
    filesystem.move(temporary, f"{place}/{name}")


def open_file(folder: str, name: str) -> BinaryIO:
    filesystem, place = _place(folder)
    return filesystem.open_input_stream(f"{place}/{name}", compression=None)


def commit(files: DataFrame, folder: str) -> None:
    """Run the tasks that write files and store their rows, one per file, as the manifest.

    Only files that the manifest names are part of the table. Without a
    manifest the write did not finish.
    """
    files.write.parquet(f"{folder.rstrip('/')}/manifest")


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest's rows, dealt evenly so that each file is read by a task of its own."""
    rows = spark.read.parquet(f"{folder.rstrip('/')}/manifest")
    return rows.repartition(max(1, rows.count()))
