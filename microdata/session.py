"""Session helpers: table loading, stored intermediate tables and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under ``root`` as ``<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate tables, under the session's checkpoint folder.

    The folder lives in ``spark.checkpoint.dir``, which a cluster points at
    shared storage. Only a local session without that setting gets a
    temporary folder of its own; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or _context_checkpoint_dir(spark)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for intermediate tables"
            )
        root = tempfile.mkdtemp(prefix="microdata-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        d = spark.sparkContext.getCheckpointDir()
    except Exception:
        return None
    return d or None


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A work folder that is deleted when the block ends, with all that was written there."""
    from pyarrow import fs

    folder = work_folder(spark, name)
    try:
        yield folder
    finally:
        filesystem, inner = file_system(folder)
        if filesystem.get_file_info(inner).type != fs.FileType.NotFound:
            filesystem.delete_dir(inner)


def materialize(spark: SparkSession, df: DataFrame, name: str, within: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet in the shared work folder, or ``within`` a folder of it, and read it back.

    Used before iterative or multi-pass work (model fits, index fits) so
    every pass reads the stored rows instead of recomputing their plan, and
    so a lost executor recomputes from the stored table, not from the raw
    input.
    """
    folder = f"{within}/{name}-{uuid.uuid4().hex[:12]}" if within else work_folder(spark, name)
    df.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def file_system(path: str):
    """The Arrow file system that holds ``path``, and the path in it."""
    from pyarrow import fs

    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def completed(folder: str) -> bool:
    """True when ``folder`` holds a finished Spark write (its ``_SUCCESS`` marker)."""
    from pyarrow import fs

    filesystem, inner = file_system(folder.rstrip("/") + "/_SUCCESS")
    return filesystem.get_file_info(inner).type != fs.FileType.NotFound


def remove_own_folder(folder: str) -> None:
    """Delete a folder this run created (staging), on whatever file system holds it."""
    filesystem, inner = file_system(folder)
    filesystem.delete_dir(inner)
