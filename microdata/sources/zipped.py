"""Parallel reading of zipped deliveries.

Spark's file readers see a zip archive as opaque bytes, so each archive's
data member is streamed by a Python task: the archive list is spread over
tasks (one archive per task where the cluster allows), each task opens its
archives through Arrow's file systems (local, HDFS, S3, ...), and emits the
member's lines in numbered batches. Memory stays bounded by the batch size
whatever the archive size; parsing then continues as native Spark
expressions, exactly as for lines landed uncompressed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microdata.sources import delimited, landing

LINE_SCHEMA = "FILE_ID long, LINE_NO long, LINE binary"
BATCH_LINES = 50_000


def _open(path: str):
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)
    return filesystem.open_input_file(inner)


def _member_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import zipfile

    for files in batches:
        for fid, path, member in zip(files["FILE_ID"], files["PATH"], files["DATA_MEMBER"]):
            with _open(path) as handle, zipfile.ZipFile(handle) as archive:
                with archive.open(member) as stream:
                    ids, nos, lines = [], [], []
                    for no, raw in enumerate(stream, start=1):
                        if raw.endswith(b"\n"):
                            raw = raw[:-1]
                        ids.append(int(fid))
                        nos.append(no)
                        lines.append(bytes(raw))
                        if len(lines) >= BATCH_LINES:
                            yield pd.DataFrame({"FILE_ID": ids, "LINE_NO": nos, "LINE": lines})
                            ids, nos, lines = [], [], []
                    if lines:
                        yield pd.DataFrame({"FILE_ID": ids, "LINE_NO": nos, "LINE": lines})


def archive_lines(spark: SparkSession, files: DataFrame, landing_root: str) -> DataFrame:
    """Numbered raw lines of the data member of every readable zipped delivery.

    ``files`` is the landing log; ``SOURCE_PATH`` is resolved under
    ``landing_root``. Archives without a data member are skipped and never
    opened. The archive list is repartitioned to one archive per task (up
    to the session's parallelism times four) by an explicit count, which
    adaptive execution keeps; the lines read are then rebalanced so that a
    large archive does not leave all later work in one task.
    """
    resolved = landing.resolve_files(
        files.where(F.lower(F.col("FILE_FORMAT")) == "zip")
    ).where(F.col("READABLE"))
    paths = resolved.select(
        F.col("FILE_ID").cast("long").alias("FILE_ID"),
        F.concat(F.lit(landing_root.rstrip("/") + "/"), F.col("SOURCE_PATH")).alias("PATH"),
        "DATA_MEMBER",
    )
    n = max(1, min(paths.count(), spark.sparkContext.defaultParallelism * 4))
    lines = paths.repartition(n, "FILE_ID").mapInPandas(_member_lines, LINE_SCHEMA)
    # An archive cannot be split, so one task emits all of its lines; the
    # rebalance lets adaptive execution split an oversized archive's output
    # (and merge small ones) before parsing continues in parallel.
    return lines.hint("rebalance")


def read_zipped_deliveries(spark: SparkSession, files: DataFrame, landing_root: str) -> DataFrame:
    """Header-bound rows of the used columns from every readable zipped delivery."""
    return delimited.parse_lines(archive_lines(spark, files, landing_root), files)
