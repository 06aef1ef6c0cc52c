"""Delivery files in storage: plain or zipped, each with a header of its own.

First one task per file reads no more than it must: of a plain file the header
line, of an archive its data members, which are streamed to a staging folder,
so that an archive larger than a worker's memory passes through. What comes
out is a small table with the places of the wanted columns in each data file.
Then Spark reads all data files as text, large ones in several splits, and
finds each line's places by the file it came from. Files of one year may
thus order their columns differently and carry others.
"""

from __future__ import annotations

import re
import shutil
import uuid
import zipfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microdata import profile
from microdata.session import materialize, work_folder
from microdata.sources.deliveries import ENCODING, column_places, data_members, wanted_fields

_DATA_FILES = "FILE_ID long, ANO int, LANDED_AT timestamp, STAGED boolean, PATH string, HEADER string, PLACES array<int>"


def list_files(spark: SparkSession, folder: str, name_glob: str = "*.{csv,zip}") -> DataFrame:
    """Files at any depth below ``folder``: ``PATH``, ``SOURCE_PATH`` below it and ``LANDED_AT``."""
    below = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:/+", "/", folder).rstrip("/") + "/"
    found = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true").option("pathGlobFilter", name_glob).load(folder)
    )
    start = F.instr("path", below) + len(below)
    return found.select(
        F.col("path").alias("PATH"), F.expr("path").substr(start, F.length("path")).alias("SOURCE_PATH"),
        F.col("modificationTime").alias("LANDED_AT"),
    )


def _place(path: str):
    """File system and path in it of a path as Spark lists it, whose characters are not escaped."""
    from pyarrow import fs

    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    if "://" in path:
        return fs.FileSystem.from_uri(quote(path, safe="/:@"))
    return fs.LocalFileSystem(), path


@contextmanager
def _data_members(path: str, pattern: str) -> Iterator[Iterator[tuple[str, BinaryIO]]]:
    """Name and bytes of each data file at ``path``: the file itself, or the matching members of an archive."""
    filesystem, inner = _place(path)
    with filesystem.open_input_file(inner) as handle:
        if not path.lower().endswith(".zip"):
            yield iter([(path, handle)])
            return
        with zipfile.ZipFile(handle) as archive:
            yield ((f"{path}/{m.filename}", archive.open(m)) for m in data_members(archive, pattern))


def _first_line(stream: BinaryIO) -> bytes:
    """The bytes before the first newline; reads little more than those."""
    line = b""
    while b"\n" not in line and (part := stream.read(1 << 14)):
        line += part
    return line.split(b"\n", 1)[0]


def _prepare(columns: Sequence[str], pattern: str, staging: str):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for file in frame.itertuples(index=False):
                out = []
                with _data_members(file.PATH, pattern) as members:
                    for name, stream in members:
                        zipped, path = name != file.PATH, file.PATH
                        header = stream.readline().rstrip(b"\n") if zipped else _first_line(stream)
                        places = column_places(header, columns, name)
                        if zipped:
                            path = f"{staging}/{uuid.uuid4().hex}.csv"
                            filesystem, inner = _place(path)
                            filesystem.create_dir(inner.rsplit("/", 1)[0], recursive=True)
                            with filesystem.open_output_stream(inner) as copy:
                                copy.write(header + b"\n")
                                shutil.copyfileobj(stream, copy, 1 << 20)
                        text = header.decode(ENCODING).removesuffix("\r")
                        out.append((file.FILE_ID, file.ANO, file.LANDED_AT, zipped, path, text, places))
                # An archive without a data file is listed without a path.
                out = out or [(file.FILE_ID, file.ANO, file.LANDED_AT, True, None, None, None)]
                rows = pd.DataFrame(out, columns=["FILE_ID", "ANO", "LANDED_AT", "STAGED", "PATH", "HEADER", "PLACES"])
                yield rows.astype({"FILE_ID": "Int64"})

    return run


def data_files(
    spark: SparkSession, files: DataFrame, columns: Sequence[str] = profile.USED_COLUMNS,
    pattern: str = profile.DATA_MEMBER_PATTERN, staging: str | None = None,
) -> DataFrame:
    """The data files in ``files`` with their headers, members of archives copied to ``staging``.

    ``files`` has ``FILE_ID`` (null where files have no id), ``ANO``, ``PATH``
    as :func:`list_files` gives it, and ``LANDED_AT``. Every plain file is a
    data file; in an archive those whose last path part matches ``pattern``
    are. A data file that lacks one of ``columns`` fails the job, which names
    it. An archive without a data file gives a row with a null ``PATH``.
    """
    rows = files.select(F.col("FILE_ID").cast("long"), F.col("ANO").cast("int"), "LANDED_AT", "PATH")
    n = max(1, min(rows.count(), spark.sparkContext.defaultParallelism * 4))
    prepare = _prepare(list(columns), pattern, staging or work_folder(spark, "members"))
    return materialize(spark, rows.repartition(n).mapInPandas(prepare, _DATA_FILES), "data-files")


def _lines(spark: SparkSession, found: DataFrame, staged: bool) -> DataFrame | None:
    """Lines of the staged or the plain data files, with what is known of their files."""
    own = found.where(F.col("STAGED") == staged).where("PATH IS NOT NULL")
    # Spark needs the paths of the files it reads on the driver in any case.
    paths = [r.PATH for r in own.select("PATH").collect()]
    if not paths:
        return None
    source = F.col("_metadata.file_path")
    if staged:
        key, name = F.regexp_extract(source, "[^/]+$", 0), F.regexp_extract("PATH", "[^/]+$", 0)
    else:
        key, name = F.url_decode(F.replace(source, F.lit("+"), F.lit("%2B"))), F.col("PATH")
    text = spark.read.option("lineSep", "\n").text([_escaped(p) for p in paths])
    lines = text.select(key.alias("source"), _decoded(F.col("value")).alias("line"))
    joined = lines.join(own.withColumn("name", name), F.col("source") == F.col("name"), "left")
    known = F.when(F.col("name").isNull(), F.raise_error(F.concat(F.lit("unknown delivery file "), "source"))).otherwise(F.col("PLACES"))
    return joined.select("FILE_ID", "ANO", "LANDED_AT", "HEADER", known.alias("PLACES"), "line")


def _escaped(path: str) -> str:
    """A path whose characters Spark won't take for a pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _decoded(line: Column) -> Column:
    return F.regexp_replace(F.decode(line.cast("binary"), ENCODING), r"\r\z", "")


def stored_rows(spark: SparkSession, found: DataFrame, columns: Sequence[str] = profile.USED_COLUMNS) -> DataFrame:
    """Text rows of ``columns`` from the data files of :func:`data_files`, one per non-blank data line.

    Rows carry ``FILE_ID``, ``ANO`` and ``LANDED_AT``. Lines equal to their
    file's header are no data.
    """
    parts = [lines for staged in (False, True) if (lines := _lines(spark, found, staged)) is not None]
    if not parts:
        schema = "FILE_ID long, ANO int, LANDED_AT timestamp, " + ", ".join(f"{c} string" for c in columns)
        return spark.createDataFrame([], schema)
    lines = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    data = lines.where((F.col("line") != "") & (F.col("line") != F.col("HEADER")))
    return wanted_fields(data).select(
        "FILE_ID", "ANO", "LANDED_AT", *[F.col("wanted")[i].alias(c) for i, c in enumerate(columns)]
    )
