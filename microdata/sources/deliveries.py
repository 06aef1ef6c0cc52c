"""Whole delivery files, plain or zipped, held as one row per file.

A task opens each file in memory and hands on its text in chunks of whole
lines, together with the places of the wanted columns in that file's own
header. Splitting lines and fields then runs as column expressions, so files
of a year may order their columns differently, carry others, or be zipped,
without a join with their headers.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microdata import profile
from microdata.sources.delimited import clean_field, split_raw

ENCODING = "ISO-8859-1"
CHUNK_BYTES = 1 << 20

_CHUNKS = "FILE_ID long, ANO int, LANDED long, FIRST_LINE long, PLACES array<int>, TEXT string"


def data_members(archive: zipfile.ZipFile, pattern: str) -> list[zipfile.ZipInfo]:
    """The members of an archive whose last path part matches ``pattern``."""
    return [m for m in archive.infolist() if re.fullmatch(pattern, m.filename.rsplit("/", 1)[-1])]


def _data_files(path: str, content: bytes, pattern: str) -> Iterator[tuple[str, BinaryIO]]:
    if path.endswith(".csv"):
        yield path, io.BytesIO(content)
    elif path.endswith(".zip"):
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            for member in data_members(archive, pattern):
                with archive.open(member) as stream:
                    yield f"{path}/{member.filename}", stream
    else:
        raise ValueError(f"delivery is neither .csv nor .zip: {path}")


def column_places(header: bytes, columns: Sequence[str], name: str) -> list[int]:
    """Places of the columns, from 1 on, in the header line of the data file ``name``."""
    text = header.decode(ENCODING).removesuffix("\n").removesuffix("\r")
    names = next(csv.reader([text], delimiter=";"), [])
    missing = [c for c in columns if c not in names]
    if missing:
        raise ValueError(f"delivery file {name} lacks columns {missing}")
    return [names.index(c) + 1 for c in columns]


def _chunks(columns: Sequence[str], pattern: str):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                for name, stream in _data_files(row.SOURCE_PATH, row.CONTENT, pattern):
                    places = column_places(stream.readline(), columns, name)
                    first = 2
                    while lines := stream.readlines(CHUNK_BYTES):
                        text = b"".join(lines).decode(ENCODING)
                        yield pd.DataFrame(
                            [(row.DELIVERY_ID, row.ANO, row.LANDED, first, places, text)],
                            columns=["FILE_ID", "ANO", "LANDED", "FIRST_LINE", "PLACES", "TEXT"],
                        )
                        first += len(lines)

    return run


def wanted_fields(lines: DataFrame) -> DataFrame:
    """``lines`` with ``wanted``, the fields of each ``line`` at its ``PLACES``."""
    # Spark copies a column's expression into every use of it. Arrays of one
    # element, exploded, keep it from splitting a line again for each of them.
    split = lines.select("*", F.explode(F.array(split_raw(F.col("line")))).alias("fields"))
    taken = F.transform("PLACES", lambda place: F.try_element_at("fields", place))
    wanted = F.transform(taken, clean_field)
    return split.select("*", F.explode(F.array(wanted)).alias("wanted"))


def delivery_rows(
    deliveries: DataFrame,
    columns: Sequence[str] = profile.USED_COLUMNS,
    pattern: str = profile.DATA_MEMBER_PATTERN,
) -> DataFrame:
    """Text rows of ``columns`` from every data file, one per non-blank data line.

    ``deliveries`` has ``DELIVERY_ID``, ``ANO``, ``SOURCE_PATH``, ``LANDED_AT``
    and ``CONTENT``. In an archive every member whose last path part matches
    ``pattern`` is a data file; an archive without one gives no rows (see
    :func:`archives_without_data`). A data file that lacks one of ``columns``
    fails the job. Rows carry ``FILE_ID`` (the delivery's id), ``ANO``,
    ``LANDED_AT`` and ``LINE_NO``.
    """
    source = deliveries.select(
        "DELIVERY_ID", "ANO", "SOURCE_PATH", F.unix_micros("LANDED_AT").alias("LANDED"), "CONTENT"
    )
    chunks = source.mapInPandas(_chunks(list(columns), pattern), _CHUNKS)
    lines = chunks.select(
        "FILE_ID", "ANO", "LANDED", "FIRST_LINE", "PLACES", F.posexplode(F.split("TEXT", "\n", -1)).alias("k", "raw")
    ).withColumn("line", F.regexp_replace("raw", r"\r\z", ""))
    return wanted_fields(lines.where("line != ''")).select(
        "FILE_ID",
        (F.col("FIRST_LINE") + F.col("k")).alias("LINE_NO"),
        "ANO",
        F.timestamp_micros("LANDED").alias("LANDED_AT"),
        *[F.col("wanted")[i].alias(c) for i, c in enumerate(columns)],
    )


def archives_without_data(deliveries: DataFrame, pattern: str = profile.DATA_MEMBER_PATTERN) -> DataFrame:
    """The zipped deliveries that hold no data file: ``DELIVERY_ID, ANO, SOURCE_PATH``."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            empty = []
            for content in frame["CONTENT"]:
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    empty.append(not data_members(archive, pattern))
            yield frame.loc[pd.Series(empty, frame.index, bool), ["DELIVERY_ID", "ANO", "SOURCE_PATH"]]

    zipped = deliveries.where(F.col("SOURCE_PATH").endswith(".zip"))
    return zipped.select("DELIVERY_ID", "ANO", "SOURCE_PATH", "CONTENT").mapInPandas(
        run, "DELIVERY_ID long, ANO int, SOURCE_PATH string"
    )
