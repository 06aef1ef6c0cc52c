"""The landing log: which member of each delivery to read, and which files are corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from microdata import profile


def file_name(path: str | Column) -> Column:
    """Last part of a slash-separated path."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"([^/]*)$", 1)


def is_correction(path: str | Column, prefix: str = profile.CORRECTION_PREFIX) -> Column:
    """True when the file name starts with the late-correction prefix."""
    return file_name(path).startswith(prefix)


def resolve_files(files: DataFrame, pattern: str = profile.DATA_MEMBER_PATTERN) -> DataFrame:
    """Per landed file: the data member to read, and whether the file is readable.

    A plain CSV is read itself (no member). A zip is readable when its
    archive member, at any folder depth, has a last path part matching
    ``pattern`` (case counts); archives without one are flagged unreadable
    and never opened. The landing log is only read, never changed.
    """
    fmt = F.lower(F.col("FILE_FORMAT"))
    member = F.col("ARCHIVE_MEMBER")
    member_ok = file_name(member).rlike("^" + pattern + "$")
    readable = F.when(fmt == "csv", F.lit(True)).when(fmt == "zip", F.coalesce(member_ok, F.lit(False))).otherwise(F.lit(False))
    data_member = F.when((fmt == "zip") & F.coalesce(member_ok, F.lit(False)), member)
    return files.select(
        "FILE_ID", "ANO", "SOURCE_PATH",
        data_member.alias("DATA_MEMBER"),
        readable.alias("READABLE"),
    )
