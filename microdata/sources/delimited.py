"""Header-bound parsing of raw delimited lines.

A delivery file arrives as lines of bytes. Each file names its own columns
in line 1, in its own order and sometimes with extra columns, and is encoded
as its landing record says. Parsing runs as native column expressions:

* bytes are decoded per row by the file's encoding, one trailing carriage
  return dropped;
* fields are split at semicolons outside double quotes (lines without a
  double quote take a plain split), a field wholly enclosed in double
  quotes loses them, and an empty field is null; only the used columns are
  unquoted, as plain column expressions;
* the header of each file becomes one row of column positions, joined to
  the file's lines on ``FILE_ID``.

No line is dropped in silence: lines of a file that no landing record names,
a file without its header line and a used column missing from a header fail
the job.

The header table has one row per file, so the join is a broadcast when the
file count is small and a sort-merge join otherwise; adaptive execution
splits a file whose lines dominate the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from microdata import profile

# Character sets the decoder understands, as landing records name them.
ENCODINGS = ("UTF-8", "ISO-8859-1", "US-ASCII", "UTF-16", "UTF-16BE", "UTF-16LE", "UTF-32")
DELIMITER = ";"
# A delimiter followed by an even number of double quotes up to the end of
# the line lies outside quotes.
_SPLIT_OUTSIDE_QUOTES = DELIMITER + r'(?=(?:[^"]*"[^"]*")*[^"]*$)'


def decode(line: Column, encoding: Column) -> Column:
    """Text of ``line`` bytes in the row's ``encoding``, without one trailing carriage return.

    An encoding outside :data:`ENCODINGS` fails the job rather than
    producing mis-decoded text.
    """
    expr = None
    for enc in ENCODINGS:
        cond = F.upper(encoding) == F.lit(enc)
        branch = F.decode(line, enc)
        expr = F.when(cond, branch) if expr is None else expr.when(cond, branch)
    expr = expr.otherwise(
        F.raise_error(F.concat(F.lit("unsupported encoding: "), F.coalesce(encoding, F.lit("null"))))
    )
    return F.regexp_replace(expr, r"\r\z", "")


def split_fields(text: Column) -> Column:
    """Fields of a delimited line: split outside quotes, enclosing quotes removed, empty as null."""
    raw = F.split(text, _SPLIT_OUTSIDE_QUOTES, -1)

    def unquote(f: Column) -> Column:
        inner = F.when(f.rlike('^".*"$'), F.regexp_extract(f, '^"(.*)"$', 1)).otherwise(f)
        return F.when(inner != "", inner)

    return F.transform(raw, unquote)


def split_raw(text: Column) -> Column:
    """Fields of a line as written: a line without double quotes splits on the
    plain delimiter; only quoted lines need the quote-aware split."""
    return F.when(
        F.instr(text, '"') == 0, F.split(text, DELIMITER, -1)
    ).otherwise(F.split(text, _SPLIT_OUTSIDE_QUOTES, -1))


def clean_field(field: Column) -> Column:
    """A field without its enclosing double quotes; empty text is null."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.when(quoted, field.substr(F.lit(2), F.length(field) - 2)).otherwise(field)
    return F.when(inner != "", inner)


def field_count(text: Column) -> Column:
    return F.size(split_raw(text))


def _failed(what: str) -> Column:
    return F.raise_error(F.concat(F.lit(f"{what}: FILE_ID="), F.col("FILE_ID").cast("string")))


def _decoded(lines: DataFrame, files: DataFrame) -> DataFrame:
    meta = files.select("FILE_ID", "ANO", "ENCODING", F.lit(True).alias("__listed"))
    text = F.when(F.col("__listed"), decode(F.col("LINE"), F.col("ENCODING")))
    return lines.join(meta, "FILE_ID", "left").withColumn(
        "__text", text.otherwise(_failed("delivery file without a landing record"))
    )


def _headers(decoded: DataFrame, columns: Sequence[str]) -> DataFrame:
    head = decoded.where(F.col("LINE_NO") == 1).select(
        "FILE_ID", split_fields(F.col("__text")).alias("__header")
    )
    cols = [F.col("FILE_ID")]
    for c in columns:
        pos = F.array_position(F.col("__header"), c)
        missing = _failed(f"delivery file lacks column {c}")
        cols.append(F.when(pos > 0, pos).otherwise(missing).cast("int").alias(f"__pos_{c}"))
    cols.append(F.size("__header").alias("__width"))
    return head.select(*cols)


def parse_lines(
    lines: DataFrame, files: DataFrame, columns: Sequence[str] = profile.USED_COLUMNS
) -> DataFrame:
    """Rows of ``columns`` from raw lines, bound by each file's header.

    ``lines`` has ``FILE_ID``, ``LINE_NO`` (1-based, 1 the header) and ``LINE``
    (bytes); ``files`` has ``FILE_ID``, ``ANO`` and ``ENCODING``. Every
    non-blank data line gives one row, repeats included; a short line gets
    nulls for its missing trailing columns and extra fields are ignored.
    """
    decoded = _decoded(lines, files)
    headers = _headers(decoded, columns)
    data = decoded.where((F.col("LINE_NO") > 1) & (F.col("__text") != "")).select(
        "FILE_ID", "LINE_NO", "ANO", split_raw(F.col("__text")).alias("__f")
    )
    bound = data.join(headers, "FILE_ID", "left")
    out = [F.col("FILE_ID"), F.col("LINE_NO"), F.col("ANO").cast("int")]
    for c in columns:
        place = F.coalesce(F.col(f"__pos_{c}"), _failed("delivery file without a header line"))
        out.append(clean_field(F.try_element_at(F.col("__f"), place)).alias(c))
    return bound.select(*out)


def line_quality(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per file: data lines, and how many are blank, short, long or repeats of an earlier line.

    Repeats are counted per distinct (file, bytes) pair: a non-blank line
    seen k times repeats k - 1 times.
    """
    decoded = _decoded(lines, files)
    header = decoded.where(F.col("LINE_NO") == 1).select(
        "FILE_ID", field_count(F.col("__text")).alias("__fields")
    )
    width = F.coalesce("__fields", _failed("delivery file without a header line"))
    body = decoded.where(F.col("LINE_NO") > 1).join(header, "FILE_ID", "left").withColumn("__width", width)
    blank = F.col("__text") == ""
    n = field_count(F.col("__text"))
    shape = body.groupBy("FILE_ID").agg(
        F.count(F.lit(1)).alias("LINHAS"),
        F.count(F.when(blank, 1)).alias("VAZIAS"),
        F.count(F.when(~blank & (n < F.col("__width")), 1)).alias("CURTAS"),
        F.count(F.when(~blank & (n > F.col("__width")), 1)).alias("LONGAS"),
    )
    repeats = (
        decoded.where(F.col("__text") != "")
        .groupBy("FILE_ID", "LINE").agg(F.count(F.lit(1)).alias("__k"))
        .groupBy("FILE_ID").agg(F.sum(F.col("__k") - 1).alias("REPETIDAS"))
    )
    all_files = lines.select("FILE_ID").distinct()
    return (
        all_files.join(shape, "FILE_ID", "left").join(repeats, "FILE_ID", "left")
        .select(
            "FILE_ID",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
              for c in ("LINHAS", "VAZIAS", "CURTAS", "LONGAS", "REPETIDAS")],
        )
    )
