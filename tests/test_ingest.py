import os

import duckdb
import pytest

from microdata import profile
from microdata.plans import ingest
from microdata.sources import delimited


def _lines(root):
    con = duckdb.connect()
    lines = con.execute(
        f"SELECT FILE_ID, LINE_NO, LINE FROM '{os.path.join(root, 'exam_lines.parquet')}' ORDER BY 1, 2"
    ).fetchall()
    files = {
        r[0]: (r[1], r[2])
        for r in con.execute(
            f"SELECT FILE_ID, ANO, ENCODING FROM '{os.path.join(root, 'landed_files.parquet')}'"
        ).fetchall()
    }
    return lines, files


def _split(text):
    """Split at semicolons outside double quotes, the slow and obvious way."""
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == ";" and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1]
        out.append(f if f != "" else None)
    return out


def brute_force_rows(root):
    lines, files = _lines(root)
    headers, rows = {}, []
    decoded = []
    for fid, no, raw in lines:
        ano, enc = files[fid]
        text = bytes(raw).decode(enc)
        if text.endswith("\r"):
            text = text[:-1]
        decoded.append((fid, no, ano, text, bytes(raw)))
        if no == 1:
            headers[fid] = _split(text)
    for fid, no, ano, text, _ in decoded:
        if no == 1 or text == "":
            continue
        fields = _split(text)
        head = headers[fid]
        row = [fid, no, ano]
        for c in profile.USED_COLUMNS:
            i = head.index(c)
            row.append(fields[i] if i < len(fields) else None)
        rows.append(tuple(row))
    return rows, decoded, headers


@pytest.mark.parametrize("which", ["mid_root", "odd_root"])
def test_ingest_matches_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    expected, _, _ = brute_force_rows(root)
    got = [tuple(r) for r in ingest.ingest_delimited_files(spark, root).collect()]
    assert sorted(got, key=lambda r: (r[0], r[1])) == sorted(expected, key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("which", ["mid_root", "odd_root"])
def test_line_quality_matches_brute_force(spark, request, which):
    mid_root = request.getfixturevalue(which)
    _, decoded, headers = brute_force_rows(mid_root)
    want = {}
    seen = {}
    for fid, no, _, text, raw in decoded:
        w = want.setdefault(fid, [0, 0, 0, 0, 0])
        key = (fid, raw)
        if text != "":
            if key in seen:
                w[4] += 1
            seen[key] = True
        if no == 1:
            continue
        w[0] += 1
        if text == "":
            w[1] += 1
            continue
        n = len(_split(text))
        if n < len(headers[fid]):
            w[2] += 1
        elif n > len(headers[fid]):
            w[3] += 1
    got = {r.FILE_ID: [r.LINHAS, r.VAZIAS, r.CURTAS, r.LONGAS, r.REPETIDAS]
           for r in ingest.ingest_line_quality(spark, mid_root).collect()}
    assert got == want


def test_file_missing_a_used_column_fails(spark):
    # Made-up two-line delivery whose header lacks Q006.
    header = ";".join(c for c in profile.USED_COLUMNS if c != "Q006").encode()
    lines = spark.createDataFrame(
        [(1, 1, header), (1, 2, b"1;2020;SP;2;500;500;500;500")], "FILE_ID long, LINE_NO long, LINE binary"
    )
    files = spark.createDataFrame([(1, 2020, "UTF-8")], "FILE_ID long, ANO int, ENCODING string")
    from microdata.sources.delimited import parse_lines

    with pytest.raises(Exception, match="lacks column Q006"):
        parse_lines(lines, files).collect()


@pytest.mark.parametrize("listed,first_line,message", [
    (2, 1, "without a landing record"), (1, 2, "without a header line"),
])
def test_lines_that_cannot_be_bound_fail(spark, listed, first_line, message):
    # Made-up delivery: its file is unlisted, or its first line is missing.
    header = ";".join(profile.USED_COLUMNS).encode()
    rows = [(1, n, header if n == 1 else b"1;2") for n in (1, 2, 3) if n >= first_line]
    lines = spark.createDataFrame(rows, "FILE_ID long, LINE_NO long, LINE binary")
    files = spark.createDataFrame([(listed, 2020, "UTF-8")], "FILE_ID long, ANO int, ENCODING string")
    for read in (delimited.parse_lines, delimited.line_quality):
        with pytest.raises(Exception, match=message):
            read(lines, files).collect()


def test_quoted_fields_short_lines_and_encodings(spark):
    # Made-up delivery: Latin-1 bytes, a quoted score, a short line and a carriage return.
    cols = list(profile.USED_COLUMNS)
    header = ";".join(reversed(cols)).encode("latin-1") + b"\r"
    row = ';'.join(['"545,2"', "500", "400", "300", "J", "3", "SP", "2020", "1"]).encode("latin-1") + b"\r"
    short = b'"1,0";2'
    lines = spark.createDataFrame(
        [(7, 1, header), (7, 2, row), (7, 3, b""), (7, 4, short)], "FILE_ID long, LINE_NO long, LINE binary"
    )
    files = spark.createDataFrame([(7, 2020, "ISO-8859-1")], "FILE_ID long, ANO int, ENCODING string")
    from microdata.sources.delimited import parse_lines

    got = {r.LINE_NO: r for r in parse_lines(lines, files).collect()}
    assert set(got) == {2, 4}
    assert got[2].NU_NOTA_MT == "545,2" and got[2].NU_INSCRICAO == "1" and got[2].Q006 == "J"
    assert got[4].NU_NOTA_MT == "1,0" and got[4].NU_NOTA_LC == "2" and got[4].NU_INSCRICAO is None


def test_resolve_landed_files(spark, mid_root):
    rows = ingest.resolve_landed_files(spark, mid_root).collect()
    files = {r.FILE_ID: r for r in rows}
    con = duckdb.connect()
    src = con.execute(
        f"SELECT FILE_ID, FILE_FORMAT, ARCHIVE_MEMBER FROM '{os.path.join(mid_root, 'landed_files.parquet')}'"
    ).fetchall()
    assert len(rows) == len(src)
    import re

    for fid, fmt, member in src:
        r = files[fid]
        if fmt == "csv":
            assert r.READABLE and r.DATA_MEMBER is None
        else:
            ok = member is not None and re.fullmatch(r"MICRODADOS_EXAME_.*\.csv", member.split("/")[-1]) is not None
            assert r.READABLE == ok
            assert r.DATA_MEMBER == (member if ok else None)
