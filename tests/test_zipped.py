"""The zip reader on archives the test writes itself."""

import os
import tempfile
import zipfile

from microdata import profile
from microdata.sources.delimited import parse_lines
from microdata.sources.zipped import archive_lines, read_zipped_deliveries

FILES_SCHEMA = (
    "FILE_ID long, ANO int, SOURCE_PATH string, FILE_FORMAT string, ARCHIVE_MEMBER string, "
    "ENCODING string, BYTES long, LANDED_AT timestamp"
)


def _write(root, rel, member, data):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w", compression=zipfile.ZIP_DEFLATED) as z:
        z.writestr(member, data)


def test_zip_members_give_the_same_rows_as_their_lines(spark):
    root = tempfile.mkdtemp(prefix="zips-")
    header = ";".join(profile.USED_COLUMNS)
    # Made-up deliveries: Latin-1 text with CRLF endings in a nested member,
    # UTF-8 text in a plain member, and a dictionary-only archive.
    a_lines = [header, '1;2020;SP;2;C;"500,5";510;520;"600,0"', "", "2;2020;BA;3;J;400;410;420;300,5"]
    b_lines = [";".join(reversed(profile.USED_COLUMNS)), "700;600;500;400;P;3;MG;2021;9"]
    _write(root, "landing/2020/a.zip", "x/DADOS/MICRODADOS_EXAME_2020.csv",
           "\r\n".join(a_lines).encode("latin-1") + b"\r\n")
    _write(root, "landing/2021/b.zip", "MICRODADOS_EXAME_2021.csv", "\n".join(b_lines).encode("utf-8"))
    files = spark.createDataFrame(
        [
            (1, 2020, "landing/2020/a.zip", "zip", "x/DADOS/MICRODADOS_EXAME_2020.csv", "ISO-8859-1", 0, None),
            (2, 2021, "landing/2021/b.zip", "zip", "MICRODADOS_EXAME_2021.csv", "UTF-8", 0, None),
            # Never opened: its only member is a dictionary, and the file is not even there.
            (3, 2021, "landing/2021/missing.zip", "zip", "LEIA-ME/dicionario.xlsx", "UTF-8", 0, None),
            (4, 2021, "landing/2021/plain.csv", "csv", None, "UTF-8", 0, None),
        ],
        FILES_SCHEMA,
    )
    lines = archive_lines(spark, files, root)
    got_lines = sorted((r.FILE_ID, r.LINE_NO, bytes(r.LINE)) for r in lines.collect())
    assert got_lines[0] == (1, 1, header.encode("latin-1") + b"\r")
    assert [x[:2] for x in got_lines] == [(1, 1), (1, 2), (1, 3), (1, 4), (2, 1), (2, 2)]
    rows = {(r.FILE_ID, r.LINE_NO): r for r in read_zipped_deliveries(spark, files, root).collect()}
    assert set(rows) == {(1, 2), (1, 4), (2, 2)}
    assert rows[(1, 2)].NU_NOTA_CN == "500,5" and rows[(1, 2)].NU_NOTA_MT == "600,0"
    assert rows[(2, 2)].NU_INSCRICAO == "9" and rows[(2, 2)].NU_NOTA_MT == "700" and rows[(2, 2)].NU_NOTA_CN == "400" and rows[(2, 2)].ANO == 2021
    same = parse_lines(spark.createDataFrame(got_lines, "FILE_ID long, LINE_NO long, LINE binary"), files)
    assert sorted(tuple(r) for r in same.collect()) == sorted(tuple(r) for r in rows.values())
