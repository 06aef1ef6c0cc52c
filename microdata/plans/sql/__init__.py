"""DuckDB statements that state what each analysis returns.

They run over the same tables, registered as views under their names, and
serve as independent references in the tests. ``clean_rows.sql`` holds the
clean yearly rows as common table expressions that the others build on.
"""

from __future__ import annotations

from importlib import resources

# Raw text columns in file order; carried columns break survivor ties in it.
from microdata.profile import RAW_TEXT_COLUMNS as FILE_ORDER


def statement(name: str) -> str:
    """Text of ``<name>.sql``; a statement that selects ``FROM clean`` gets the clean rows prepended.

    A ``-- carry: A, B`` line names the raw columns the statement takes from
    each surviving row; they break ties in the survivor order, in file order.
    """
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    if "-- uses: clean" in text:
        carried = _carried(text)
        text = "WITH " + clean_ctes(carried) + ",\n" + _strip_uses(text)
    return text


def _carried(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith("-- carry:"):
            names = [c.strip() for c in line[len("-- carry:"):].split(",") if c.strip()]
            return [c for c in FILE_ORDER if c in names]
    return []


def clean_ctes(carried: list[str] | None = None) -> str:
    text = resources.files(__package__).joinpath("clean_rows.sql").read_text(encoding="utf-8")
    tail = "".join(f", {c} DESC NULLS LAST" for c in carried or [])
    return text.replace(" /*carried*/", tail)


def _strip_uses(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.startswith(("-- uses:", "-- carry:"))]
    body = "\n".join(lines).strip()
    if body.upper().startswith("WITH "):
        body = body[5:]
    else:
        body = "final AS (" + body + ")\nSELECT * FROM final"
    return body


def available() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "clean_rows.sql"
    )
