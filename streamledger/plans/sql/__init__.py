"""Reference SQL (DuckDB dialect) stating what some of the reports return, used to check them.

Each file is named for the query it states and reads the tables as views named
after them (``topic_records``, ``offset_commits``, ...).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


# Shared relations: ``{decoded}`` in a file stands for the decode of every delivery.
_PARTS = ("decoded",)


def reference_sql(name: str) -> str:
    """The reference SQL for a query, by name, with shared relations filled in."""
    text = (_HERE / f"{name}.sql").read_text()
    for part in _PARTS:
        marker = "{" + part + "}"
        if marker in text:
            body = "\n".join(
                line for line in (_HERE / f"{part}.sql").read_text().splitlines() if not line.startswith("--")
            )
            text = text.replace(marker, body)
    return text


def over_decoded(select: str, records: str | None = None) -> str:
    """A query over the ``decoded`` and ``valid_records`` relations of every delivery.

    ``records``, when given, is a query producing rows of the record layout that
    stands in for the ``topic_records`` table.
    """
    body = "\n".join(line for line in (_HERE / "decoded.sql").read_text().splitlines() if not line.startswith("--"))
    head = "WITH " if records is None else f"WITH topic_records AS (\n{records}\n),\n"
    return head + body + "\n" + select


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in _PARTS)
