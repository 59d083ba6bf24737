"""DuckDB reference SQL for the deterministic jobs, one file per query.

Each file states what its query returns over the input tables registered as
views under their names.  Tests run both and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
