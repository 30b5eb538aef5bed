"""DuckDB statements that state what several jobs return, used to check the Spark plans.

A file whose first line is ``-- with: <prefix>`` is the final ``SELECT`` over the shared
common table expressions of the underscore-named prefix file; :func:`load` joins them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- with:"):
        prefix = first.split(":", 1)[1].strip()
        return load(prefix) + "\n" + text
    return text


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
