"""SQL statements that state what several jobs return, for checking them independently.

Each ``<name>.sql`` file lies beside the module that computes the same result
and is written for DuckDB over the five tables registered as views under their
own names. Tests run a job and its statement on the same data and compare.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = ("operators", "plans", "streaming")
_ROOT = Path(__file__).parent


def statement(name: str) -> str:
    """The SQL statement stating the result of job ``name``."""
    for folder in _FOLDERS:
        path = _ROOT / folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(name)


def names() -> list[str]:
    """Names of all jobs that have a SQL statement."""
    return sorted(p.stem for folder in _FOLDERS for p in (_ROOT / folder).glob("*.sql"))
