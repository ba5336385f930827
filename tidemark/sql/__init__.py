"""Plain-SQL statements of what each report computes, for cross-checking.

Each ``<report>.sql`` states a report over the tables as views under their own
names (``click_records``, ``click_lines``, ``text_lines``, ``click_archive``), in
the DuckDB dialect.  They are slow single-machine formulations (whole-table
windows, row-at-a-time order) kept only as an independent statement of the
semantics; the tests run them on small inputs and compare with the Spark plans.
Shared decoding steps are fragments ``_<name>.sql``, spliced in where a statement
says ``{name}``.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent
_MARK = re.compile(r"\{([a-z_]+)\}")


def _expand(text: str) -> str:
    return _MARK.sub(lambda m: fragment(m.group(1)), text)


def fragment(name: str) -> str:
    """A shared CTE fragment, with its own fragments spliced in."""
    return _expand((_DIR / f"_{name}.sql").read_text().strip())


def statement(report: str) -> str:
    """The SQL text for ``report`` with its fragments spliced in."""
    return _expand((_DIR / f"{report}.sql").read_text())


def available() -> list[str]:
    """Names of all reports that have a statement."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))
