"""Reference SQL of the table jobs, for checking them against DuckDB.

Each ``<name>.sql`` file beside this module states, in plain SQL over the
landing tables (``order_changes``, ``web_events``, ``crm_exports``,
``stream_records``), what the job of the same name returns. A file may use
another file as a common table expression by writing ``{{other_name}}``;
``load_sql`` inlines it, so every loaded query is self-contained.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent
_INCLUDE = re.compile(r"\{\{\s*([a-z0-9_]+)\s*\}\}")


def available() -> list[str]:
    """Names of all reference queries."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load_sql(name: str, _seen: tuple[str, ...] = ()) -> str:
    """The self-contained SQL text of a reference query."""
    if name in _seen:
        raise ValueError(f"circular include: {' -> '.join(_seen + (name,))}")
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    text = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _INCLUDE.sub(lambda m: load_sql(m.group(1), _seen + (name,)), text).strip().rstrip(";")
