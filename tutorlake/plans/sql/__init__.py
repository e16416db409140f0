"""Reference SQL (DuckDB dialect) stating what some jobs return, over the raw
feeds registered as views under their names.  The tests run it next to the
Spark plans; it is written the plain way (windows, self-joins) on purpose.

Steps that several statements share are in ``steps``; ``{{name}}`` puts one in."""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda m: load(f"steps/{m[1]}").rstrip(), text)


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
