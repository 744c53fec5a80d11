"""Reference SQL for DuckDB, kept beside the jobs as tests of what they compute.

Each ``sql/<name>.sql`` reads the input tables as views named after them and
returns timestamps as naive UTC. ``{sql:<name>}`` inside a file is replaced by
the text of ``sql/<name>.sql``; fragments (``sql/parts/``) are shared pieces.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _text(path: Path) -> str:
    text = path.read_text(encoding="utf-8")
    return re.sub(r"\{sql:([\w/]+)\}", lambda m: _text(SQL_DIR / f"{m.group(1)}.sql").strip(), text)


def sql(name: str) -> str:
    return _text(SQL_DIR / f"{name}.sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
