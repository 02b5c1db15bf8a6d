"""Expected-result SQL (DuckDB dialect) stating what each job returns.

Each ``<job>.sql`` file reads the raw tables under their own names. Shared
steps live in ``*.sqlpart`` files and are pulled in with ``{{name}}``.
"""

from __future__ import annotations

import re
from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(name).read_text(encoding="utf-8")


def job_sql(job: str) -> str:
    """The expanded expected-result SQL of ``job``."""
    text = _read(f"{job}.sql")
    return re.sub(r"\{\{(\w+)\}\}", lambda m: _read(f"{m.group(1)}.sqlpart").strip(), text)


def available() -> list[str]:
    """Jobs that have expected-result SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
