"""Plain SQL statements of what some jobs return, for checking them with another engine.

Each ``sql/<job>.sql`` file reads the input tables by name.  Files over the
star start with ``WITH {star}``, which expands to the common table
expressions of ``sql/star.sql``.
"""

from __future__ import annotations

from functools import cache
from importlib import resources


@cache
def _text(name: str) -> str:
    return resources.files("starhouse.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    folder = resources.files("starhouse.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name != "star.sql")


def reference_sql(name: str) -> str:
    body = _text(name)
    if "{star}" in body:
        star = "\n".join(line for line in _text("star").splitlines() if not line.startswith("--"))
        body = body.replace("{star}", star)
    return body
