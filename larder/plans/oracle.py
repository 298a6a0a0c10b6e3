"""Reference SQL that states what each fully determined job returns.

The SQL is written for DuckDB over views named after the source tables. It is
an independent statement of each job's result, used by the test suite to check
the Spark plans. Shared steps (bronze orders, the order facts, labelled
reviews) live in prelude files; each job's file names the preludes it uses on
a ``-- uses:`` first line and either starts a query or continues the ``WITH``
list with ``, name AS (...)``.
"""

from __future__ import annotations

from importlib import resources

_PRELUDES = {"orders": "orders_prelude", "reviews": "reviews_prelude"}


def _read(name: str) -> str:
    return resources.files("larder.plans").joinpath("sql", f"{name}.sql").read_text()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def query_sql(name: str) -> str:
    """The complete DuckDB query for job ``name``."""
    text = _read(name)
    first = text.splitlines()[0] if text else ""
    uses = []
    if first.startswith("-- uses:"):
        uses = [u.strip() for u in first.split(":", 1)[1].split(",") if u.strip()]
    body = _strip_comments(text).strip()
    if not uses:
        return body
    prelude = ",\n".join(_strip_comments(_read(_PRELUDES[u])).strip() for u in uses)
    joiner = "\n" if body.startswith(",") else "\n"
    if body.startswith(","):
        return f"WITH {prelude}{joiner}{body}"
    return f"WITH {prelude}\n{body}"


def available() -> list[str]:
    """Names of jobs that have reference SQL."""
    names = []
    for entry in resources.files("larder.plans").joinpath("sql").iterdir():
        stem = entry.name[:-4] if entry.name.endswith(".sql") else None
        if stem and stem not in _PRELUDES.values():
            names.append(stem)
    return sorted(names)


def all_queries() -> dict[str, str]:
    """Reference SQL for every job that has it."""
    return {name: query_sql(name) for name in available()}
