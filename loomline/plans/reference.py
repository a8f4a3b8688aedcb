"""Reference SQL of the reports, for checking the Spark jobs against DuckDB.

Each ``<report>.sql`` file beside this module states one report's result in
DuckDB SQL over views of the raw feeds (``raw_stores`` ...).  They share the
common table expressions of ``star.sql`` (silver tables, dimensions, fact), so
this module prefixes them and merges a report's own ``WITH`` list into it.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = "loomline.plans"
_PREFIX = "star"
# Reports whose rows carry the time of the run (``load_time``): their SQL states
# every other column, in order, and leaves that one out.
WITHOUT_RUN_TIME = ("silver_transactions", "dedup_transactions")


def _read(name: str) -> str:
    return (resources.files(_PACKAGE) / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    names = []
    for entry in resources.files(_PACKAGE).iterdir():
        if entry.name.endswith(".sql") and entry.name != f"{_PREFIX}.sql":
            names.append(entry.name[: -len(".sql")])
    return sorted(names)


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for one report."""
    prefix = "\n".join(line for line in _read(_PREFIX).splitlines() if not line.startswith("--")).rstrip()
    body = _read(name).strip()
    if body[:4].upper() == "WITH":
        return f"{prefix},\n{body[4:].lstrip()}"
    return f"{prefix}\n{body}"
