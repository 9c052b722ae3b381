"""Reference SQL kept beside the jobs it describes.

Some jobs come with a plain-SQL statement of what they return, written for
DuckDB over the landed tables registered as views under their own names.  The
statements are test oracles: they state results, not how Spark computes them.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("citycams.plans",)


def reference_sql(name: str) -> str:
    """The reference SQL for job ``name`` (a ``<name>.sql`` file in plans)."""
    for pkg in _PACKAGES:
        path = resources.files(pkg).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text()
    raise KeyError(name)


def reference_sql_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    out = []
    for pkg in _PACKAGES:
        out += [p.name[:-4] for p in resources.files(pkg).iterdir() if p.name.endswith(".sql")]
    return sorted(out)
