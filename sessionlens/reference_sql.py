"""Reference SQL, in DuckDB's dialect, stating what each query returns.

The statements read the stored tables under their own names and serve as an
independent statement of the semantics for tests: each ``<query>.sql`` file
sits beside the module that implements the query.  A line
``-- include: <name>`` is replaced by the text of ``<name>.sql``, which lets
statements share common table expressions.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("sessionlens.operators", "sessionlens.plans", "sessionlens.streaming")


def _find(name: str) -> str:
    for pkg in _PACKAGES:
        f = resources.files(pkg).joinpath(f"{name}.sql")
        if f.is_file():
            return f.read_text(encoding="utf-8")
    raise KeyError(f"no reference SQL named {name!r}")


def reference_sql(name: str) -> str:
    """The statement ``<name>.sql`` with its includes expanded."""
    out = []
    for line in _find(name).splitlines():
        stripped = line.strip()
        if stripped.startswith("-- include:"):
            out.append(reference_sql(stripped.split(":", 1)[1].strip()))
        else:
            out.append(line)
    return "\n".join(out)


def available() -> list[str]:
    """Names of the statements that are whole queries (includes are fragments)."""
    names = []
    for pkg in _PACKAGES:
        for f in resources.files(pkg).iterdir():
            if f.name.endswith(".sql") and not f.name.startswith("_"):
                names.append(f.name[:-4])
    return sorted(names)
