"""Reference SQL of the exact jobs, for checking them against an independent engine.

Each ``<name>.sql`` file beside the job code states, in plain SQL over the raw
export tables, what the job of that name returns. A file may build on other
files by naming them in a ``-- uses: a, b`` line; ``reference_sql`` returns the
standalone statement with those inputs as common table expressions.
"""

from __future__ import annotations

from importlib import resources

_USES = "-- uses:"
_PACKAGES = ("tillcast.plans", "tillcast.streaming")


def _locate(name: str):
    for package in _PACKAGES:
        candidate = resources.files(package).joinpath(f"{name}.sql")
        if candidate.is_file():
            return candidate
    raise FileNotFoundError(f"no reference SQL named {name!r}")


def _read(name: str) -> str:
    return _locate(name).read_text()


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith(_USES):
            return [n.strip() for n in line[len(_USES):].split(",") if n.strip()]
    return []


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


def reference_sql(name: str) -> str:
    """Standalone SQL for ``name``, its inputs inlined as CTEs in dependency order."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(_read(n)):
            if dep not in order:
                visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    if len(order) == 1:
        return _body(_read(name))
    ctes = ",\n".join(f"{n} AS (\n{_body(_read(n))}\n)" for n in order[:-1])
    return f"WITH {ctes}\nSELECT * FROM (\n{_body(_read(name))}\n)"


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for package in _PACKAGES
                  for p in resources.files(package).iterdir() if p.name.endswith(".sql"))
