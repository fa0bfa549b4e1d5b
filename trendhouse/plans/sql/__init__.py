"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each `.sql` file is named for what it computes. Files whose first line is
``-- uses: a, b`` are a final SELECT over the common table expressions
defined by the fragment files `a.sql`, `b.sql` (each a comma-separated list
of ``name AS (...)`` definitions); such a file may itself start with more
definitions before its SELECT. `statement(name)` assembles the full
statement, which runs over the raw tables registered as views under their
own names.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def _read(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def _fragments(name: str, seen: list[str]) -> None:
    for dep in _uses(_read(name)):
        if dep not in seen:
            _fragments(dep, seen)
            seen.append(dep)


def statement(name: str) -> str:
    """The complete SQL statement for `name`."""
    deps: list[str] = []
    _fragments(name, deps)
    body = "\n".join(line for line in _read(name).splitlines() if not line.startswith("-- uses:"))
    if not deps:
        return body
    ctes = ",\n".join("\n".join(l for l in _read(d).splitlines() if not l.startswith("-- uses:")).strip().rstrip(",")
                      for d in deps)
    if body.lstrip().upper().startswith("SELECT"):
        return f"WITH {ctes}\n{body}"
    # the body adds its own definitions before its final SELECT
    return f"WITH {ctes},\n{body}"


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))
