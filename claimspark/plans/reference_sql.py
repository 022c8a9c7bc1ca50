"""Reference SQL of the jobs, for testing them against an independent engine.

Each ``sql/<name>.sql`` file is one SELECT over the input tables (by their table
names) and over other reference queries, which it lists on a leading
``-- uses: a, b`` line. ``reference_sql(name)`` inlines those as common table
expressions, dependencies first, so the result is one self-contained statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def _read(name: str) -> tuple[list[str], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    uses: list[str] = []
    for line in text.splitlines():
        stripped = line.strip()
        if stripped.startswith("-- uses:"):
            uses = [u.strip() for u in stripped[len("-- uses:"):].split(",") if u.strip()]
            break
    return uses, text


def _order(name: str, seen: list[str]) -> None:
    uses, _ = _read(name)
    for dep in uses:
        if dep not in seen:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)


def reference_sql(name: str) -> str:
    """Self-contained SQL for the named job."""
    order: list[str] = []
    _order(name, order)
    deps = order[:-1]
    _, body = _read(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_read(dep)[1]}\n)" for dep in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS {name}_result"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
