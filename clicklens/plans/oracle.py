"""Reference SQL of the reports, for DuckDB over the same input tables.

Each `sql/<name>.sql` file states in plain SQL what the report `<name>`
returns, with the input tables registered as views under their own names.
Shared definitions (the cleaned actions, sessions, clicks, tasks) live in
`sql/fragments/`; a report file names the ones it builds on in a first
line `-- needs: a, b`, and they are put in front of it as one WITH clause.
The test suite runs the SQL and the Spark report and compares the results.
"""

from __future__ import annotations

from importlib import resources

# Fragments in the order they may depend on each other.
FRAGMENT_ORDER = ("actions", "sessions", "events", "hops", "clicks", "messages", "tasks",
                  "cohorts")


def _sql_folder():
    return resources.files("clicklens.plans").joinpath("sql")


def _fragment(name: str) -> str:
    return _sql_folder().joinpath("fragments", f"{name}.sql").read_text(encoding="utf-8").strip()


def compose(text: str) -> str:
    """Full SQL of a report file: its fragments as one WITH clause, then its body."""
    lines = text.strip().splitlines()
    needs: list[str] = []
    if lines and lines[0].startswith("-- needs:"):
        needs = [n.strip() for n in lines[0][len("-- needs:"):].split(",") if n.strip()]
        lines = lines[1:]
    body = "\n".join(lines).strip()
    ctes = [_fragment(n) for n in FRAGMENT_ORDER if n in needs]
    first_word = body.split(None, 1)[0].upper()
    if first_word == "SELECT":
        return "WITH " + ",\n".join(ctes) + "\n" + body if ctes else body
    # The body starts with definitions of its own: `name AS (...), ... SELECT ...`.
    return "WITH " + ",\n".join([*ctes, body])


def oracle_queries() -> dict[str, str]:
    """Report name -> DuckDB SQL text."""
    out = {}
    for item in sorted(_sql_folder().iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = compose(item.read_text(encoding="utf-8"))
    return out
