"""Reference SQL for the jobs, in DuckDB's dialect.

Each `.sql` file is stored next to the code it describes and is written for clarity, not speed; the
tests compare each job with its reference query. A `-- uses: a, b` line includes `a.sql` and `b.sql`
as CTEs with those names, and `{{c}}` is replaced with the expression in `c.sql`.
"""

import re
from collections.abc import Collection
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    match = re.search(r"^-- uses: (.+)$", _load_statements()[name], re.MULTILINE)
    dependencies = [
        cte
        for dep in (match[1].split(", ") if match else [])
        for cte in _resolve_dependencies(dep)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def load_sql(name: str, exclude: Collection[str] = ()) -> str:
    """Build the query in `<name>.sql` with all its dependencies, ready to run against views of the tables.

    CTEs named in `exclude` are omitted, and the caller must supply relations with the same names.
    """
    ctes = [
        f"{cte} AS (\n{_load_statements()[cte]})"
        for cte in _resolve_dependencies(name)
        if cte not in exclude
    ]
    statement = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return re.sub(
        r"\{\{(\w+)}}",
        lambda match: f"({_load_statements()[match[1]].strip()})",
        statement,
    )


def has_sql(name: str) -> bool:
    """Return whether reference SQL exists for `name`. Estimates, samples, models and wall-clock runs have none."""
    return name in _load_statements()
