"""Load the DuckDB SQL reference implementations that the jobs are tested against.

``sql/<job>.sql``, next to a job's module, defines the job's expected result for the default
settings. It reads the input tables by name. It may also reference other ``.sql`` files by name,
as if they were views; the shared ones are in ``operators/sql``.
"""

import re
from functools import cache
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_job_sql(name: str) -> bool:
    """Check whether the named job has reference SQL."""
    return name in _files()


def load_job_sql(name: str) -> str:
    """Load the named job's reference SQL as one self-contained statement."""
    return prepend_view_definitions(_files()[name].read_text(encoding="utf-8"))


def prepend_view_definitions(query: str) -> str:
    """Prepend a CTE for each ``.sql`` file that the query depends on, directly or transitively."""
    views: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _RELATION_PATTERN.findall(sql):
            if name in _files() and name not in views:
                definition = _files()[name].read_text(encoding="utf-8")
                collect_dependencies(definition)
                views[name] = definition

    collect_dependencies(query)
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if views else query
