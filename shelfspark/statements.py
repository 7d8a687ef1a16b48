"""Reference SQL implementations of the jobs.

Each ``.sql`` file next to a job defines, in DuckDB's dialect, the job's expected output with the example settings. The
statements favour clarity over speed, and the tests compare the Spark jobs against them. A ``-- uses: a, b`` line lets a
statement query other statements as tables.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements in the package."""
    return sorted(_SQL_FILES)


def load_statement(name: str) -> str:
    """Load a statement as self-contained SQL, with its dependencies inlined."""
    return expand_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_dependencies(sql: str) -> str:
    """Prepend the statements that ``sql`` depends on as common table expressions."""
    uses_match = _USES_PATTERN.search(sql)
    if uses_match is None:
        return sql
    ctes = ",\n".join(
        f"{name} AS (\n{load_statement(name)})" for name in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
