"""Reference SQL definitions of the results, in the DuckDB dialect.

Each package stores its definitions in its ``sql`` directory. They specify the expected output
without regard to scalability, and the tests validate the Spark code against them. A definition
reads the source tables and any definitions listed in its ``-- uses:`` line. All definitions assume
the default dates.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_definition_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_definition_sql(name: str) -> str:
    """Return the named definition as a single SQL statement over the source tables."""
    return with_dependencies(_read_definition(name))


def with_dependencies(statement: str) -> str:
    """Prepend the direct and transitive dependencies of ``statement`` as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for line in _USES_PATTERN.findall(sql):
            for name in line.split(", "):
                if name not in dependencies:
                    collect_dependencies(_read_definition(name))
                    dependencies[name] = _read_definition(name)

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _read_definition(name: str) -> str:
    return find_definition_files()[name].read_text(encoding="utf-8")
