"""Reference SQL implementations of the jobs, run by DuckDB over the tables in a data folder.

The statements live in each package's ``sql`` folder, and the tests compare the Spark jobs against them. A file
may start with ``-- uses: a, b as c`` to include other files as common table expressions (CTEs). The first
definition of an alias takes precedence, so a file can override an input of the files it includes afterwards.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_statement(name: str) -> str:
    """Load the named SQL file as a self-contained statement, with its dependencies inlined as CTEs."""
    sql_files, ctes = find_sql_files(), {}

    def add_cte(file_stem: str, alias: str) -> None:
        sql = sql_files[file_stem].read_text(encoding="utf-8")
        for line in sql.splitlines():
            for dependency in (
                line.removeprefix(_USES_DIRECTIVE).split(",")
                if line.startswith(_USES_DIRECTIVE)
                else ()
            ):
                tokens = dependency.split()
                if tokens[-1] not in ctes:
                    add_cte(tokens[0], tokens[-1])
        ctes[alias] = sql

    add_cte(name, "result")
    return (
        "WITH "
        + ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
        + "\nSELECT * FROM result"
    )
