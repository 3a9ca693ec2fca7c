"""Ready-made jobs: each reads the raw tables below ``base_dir`` and returns a DataFrame."""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def sql_statements() -> dict[str, str]:
    """Plain SQL statements (DuckDB dialect) stating what several jobs return.

    Each file in ``plans/sql`` is named after the job it checks and reads the
    raw tables by their names; the tests run them against the same tables.
    """
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
