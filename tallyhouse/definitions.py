"""Reference SQL for job results, used as documentation by analysts and executed by tests.

Each package stores one file per job in its ``sql`` folder. The queries target DuckDB over the raw
tables, favour clarity over performance, and build on the shared CTEs in
``warehouse/sql/common_terms.sql``. The jobs themselves never run them.
"""

from pathlib import Path

PACKAGE_DIR = Path(__file__).parent
COMMON_CTES_PATH = PACKAGE_DIR / "warehouse" / "sql" / "common_terms.sql"


def with_common_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query to form a self-contained statement."""
    return f"{COMMON_CTES_PATH.read_text('utf-8')}\nSELECT * FROM (\n{query}\n)"


def load_sql_definitions() -> dict[str, str]:
    """Load all available reference SQL statements, keyed by job name."""
    files = sorted(set(PACKAGE_DIR.glob("*/sql/*.sql")) - {COMMON_CTES_PATH})
    return {file.stem: with_common_ctes(file.read_text("utf-8")) for file in files}
