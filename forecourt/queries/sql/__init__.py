"""Reference DuckDB SQL for the queries, written independently of the Spark code so tests can compare their results.

Input tables are registered as views of the same name, and ``{{name}}`` is a placeholder for another statement.
"""

import re
from importlib import resources


def load_sql(name: str) -> str:
    """Load ``<name>.sql``, recursively inlining the statements it references as subqueries."""
    sql = (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", sql)
