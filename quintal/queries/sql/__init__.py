"""DuckDB SQL reference queries for validating the Spark results on small datasets.

Each file is named after the result it computes and references the input tables by name.
A ``${name}`` placeholder expands to the contents of ``name.sql`` as a subquery.
"""

import re
from importlib import resources


def load_sql(name: str) -> str:
    """Load a SQL file and recursively expand its placeholders."""
    template = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", template)
