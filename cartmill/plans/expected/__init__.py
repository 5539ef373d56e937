"""DuckDB reference queries that define each job's expected output. The tests compare job results against them.

Queries refer to input tables by name, and ``{{name}}`` inlines another query from this package as a subquery.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_expected_sql(name: str) -> str:
    template = (files(__package__) / f"{name}.sql").read_text("utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_expected_sql(match[1])})", template
    )
