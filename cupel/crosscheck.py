"""Load reference SQL that computes each query's expected result in DuckDB from the input tables.

Each statement is stored in the ``sql`` directory of its query's package. The statements favor clarity over scale and
share no logic with the Spark jobs, so comparing the two is an independent correctness check.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def sql(name: str) -> str:
    """Load the SQL statement ``name`` and expand its includes."""
    paths = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise LookupError(f"expected one SQL file named {name}, found {len(paths)}")
    return expand_includes(paths[0].read_text(encoding="utf-8"))


def expand_includes(template: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named statement as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{sql(match[1])})", template)
