"""Reference SQL definitions of the job and report outputs.

Each package stores them in its ``sql`` folder, in the DuckDB dialect. They are written for
readability rather than scale, and the tests compare the Spark results against them.
"""

import re
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def load_definition(name: str) -> str:
    """Load the statement in ``<name>.sql`` and expand its includes."""
    for path in Path(__file__).parent.glob(f"*/sql/{name}.sql"):
        return expand_includes(path.read_text(encoding="utf-8"))
    raise KeyError(f"no SQL definition is named {name!r}")


def expand_includes(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the SQL definition of that name."""
    return _INCLUDE.sub(lambda match: load_definition(match[1]), sql)
