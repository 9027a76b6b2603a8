"""Reference SQL for the named queries, in DuckDB's dialect.

The definitions favor clarity over speed, using cross joins and full-history windows, and the tests validate the
Spark jobs against them. Each lives in the ``sql`` folder next to its query. ``{name}`` in a file expands to another
definition as a subquery, and ``{name:log}`` expands to that definition with ``log`` in place of the event log.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_EVENT_LOG = "event_log"


def render_reference_sql(name: str, log: str = _EVENT_LOG) -> str:
    """Expand a definition into a complete SQL statement over views named after the input tables."""
    template = _SQL_FILES[log if name == _EVENT_LOG else name].read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"\{([a-z_]+)(?::([a-z_]+))?\}",
        lambda match: f"(\n{render_reference_sql(match[1], match[2] or log)})",
        template,
    )


def has_reference_sql(name: str) -> bool:
    return name in _SQL_FILES
