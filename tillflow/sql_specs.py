"""DuckDB reference queries that the tests compare job results against. They are not designed to scale.

Each job's query is in ``sql/<job>.sql`` next to its module. For approximate or ML jobs, the query computes the
exact values that the job is evaluated against. In addition to the stored tables, a query can use ``raw_events`` and
``downstream_events``: the two record tables with their payloads decoded by ``decoded_records.sql``.
"""

from collections.abc import Callable
from importlib.resources import files

_DECODED_VIEW_SOURCES = {
    "raw_events": "event_records",
    "downstream_events": "downstream_records",
}


def build_spec_sql(job: Callable) -> str:
    """Build the job's self-contained reference query, which reads views named after the stored tables."""
    package = job.__module__.rpartition(".")[0]
    job_sql = (files(package) / "sql" / f"{job.__name__}.sql").read_text(
        encoding="utf-8"
    )
    decode_sql = (files("tillflow") / "decoded_records.sql").read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{decode_sql.replace('$records', table)})"
        for name, table in _DECODED_VIEW_SOURCES.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{job_sql})"
