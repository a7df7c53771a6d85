"""Registry of named queries over a data directory, with reference SQL for most of them."""

import inspect
from collections.abc import Callable
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from epiledger.analytics import queries as analytics
from epiledger.ingest import queries as ingest
from epiledger.models import queries as models
from epiledger.plans import queries as reports
from epiledger.plans import steps
from epiledger.quality import queries as quality
from epiledger.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: member
        for module in (reports, ingest, quality, analytics, models, streaming, steps)
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
    }


def reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or None if it has none.

    The SQL is stored in `sql/` next to the query's module and expects views named after the
    tables. It favors obvious correctness over speed, and may use the CTEs in
    `operators/sql/common_tables.sql`.
    """
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not sql_path.is_file():
        return None
    cte_path = resources.files("epiledger.operators") / "sql" / "common_tables.sql"
    return (
        f"{cte_path.read_text('utf-8')}SELECT * FROM (\n{sql_path.read_text('utf-8')})"
    )
