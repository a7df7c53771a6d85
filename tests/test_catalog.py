import re
from pathlib import Path

from epiledger.catalog import named_queries, reference_sql

ROOT = Path(__file__).resolve().parent.parent


def test_query_docs_are_up_to_date():
    documented = re.findall(
        r"\| `(\w+)` \| (.*) \|", (ROOT / "QUERIES.md").read_text("utf-8")
    )
    assert dict(documented) == {
        name: query.__doc__ for name, query in named_queries().items()
    }


def test_no_orphaned_sql_files():
    packages = {query.__module__.split(".")[1] for query in named_queries().values()}
    files = {
        path.stem
        for name in packages
        for path in ROOT.glob(f"epiledger/{name}/sql/*.sql")
    }
    assert files == {
        name for name, query in named_queries().items() if reference_sql(query)
    }
