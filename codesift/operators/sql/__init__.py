"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL can state, over tables registered
as views under their names. Each file is named for what it computes."""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))

# Query -> file holding its reference SQL.
REFERENCE_SQL = {
    "merge_repo_snapshots": "latest_crawl_per_repo.sql",
    "current_tree": "latest_listing_per_path.sql",
    "filter_files": "eligible_files.sql",
    "cap_files_per_repo": "first_files_breadth_first.sql",
    "filter_repos": "search_matches.sql",
    "attach_repo_metadata": "files_with_repo_metadata.sql",
}


def reference_sql(query: str) -> str:
    with open(os.path.join(_HERE, REFERENCE_SQL[query]), encoding="utf-8") as fh:
        return fh.read()
