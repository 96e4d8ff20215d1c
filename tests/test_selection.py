"""Catalogue, tree and selection jobs against reference SQL (DuckDB) and a brute-force greedy selection."""

import os

import duckdb
import pytest

from codesift.operators.sql import REFERENCE_SQL, reference_sql
from codesift.plans import jobs

KEYS = {
    "merge_repo_snapshots": ["repo_id"],
    "current_tree": ["repo_id", "path"],
    "filter_files": ["repo_id", "path"],
    "cap_files_per_repo": ["repo_id", "path"],
    "filter_repos": ["query_idx", "repo_id"],
    "attach_repo_metadata": ["repo_id", "path"],
}


def _duck(root):
    con = duckdb.connect()
    for t in ("search_specs", "repo_snapshots", "tree_entries", "submissions"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(rows, cols):
    out = []
    for r in rows:
        out.append(tuple(bytes(v) if isinstance(v, (bytes, bytearray, memoryview)) else
                         (tuple(v) if isinstance(v, list) else v) for v in r))
    return sorted(out, key=lambda t: tuple(str(x) for x in t))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("query", sorted(REFERENCE_SQL))
def test_against_reference_sql(spark, data_dir, scale, query):
    root = os.path.join(data_dir, scale)
    df = getattr(jobs, query)(spark, root)
    cols = df.columns
    got = _norm([tuple(r) for r in df.collect()], cols)
    con = _duck(root)
    want_rel = con.execute(f"SELECT {', '.join(cols)} FROM ({reference_sql(query)})")
    want = _norm(want_rel.fetchall(), cols)
    assert got == want


def test_greedy_selection_matches_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    con = _duck(root)
    matches = con.execute(f"SELECT * FROM ({reference_sql('filter_repos')})").fetchall()
    specs = con.execute("SELECT query_idx, max_repos FROM search_specs ORDER BY query_idx").fetchall()
    meta = dict(con.execute(
        "SELECT repo_id, full_name FROM (SELECT *, row_number() OVER (PARTITION BY repo_id ORDER BY crawled_at DESC) rn "
        "FROM repo_snapshots) WHERE rn = 1").fetchall())
    chosen, want = set(), []
    for q, quota in specs:
        pool = sorted([m for m in matches if m[0] == q], key=lambda m: (-m[3], m[2].encode(), m[1]))
        rank = 0
        for m in pool:
            if rank == quota:
                break
            if m[1] in chosen:
                continue
            rank += 1
            chosen.add(m[1])
            want.append((q, rank, m[1]))
    got = sorted((r.query_idx, r.repo_rank, r.repo_id) for r in jobs.select_repos_per_search(spark, root).collect())
    assert got == sorted(want)
    assert all(meta[r] for _, _, r in want)


def test_collection_and_dedup_invariants(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    raw = jobs.scan_source_files(spark, root)
    rows = raw.collect()
    assert len({r.file_id for r in rows}) == len(rows)
    assert all(500 <= r.file_size <= 50000 and r.file_path.endswith(".py") and 1 <= r.file_rank <= 30 for r in rows)
    dd = jobs.dedup_exact(spark, root).collect()
    assert len({r.code for r in dd}) == len(dd) == len({r.code for r in rows})
    union = jobs.union_batches(spark, root).count()
    assert union == len(rows)
