"""Where the test tables are, and DuckDB views over them."""

from __future__ import annotations

import os

TABLES = [
    "match_event_rows", "match_records", "match_lineups", "competition_seasons",
    "repo_tree_snapshots", "source_objects", "synced_manifest", "documents", "benchmark",
]


def data_dir(scale: str) -> str:
    """Folder of one test scale (``sf0.01``, ``odd`` ...) under ``TEST_DATA_DIR``."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck_views(scale: str):
    import duckdb

    con = duckdb.connect()
    d = data_dir(scale)
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    return con
