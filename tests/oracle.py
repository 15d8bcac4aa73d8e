"""Run a query's expected-result SQL in DuckDB over the same Parquet tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pandas as pd

import corate.plans as plans

SQL_DIR = Path(plans.__file__).parent / "sql"
TABLES = ["train_ratings", "test_ratings", "rating_lines", "rating_events"]


def oracle_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def run_oracle(name: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tables_dir}/{table}.parquet')")
    return con.execute((SQL_DIR / f"{name}.sql").read_text()).df()
