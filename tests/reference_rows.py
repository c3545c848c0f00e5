"""Compare a query's rows with those of its reference SQL in DuckDB."""

from __future__ import annotations

import duckdb

TABLES = ["markets", "prospects", "prospect_changes", "study_records", "media_spend", "geo_outcomes", "subscriber_facts"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from '{folder}/{t}.parquet'")
    return con


def canon(rows, digits: int = 6):
    def norm(v):
        if isinstance(v, float):
            return "nan" if v != v else round(v, digits)
        return v

    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def same_rows(df, sql: str, folder: str, digits: int = 6) -> tuple[bool, str]:
    got = canon([tuple(r) for r in df.collect()], digits)
    want = canon(duck(folder).execute(sql).fetchall(), digits)
    if got == want:
        return True, ""
    extra = [r for r in got if r not in want][:3]
    missing = [r for r in want if r not in got][:3]
    return False, f"got {len(got)} rows, want {len(want)}; extra {extra}; missing {missing}"
