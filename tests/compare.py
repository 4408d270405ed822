"""Helpers to compare Spark results with DuckDB results as bags of rows."""

from __future__ import annotations

import datetime
import decimal
import os

import duckdb

TABLES = ("layoff_events", "layoff_feed", "layoff_csv_lines")


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    try:
        return sorted(out, key=_sort_key)
    except TypeError:
        return sorted(out, key=repr)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_bag(spark_df, data_dir: str, sql: str) -> None:
    s_names, s_rows = spark_rows(spark_df)
    d_names, d_rows = duckdb_rows(data_dir, sql)
    assert s_names == d_names, (s_names, d_names)
    a, b = normalize(s_rows), normalize(d_rows)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"rows differ: spark {len(a)} duckdb {len(b)}; spark-only {sorted(sa - sb, key=repr)[:5]}; "
            f"duckdb-only {sorted(sb - sa, key=repr)[:5]}"
        )


__all__ = ["assert_same_bag", "duckdb_rows", "normalize", "spark_rows", "datetime"]
