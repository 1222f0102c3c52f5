"""Result comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["city_minute_counts", "department_block_counts", "candidates", "communes", "departments"]


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def rows_of(rows) -> list[tuple]:
    return [tuple(normalize(v) for v in r) for r in rows]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_rows(a, b, ordered: bool = False) -> bool:
    a, b = rows_of(a), rows_of(b)
    if ordered:
        return a == b
    return sorted(a, key=_key) == sorted(b, key=_key)


def duckdb_rows(data_dir: str, sql: str, tables=TABLES) -> list[tuple]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()
