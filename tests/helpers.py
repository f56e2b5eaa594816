"""Comparison helpers shared by the tests."""

import datetime
import decimal

import duckdb

TABLES = ["trip_records", "landed_lines", "file_arrivals", "zone_lookup"]


def duck(source_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{source_dir}/{t}.parquet'")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    return v


def normalise(rows, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(got, expected, digits=6):
    a, b = normalise(got, digits), normalise(expected, digits)
    if a != b:
        sa, sb = set(a), set(b)
        only_got = [x for x in a if x not in sb][:5]
        only_exp = [x for x in b if x not in sa][:5]
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; only in result: {only_got}; only expected: {only_exp}"
        )


def ts(text):
    return datetime.datetime.fromisoformat(text)
