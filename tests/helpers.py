import datetime as dt
import math

import duckdb


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows(records):
    return [tuple(norm(x) for x in r) for r in records]


def same_rows(a, b):
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    return sorted(rows(a), key=key) == sorted(rows(b), key=key)


TABLES = ["trip_records", "gps_messages", "bronze_events", "gps_points", "zones", "districts"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con
