import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = ["learner_profiles", "question_bank", "reference_materials", "learning_events",
              "learning_feedback", "stream_messages", "prediction_history"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return repr(tuple(round(v, 4) if isinstance(v, float) else v for v in row))


class Rows(list):
    """Sorted rows that compare equal when floats agree to 1e-9."""

    def __eq__(self, other):
        if len(self) != len(other):
            return False
        for a, b in zip(self, other):
            if len(a) != len(b):
                return False
            for x, y in zip(a, b):
                if isinstance(x, float) or isinstance(y, float):
                    if x is None or y is None or not math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-9):
                        return False
                elif x != y:
                    return False
        return True


def rows_of(df, columns=None):
    cols = columns or df.columns
    return Rows(sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()),
                       key=_sort_key))


def duckdb_rows(data_dir, sql, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) AS q")
    return Rows(sorted((tuple(_norm(float(v) if isinstance(v, decimal.Decimal) else v) for v in r)
                        for r in rel.fetchall()), key=_sort_key))
