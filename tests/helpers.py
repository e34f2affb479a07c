import math

import duckdb

TABLES = ["segment_customers", "scoring_requests", "model_manifest", "class_name_files",
          "image_files", "image_uploads", "prediction_log", "search_trials", "epoch_history"]


def duck(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 9))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return ("v", v)


def close(a, b, tol=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def same_rows(spark_rows, duck_rows, tol=1e-9):
    left = sorted((tuple(r) for r in spark_rows), key=lambda r: repr(_norm(r)))
    right = sorted(duck_rows, key=lambda r: repr(_norm(r)))
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert close(list(a), list(b), tol), (a, b)
