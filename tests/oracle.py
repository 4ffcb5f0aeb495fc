"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pandas as pd

SQL_DIR = Path(__file__).resolve().parents[1] / "mixcraft" / "plans" / "sql"
TABLES = ["order_lines", "product_master", "media_panel", "media_spend", "mix_coefficients", "housing_tracts",
          "new_tracts", "documents", "labels", "events"]


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"create view {t} as select * from read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.time() == dt.time(0):
        return v.date()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, dt.datetime):
        return v
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.6g}")))
        elif isinstance(v, (int,)) and not isinstance(v, bool):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def compare(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-6, abs_: float = 1e-9,
            max_errors: int = 5) -> list[str]:
    """Differences between two results (column names, row counts, then row values); empty when equal."""
    errs = []
    if list(spark_pdf.columns) != list(duck_pdf.columns):
        return [f"columns differ: {list(spark_pdf.columns)} vs {list(duck_pdf.columns)}"]
    if len(spark_pdf) != len(duck_pdf):
        errs.append(f"row counts differ: {len(spark_pdf)} vs {len(duck_pdf)}")
    a = sorted(([_norm(v) for v in r] for r in spark_pdf.astype(object).itertuples(index=False)), key=_key)
    b = sorted(([_norm(v) for v in r] for r in duck_pdf.astype(object).itertuples(index=False)), key=_key)
    for ra, rb in zip(a, b):
        bad = [c for c, x, y in zip(spark_pdf.columns, ra, rb) if not _close(x, y, rel, abs_)]
        if bad:
            errs.append(f"row differs in {bad}: {ra} vs {rb}")
            if len(errs) >= max_errors:
                break
    return errs
