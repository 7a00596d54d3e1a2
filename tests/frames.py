"""Helpers to compare Spark results with DuckDB results as row multisets."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "demographics", "bmi_readings", "bp_readings", "diagnosis_events", "medication_orders",
    "lab_results", "drug_names", "drug_class_map", "drug_classes", "code_labels",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, round(v, 6) if isinstance(v, float) else (str(v) if v is not None else "")) for v in row)


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-6) -> tuple[bool, str]:
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    a, b = sorted(left, key=_key), sorted(right, key=_key)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if u is None or v is None:
                if u is not v and not (u is None and v is None):
                    return False, f"{x} != {y}"
            elif isinstance(u, float) or isinstance(v, float):
                if not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-9):
                    return False, f"{x} != {y}"
            elif u != v:
                return False, f"{x} != {y}"
    return True, ""
