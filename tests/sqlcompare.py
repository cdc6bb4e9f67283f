"""Helpers comparing a Spark result with a SQL statement run in DuckDB over the same tables."""

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("exposure_panel", "panel_corrections", "factor_catalog")


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _value(v, digits):
    if v is None or v is pd.NaT or v is pd.NA or v is np.ma.masked:
        return None
    if isinstance(v, (float, np.floating)):
        v = float(v)
        return "NaN" if math.isnan(v) else round(v, digits) + 0.0
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_value(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")).isoformat()
    if isinstance(v, datetime.datetime):
        ts = pd.Timestamp(v)
        return (ts.tz_convert("UTC") if ts.tzinfo else ts.tz_localize("UTC")).isoformat()
    if isinstance(v, datetime.date):
        return pd.Timestamp(v).tz_localize("UTC").isoformat()
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def canonical_rows(pdf: pd.DataFrame, digits: int = 9) -> list:
    return sorted(
        (tuple(_value(x, digits) for x in row) for row in pdf.astype(object).itertuples(index=False)),
        key=repr,
    )


def open_tie_keys(con: duckdb.DuckDBPyConnection, order: str = "DESC") -> set:
    """Keys whose latest (``DESC``) or first (``ASC``) delivery has differing tied rows.

    Deliveries are ordered by delivered_at, then source_file. Which of the tied rows
    is kept is left open, so comparisons skip those keys.
    """
    rows = con.sql(
        f"""
        WITH ranked AS (
            SELECT *, rank() OVER (PARTITION BY security_id, date
                                   ORDER BY delivered_at {order}, source_file {order}) AS r
            FROM exposure_panel)
        SELECT security_id, date
        FROM (SELECT DISTINCT * EXCLUDE (r) FROM ranked WHERE r = 1)
        GROUP BY security_id, date HAVING count(*) > 1
        """
    ).fetchall()
    return {(k, _value(d, 9)) for k, d in rows}


def _drop_keys(pdf: pd.DataFrame, keys: set) -> pd.DataFrame:
    if not keys:
        return pdf
    mask = [(k, _value(d, 9)) not in keys for k, d in zip(pdf["security_id"], pdf["date"])]
    return pdf[mask]


def assert_same(spark_df, con, sql: str, digits: int = 9, skip_keys: set | None = None) -> None:
    # Through Arrow, which tells NaN from null in both results.
    got, ref = (t.to_pandas(types_mapper=pd.ArrowDtype) for t in (spark_df.toArrow(), con.sql(sql).to_arrow_table()))
    assert list(got.columns) == list(ref.columns)
    if skip_keys:
        got, ref = _drop_keys(got, skip_keys), _drop_keys(ref, skip_keys)
    a, b = canonical_rows(got, digits), canonical_rows(ref, digits)
    assert len(a) == len(b)
    diff = [x for x, y in zip(a, b) if x != y]
    assert not diff, f"first differing row: {diff[0]!r}"
