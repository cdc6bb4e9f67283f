"""Shared fragments of the plain-SQL statements that state what some jobs return.

Those statements are written for any SQL engine with ``isfinite``, ``FILTER`` and
``list_value`` (DuckDB dialect) over views named after the tables, and serve as
independent checks of the Spark jobs.
"""

from __future__ import annotations

from panelbeta import spec

UNIVERSE = "(aci_us = 1 OR aci_usmc = 1)"
COUNTRY = "country_gem4 = 'USA'"
COMPLETE = " AND ".join(
    ["isfinite(ret)", "isfinite(srisk)", "srisk <> 0"] + [f"isfinite({f})" for f in spec.FACTORS]
)
SAMPLE = f"{UNIVERSE} AND {COUNTRY} AND {COMPLETE}"
EXPOSURES = "list_value(" + ", ".join(f"CAST({f} AS DOUBLE)" for f in spec.FACTORS) + ") AS exposures"
LANDED = (
    "security_id, asset_code, name, date, country_gem4, aci_us, aci_usmc, ret, srisk, "
    + EXPOSURES
    + ", source_file, delivered_at"
)


def canonical_case(expr: str, columns=spec.VALUE_COLUMNS) -> str:
    """CASE mapping a free-text column name (edge spaces, any case) to its canonical spelling."""
    norm = f"upper(regexp_replace({expr}, '^\\s+|\\s+$', '', 'g'))"
    whens = " ".join(f"WHEN '{c.upper()}' THEN '{c}'" for c in columns)
    return f"CASE {norm} {whens} END"
