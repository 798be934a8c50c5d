"""Reference SQL of the queries, for DuckDB over the raw tables registered as views.

Each `<query>.sql` file states what its query returns in plain SQL with a different shape
from the Spark plan (range joins instead of re-keyed partials, windows over raw rows). A
file may start with `WITH /*CLEAN*/`, which `reference_sql` expands into the shared
cleaning steps: `clean_imp`, `clean_req`, `targets` (both, with slot, hour and category
keys) and `hist` (clean labelled impressions).
"""

from __future__ import annotations

from pathlib import Path

from convlens.schema import FIELD_TYPES, IMPRESSION_COLUMNS

_DIR = Path(__file__).parent


def _numeric(c: str) -> bool:
    return FIELD_TYPES[c].typeName() in ("long", "integer", "double")


def _nulled(cols: list[str]) -> str:
    out = []
    for c in cols:
        out.append(f"nullif({c}, -1) AS {c}" if _numeric(c) else c)
    return ", ".join(out + ["log_file", "nullif(line_no, -1) AS line_no"])


def clean_ctes() -> str:
    imp_cols = IMPRESSION_COLUMNS
    req_cols = [c for c in IMPRESSION_COLUMNS if c != "is_trade"]
    first = "row_number() OVER (PARTITION BY instance_id ORDER BY log_file, line_no) AS _rn"
    derived = (
        "CAST(context_timestamp // 43200 AS BIGINT) AS slot, "
        "CAST((context_timestamp % 86400) // 3600 AS INTEGER) AS hour, "
        "coalesce(string_split(item_category_list, ';')[2], '-1') AS item_second_cate, "
        "split_part(predict_category_property, ':', 1) AS predict_major_cate, "
        "split_part(item_category_list, ':', 1) AS item_major_cate"
    )
    return (
        f"clean_imp AS (SELECT * EXCLUDE (_rn), CAST(context_timestamp // 43200 AS BIGINT) AS slot FROM "
        f"(SELECT *, {first} FROM (SELECT {_nulled(imp_cols)} FROM ad_impressions)) WHERE _rn = 1), "
        f"clean_req AS (SELECT * EXCLUDE (_rn), CAST(context_timestamp // 43200 AS BIGINT) AS slot FROM "
        f"(SELECT *, {first} FROM (SELECT {_nulled(req_cols)} FROM ad_requests)) WHERE _rn = 1), "
        f"targets AS (SELECT * EXCLUDE (slot), {derived} FROM "
        f"(SELECT * FROM clean_imp UNION ALL BY NAME SELECT *, CAST(NULL AS INTEGER) AS is_trade FROM clean_req)), "
        f"hist AS (SELECT * FROM targets WHERE is_trade IS NOT NULL)"
    )


def reference_sql(name: str) -> str | None:
    """The reference SQL of query `name`, or None when the query has none."""
    path = _DIR / f"{name}.sql"
    if not path.exists():
        return None
    text = path.read_text()
    return text.replace("/*CLEAN*/", clean_ctes() + ",")


def queries_with_sql() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))
