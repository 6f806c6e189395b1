"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from __future__ import annotations

from collections.abc import Iterable

from holdfast.columns import DATA_COLUMNS, NUMERIC_FEATURES, TEXT_FEATURES


def render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render ``template`` for each column, replacing ``@`` with its name, and join the results."""
    return separator.join(template.replace("@", name) for name in columns)


def union_per_column(template: str, columns: Iterable[str]) -> str:
    """Render one SELECT per column and combine them with UNION ALL."""
    return render_per_column(template, columns, " UNION ALL ")


WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"

CHARGES_ARE_NUMERIC = r"""(
    regexp_full_match(totalcharges, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND coalesce(isfinite(try_cast(totalcharges AS double)), false))"""

CLEANED_CTE = f"""cleaned AS (
    SELECT row_id, customerid,
        {render_per_column("replace(lower(nullif(@, '')), ' ', '_') AS @", TEXT_FEATURES)},
        tenure, support_calls, monthlycharges, try_cast(totalcharges AS double) AS totalcharges,
        coalesce(lower(churn) = 'yes', false)::int AS churn, load_date
    FROM (FROM raw_customers WHERE coalesce(totalcharges, '') = '' OR {CHARGES_ARE_NUMERIC}))"""

_NORMALIZED = f"replace(lower(regexp_replace(@, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')), ' ', '_') AS @"
UPLOAD_TEXT_COLUMNS = tuple(
    name for name in DATA_COLUMNS if name not in NUMERIC_FEATURES
)
UPLOADS_CTE = f"uploads AS (SELECT * REPLACE ({render_per_column(_NORMALIZED, UPLOAD_TEXT_COLUMNS)}) FROM upload_rows)"

VERSIONS_CTE = """versions AS (
    FROM registry_events
    QUALIFY row_number() OVER (
        PARTITION BY registered_name, model_version ORDER BY event_id DESC) = 1)"""

ALIASES_CTE = """aliases AS (
    FROM registry_events WHERE model_alias IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY registered_name, model_alias ORDER BY event_id DESC) = 1)"""

LATEST_PREDICTIONS_CTE = """latest AS (
    SELECT customerid, model_name, predicted, actual, logged_at
    FROM prediction_logs WHERE customerid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customerid, model_name
        ORDER BY logged_at DESC, predicted DESC, actual DESC NULLS LAST) = 1)"""
