"""DuckDB SQL equivalents of the queries in :mod:`holdfast.queries.profiles`."""

from holdfast.columns import CUSTOMER_COLUMNS, NUMERIC_FEATURES, TEXT_FEATURES
from holdfast.queries.shared_sql import (
    CLEANED_CTE,
    WHITESPACE_PATTERN,
    union_per_column,
)

_CATEGORY_STATS = """
SELECT '@' AS feature, @ AS category, count(*) AS n_rows, sum(churn)::bigint AS n_churned,
    avg(churn) AS churn_rate, avg(totalcharges) AS mean_charges
FROM cleaned GROUP BY @"""
CHURN_BY_CATEGORY = (
    f"WITH {CLEANED_CTE} {union_per_column(_CATEGORY_STATS, TEXT_FEATURES)}"
)

_STD = "if(count(@) > 1 AND min(@) = max(@), 0, stddev_samp(@))"
_SUMMARY_STATS = f"""
SELECT job_id, '@' AS feature, count(@) AS n_values, avg(@) AS mean, {_STD} AS std,
    min(@)::double AS min_value, quantile_cont(@, 0.25) AS q25, quantile_cont(@, 0.5) AS q50,
    quantile_cont(@, 0.75) AS q75, max(@)::double AS max_value
FROM upload_rows GROUP BY job_id"""
PROFILE_DESCRIBE = union_per_column(_SUMMARY_STATS, NUMERIC_FEATURES)

_NULL_COUNTS = f"""
SELECT load_date, '@' AS column_name, count(*) AS n_rows, count(*) - count(@) AS n_nulls,
    count(*) FILTER (regexp_full_match(@::varchar, '{WHITESPACE_PATTERN}*')) AS n_blank
FROM raw_customers GROUP BY load_date"""
PROFILE_NULLS = union_per_column(_NULL_COUNTS, CUSTOMER_COLUMNS)

PROFILE_QUALITY = f"""
WITH {CLEANED_CTE},
cells(load_date, feature, t, x) AS (
    {union_per_column("SELECT load_date, '@', @, NULL::double FROM cleaned", TEXT_FEATURES)} UNION ALL
    {union_per_column("SELECT load_date, '@', NULL, @::double FROM cleaned", NUMERIC_FEATURES)}),
commonest AS (
    SELECT load_date, feature, t AS top_text, x AS top_number, count(*) AS n
    FROM cells WHERE t IS NOT NULL OR x IS NOT NULL GROUP BY load_date, feature, t, x
    QUALIFY row_number() OVER (PARTITION BY load_date, feature ORDER BY count(*) DESC, t, x) = 1)
SELECT load_date, feature, count(*) AS n_rows, count(*) - count(t) - count(x) AS n_nulls,
    count(DISTINCT t) + count(DISTINCT x) AS n_distinct, top_text, top_number,
    max(n) / count(*) AS top_share, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean,
    {_STD.replace("@", "x")} AS std
FROM cells LEFT JOIN commonest USING (load_date, feature)
GROUP BY load_date, feature, top_text, top_number"""
