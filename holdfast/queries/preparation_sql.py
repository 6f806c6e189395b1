"""DuckDB SQL equivalents of the queries in :mod:`holdfast.queries.preparation`."""

from holdfast.columns import DATA_COLUMNS, FEATURES, NUMERIC_FEATURES, TEXT_FEATURES
from holdfast.queries.shared_sql import (
    CLEANED_CTE,
    UPLOAD_TEXT_COLUMNS,
    UPLOADS_CTE,
    render_per_column,
    union_per_column,
)


def _build_per_job_query(expression: str) -> str:
    """Build SQL applying ``expression`` to each numeric feature; it may use the ``job`` window."""
    return f"""
    SELECT row_id, job_id, {render_per_column(f"({expression})::double AS @", NUMERIC_FEATURES)}
    FROM upload_rows WINDOW job AS (PARTITION BY job_id)"""


_TASK_TYPE = """
CASE WHEN n = 2 THEN 'binary' WHEN n BETWEEN 3 AND 10 THEN 'multiclass' ELSE 'regression' END"""
_FIRST_LOAD_CTE = (
    "fitting AS (FROM cleaned WHERE load_date = (SELECT min(load_date) FROM cleaned))"
)

NORMALIZE_UPLOAD_TEXT = f"""
WITH {UPLOADS_CTE} SELECT row_id, job_id, {render_per_column("@", UPLOAD_TEXT_COLUMNS)} FROM uploads"""

PREPARE_SCORING_INPUT = f"""
SELECT row_id, customerid, {render_per_column("replace(lower(@), ' ', '_') AS @", TEXT_FEATURES)},
    tenure, support_calls, monthlycharges, replace(lower(totalcharges), ' ', '_') AS totalcharges,
    coalesce(lower(churn) IN ('yes', '1'), false)::int AS actual, copies
FROM (
    SELECT * EXCLUDE (row_id), min(row_id) AS row_id, count(*) AS copies
    FROM raw_customers GROUP BY ALL)"""

_DISTINCT_COUNT = "SELECT job_id, '@', count(DISTINCT @) FROM uploads GROUP BY job_id"
INFER_TARGET_TASK = f"""
WITH {UPLOADS_CTE}, counts(job_id, target_column, n) AS ({union_per_column(_DISTINCT_COUNT, DATA_COLUMNS)})
SELECT job_id, target_column, n AS n_distinct,
    if(target_column IN {NUMERIC_FEATURES}, 'regression', {_TASK_TYPE}) AS task
FROM counts"""

CONVERT_TARGET_COLUMN = f"""
WITH {UPLOADS_CTE}, placed AS (
    SELECT *, count(DISTINCT churn) OVER (PARTITION BY job_id) AS n,
        dense_rank() OVER (PARTITION BY job_id ORDER BY churn NULLS LAST) - 1 AS place
    FROM uploads)
SELECT row_id, job_id, {_TASK_TYPE} AS task,
    CASE WHEN churn IS NULL THEN NULL WHEN task = 'binary' THEN (churn IN ('yes', 'true', '1'))::int
        WHEN task = 'multiclass' THEN place::int END AS target_code,
    if(task = 'regression', churn, NULL) AS target_text
FROM placed"""

MISSING_DROP = f"""
SELECT * EXCLUDE (load_date) FROM upload_rows
WHERE {render_per_column("@ IS NOT NULL", DATA_COLUMNS, " AND ")}"""

MISSING_CONSTANT = f"""
SELECT * EXCLUDE (load_date) REPLACE (
    {render_per_column("coalesce(@, 'missing') AS @", UPLOAD_TEXT_COLUMNS)},
    {render_per_column("coalesce(@, 0) AS @", NUMERIC_FEATURES)})
FROM upload_rows"""

MISSING_MEAN = _build_per_job_query("coalesce(@, avg(@) OVER job)")
MISSING_MEDIAN = _build_per_job_query("coalesce(@, quantile_cont(@, 0.5) OVER job)")

_MODE_IMPUTED = """coalesce(u.@, (
    SELECT o.@ FROM uploads o WHERE o.job_id = u.job_id AND o.@ IS NOT NULL
    GROUP BY o.@ ORDER BY count(*) DESC, o.@ LIMIT 1)) AS @"""
MISSING_MODE = f"WITH {UPLOADS_CTE} SELECT row_id, job_id, {render_per_column(_MODE_IMPUTED, DATA_COLUMNS)} FROM uploads u"

_RANGE = "(max(@) OVER job - min(@) OVER job)"
_IQR = "(quantile_cont(@, 0.75) OVER job - quantile_cont(@, 0.25) OVER job)"
_Z_SCORE = "(@ - avg(@) OVER job) / stddev_pop(@) OVER job"
SCALE_STANDARD = _build_per_job_query(f"if({_RANGE} = 0, @ - @, {_Z_SCORE})")
SCALE_MINMAX = _build_per_job_query(
    f"if({_RANGE} = 0, @ - @, (@ - min(@) OVER job) / {_RANGE})"
)
# DuckDB's interpolation between equal values can introduce floating-point rounding error.
SCALE_ROBUST = _build_per_job_query(
    f"(@ - quantile_cont(@, 0.5) OVER job) / if({_IQR} < 1e-10, 1, {_IQR})"
)

_LABEL_CODE = "if(@ IS NULL, NULL, dense_rank() OVER (PARTITION BY job_id ORDER BY @ NULLS LAST) - 1)"
ENCODE_LABEL = f"""
WITH {UPLOADS_CTE} SELECT row_id, job_id, {render_per_column(_LABEL_CODE + "::int AS @", TEXT_FEATURES)} FROM uploads"""

ENCODE_LABEL_LARGE_DICTIONARY = r"""
SELECT row_id, category,
    if(category IS NULL, NULL, dense_rank() OVER (ORDER BY category NULLS LAST) - 1) AS code
FROM (
    SELECT row_id, replace(lower(regexp_replace(
        totalcharges, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')), ' ', '_') AS category
    FROM raw_customers)"""

_ONEHOT_CELL = f"SELECT row_id, job_id, list_position({list(TEXT_FEATURES)}, '@'), '@_' || @ FROM uploads"
ENCODE_ONEHOT = f"""
WITH {UPLOADS_CTE}, cells(row_id, job_id, feature_no, name) AS ({union_per_column(_ONEHOT_CELL, TEXT_FEATURES)}),
numbered AS (
    SELECT *, count(DISTINCT name) OVER (PARTITION BY job_id) AS n,
        dense_rank() OVER (PARTITION BY job_id ORDER BY name IS NULL, feature_no, name) - 1 AS i
    FROM cells)
SELECT row_id, job_id, n::int AS n_indicators,
    coalesce(list(name ORDER BY i) FILTER (name IS NOT NULL), []) AS hot_names,
    coalesce(list(i::int ORDER BY i) FILTER (name IS NOT NULL), []) AS hot_indexes
FROM numbered GROUP BY row_id, job_id, n"""

_MEAN_CHURN = "avg((churn IN ('yes', 'true', '1'))::int) OVER (PARTITION BY job_id, @)"
ENCODE_TARGET_MEAN = f"""
WITH {UPLOADS_CTE}
SELECT row_id, job_id, {render_per_column(f"if(@ IS NULL, NULL, {_MEAN_CHURN}) AS @", TEXT_FEATURES)}
FROM uploads"""

VECTORIZE_RECORDS = f"""
WITH {CLEANED_CTE}, {_FIRST_LOAD_CTE},
terms(term) AS (
    {union_per_column("SELECT '@'", NUMERIC_FEATURES)} UNION ALL
    {union_per_column("SELECT DISTINCT '@=' || @ FROM fitting WHERE @ IS NOT NULL", TEXT_FEATURES)}),
vocabulary AS (SELECT term, (row_number() OVER (ORDER BY term) - 1)::int AS i FROM terms),
entries(row_id, term, x) AS (
    {union_per_column("SELECT row_id, '@', @::double FROM cleaned", NUMERIC_FEATURES)} UNION ALL
    {union_per_column("SELECT row_id, '@=' || @, 1 FROM cleaned", TEXT_FEATURES)})
SELECT row_id, (SELECT count(*) FROM vocabulary)::int AS n_terms,
    coalesce(list(i ORDER BY i) FILTER (i IS NOT NULL AND x <> 0), []) AS term_indexes,
    coalesce(list(x ORDER BY i) FILTER (i IS NOT NULL AND x <> 0), []) AS term_values
FROM entries LEFT JOIN vocabulary USING (term) GROUP BY row_id"""

_MEDIAN_IMPUTED = "coalesce(c.@, (SELECT quantile_cont(f.@, 0.5) FROM fitting f)) AS @"
_STANDARDIZED = """(e.@ - (SELECT avg(f.@) FROM fitted f))
    / (SELECT if(min(f.@) = max(f.@), 1, stddev_pop(f.@)) FROM fitted f) AS @"""
PREPARE_FIT_ONCE_APPLY_LATER = f"""
WITH {CLEANED_CTE}, {_FIRST_LOAD_CTE},
encoded AS (
    SELECT row_id, churn, {render_per_column(_MEDIAN_IMPUTED, NUMERIC_FEATURES)},
        {render_per_column("(SELECT avg(f.churn) FROM fitting f WHERE f.@ = c.@) AS @", TEXT_FEATURES)}
    FROM cleaned c),
fitted AS (FROM encoded WHERE row_id IN (SELECT row_id FROM fitting))
SELECT row_id, {render_per_column(_STANDARDIZED, FEATURES)}, churn FROM encoded e"""

VALIDATE_PROCESS_REQUESTS = f"""
SELECT request_id, CASE
    WHEN coalesce(job_id, '') = '' OR coalesce(target_column, '') = '' THEN 'missing_fields'
    WHEN job_rows = 0 THEN 'no_data'
    WHEN coalesce(handling_missing, '') NOT IN ('drop', 'mean', 'median', 'mode', 'constant')
        THEN 'bad_missing'
    WHEN lower(target_column) NOT IN {DATA_COLUMNS}
        OR list_contains(drop_cols, lower(target_column)) THEN 'bad_target'
    WHEN coalesce(encoding_method, '') NOT IN ('none', 'onehot', 'label', 'target')
        THEN 'bad_encoding'
    WHEN coalesce(scaling_method, '') NOT IN ('none', 'standard', 'minmax', 'robust')
        THEN 'bad_scaling'
    ELSE 'accepted' END AS status, job_rows
FROM (
    SELECT *,
        (SELECT count(*) FROM upload_rows u WHERE lower(u.job_id) = lower(r.job_id)) AS job_rows
    FROM process_requests r)"""
