"""DuckDB SQL equivalents of the queries in :mod:`holdfast.queries.monitoring`.

The drift metrics follow their textbook definitions. The ``pooled`` CTE replicates the reference
data for each sample. Its rows have a ``sample`` key and an ``is_reference`` flag.
"""

from holdfast.columns import NUMERIC_FEATURES, TEXT_FEATURES
from holdfast.queries.shared_sql import (
    CLEANED_CTE,
    LATEST_PREDICTIONS_CTE,
    union_per_column,
)

_OUTCOMES = ("actual", "predicted")

# Finite-sum formula for integer degrees of freedom. Odd degrees of freedom add an erfc term,
# computed with a power series near zero and Craig's integral for larger values.
_CHI_SQUARE_P_VALUE = """CASE WHEN statistic = 0 THEN 1 WHEN statistic > 0 THEN
    coalesce(list_sum([
        exp((dof / 2 - j) * ln(statistic / 2) - statistic / 2 - lgamma(dof / 2 - j + 1))
        FOR j IN range(1, dof // 2 + 1)]), 0)
    + CASE WHEN dof % 2 = 0 THEN 0
        WHEN statistic < 2 THEN 1 - list_sum([
            exp((j + 0.5) * ln(statistic / 2) - statistic / 2 - lgamma(j + 1.5))
            FOR j IN range(30)])
        ELSE list_avg([
            exp(-statistic / 2 / sin((j + 0.5) * pi() / 800) ** 2) FOR j IN range(400)]) END END"""

_KS_P_VALUE = """CASE WHEN x < 0.1 THEN 1 WHEN x >= 0.1 THEN
    2 * list_sum([(-1) ** (k - 1) * exp(-2 * k * k * x * x) FOR k IN range(1, 200)]) END"""

_DRIFT_BY_P_VALUE = (
    "if(p < 1e-9, 0, p) AS p_value, coalesce(p < 0.05, false) AS drifted"
)
_DRIFT_BY_DISTANCE = "coalesce(drift_score >= 0.1, false) AS drifted"


def _build_drift_metric_ctes(categorical_columns: tuple[str, ...]) -> str:
    """Build ``ks``, ``wasserstein``, ``chi_square`` and ``jensen_shannon`` CTEs over ``pooled``."""

    def build_value_counts_query(columns: tuple[str, ...], value_type: str) -> str:
        template = f"""
        SELECT sample, '@' AS feature, @::{value_type} AS v, count(@) FILTER (is_reference) AS r,
            count(@) FILTER (NOT is_reference) AS c
        FROM pooled GROUP BY sample, @"""
        return f"""
        SELECT *, (sum(r) OVER w)::bigint AS n, (sum(c) OVER w)::bigint AS m
        FROM ({union_per_column(template, columns)}) WINDOW w AS (PARTITION BY sample, feature)"""

    sample_size_columns = "sample, feature, n AS n_reference, m AS n_current"
    group_by_clause = "GROUP BY sample, feature, n, m"
    return f"""
    numbers AS ({build_value_counts_query(NUMERIC_FEATURES, "double")}),
    categories AS ({build_value_counts_query(categorical_columns, "varchar")}),
    steps AS (
        SELECT *, abs(sum(r) OVER w / nullif(n, 0) - sum(c) OVER w / nullif(m, 0)) AS gap,
            coalesce(lead(v) OVER w - v, 0) AS width,
            sum(r * v) OVER (PARTITION BY sample, feature) / nullif(n, 0) AS mean
        FROM numbers WINDOW w AS (PARTITION BY sample, feature ORDER BY v)),
    ks AS (
        SELECT * EXCLUDE (x, p), {_DRIFT_BY_P_VALUE} FROM (
            SELECT *, {_KS_P_VALUE} AS p FROM (
                SELECT {sample_size_columns}, max(gap) AS statistic, max(gap) * sqrt(n * m / (n + m)) AS x
                FROM steps {group_by_clause}))),
    wasserstein AS (
        SELECT *, {_DRIFT_BY_DISTANCE} FROM (
            SELECT {sample_size_columns}, sum(gap * width) AS distance,
                distance / greatest(0.001, sqrt(sum(r * (v - mean) ** 2) / n)) AS drift_score
            FROM steps {group_by_clause})),
    expected AS (
        SELECT *, nullif((r + c) * n / (n + m), 0) AS er, nullif((r + c) * m / (n + m), 0) AS ec,
            nullif(r, 0) / n AS p, nullif(c, 0) / m AS q, (r / n + c / m) / 2 AS mixed
        FROM categories),
    chi_square AS (
        SELECT * EXCLUDE (p), {_DRIFT_BY_P_VALUE} FROM (
            SELECT *, {_CHI_SQUARE_P_VALUE} AS p FROM (
                SELECT {sample_size_columns},
                    if(n * m > 0, sum((r - er) ** 2 / er + (c - ec) ** 2 / ec), NULL) AS statistic,
                    if(n * m > 0, count(v) - 1, NULL) AS dof
                FROM expected {group_by_clause}))),
    jensen_shannon AS (
        SELECT *, {_DRIFT_BY_DISTANCE} FROM (
            SELECT {sample_size_columns}, count(v) FILTER (r = 0) AS n_new,
                if(n * m > 0, sqrt(sum(
                    coalesce(p * ln(p / mixed), 0) + coalesce(q * ln(q / mixed), 0)) / 2), NULL)
                    AS drift_score
            FROM expected {group_by_clause})),
    tests AS (FROM ks UNION ALL BY NAME SELECT * EXCLUDE (dof) FROM chi_square)"""


LOAD_DRIFT_CTES = f"""{CLEANED_CTE},
first_load AS (FROM cleaned WHERE load_date = (SELECT min(load_date) FROM cleaned)),
later AS (
    SELECT load_date AS sample, count(*) AS n_rows FROM cleaned
    WHERE load_date > (SELECT min(load_date) FROM cleaned) GROUP BY load_date),
pooled AS (
    SELECT sample, true AS is_reference, f.* FROM later, first_load f
    UNION ALL SELECT sample, false, c.* FROM later JOIN cleaned c ON load_date = sample),
{_build_drift_metric_ctes(TEXT_FEATURES)}"""

_SELECT_BY_LOAD = f"WITH {LOAD_DRIFT_CTES} SELECT * RENAME (sample AS load_date) FROM"
DRIFT_NUMERIC_KS = f"{_SELECT_BY_LOAD} ks"
DRIFT_NUMERIC_WASSERSTEIN = f"{_SELECT_BY_LOAD} wasserstein"
DRIFT_CATEGORICAL_CHI_SQUARE = f"{_SELECT_BY_LOAD} chi_square"
DRIFT_CATEGORICAL_JS = f"{_SELECT_BY_LOAD} jensen_shannon"

_DRIFTED_COLUMNS = """
coalesce(list(feature ORDER BY feature) FILTER (drifted), []) AS drifted_columns"""

DRIFT_DATASET_BY_LOAD = f"""
WITH {LOAD_DRIFT_CTES}, verdicts AS (
    SELECT sample, feature, drifted, 'test' AS method FROM tests UNION ALL
    SELECT sample, feature, drifted, 'distance' FROM wasserstein UNION ALL
    SELECT sample, feature, drifted, 'distance' FROM jensen_shannon)
SELECT sample AS load_date, n_rows, method, {_DRIFTED_COLUMNS},
    count(*) FILTER (drifted) / 8 AS drift_share, drift_share >= 0.5 AS drift_detected
FROM verdicts JOIN later USING (sample)
WHERE method = (SELECT if(count(*) > 1000, 'distance', 'test') FROM first_load)
GROUP BY sample, n_rows, method"""

_WEEKLY_OUTCOMES = """
SELECT model_name, date_trunc('week', make_timestamp(epoch_us(logged_at)))::date AS week_start,
    '@' AS column_name, count(@) AS n, count(*) FILTER (@ = 1) AS ones
FROM prediction_logs GROUP BY model_name, week_start"""
DRIFT_TARGET_AND_PREDICTION = f"""
WITH weekly AS ({union_per_column(_WEEKLY_OUTCOMES, _OUTCOMES)}),
earliest AS (FROM weekly QUALIFY week_start = min(week_start) OVER (PARTITION BY model_name)),
paired AS (
    SELECT model_name, w.week_start, column_name, e.n AS n_reference, w.n AS n_current,
        e.ones / nullif(e.n, 0) AS reference_rate, w.ones / nullif(w.n, 0) AS current_rate,
        (e.ones + w.ones) / (e.n + w.n) AS rate, 1 AS dof,
        (reference_rate - current_rate) ** 2
            / if(rate IN (0, 1), 1, rate * (1 - rate) * (1 / e.n + 1 / w.n)) AS statistic
    FROM weekly w JOIN earliest e USING (model_name, column_name) WHERE w.week_start > e.week_start)
SELECT * EXCLUDE (rate, dof, p), {_DRIFT_BY_P_VALUE} FROM (SELECT *, {_CHI_SQUARE_P_VALUE} AS p FROM paired)"""

MODEL_PERFORMANCE = """
SELECT model_name, count(*) AS sample_count, count(*) - count(actual) AS n_unknown,
    count(*) FILTER (actual = predicted) / count(*) AS accuracy,
    count(*) FILTER (predicted = 1 AND actual = 1) AS tp,
    count(*) FILTER (predicted = 1 AND actual = 0) AS fp,
    count(*) FILTER (predicted = 0 AND actual = 1) AS fn,
    count(*) FILTER (predicted = 0 AND actual = 0) AS tn,
    tp / greatest(tp + fp, 1) AS precision_score, tp / greatest(tp + fn, 1) AS recall_score
FROM prediction_logs GROUP BY model_name"""

ACCURACY_ALERT_HISTORY = """
SELECT DISTINCT model_name, load_date, count(*) OVER w AS sample_count,
    count(*) FILTER (actual = predicted) OVER w / sample_count AS accuracy,
    coalesce(accuracy_threshold, 0.75) AS threshold, accuracy < threshold AS alert
FROM prediction_logs JOIN monitored_models USING (model_name)
WINDOW w AS (PARTITION BY model_name ORDER BY load_date)"""

JOIN_LATEST_PREDICTIONS = f"""
WITH {CLEANED_CTE}, {LATEST_PREDICTIONS_CTE}
SELECT row_id, model_name, customerid, churn, predicted, actual, logged_at
FROM (FROM cleaned, monitored_models) LEFT JOIN latest USING (customerid, model_name)"""

_SAMPLE_CTES = f"""{CLEANED_CTE}, samples AS (
    (SELECT 'reference' AS sample_name, * FROM cleaned ORDER BY load_date, row_id LIMIT 1000)
    UNION ALL (SELECT 'current', * FROM cleaned ORDER BY load_date DESC, row_id DESC LIMIT 1000))"""

DRIFT_SAMPLE_WINDOWS = f"""
WITH {_SAMPLE_CTES}
SELECT sample_name,
    (row_number() OVER (PARTITION BY sample_name ORDER BY load_date, row_id))::int AS row_no,
    * EXCLUDE (sample_name)
FROM samples"""

ACCURACIES_CTE = """accuracies AS (
    SELECT model_name, count(*) AS n, count(*) FILTER (actual = predicted) / count(*) AS accuracy
    FROM prediction_logs GROUP BY model_name)"""

_CHECK_CTES = f"""{_SAMPLE_CTES}, {LATEST_PREDICTIONS_CTE}, {ACCURACIES_CTE},
pooled AS (
    SELECT model_name AS sample, sample_name = 'reference' AS is_reference, *
    FROM (FROM monitored_models LEFT JOIN samples ON true)
    LEFT JOIN latest USING (customerid, model_name)),
{_build_drift_metric_ctes(TEXT_FEATURES + _OUTCOMES)},
drift AS (SELECT sample AS model_name, {_DRIFTED_COLUMNS} FROM tests GROUP BY sample),
checks AS (
    SELECT model_name, coalesce(n, 0) AS sample_count, accuracy,
        coalesce(accuracy_threshold, 0.75) AS threshold, drifted_columns,
        len(drifted_columns) >= 5 AS drift_detected,
        coalesce(accuracy < threshold, false) AS low_accuracy,
        drift_detected OR low_accuracy AS alert
    FROM monitored_models LEFT JOIN accuracies USING (model_name) JOIN drift USING (model_name))"""

MONITOR_MODELS = f"WITH {_CHECK_CTES} FROM checks"

MODEL_ALERTS = f"""
WITH {_CHECK_CTES}
SELECT model_name, if(low_accuracy, 'low_accuracy', 'drift') AS reason,
    concat_ws('; ',
        if(low_accuracy, printf('accuracy %.4f is below %.4f', accuracy, threshold), NULL),
        if(drift_detected, 'drift in ' || array_to_string(drifted_columns, ', '), NULL)) AS message
FROM checks WHERE alert"""

MONITORING_GAUGES = f"""
WITH {_CHECK_CTES}
SELECT 'data_drift' AS gauge, model_name, 'dataset' AS label, drift_detected::double AS gauge_value
FROM checks
UNION ALL SELECT 'model_performance', model_name, 'accuracy', accuracy FROM checks
UNION ALL SELECT 'feature_drift', sample, feature, drifted::double FROM tests
UNION ALL SELECT 'feature_drift_value', sample, feature, p_value FROM tests"""
