"""DuckDB SQL equivalents of the final output tables of :mod:`holdfast.queries.streams`."""

from holdfast.queries.monitoring_sql import ACCURACIES_CTE, LOAD_DRIFT_CTES
from holdfast.queries.scoring_sql import PREDICTION_EXPRS, CHAMPION_CTES
from holdfast.queries.shared_sql import CLEANED_CTE, LATEST_PREDICTIONS_CTE

STREAM_DEDUP_CUSTOMERS = "SELECT DISTINCT * EXCLUDE (row_id) FROM raw_customers"

STREAM_SCORE_CUSTOMERS = f"""
WITH {CLEANED_CTE}, {CHAMPION_CTES}
SELECT row_id, customerid, 'Production' AS model_name, {PREDICTION_EXPRS}, load_date FROM cleaned, champion"""

STREAM_DAILY_ACCURACY = """
SELECT model_name, make_timestamp(epoch_us(logged_at))::date AS log_date, count(*) AS sample_count,
    count(*) FILTER (actual = predicted) AS n_correct, n_correct / sample_count AS accuracy
FROM prediction_logs GROUP BY model_name, log_date"""

STREAM_LATEST_PREDICTION = f"WITH {LATEST_PREDICTIONS_CTE} FROM latest"

STREAM_RETRAIN_SIGNAL = f"""
WITH {ACCURACIES_CTE}, limits AS (
    SELECT model_name, coalesce(accuracy_threshold, 0.75) AS threshold FROM monitored_models)
SELECT model_name, coalesce(n, 0) AS sample_count, accuracy, threshold,
    CASE WHEN threshold IS NULL THEN 'not_monitored' WHEN n IS NULL THEN 'no_data'
        WHEN accuracy < threshold THEN 'retrain' ELSE 'healthy' END AS status
FROM accuracies FULL JOIN limits USING (model_name)"""

STREAM_DRIFT_BY_LOAD = f"""
WITH {LOAD_DRIFT_CTES}
SELECT sample AS load_date, feature, n_current, statistic, p_value, drifted FROM tests"""
