"""DuckDB SQL equivalents of the queries in :mod:`holdfast.queries.scoring`."""

from holdfast.columns import NUMERIC_FEATURES, TEXT_FEATURES
from holdfast.queries.shared_sql import (
    ALIASES_CTE,
    CLEANED_CTE,
    VERSIONS_CTE,
    render_per_column,
    union_per_column,
)

CHAMPION_CTES = f"""{ALIASES_CTE}, champion AS (
    SELECT intercept, weights FROM aliases JOIN linear_models USING (run_id)
    WHERE registered_name = 'Churn_models' AND model_alias = 'Production')"""

PREDICTION_EXPRS = f"""1 / (1 + exp(-(intercept
    + {render_per_column("coalesce(weights['@=' || @], 0)", TEXT_FEATURES, " + ")}
    + {render_per_column("coalesce(weights['@'] * @, 0)", NUMERIC_FEATURES, " + ")}))) AS probability,
    (probability >= 0.6::double)::int AS predicted, churn AS actual"""

_DEDUPLICATED_CTE = "kept AS (SELECT * EXCLUDE (row_id), min(row_id) AS row_id FROM cleaned GROUP BY ALL)"

SCORE_PROCESSED_CUSTOMERS = f"""
WITH {CLEANED_CTE}, {_DEDUPLICATED_CTE}, {CHAMPION_CTES}
SELECT row_id, customerid, 'Production' AS model_name, {PREDICTION_EXPRS} FROM kept, champion"""

_STAGE_MODEL_CTES = f"""{VERSIONS_CTE}, leaders AS (
    FROM versions
    WHERE registered_name = 'Churn_models' AND stage IN ('Production', 'Staging', 'Archived')
    QUALIFY model_version = max(model_version) OVER (PARTITION BY stage)),
models AS (FROM leaders JOIN linear_models USING (run_id))"""

SCORE_STAGE_MODELS = f"""
WITH {CLEANED_CTE}, {_DEDUPLICATED_CTE}, {_STAGE_MODEL_CTES}
SELECT row_id, stage AS model_name, model_version, customerid, {PREDICTION_EXPRS} FROM kept, models"""

EXPORT_PREDICTIONS_CSV = """
SELECT model_name, load_date, count(*) AS n_rows, count(DISTINCT customerid) AS n_customers,
    count(*) FILTER (predicted = 1) AS n_predicted, count(*) FILTER (actual = 1) AS n_actual,
    count(*) - count(actual) AS n_unknown
FROM prediction_logs GROUP BY model_name, load_date"""

_THRESHOLDED_PREDICTIONS = """
SELECT eval_id, '@' AS model, cut_percent, coalesce(@_score >= cut_percent / 100, false) AS p,
    coalesce(lower(churn) IN ('yes', '1'), false) AS a
FROM (SELECT *, unnest([50, 60]) AS cut_percent FROM eval_scores)"""
_CONFUSION_MATRIX_CTE = f"""confusion AS (
    SELECT eval_id, model, cut_percent, count(*) FILTER (p AND a) AS tp,
        count(*) FILTER (p AND NOT a) AS fp, count(*) FILTER (a AND NOT p) AS fn,
        count(*) FILTER (NOT p AND NOT a) AS tn
    FROM ({union_per_column(_THRESHOLDED_PREDICTIONS, ["current", "new"])}) GROUP BY eval_id, model, cut_percent)"""

EVAL_BINARY_METRICS = f"""
WITH {_CONFUSION_MATRIX_CTE}
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy_score,
    tp / greatest(tp + fp, 1) AS precision_score, tp / greatest(tp + fn, 1) AS recall_score,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score
FROM confusion"""

# Scale before dividing so that rounding ties (x.5) are exactly representable in floating point.
COMPARE_CURRENT_AND_NEW = f"""
WITH {_CONFUSION_MATRIX_CTE}, scores AS (
    SELECT eval_id, model, tp + fp + fn + tn AS n,
        round_even(20000 * tp / greatest(2 * tp + fp + fn, 1), 0) / 10000 AS f1,
        round_even(10000 * (tp + tn) / n, 0) / 10000 AS accuracy
    FROM confusion WHERE cut_percent = 50)
SELECT eval_id, c.n AS n_rows, c.f1 AS current_f1, c.accuracy AS current_accuracy, w.f1 AS new_f1,
    w.accuracy AS new_accuracy, w.f1 > c.f1 AND w.accuracy > c.accuracy AS deploy
FROM scores c JOIN scores w USING (eval_id) WHERE c.model = 'current' AND w.model = 'new'"""

COMPARE_STAGING_WITH_PRODUCTION = f"""
WITH {CLEANED_CTE}, {_STAGE_MODEL_CTES}, latest AS (SELECT max(load_date) AS day FROM cleaned),
answers AS (SELECT row_id, stage, {PREDICTION_EXPRS} FROM cleaned, models, latest WHERE load_date = day),
eval_scores AS (
    SELECT 1 AS eval_id, p.actual::varchar AS churn, p.probability AS current_score,
        s.probability AS new_score
    FROM answers p JOIN answers s USING (row_id)
    WHERE p.stage = 'Production' AND s.stage = 'Staging')
SELECT day AS load_date, decision.* EXCLUDE (eval_id), model_version AS production_version
FROM ({COMPARE_CURRENT_AND_NEW}) decision, latest, models
WHERE stage = if(deploy, 'Staging', 'Production')"""
