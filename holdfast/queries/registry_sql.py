"""DuckDB SQL equivalents of the queries in :mod:`holdfast.queries.registry`."""

from holdfast.operators.evaluation import SCORES
from holdfast.queries.shared_sql import ALIASES_CTE, VERSIONS_CTE, render_per_column

_RUN_CTES = f"""finished AS (
    SELECT *, {render_per_column("coalesce(metrics['@'], 0) AS @", SCORES)},
        (end_ms - start_ms) / 1000 AS seconds
    FROM model_runs WHERE end_ms IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY f1_score DESC, seconds, run_id) AS overall_rank,
        row_number() OVER (
            PARTITION BY experiment ORDER BY f1_score DESC, seconds, run_id) AS run_rank
    FROM finished WHERE lifecycle = 'active')"""

_REGISTRY_STATE_CTES = f"""{_RUN_CTES}, {VERSIONS_CTE},
leaders AS (
    SELECT registered_name, stage, model_version, v.run_id, count(*) OVER w AS n_versions,
        {render_per_column("@", SCORES)}, seconds
    FROM versions v LEFT JOIN finished f ON f.run_id = v.run_id
    WINDOW w AS (PARTITION BY registered_name, stage)
    QUALIFY model_version = max(model_version) OVER w),
staging AS (FROM leaders WHERE stage = 'Staging'),
production AS (FROM leaders WHERE stage = 'Production'),
highest AS (SELECT registered_name, max(model_version) AS top FROM versions GROUP BY 1),
registered AS (
    SELECT experiment AS registered_name, coalesce(top, 0) + run_rank AS model_version, run_id,
        run_rank::int AS run_rank, f1_score, seconds
    FROM ranked LEFT JOIN highest h ON h.registered_name = experiment WHERE run_rank <= 3)"""

_CANDIDATE_IS_BETTER = """(@.f1_score IS NULL OR c.f1_score > @.f1_score
    OR c.f1_score = @.f1_score AND c.seconds < @.seconds)"""
_DEPLOYMENT_DECISION_CTE = f"""decided AS (
    SELECT c.*, p.model_version AS incumbent,
        CASE WHEN NOT {render_per_column(_CANDIDATE_IS_BETTER, "s")} THEN 'no_change'
            WHEN NOT {render_per_column(_CANDIDATE_IS_BETTER, "p")} THEN 'staging_only' ELSE 'deployed' END AS outcome
    FROM candidates c
    LEFT JOIN staging s ON s.registered_name = c.registered_name
    LEFT JOIN production p ON p.registered_name = c.registered_name)"""

FLATTEN_RUN_LOG = f"""
WITH {_RUN_CTES}
SELECT run_id, experiment, {render_per_column("@", SCORES)}, seconds,
    coalesce(tags['model_name'], 'unknown') AS family,
    coalesce(list_sort(
        [e.key || '=' || e.value FOR e IN map_entries(params) IF e.value IS NOT NULL]), [])
        AS params,
    artifact_uri
FROM ranked"""

_HISTORY = """coalesce(
    list(metric_value ORDER BY step, logged_ms, metric_value) FILTER (metric = '@_score'), [])
    AS @_history"""
METRIC_HISTORY = f"""
SELECT run_id, {render_per_column(_HISTORY, ["f1", "accuracy"])}
FROM (SELECT DISTINCT * FROM metric_points WHERE metric IN ('f1_score', 'accuracy_score'))
GROUP BY run_id"""

PRUNE_RUNS = f"""
WITH {_RUN_CTES}
SELECT m.run_id,
    CASE WHEN overall_rank <= 3 THEN 'kept' WHEN overall_rank > 3 THEN 'pruned'
        ELSE 'untouched' END AS action,
    if(overall_rank <= 3, overall_rank, NULL)::int AS run_rank,
    if(overall_rank > 3, 'deleted', m.lifecycle) AS lifecycle
FROM model_runs m LEFT JOIN ranked r ON r.run_id = m.run_id"""

REGISTRY_CURRENT_STATE = f"""
WITH {VERSIONS_CTE}, {ALIASES_CTE}
SELECT registered_name, model_version, run_id, stage,
    coalesce((
        SELECT list(a.model_alias ORDER BY a.model_alias) FROM aliases a
        WHERE a.registered_name = v.registered_name AND a.model_version = v.model_version), [])
        AS aliases,
    changed_at
FROM versions v"""

LATEST_VERSION_BY_STAGE = f"WITH {_REGISTRY_STATE_CTES} FROM leaders"

RESOLVE_MODEL_ALIASES = f"""
WITH {ALIASES_CTE}
SELECT registered_name, model_alias, model_version, a.run_id, artifact_uri,
    coalesce(lifecycle = 'active', false) AS run_active, l.run_id IS NOT NULL AS has_weights
FROM aliases a
LEFT JOIN model_runs m ON m.run_id = a.run_id LEFT JOIN linear_models l ON l.run_id = a.run_id"""

REGISTER_TOP_VERSIONS = f"WITH {_REGISTRY_STATE_CTES} FROM registered"

PROMOTE_TO_PRODUCTION = f"""
WITH {_REGISTRY_STATE_CTES}, judged AS (
    SELECT registered_name, s.model_version AS staging_version,
        p.model_version AS production_version,
        CASE WHEN s.model_version IS NULL THEN 'no_challenger'
            WHEN s.f1_score IS NULL THEN 'no_metrics' WHEN p.f1_score IS NULL THEN 'no_champion'
            WHEN s.f1_score > p.f1_score THEN 'higher_f1'
            WHEN s.f1_score = p.f1_score AND s.seconds < p.seconds THEN 'faster'
            ELSE 'not_better' END AS reason,
        reason IN ('no_champion', 'higher_f1', 'faster') AS promoted
    FROM highest
    LEFT JOIN staging s USING (registered_name) LEFT JOIN production p USING (registered_name))
SELECT *, coalesce((
    SELECT list(model_version ORDER BY model_version) FROM versions v
    WHERE j.promoted AND v.registered_name = j.registered_name AND stage = 'Production'), [])
    AS archived_versions
FROM judged j"""

PROMOTE_DIRECT = f"""
WITH {VERSIONS_CTE}, {ALIASES_CTE}
SELECT v.registered_name, v.model_version, v.run_id, a.model_version IS NULL AS promoted
FROM versions v
LEFT JOIN aliases a ON a.registered_name = v.registered_name AND a.model_alias = 'Production'
QUALIFY v.model_version
    = coalesce(a.model_version, max(v.model_version) OVER (PARTITION BY v.registered_name))"""

DEPLOY_BEST_MODEL = f"""
WITH {_REGISTRY_STATE_CTES}, candidates AS (
    SELECT 'Churn_models' AS registered_name, run_id, f1_score, seconds,
        1 + coalesce((SELECT top FROM highest h WHERE h.registered_name = 'Churn_models'), 0)
            AS model_version
    FROM ranked WHERE overall_rank = 1),
{_DEPLOYMENT_DECISION_CTE}
SELECT coalesce(max(outcome), 'no_models') AS outcome, max(run_id) AS run_id,
    max(model_version) AS model_version, max(f1_score) AS f1_score,
    coalesce(
        max(model_version) FILTER (outcome = 'deployed'),
        (SELECT p.model_version FROM production p WHERE p.registered_name = 'Churn_models'))
        AS production_version,
    (SELECT count(*) FROM ranked WHERE overall_rank > 3) AS runs_deleted
FROM decided"""

DEPLOY_PER_EXPERIMENT = f"""
WITH {_REGISTRY_STATE_CTES}, candidates AS (FROM registered WHERE run_rank = 1), {_DEPLOYMENT_DECISION_CTE}
SELECT v.registered_name, v.model_version, v.run_id, v.stage AS previous_stage,
    if(v.stage = 'Production' AND outcome = 'deployed', 'Archived', v.stage) AS stage
FROM versions v LEFT JOIN decided d ON d.registered_name = v.registered_name
UNION ALL
SELECT r.registered_name, r.model_version, r.run_id, NULL,
    CASE outcome WHEN 'deployed' THEN 'Production' WHEN 'staging_only' THEN 'Staging'
        ELSE 'None' END
FROM registered r LEFT JOIN decided d USING (registered_name, model_version)"""
