"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant computes the same result as the job of the same name from the
tables ``plays``, ``requests``, ``runs`` and ``pbp_sources`` registered as
views. The tests run both and compare; the SQL is a second, independent
statement of what each job returns, not a code path of the library.
"""

from __future__ import annotations

from spreadline.presets import football as fb

# Team-game features of every season: the shared first step of most queries.
FEATURES_CTE = """
WITH keyed AS (
  SELECT *, CAST(split_part(game_id, '_', 1) AS INTEGER) AS season_year
  FROM plays WHERE game_id IS NOT NULL AND posteam IS NOT NULL
), features AS (
  SELECT season_year, game_id, posteam,
    avg(epa) AS avg_epa,
    avg(success) AS success_rate,
    avg(drive_ended_with_score) AS pct_drives_scored,
    avg(drive_yards_penalized) AS avg_drive_yards_penalized,
    coalesce(sum(epa), 0.0) AS total_epa,
    coalesce(sum(penalty_yards), 0.0) AS penalty_yards_total,
    first(posteam_type ORDER BY play_id, ingested_at, posteam_type NULLS FIRST) AS home_away_flag,
    first(roof ORDER BY play_id, ingested_at, roof NULLS FIRST) AS roof_type,
    first(surface ORDER BY play_id, ingested_at, surface NULLS FIRST) AS surface,
    max(home_score) AS final_home_score,
    max(away_score) AS final_away_score,
    max(temp) AS temp,
    max(wind) AS wind,
    avg(CASE WHEN pass_attempt = 1 THEN epa END) AS pass_epa_mean,
    avg(CASE WHEN pass_attempt = 1 THEN passing_yards END) AS pass_yards_avg,
    avg(CASE WHEN pass_attempt = 1 THEN complete_pass END) AS comp_pct,
    avg(CASE WHEN rush_attempt = 1 THEN epa END) AS rush_epa_mean,
    avg(CASE WHEN rush_attempt = 1 THEN rushing_yards END) AS rush_yards_avg,
    avg(CASE WHEN yardline_100 <= 20 THEN touchdown END) AS td_rate_in_redzone,
    avg(CAST(yards_gained > 15 AS DOUBLE)) AS pct_plays_over_15yds,
    coalesce(sum(interception + fumble_lost), 0.0) AS turnover_count,
    CASE WHEN coalesce(sum(third_down_converted), 0) + coalesce(sum(fourth_down_converted), 0)
              + coalesce(sum(third_down_failed), 0) + coalesce(sum(fourth_down_failed), 0) > 0
         THEN (coalesce(sum(third_down_converted), 0) + coalesce(sum(fourth_down_converted), 0))
              / (coalesce(sum(third_down_converted), 0) + coalesce(sum(fourth_down_converted), 0)
                 + coalesce(sum(third_down_failed), 0) + coalesce(sum(fourth_down_failed), 0))
         ELSE 0.0 END AS third_down_success_rate
  FROM keyed GROUP BY season_year, game_id, posteam
), frame AS (
  SELECT * EXCLUDE (home_away_flag, surface, final_home_score, final_away_score),
    CAST(home_away_flag = 'home' AS TINYINT) AS is_home,
    CAST(surface = 'turf' AS TINYINT) AS is_turf,
    CAST(CASE WHEN home_away_flag = 'home' THEN final_home_score ELSE final_away_score END AS INTEGER)
      AS points_scored
  FROM features
), splits AS (
  SELECT CASE WHEN season_year < 2024 THEN 'train' ELSE 'test' END AS split, *
  FROM frame WHERE season_year <= 2024
)
"""

TEAM_GAME_FEATURES_SQL = FEATURES_CTE + "SELECT * FROM features"

TRAINING_FRAME_SQL = FEATURES_CTE + "SELECT * FROM frame"


def _not_null_counts(table: str, columns) -> str:
    parts = [f"SELECT '{c}' AS \"column\", 'not_null' AS rule, "
             f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS violations FROM {table}"
             for c in columns]
    return "\nUNION ALL ".join(parts)


FEATURE_NULL_COUNTS_SQL = FEATURES_CTE + _not_null_counts("features", fb.FEATURE_CONTRACT_COLUMNS)


def _play_rule_counts() -> str:
    parts = []
    for column, rule, arg in fb.PLAY_RULES:
        c = f'"{column}"'
        if rule == "not_null":
            cond = f"{c} IS NULL"
        elif rule == "range":
            lo, hi = arg
            x = f"CAST({c} AS DOUBLE)"
            cond = f"{c} IS NOT NULL AND (isnan({x}) OR {x} < {lo} OR {x} > {hi})"
        else:
            values = ", ".join(f"'{v}'" for v in arg)
            cond = f"{c} IS NOT NULL AND {c} NOT IN ({values})"
        parts.append(f"SELECT '{column}' AS \"column\", '{rule}' AS rule, "
                     f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS violations FROM plays")
    return "\nUNION ALL ".join(parts)


PLAY_RULE_VIOLATIONS_SQL = _play_rule_counts()

EXACT_DUPLICATE_PLAYS_SQL = """
SELECT game_id, play_id, ingested_at, copies
FROM (SELECT *, count(*) AS copies FROM plays GROUP BY ALL)
WHERE copies > 1
"""

LATEST_METRICS_CTE = """
WITH entries AS (
  SELECT r.run_id, r.experiment, r.parent_run_id, r.status, r.run_name, u.m.key AS key, u.m.value AS value,
         u.m.step AS step, u.m.ts AS ts
  FROM runs r, UNNEST(r.metrics) AS u(m)
  WHERE u.m IS NOT NULL AND u.m.key IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, key ORDER BY step DESC NULLS LAST, ts DESC NULLS LAST,
                               (value IS NULL OR isnan(value)), value) AS rn,
         count(*) OVER (PARTITION BY run_id, key) AS entries
  FROM entries
), latest AS (
  SELECT run_id, experiment, parent_run_id, status, run_name, key, value, entries FROM ranked WHERE rn = 1
)
"""

LATEST_RUN_METRICS_SQL = LATEST_METRICS_CTE + """
SELECT run_id, experiment, parent_run_id, status, key, value, CAST(entries AS BIGINT) AS entries FROM latest
"""

RUN_PARAMETERS_SQL = """
WITH entries AS (
  SELECT run_id, experiment, unnest(params) AS p, generate_subscripts(params, 1) AS pos FROM runs
), ranked AS (
  SELECT run_id, experiment, p.key AS key, p.value AS value,
         row_number() OVER (PARTITION BY run_id, p.key ORDER BY pos DESC) AS rn
  FROM entries WHERE p IS NOT NULL AND p.key IS NOT NULL
)
SELECT run_id, experiment, key, value FROM ranked WHERE rn = 1
"""

STUDY_WINNERS_SQL = LATEST_METRICS_CTE + """
, trials AS (
  SELECT t.run_id, t.run_name, t.parent_run_id, t.status, l.value AS score
  FROM runs t LEFT JOIN latest l ON l.run_id = t.run_id AND l.key = 'test_mae'
  WHERE t.parent_run_id IS NOT NULL
), ok AS (
  SELECT *, row_number() OVER (PARTITION BY parent_run_id ORDER BY score, run_id) AS rn FROM trials
  WHERE status = 'FINISHED' AND score IS NOT NULL AND NOT isnan(score)
), counts AS (
  SELECT parent_run_id, count(*) AS trials, count(*) FILTER (WHERE status = 'FINISHED') AS finished
  FROM trials GROUP BY parent_run_id
)
SELECT s.run_id AS study_run_id, s.experiment, CAST(c.trials AS BIGINT) AS trials,
       CAST(c.finished AS BIGINT) AS finished, o.run_id AS best_trial_run_id, o.run_name AS best_trial_name,
       o.score AS best_test_mae
FROM counts c JOIN runs s ON s.run_id = c.parent_run_id
LEFT JOIN ok o ON o.parent_run_id = c.parent_run_id AND o.rn = 1
"""

BEST_TEST_MAE_RUN_SQL = LATEST_METRICS_CTE + """
, best AS (
  SELECT run_id, value AS metric_value FROM latest
  WHERE experiment = 'points-model' AND key = 'test_mae' AND value IS NOT NULL AND NOT isnan(value)
  ORDER BY value, run_id LIMIT 1
), params AS (
  SELECT run_id, unnest(params) AS p, generate_subscripts(params, 1) AS pos FROM runs
), last_params AS (
  SELECT run_id, p.key AS key, p.value AS value,
         row_number() OVER (PARTITION BY run_id, p.key ORDER BY pos DESC) AS rn
  FROM params WHERE p IS NOT NULL AND p.key IS NOT NULL
)
SELECT b.run_id, b.metric_value, l.key AS param_key, l.value AS param_value
FROM best b LEFT JOIN last_params l ON l.run_id = b.run_id AND l.rn = 1
"""

SPLIT_SUMMARY_SQL = FEATURES_CTE + """
SELECT split, CAST(count(*) AS BIGINT) AS rows, list_sort(list(DISTINCT season_year)) AS seasons,
       (SELECT count(*) FILTER (WHERE split = 'train') * 1.0 / count(*) FROM splits) AS train_fraction
FROM splits GROUP BY split
"""

TEAM_IDS_SQL = FEATURES_CTE + """
SELECT posteam, CAST(row_number() OVER (ORDER BY posteam) - 1 AS BIGINT) AS posteam_id
FROM (SELECT DISTINCT posteam FROM features WHERE season_year < 2024)
"""

ROOF_CATEGORIES_SQL = FEATURES_CTE + """
SELECT roof_type, CAST(row_number() OVER (ORDER BY roof_type) - 1 AS INTEGER) AS position,
       'roof_type_' || roof_type AS dummy_column
FROM (SELECT DISTINCT roof_type FROM features WHERE season_year < 2024 AND roof_type IS NOT NULL)
"""

UNSEEN_TEST_CATEGORIES_SQL = FEATURES_CTE + """
SELECT 'team' AS kind, posteam AS value, CAST(count(*) AS BIGINT) AS rows FROM features
WHERE season_year = 2024 AND posteam NOT IN (SELECT posteam FROM features WHERE season_year < 2024)
GROUP BY posteam
UNION ALL
SELECT 'roof_type', roof_type, CAST(count(*) AS BIGINT) FROM features
WHERE season_year = 2024 AND roof_type IS NOT NULL
  AND roof_type NOT IN (SELECT roof_type FROM features WHERE season_year < 2024 AND roof_type IS NOT NULL)
GROUP BY roof_type
"""


def _bounds_cte(lower: float = fb.WINSOR_LOWER, upper: float = fb.WINSOR_UPPER) -> str:
    parts = []
    for c in fb.WINSOR_COLUMNS:
        v = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT '{c}' AS \"column\", "
            f"CASE WHEN count({c}) = 0 THEN NULL ELSE list_sort(list({v}) FILTER (WHERE {c} IS NOT NULL))"
            f"[CAST(floor((count({c}) - 1) * {lower} + 0.5) AS BIGINT) + 1] END AS lower_bound, "
            f"CASE WHEN count({c}) = 0 THEN NULL ELSE list_sort(list({v}) FILTER (WHERE {c} IS NOT NULL))"
            f"[CAST(floor((count({c}) - 1) * {upper} + 0.5) AS BIGINT) + 1] END AS upper_bound "
            f"FROM features WHERE season_year < 2024")
    return ", bounds AS (\n" + "\nUNION ALL ".join(parts) + "\n)\n"


WINSOR_BOUNDS_SQL = FEATURES_CTE + _bounds_cte() + "SELECT * FROM bounds"


def _clipped(c: str, dtype: str, ref: str | None = None) -> str:
    """Clip column ``c`` (or the expression ``ref``) to its training bounds, keeping ``dtype``."""
    lo = f"(SELECT lower_bound FROM bounds WHERE \"column\" = '{c}')"
    hi = f"(SELECT upper_bound FROM bounds WHERE \"column\" = '{c}')"
    c = ref or c
    return (f"CAST(CASE WHEN {c} IS NOT NULL AND {lo} IS NOT NULL AND {c} < {lo} THEN {lo} "
            f"WHEN {c} IS NOT NULL AND {hi} IS NOT NULL AND {c} > {hi} THEN {hi} ELSE {c} END AS {dtype})")


_TYPES = {"int": "INTEGER", "double": "DOUBLE"}

WINSORIZED_SPLITS_SQL = FEATURES_CTE + _bounds_cte() + "SELECT split, season_year, game_id, posteam, " + ", ".join(
    f"{_clipped(c, _TYPES[fb.FEATURE_COLUMNS[c]])} AS {c}" for c in fb.WINSOR_COLUMNS) + " FROM splits"

ENCODED_CATEGORIES_SQL = FEATURES_CTE + """
, teams AS (
  SELECT posteam, row_number() OVER (ORDER BY posteam) - 1 AS posteam_id
  FROM (SELECT DISTINCT posteam FROM features WHERE season_year < 2024)
), roofs AS (SELECT DISTINCT roof_type FROM features WHERE season_year < 2024 AND roof_type IS NOT NULL)
SELECT s.split, s.season_year, s.game_id, s.posteam, CAST(coalesce(t.posteam_id, -1) AS BIGINT) AS posteam_id,
       s.is_home, s.is_turf,
""" + ",\n".join(
    f"       CAST(CASE WHEN '{r}' IN (SELECT roof_type FROM roofs) AND s.roof_type = '{r}' THEN 1 ELSE 0 END "
    f"AS INTEGER) AS roof_type_{r}" for r in fb.ROOF_DUMMIES) + """
FROM splits s LEFT JOIN teams t ON t.posteam = s.posteam
"""

DESIGN_MATRIX_SQL = FEATURES_CTE + _bounds_cte() + """
, teams AS (
  SELECT posteam, row_number() OVER (ORDER BY posteam) - 1 AS posteam_id
  FROM (SELECT DISTINCT posteam FROM features WHERE season_year < 2024)
), roofs AS (SELECT DISTINCT roof_type FROM features WHERE season_year < 2024 AND roof_type IS NOT NULL)
SELECT s.split, s.game_id, s.posteam, CAST(s.season_year AS DOUBLE) AS season_year,
""" + ",\n".join(
    (f"  {_clipped(c, 'DOUBLE', 's.' + c)}" if c in fb.WINSOR_COLUMNS else f"  CAST(s.{c} AS DOUBLE)")
    + f" AS {c}"
    for c in fb.MODEL_FEATURES[1:18]) + """,
  CAST(s.is_home AS DOUBLE) AS is_home, CAST(s.is_turf AS DOUBLE) AS is_turf,
  CAST(coalesce(t.posteam_id, -1) AS DOUBLE) AS posteam_id,
""" + ",\n".join(
    f"  CAST(CASE WHEN '{r}' IN (SELECT roof_type FROM roofs) AND s.roof_type = '{r}' THEN 1 ELSE 0 END "
    f"AS DOUBLE) AS roof_type_{r}" for r in fb.ROOF_DUMMIES) + """,
  s.points_scored
FROM splits s LEFT JOIN teams t ON t.posteam = s.posteam
"""

TUNING_HOLDOUT_SQL = FEATURES_CTE + """
, numbered AS (
  SELECT season_year, game_id, posteam, row_number() OVER (ORDER BY season_year, game_id, posteam) AS rn,
         count(*) OVER () AS n
  FROM features WHERE season_year < 2024
), games AS (SELECT game_id, max(rn) AS last_rn, any_value(n) AS n FROM numbered GROUP BY game_id)
SELECT x.season_year, x.game_id, x.posteam,
       CASE WHEN g.last_rn <= floor(0.8 * g.n) THEN 'fit' ELSE 'validate' END AS part
FROM numbered x JOIN games g USING (game_id)
"""

ALIGNED_2025_FEATURES_SQL = FEATURES_CTE + "SELECT game_id, posteam, " + ", ".join(
    (f"CASE WHEN CAST({c} AS DOUBLE) IS NULL OR isnan(CAST({c} AS DOUBLE)) THEN 0.0 ELSE CAST({c} AS DOUBLE) END"
     if c in fb.FEATURE_COLUMNS else "0.0") + f" AS {c}" for c in fb.MODEL_FEATURES) + \
    " FROM features WHERE season_year = 2025"

_STAND_IN_ROWS = """
, rows AS (SELECT *, 20 + 10 * avg_epa AS p FROM splits)
"""

_FINITE = "(y IS NOT NULL AND p IS NOT NULL AND NOT isnan(y) AND NOT isnan(p) AND isfinite(y) AND isfinite(p))"


def _row_metrics(source: str, label: str, pred: str) -> str:
    return f"""
, fin AS (SELECT split, CAST({label} AS DOUBLE) AS y, CAST({pred} AS DOUBLE) AS p FROM {source}),
row_m AS (
  SELECT split, count(*) FILTER (WHERE {_FINITE}) AS n,
    avg(abs(p - y)) FILTER (WHERE {_FINITE}) AS mae,
    sqrt(avg((p - y) * (p - y)) FILTER (WHERE {_FINITE})) AS rmse,
    sum((y - p) * (y - p)) FILTER (WHERE {_FINITE}) AS sse,
    var_pop(y) FILTER (WHERE {_FINITE}) * count(*) FILTER (WHERE {_FINITE}) AS sst
  FROM fin GROUP BY split
), row_metrics AS (
  SELECT s.split, CAST(coalesce(n, 0) AS BIGINT) AS n, mae, rmse,
    CASE WHEN coalesce(n, 0) = 0 THEN NULL WHEN n = 1 THEN CAST('nan' AS DOUBLE)
         WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - sse / sst END AS r2
  FROM (VALUES ('train'), ('test')) s(split) LEFT JOIN row_m USING (split)
)
"""


def _pairs(source: str, label: str, pred: str) -> str:
    return f"""
, paired AS (
  SELECT split, game_id,
    first(CAST({pred} AS DOUBLE) ORDER BY posteam) FILTER (WHERE is_home = 1) AS home_pred_n,
    first(CAST({pred} AS DOUBLE) ORDER BY posteam) FILTER (WHERE is_home = 0) AS away_pred_n,
    first({label} ORDER BY posteam) FILTER (WHERE is_home = 1) AS home_actual_n,
    first({label} ORDER BY posteam) FILTER (WHERE is_home = 0) AS away_actual_n
  FROM {source} GROUP BY split, game_id
), pairs AS (
  SELECT split, game_id, home_pred_n AS home_pred, away_pred_n AS away_pred,
         CAST(home_actual_n AS INTEGER) AS home_actual, CAST(away_actual_n AS INTEGER) AS away_actual
  FROM paired
  WHERE home_pred_n IS NOT NULL AND away_pred_n IS NOT NULL AND home_actual_n IS NOT NULL
    AND away_actual_n IS NOT NULL
), game_m AS (
  SELECT split, count(*) AS n_games,
    avg(abs((home_pred - away_pred) - (home_actual - away_actual))) AS spread_mae,
    sqrt(avg(((home_pred - away_pred) - (home_actual - away_actual))
             * ((home_pred - away_pred) - (home_actual - away_actual)))) AS spread_rmse,
    avg(abs((home_pred + away_pred) - (home_actual + away_actual))) AS total_mae,
    sqrt(avg(((home_pred + away_pred) - (home_actual + away_actual))
             * ((home_pred + away_pred) - (home_actual + away_actual)))) AS total_rmse
  FROM pairs GROUP BY split
), game_metrics AS (
  SELECT s.split, CAST(coalesce(n_games, 0) AS BIGINT) AS n_games, spread_mae, spread_mae AS spread_abs_mae,
         spread_rmse, total_mae, total_rmse
  FROM (VALUES ('train'), ('test')) s(split) LEFT JOIN game_m USING (split)
)
"""


STAND_IN_ROW_METRICS_SQL = (FEATURES_CTE + _STAND_IN_ROWS + _row_metrics("rows", "points_scored", "p")
                            + "SELECT split, n, mae, rmse, r2 FROM row_metrics")

STAND_IN_PAIRS_SQL = (FEATURES_CTE + _STAND_IN_ROWS + _pairs("rows", "points_scored", "p")
                      + "SELECT * FROM pairs")

STAND_IN_GAME_METRICS_SQL = (FEATURES_CTE + _STAND_IN_ROWS + _pairs("rows", "points_scored", "p")
                             + "SELECT * FROM game_metrics")

_ALL_EIGHT = """
SELECT r.split, r.n AS n_rows, r.mae, r.rmse, r.r2, g.n_games, g.spread_mae, g.spread_abs_mae, g.spread_rmse,
       g.total_mae, g.total_rmse
FROM row_metrics r JOIN game_metrics g USING (split)
"""

STAND_IN_SPLIT_METRICS_SQL = (FEATURES_CTE + _STAND_IN_ROWS + _row_metrics("rows", "points_scored", "p")
                              + _pairs("rows", "points_scored", "p") + _ALL_EIGHT)

MEAN_BASELINE_SQL = (FEATURES_CTE + """
, base AS (SELECT avg(points_scored) AS m FROM splits WHERE split = 'train'),
rows AS (SELECT splits.*, base.m AS p FROM splits, base)
""" + _row_metrics("rows", "points_scored", "p") + _pairs("rows", "points_scored", "p") + """
SELECT r.split, (SELECT m FROM base) AS baseline, r.n AS n_rows, r.mae, r.rmse, r.r2, g.n_games, g.spread_mae,
       g.spread_abs_mae, g.spread_rmse, g.total_mae, g.total_rmse
FROM row_metrics r JOIN game_metrics g USING (split)
""")

GAME_SPREADS_CTE = FEATURES_CTE + """
, season AS (
  SELECT season_year, game_id, posteam, CAST(home_away_flag = 'home' AS TINYINT) AS is_home,
         20 + 10 * avg_epa AS predicted_points, final_home_score, final_away_score
  FROM features WHERE season_year = 2025
), games AS (
  SELECT game_id,
    first(predicted_points ORDER BY posteam) FILTER (WHERE is_home = 1) AS pred_home,
    first(predicted_points ORDER BY posteam) FILTER (WHERE is_home = 0) AS pred_away,
    max(final_home_score) AS game_home_score, max(final_away_score) AS game_away_score
  FROM season GROUP BY game_id
), spreads AS (
  SELECT s.season_year, s.game_id, s.posteam, s.is_home, s.predicted_points, g.pred_home, g.pred_away,
    g.game_home_score, g.game_away_score, g.pred_home - g.pred_away AS predicted_spread,
    CAST(g.game_home_score - g.game_away_score AS INTEGER) AS actual_spread,
    CAST(g.game_home_score + g.game_away_score AS INTEGER) AS actual_total,
    (g.pred_home - g.pred_away) - (g.game_home_score - g.game_away_score) AS prediction_error,
    s.final_home_score AS row_home_score
  FROM season s JOIN games g USING (game_id)
)
"""

STAND_IN_GAME_SPREADS_SQL = GAME_SPREADS_CTE + "SELECT * EXCLUDE (row_home_score) FROM spreads"

_SPREAD_FIN = ("(predicted_spread IS NOT NULL AND NOT isnan(predicted_spread) AND isfinite(predicted_spread) "
               "AND actual_spread IS NOT NULL)")

_SPREAD_ROW_METRICS = f"""
, sm AS (
  SELECT count(*) FILTER (WHERE {_SPREAD_FIN}) AS n,
    avg(abs(predicted_spread - actual_spread)) FILTER (WHERE {_SPREAD_FIN}) AS mae,
    sqrt(avg((predicted_spread - actual_spread) * (predicted_spread - actual_spread))
         FILTER (WHERE {_SPREAD_FIN})) AS rmse,
    sum((actual_spread - predicted_spread) * (actual_spread - predicted_spread)) FILTER (WHERE {_SPREAD_FIN}) AS sse,
    var_pop(actual_spread) FILTER (WHERE {_SPREAD_FIN}) * count(*) FILTER (WHERE {_SPREAD_FIN}) AS sst
  FROM spreads
), spread_metrics AS (
  SELECT CAST(n AS BIGINT) AS n_rows, rmse, mae,
    CASE WHEN n = 0 THEN NULL WHEN n = 1 THEN CAST('nan' AS DOUBLE)
         WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - sse / sst END AS r2,
    rmse AS spread_rmse, mae AS spread_mae
  FROM sm
)
"""

STAND_IN_INFERENCE_METRICS_SQL = GAME_SPREADS_CTE + _SPREAD_ROW_METRICS + """
, complete AS (
  SELECT DISTINCT game_id, pred_home, pred_away, actual_total FROM spreads
  WHERE pred_home IS NOT NULL AND pred_away IS NOT NULL AND actual_total IS NOT NULL
    AND isfinite(pred_home) AND isfinite(pred_away)
)
SELECT s.*, CAST((SELECT count(*) FROM complete) AS BIGINT) AS n_games,
  (SELECT sqrt(avg((pred_home + pred_away - actual_total) * (pred_home + pred_away - actual_total)))
   FROM complete) AS total_rmse,
  (SELECT avg(abs(pred_home + pred_away - actual_total)) FROM complete) AS total_mae
FROM spread_metrics s
"""

STAND_IN_REFERENCE_TOTAL_METRICS_SQL = GAME_SPREADS_CTE + _SPREAD_ROW_METRICS + """
, totals AS (
  SELECT row_home_score + predicted_spread AS p_total, CAST(actual_total AS DOUBLE) AS a_total FROM spreads
  WHERE row_home_score IS NOT NULL AND predicted_spread IS NOT NULL AND actual_total IS NOT NULL
    AND isfinite(row_home_score + predicted_spread)
)
SELECT s.*, CAST((SELECT count(*) FROM totals) AS BIGINT) AS n_total_rows,
  (SELECT sqrt(avg((p_total - a_total) * (p_total - a_total))) FROM totals) AS total_rmse,
  (SELECT avg(abs(p_total - a_total)) FROM totals) AS total_mae
FROM spread_metrics s
"""

PBP_MANIFEST_CHECK_SQL = """
WITH m AS (
  SELECT season, url, season || '_pbp_data.parquet' AS target_file,
    CASE WHEN url IS NULL THEN 'missing_url'
         WHEN NOT (starts_with(url, 'http://') OR starts_with(url, 'https://')) THEN 'bad_scheme' END AS reason
  FROM pbp_sources
)
SELECT season, url, target_file,
  CASE WHEN reason IS NOT NULL THEN 'rejected' ELSE 'blocked' END AS status, reason
FROM m WHERE (SELECT count(*) FROM m WHERE reason IS NOT NULL) > 0
"""
