"""Football play-by-play preset: column names, contracts, defaults.

The operators in this library take column names as arguments; this module holds
the values that turn them into the play-by-play points model.
"""

from __future__ import annotations

# Keys of the team-game feature table.
FEATURE_KEYS = ("season_year", "game_id", "posteam")

# Order key for "first value" measures: the least play_id, ties broken by the
# earliest ingested_at.
PLAY_ORDER = ("play_id", "ingested_at")

# Declared raw play contract: column -> Spark SQL type (29 columns).
PLAY_COLUMNS = {
    "game_id": "string",
    "posteam": "string",
    "epa": "double",
    "success": "double",
    "yards_gained": "double",
    "drive_ended_with_score": "double",
    "drive_yards_penalized": "double",
    "drive_time_of_possession": "string",
    "interception": "double",
    "fumble_lost": "double",
    "penalty_yards": "double",
    "third_down_converted": "double",
    "third_down_failed": "double",
    "fourth_down_converted": "double",
    "fourth_down_failed": "double",
    "pass_attempt": "double",
    "rush_attempt": "double",
    "yardline_100": "double",
    "passing_yards": "double",
    "rushing_yards": "double",
    "complete_pass": "double",
    "touchdown": "double",
    "roof": "string",
    "surface": "string",
    "posteam_type": "string",
    "temp": "int",
    "wind": "int",
    "home_score": "int",
    "away_score": "int",
}

# Value rules of the raw play contract, in reporting order.
# (column, rule, argument): not_null, inclusive range (lo, hi), or isin values.
PLAY_RULES = (
    ("game_id", "not_null", None),
    ("posteam", "not_null", None),
    ("epa", "not_null", None),
    ("success", "not_null", None),
    ("epa", "range", (-10.0, 10.0)),
    ("success", "range", (0.0, 1.0)),
    ("drive_ended_with_score", "range", (0.0, 1.0)),
    ("interception", "range", (0.0, 1.0)),
    ("fumble_lost", "range", (0.0, 1.0)),
    ("third_down_converted", "range", (0.0, 1.0)),
    ("third_down_failed", "range", (0.0, 1.0)),
    ("fourth_down_converted", "range", (0.0, 1.0)),
    ("fourth_down_failed", "range", (0.0, 1.0)),
    ("complete_pass", "range", (0.0, 1.0)),
    ("temp", "range", (-20.0, 130.0)),
    ("wind", "range", (0.0, 60.0)),
    ("posteam_type", "isin", ("home", "away")),
)

# Team-game feature table, in output order: column -> Spark SQL type.
FEATURE_COLUMNS = {
    "season_year": "int",
    "game_id": "string",
    "posteam": "string",
    "avg_epa": "double",
    "success_rate": "double",
    "pct_drives_scored": "double",
    "avg_drive_yards_penalized": "double",
    "total_epa": "double",
    "penalty_yards_total": "double",
    "home_away_flag": "string",
    "roof_type": "string",
    "surface": "string",
    "final_home_score": "int",
    "final_away_score": "int",
    "temp": "int",
    "wind": "int",
    "pass_epa_mean": "double",
    "pass_yards_avg": "double",
    "comp_pct": "double",
    "rush_epa_mean": "double",
    "rush_yards_avg": "double",
    "td_rate_in_redzone": "double",
    "pct_plays_over_15yds": "double",
    "turnover_count": "double",
    "third_down_success_rate": "double",
}

# The output contract declares every feature column except season_year, all
# non-nullable.
FEATURE_CONTRACT_COLUMNS = tuple(c for c in FEATURE_COLUMNS if c != "season_year")

# Columns a score would leak into the label.
SCORE_COLUMNS = (
    "final_home_score",
    "final_away_score",
    "home_score",
    "away_score",
    "posteam_score",
    "defteam_score",
    "score_differential",
    "score_differential_post",
)

# Features clipped to training quantiles by default.
WINSOR_COLUMNS = (
    "success_rate",
    "pct_drives_scored",
    "avg_drive_yards_penalized",
    "total_epa",
    "penalty_yards_total",
    "temp",
    "wind",
    "pass_epa_mean",
    "pass_yards_avg",
    "comp_pct",
    "rush_epa_mean",
    "rush_yards_avg",
)
WINSOR_LOWER = 0.01
WINSOR_UPPER = 0.99

# Roof categories the model's design matrix always carries, in column order.
ROOF_DUMMIES = ("closed", "dome", "open", "outdoors")

# The model's 25 features, in order.
MODEL_FEATURES = (
    "season_year", "avg_epa", "success_rate", "pct_drives_scored", "avg_drive_yards_penalized", "total_epa",
    "penalty_yards_total", "temp", "wind", "pass_epa_mean", "pass_yards_avg", "comp_pct", "rush_epa_mean",
    "rush_yards_avg", "td_rate_in_redzone", "pct_plays_over_15yds", "turnover_count", "third_down_success_rate",
    "is_home", "is_turf", "posteam_id", "roof_type_closed", "roof_type_dome", "roof_type_open", "roof_type_outdoors",
)

# Measures whose mean over earlier games is a team's form.
MEAN_MEASURES = (
    "avg_epa", "success_rate", "pct_drives_scored", "avg_drive_yards_penalized", "total_epa", "penalty_yards_total",
    "pass_epa_mean", "pass_yards_avg", "comp_pct", "rush_epa_mean", "rush_yards_avg", "td_rate_in_redzone",
    "pct_plays_over_15yds", "turnover_count", "third_down_success_rate",
)

LABEL = "points_scored"
SEASON_COL = "season_year"
CUTOFF_SEASON = 2024
SCORING_SEASON = 2025
HOME_FLAG_VALUE = "home"
TURF_VALUE = "turf"

# Boosted-tree defaults of the points model.
MODEL_DEFAULTS = {
    "n_estimators": 736,
    "learning_rate": 0.010169,
    "max_depth": 3,
    "subsample": 0.60465,
    "colsample_bytree": 0.63549,
    "min_child_weight": 3,
    "gamma": 4.6405,
    "reg_lambda": 4.8016,
    "reg_alpha": 4.4283,
    "random_state": 42,
}

# Tuning search space: name -> (kind, low, high); all bounds inclusive.
SEARCH_SPACE = {
    "n_estimators": ("int", 200, 800),
    "learning_rate": ("log", 0.01, 0.2),
    "max_depth": ("int", 3, 10),
    "subsample": ("float", 0.6, 1.0),
    "colsample_bytree": ("float", 0.5, 1.0),
    "min_child_weight": ("int", 1, 10),
    "gamma": ("float", 0.0, 5.0),
    "reg_lambda": ("float", 0.0, 20.0),
    "reg_alpha": ("float", 0.0, 10.0),
}
N_TRIALS = 30
TUNING_SEED = 42
HOLDOUT_SHARE = 0.8

EXPERIMENT = "points-model"
SCORING_EXPERIMENT = "points-model-scoring-2025"
MODEL_NAME = "points-model"

# Placeholder request features: fixed values of the features a request lacks.
REQUEST_DEFAULTS = {
    "temp": 70.0,
    "wind": 5.0,
    "comp_pct": 0.5,
    "is_home": 1.0,
    "roof_type_outdoors": 1.0,
}
REQUEST_TEAM_BUCKETS = 1000
SPREAD_LIMIT = 50.0
