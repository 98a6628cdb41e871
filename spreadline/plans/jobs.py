"""Jobs over a data folder holding the ``plays``, ``requests``, ``runs`` and ``pbp_sources`` tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write
(feature tables, models, run records, predictions, streams) write under the
session's workspace (see ``spreadline.session``), in folders keyed by a tag of
the data folder so different inputs never mix. Jobs that need the trained
points model use the newest saved version trained on the same data, and train
and save one when there is none.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadline import session as ss
from spreadline.operators import evaluate as ev
from spreadline.operators import frames as fr
from spreadline.operators import preprocess as pp
from spreadline.operators import profile as pf
from spreadline.operators import runs as rn
from spreadline.operators.aggregate import team_game_features
from spreadline.operators.drift import feature_drift as compare_features
from spreadline.operators.model import PREDICTION, preprocessing_pipeline, score
from spreadline.operators.ratings import team_ratings as rate_teams
from spreadline.operators.requests import parse_requests, request_features
from spreadline.plans import features as feat
from spreadline.plans import forecast as fc
from spreadline.plans import model_store as store
from spreadline.plans import training as tr
from spreadline.plans.scoring import answer_requests, score_rows, score_season
from spreadline.presets import football as fb
from spreadline.sources.parquet import read_table
from spreadline.streaming.features_stream import run_features_stream
from spreadline.streaming.requests_stream import run_request_stream

def stand_in():
    """Stand-in points prediction used to check the evaluation jobs: 20 + 10·avg_epa."""
    return 20.0 + 10.0 * F.col("avg_epa")


# ---------------------------------------------------------------- inputs


def plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.read_plays(spark, ss.table_path(data_dir, "plays"))


def requests_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, ss.table_path(data_dir, "requests"))


def runs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, ss.table_path(data_dir, "runs"))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team-game features of every season, computed from the plays.

    The roll-up is persisted: fits make several passes over it (bounds, brackets,
    vocabularies, trees), and Spark's cache manager hands the same cached data to
    every later job of the session that builds the same plan, so the plays are
    aggregated once per session rather than once per pass.
    """
    return team_game_features(plays(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)


def _tag(data_dir: str) -> str:
    return ss.dataset_tag(data_dir)


def _plays_version(spark: SparkSession, data_dir: str) -> str:
    return ss.table_version(spark, ss.table_path(data_dir, "plays"))


def _splits(spark: SparkSession, data_dir: str, cutoff: int = fb.CUTOFF_SEASON) -> DataFrame:
    return fr.tag_splits(features(spark, data_dir), fb.SEASON_COL, cutoff)


# ---------------------------------------------------------------- contracts, summaries


def validate_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each rule of the raw play contract."""
    return feat.validate_plays(plays(spark, data_dir))


def validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the declared team-game feature columns."""
    return feat.validate_features(features(spark, data_dir))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw request marked valid or rejected, with reasons."""
    return parse_requests(requests_table(spark, data_dir)).select("request_id", "received_at", "valid", "reasons")


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column summary of the plays."""
    return pf.table_info(plays(spark, data_dir))


def duplicate_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play records stored more than once with every column equal."""
    return pf.duplicate_rows(plays(spark, data_dir))


# ---------------------------------------------------------------- run tables


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rn.latest_metrics(runs_table(spark, data_dir))


def run_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return rn.run_params(runs_table(spark, data_dir))


def study_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    return rn.study_winners(runs_table(spark, data_dir))


def best_run(spark: SparkSession, data_dir: str, experiment: str = fb.EXPERIMENT, metric: str = "test_mae",
             exclude_nested: bool = False) -> DataFrame:
    return rn.best_run(runs_table(spark, data_dir), experiment, metric, exclude_nested)


# ---------------------------------------------------------------- storage


def ingest_seasons(spark: SparkSession, data_dir: str, landing: str | None = None) -> DataFrame:
    """Check the season manifest and land accepted seasons; the report of every manifest row.

    The run counts as failed when a row is rejected: the report says so and
    nothing lands. ``ingest_seasons_run`` exposes that flag to callers that
    must exit with an error.
    """
    return ingest_seasons_run(spark, data_dir, landing).report


def ingest_seasons_run(spark: SparkSession, data_dir: str, landing: str | None = None) -> feat.IngestResult:
    manifest = read_table(spark, ss.table_path(data_dir, "pbp_sources"))
    landing = landing or ss.workspace_path(spark, "landing", _tag(data_dir))
    return feat.ingest_seasons(spark, manifest, landing)


def build_team_game_features(spark: SparkSession, data_dir: str, output: str | None = None,
                             seasons=None, strict: bool = False) -> DataFrame:
    """Validated team-game features; seasons not yet complete in the output are written."""
    output = output or ss.workspace_path(spark, "features", _tag(data_dir))
    build = feat.build_features(spark, plays(spark, data_dir), output, seasons, strict)
    report = ss.workspace_path(spark, "features_reports", _tag(data_dir))
    build.input_report.write.mode("overwrite").parquet(f"{report}/input_violations")
    build.output_report.write.mode("overwrite").parquet(f"{report}/output_violations")
    build.summary.write.mode("overwrite").parquet(f"{report}/table_info")
    return build.features


def features_incremental(spark: SparkSession, data_dir: str, output: str | None = None,
                         seasons=None) -> DataFrame:
    output = output or ss.workspace_path(spark, "features_incremental", _tag(data_dir))
    return feat.features_incremental(spark, plays(spark, data_dir), output, seasons)


def team_game_features_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """Team-game features kept current by a streaming roll-up of arriving plays."""
    base = ss.workspace_path(spark, "streams", "team_game_features", _tag(data_dir))
    folder, files = ss.stream_source(spark, data_dir, "plays")
    return run_features_stream(spark, folder, output or f"{base}/table", checkpoint or f"{base}/checkpoint", glob=files)


# ---------------------------------------------------------------- frames and splits


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.training_frame(features(spark, data_dir))


def current_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record of each play that was delivered last, unchanged."""
    return fr.current_records(read_table(spark, ss.table_path(data_dir, "plays")), ("game_id", "play_id"), "ingested_at")


def _kickoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return plays(spark, data_dir).groupBy("game_id").agg(F.min("game_start").alias("kickoff"))


def season_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team-game with the team's form over its earlier games of the season."""
    return fr.season_form(fr.training_frame(features(spark, data_dir)), _kickoffs(spark, data_dir))


def team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's rating in points per season, adjusted for its opponents."""
    return rate_teams(plays(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature of the season to be scored moved from the training seasons."""
    season = F.col(fb.SEASON_COL)
    rows = fr.training_frame(features(spark, data_dir)).where((season < fb.CUTOFF_SEASON) | (season == fb.SCORING_SEASON))
    return compare_features(rows, season < fb.CUTOFF_SEASON, (*fb.MEAN_MEASURES, "temp", "wind", "is_home", "is_turf"))


def time_split_summary(spark: SparkSession, data_dir: str, cutoff: int = fb.CUTOFF_SEASON) -> DataFrame:
    return fr.split_summary(features(spark, data_dir), fb.SEASON_COL, cutoff)


def tuning_holdout(spark: SparkSession, data_dir: str, share: float = fb.HOLDOUT_SHARE) -> DataFrame:
    train, _ = fr.time_split(features(spark, data_dir))
    return fr.tuning_holdout(train, share).select("season_year", "game_id", "posteam", "part")


# ---------------------------------------------------------------- preprocessing


def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.time_split(features(spark, data_dir))[0]


def winsor_bounds(spark: SparkSession, data_dir: str, lower: float = fb.WINSOR_LOWER,
                  upper: float = fb.WINSOR_UPPER) -> DataFrame:
    bounds = pp.fit_winsor_bounds(_train_rows(spark, data_dir), fb.WINSOR_COLUMNS, lower, upper)
    return pp.bounds_frame(spark, bounds)


def approx_winsor_bounds(spark: SparkSession, data_dir: str, lower: float = fb.WINSOR_LOWER,
                         upper: float = fb.WINSOR_UPPER, rank_tolerance: float = 0.001) -> DataFrame:
    bounds = pp.fit_winsor_bounds(_train_rows(spark, data_dir), fb.WINSOR_COLUMNS, lower, upper, rank_tolerance)
    return pp.bounds_frame(spark, bounds)


def winsorize_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _splits(spark, data_dir)
    model = pp.Winsorizer().fit(rows.filter(F.col("split") == "train"))
    return model.transform(rows).select("split", "season_year", "game_id", "posteam", *fb.WINSOR_COLUMNS)


def team_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    vocabulary = pp.TeamIndexer().fit(_train_rows(spark, data_dir)).vocabulary()
    return vocabulary.select(F.col("value").alias("posteam"), F.col("id").alias("posteam_id"))


def roof_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    cats = pp.RoofEncoder().fit(_train_rows(spark, data_dir)).categories()
    return spark.createDataFrame([(c, i, f"roof_type_{c}") for i, c in enumerate(cats)],
                                 "roof_type string, position int, dummy_column string")


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = pp.TrainingFrame().transform(_splits(spark, data_dir))
    train = rows.filter(F.col("split") == "train")
    teams = pp.TeamIndexer().fit(train)
    roofs = pp.RoofEncoder().fit(train)
    out = roofs.transform(teams.transform(rows))
    dummies = [F.col(f"roof_type_{r}").cast("int") for r in roofs.categories()]
    return out.select("split", "season_year", "game_id", "posteam", F.col("posteam_id").cast("bigint"),
                      F.col("is_home").cast("tinyint"), F.col("is_turf").cast("tinyint"), *dummies)


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = fr.time_split(features(spark, data_dir))
    return pp.unseen_categories(train, test)


def _design(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _splits(spark, data_dir)
    preprocess = preprocessing_pipeline().fit(rows.filter(F.col("split") == "train"))
    return preprocess.transform(rows)


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _design(spark, data_dir)
    return d.select("split", "game_id", "posteam", *fb.MODEL_FEATURES, F.col(fb.LABEL).cast("int"))


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = features(spark, data_dir).filter(F.col("season_year") == fb.SCORING_SEASON)
    return fr.align_features(rows, fb.MODEL_FEATURES, keep=("game_id", "posteam"))


def request_features_job(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    year = year if year is not None else dt.date.today().year
    parsed = parse_requests(requests_table(spark, data_dir)).filter(F.col("valid"))
    return request_features(parsed, year)


# ---------------------------------------------------------------- evaluation with a stand-in prediction


def _stand_in_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = fr.training_frame(features(spark, data_dir))
    return fr.tag_splits(frame).withColumn("p", stand_in())


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.regression_metrics(_stand_in_rows(spark, data_dir), fb.LABEL, "p")


def pair_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.pair_sides(_stand_in_rows(spark, data_dir), "p", fb.LABEL)


def spread_total_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.spread_total_metrics(ev.pair_sides(_stand_in_rows(spark, data_dir), "p", fb.LABEL))


def evaluate_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.evaluate_splits(_stand_in_rows(spark, data_dir), "p", fb.LABEL)


def mean_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = fr.tag_splits(fr.training_frame(features(spark, data_dir)))
    m = rows.filter(F.col("split") == "train").agg(F.avg(fb.LABEL)).first()[0]
    out = ev.evaluate_splits(rows.withColumn("p", F.lit(m).cast("double")), "p", fb.LABEL)
    return out.select("split", F.lit(m).cast("double").alias("baseline"), *[c for c in out.columns if c != "split"])


def _stand_in_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = features(spark, data_dir).filter(F.col("season_year") == fb.SCORING_SEASON)
    rows = fr.indicator_flags(rows).withColumn("predicted_points", stand_in())
    return ev.game_spreads(rows)


def game_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stand_in_spreads(spark, data_dir).select(
        "season_year", "game_id", "posteam", F.col("is_home").cast("tinyint"),
        F.col("predicted_points").cast("double"), "pred_home", "pred_away",
        F.col("game_home_score").cast("int"), F.col("game_away_score").cast("int"),
        "predicted_spread", "actual_spread", "actual_total", "prediction_error")


def inference_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.inference_metrics(_stand_in_spreads(spark, data_dir))


def inference_metrics_reference_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.inference_metrics_reference_total(_stand_in_spreads(spark, data_dir))


# ---------------------------------------------------------------- profiles


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.profile_columns(plays(spark, data_dir), exact=True)


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.profile_columns(plays(spark, data_dir), exact=False)


def value_frequencies(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    return pf.value_frequencies(plays(spark, data_dir), top)


def histograms(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    return pf.histograms(plays(spark, data_dir), bins)


def profile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = plays(spark, data_dir)
    prof = pf.profile_columns(p, exact=True)
    return pf.profile_alerts(prof, {f.name: f.dataType.simpleString() for f in p.schema.fields})


def missingness_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.missingness_correlation(features(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK))


def spearman_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.spearman_correlation(features(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK))


def cramers_v(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.cramers_v(features(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK))


def correlation_matrix(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Pearson matrix of the numeric feature columns, also written under a run-date-stamped name."""
    run_date = run_date or dt.date.today()
    out = pf.correlation_matrix(features(spark, data_dir))
    target = ss.workspace_path(spark, "correlations", _tag(data_dir), f"corr_matrix_{run_date:%Y%m%d}")
    out.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def _report(section: str, df: DataFrame, column: str, item_cols, value_cols) -> DataFrame:
    """Long report rows: (section, column, item, stat, value, text)."""
    item = F.concat_ws("|", *[F.col(c).cast("string") for c in item_cols]) if item_cols else F.lit(None)
    stats = F.array(*[F.struct(F.lit(v).alias("stat"), F.col(v).cast("double").alias("value")) for v in value_cols])
    return (df.select(F.lit(section).alias("section"), F.col(column).cast("string").alias("column"),
                      item.cast("string").alias("item"), F.explode(stats).alias("s"))
            .select("section", "column", "item", "s.stat", "s.value"))


def raw_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the raw plays: statistics, frequent values, histograms and alerts in one long table."""
    p = plays(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    counts = pf.value_counts(p).persist(StorageLevel.MEMORY_AND_DISK)
    prof = pf.profile_columns(p, exact=True, counts=counts).persist(StorageLevel.MEMORY_AND_DISK)
    stat_cols = [c for c in prof.columns if c != "column"]
    parts = [
        _report("statistics", prof, "column", [], stat_cols),
        _report("frequent_values", pf.value_frequencies(p, 10, counts), "column", ["rank", "value"], ["count", "share"]),
        _report("histogram", pf.histograms(p, 50, counts), "column", ["bin"], ["lower", "upper", "count"]),
        _report("alerts", pf.profile_alerts(prof, {f.name: f.dataType.simpleString() for f in p.schema.fields}),
                "column", ["alert"], ["measure"]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def features_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full profile of the feature table: statistics, duplicates, missingness and associations."""
    f = features(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    prof = pf.profile_columns(f, exact=True)
    stat_cols = [c for c in prof.columns if c != "column"]
    dups = pf.duplicate_rows(f, shown=fb.FEATURE_KEYS)
    parts = [
        _report("statistics", prof, "column", [], stat_cols),
        _report("duplicates", dups, "game_id", ["season_year", "posteam"], ["copies"]),
        _report("missingness", pf.missingness_correlation(f), "col_a", ["col_b"], ["r", "n"]),
        _report("spearman", pf.spearman_correlation(f), "col_a", ["col_b"], ["r", "n"]),
        _report("cramers_v", pf.cramers_v(f), "col_a", ["col_b"], ["v", "n"]),
        _report("pearson", pf.correlation_matrix(f), "col_a", ["col_b"], ["r", "n"]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------- model jobs


def train_points_model_run(spark: SparkSession, data_dir: str, params: dict | None = None,
                           cutoff: int = fb.CUTOFF_SEASON) -> tr.TrainingRun:
    """Fit, evaluate, save and record one training run on this data folder."""
    feats = features(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    run = tr.fit_and_evaluate(feats, params or {}, cutoff)
    return tr.record_and_save(spark, run, _tag(data_dir), _plays_version(spark, data_dir), cutoff, tuned=False)


def train_points_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the points model; (split, metric, value) of its train and test errors."""
    return train_points_model_run(spark, data_dir).metrics


def trained_model(spark: SparkSession, data_dir: str) -> store.StoredModel:
    """The newest saved model of these plays with the default settings, training one if there is none."""
    root = store.model_root(spark, _tag(data_dir), fb.MODEL_NAME)
    wanted = {"tuned": False, "cutoff": fb.CUTOFF_SEASON, "params": fb.MODEL_DEFAULTS, "data_version": _plays_version(spark, data_dir)}
    found = store.latest_model(spark, root, **wanted)
    if found is None:
        train_points_model_run(spark, data_dir)
        found = store.latest_model(spark, root, **wanted)
    return found


def predict_team_points(spark: SparkSession, data_dir: str) -> DataFrame:
    model = trained_model(spark, data_dir)
    design = model.preprocess.transform(_splits(spark, data_dir))
    return score(model.predictor, design).select("split", "game_id", "posteam",
                                                 F.col(PREDICTION).cast("double").alias("predicted_points"))


def forecast_game_spreads(spark: SparkSession, data_dir: str, params: dict | None = None) -> DataFrame:
    """Forecast spreads and totals from what is known before kickoff; the forecasts are written, then returned."""
    frame = fc.pregame_frame(features(spark, data_dir), _kickoffs(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    root = store.model_root(spark, _tag(data_dir), "game-forecasts")
    wanted = {"params": {**fb.MODEL_DEFAULTS, **(params or {})}, "data_version": _plays_version(spark, data_dir)}
    model = store.latest_model(spark, root, **wanted)
    if model is None:
        ss.checkpoint_dir(spark)
        encode, predictor, inputs = fc.fit_forecaster(frame, params)
        version = rn.new_run_id()
        made = {"run_id": version, "inputs": inputs, "created_at": dt.datetime.now(dt.timezone.utc).isoformat()}
        model = store.load_model(spark, store.save_model(spark, root, version, encode, predictor, {**made, **wanted}))
    target = ss.workspace_path(spark, "predictions", _tag(data_dir), "game_forecasts")
    fc.forecast_games(frame, model.preprocess, model.predictor).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def feature_importance(spark: SparkSession, data_dir: str, top_n: int | None = None) -> DataFrame:
    model = trained_model(spark, data_dir)
    gains = model.meta.get("importances") or []
    ranked = sorted(gains, key=lambda g: (-g[1], g[0]))
    rows = [(f, float(v), i + 1) for i, (f, v) in enumerate(ranked) if top_n is None or i < top_n]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the trained model under a new version, load it back, and score 2025 rows with both."""
    model = trained_model(spark, data_dir)
    root = store.model_root(spark, _tag(data_dir), fb.MODEL_NAME)
    version = rn.new_run_id()
    meta = {**model.meta, "copied_from": model.version, "created_at": dt.datetime.now(dt.timezone.utc).isoformat(),
            "roundtrip": True}
    path = store.save_model(spark, root, version, model.preprocess, model.predictor, meta)
    loaded = store.load_model(spark, path, fresh=True)
    rows = features(spark, data_dir).filter(F.col("season_year") == fb.SCORING_SEASON)
    keep = ["season_year", "game_id", "posteam"]
    before = score_rows(model.preprocess, model.predictor, rows, keep).withColumnRenamed(PREDICTION, "score_before")
    after = score_rows(loaded.preprocess, loaded.predictor, rows, keep).withColumnRenamed(PREDICTION, "score_after")
    return before.join(after, on=keep).select(
        F.col("season_year").cast("int"), "game_id", "posteam", F.col("score_before").cast("double"),
        F.col("score_after").cast("double"), F.lit(store.model_version(loaded.meta)).alias("model_version"))


def run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run-table rows appended by the training run of the current model."""
    model = trained_model(spark, data_dir)
    table = rn.read_runs(spark, tr.run_table(spark))
    return table.filter(F.col("run_id") == model.meta["run_id"]).select(
        "run_id", "parent_run_id", "experiment", "kind", "key", "value_text", "value_num")


def _season_rows(spark: SparkSession, data_dir: str, model: store.StoredModel) -> DataFrame:
    rows = features(spark, data_dir).filter(F.col("season_year") == fb.SCORING_SEASON)
    return score_season(model.preprocess, model.predictor, rows, store.model_version(model.meta))


SEASON_COLUMNS = ["season_year", "game_id", "posteam", "is_home", "predicted_points", "pred_home", "pred_away",
                  "final_home_score", "final_away_score", "predicted_spread", "actual_spread", "actual_total",
                  "prediction_error", "model_version"]


def score_season_2025(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the 2025 rows, overwrite the predictions output and append a scoring run."""
    model = trained_model(spark, data_dir)
    scored = _season_rows(spark, data_dir, model).persist(StorageLevel.MEMORY_AND_DISK)
    target = ss.workspace_path(spark, "predictions", _tag(data_dir), f"season_{fb.SCORING_SEASON}")
    scored.select(*SEASON_COLUMNS).write.mode("overwrite").parquet(target)
    _record_scoring(spark, model, scored)
    return spark.read.parquet(target)


def _record_scoring(spark: SparkSession, model: store.StoredModel, scored: DataFrame) -> DataFrame:
    """Append the error metrics of scored rows to the run table; return them as one row."""
    metrics = ev.inference_metrics(scored)
    row = metrics.first()
    record = rn.run_record_rows(spark, rn.new_run_id(), fb.SCORING_EXPERIMENT,
                                {"model_version": store.model_version(model.meta), "season": fb.SCORING_SEASON}, row.asDict())
    rn.append_runs(record, tr.run_table(spark))
    return spark.createDataFrame([row], metrics.schema)


def score_season_2025_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the model's 2025 spreads and totals, also appended to the run table."""
    model = trained_model(spark, data_dir)
    return _record_scoring(spark, model, _season_rows(spark, data_dir, model))


def score_requests(spark: SparkSession, data_dir: str, year: int = fb.SCORING_SEASON) -> DataFrame:
    """Answer every valid request; rejected rows go to the quarantine table."""
    model = trained_model(spark, data_dir)
    answers, rejected = answer_requests(requests_table(spark, data_dir), model.preprocess, model.predictor,
                                        store.model_version(model.meta), year)
    rejected.write.mode("overwrite").parquet(ss.workspace_path(spark, "quarantine", _tag(data_dir), "batch"))
    return answers


def score_request_stream(spark: SparkSession, data_dir: str, year: int = fb.SCORING_SEASON) -> DataFrame:
    """Answer requests as a stream with the model fixed at start; returns every answer written."""
    model = trained_model(spark, data_dir)
    version = store.model_version(model.meta)
    base = ss.workspace_path(spark, "streams", "requests", _tag(data_dir), model.version)
    folder, files = ss.stream_source(spark, data_dir, "requests")
    return run_request_stream(
        spark, folder, f"{base}/answers", f"{base}/quarantine", f"{base}/checkpoint",
        lambda batch: answer_requests(batch, model.preprocess, model.predictor, version, year),
        glob=files)


def _tuned_root(spark: SparkSession, data_dir: str) -> str:
    settings = json.dumps([fb.SEARCH_SPACE, fb.MODEL_DEFAULTS, fb.N_TRIALS, fb.TUNING_SEED, fb.HOLDOUT_SHARE, fb.CUTOFF_SEASON])
    return ss.workspace_path(spark, "tuning", _tag(data_dir), _plays_version(spark, data_dir), ss.dataset_tag(settings))


def tuned_training(spark: SparkSession, data_dir: str, reuse: bool = True) -> tuple[DataFrame, DataFrame]:
    """Tune, refit the winner merged over the defaults, save and record; (trials, metrics).

    A finished tuned run on the same data is reused when ``reuse`` is set: tuning
    is seeded, so its results are what a rerun would produce.
    """
    root = _tuned_root(spark, data_dir)
    if reuse:
        for name in sorted(ss.list_dir(spark, root), reverse=True):
            marker = ss.read_marker(spark, f"{root}/{name}/_COMPLETE")
            if marker:
                return (spark.read.parquet(f"{root}/{name}/trials"), spark.read.parquet(f"{root}/{name}/metrics"))
    feats = features(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    trials, results = tr.tune(feats, trial_store=f"{root}/_trials")
    best = next((r for r in results if r["best"]), None)
    params = {**fb.MODEL_DEFAULTS, **({k: best[k] for k in fb.SEARCH_SPACE} if best else {})}
    run = tr.fit_and_evaluate(feats, params)
    run.best_val_mae = best["val_mae"] if best else None
    tr.record_trials(spark, run.run_id, results)
    tr.record_and_save(spark, run, _tag(data_dir), _plays_version(spark, data_dir), fb.CUTOFF_SEASON, tuned=True)
    metrics = run.metrics.unionByName(spark.createDataFrame([("tuning", "best_val_mae", run.best_val_mae)],
                                                            "split string, metric string, value double"))
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "_" + run.run_id
    trials.write.mode("overwrite").parquet(f"{root}/{stamp}/trials")
    metrics.write.mode("overwrite").parquet(f"{root}/{stamp}/metrics")
    ss.write_marker(spark, f"{root}/{stamp}/_COMPLETE", json.dumps({"run_id": run.run_id}))
    return spark.read.parquet(f"{root}/{stamp}/trials"), spark.read.parquet(f"{root}/{stamp}/metrics")


def tune_points_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuned_training(spark, data_dir)[0].orderBy("trial")


def train_tuned_points_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuned_training(spark, data_dir)[1]


def request_features_2025(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholder request features with the 2025 season, as checked runs use."""
    return request_features_job(spark, data_dir, fb.SCORING_SEASON)
