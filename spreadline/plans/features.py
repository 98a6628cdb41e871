"""Feature jobs: plays → checked team-game features, written per season; season ingest.

``build_features`` runs the whole chain: read plays with the declared contract,
count input rule violations, aggregate, count output NULLs, summarise the
output, and write the seasons not yet complete in the output folder. The
features are persisted once and reused by every step, so the plays are scanned
once for the features and once for the input report.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.request import urlopen

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadline import session as ss
from spreadline.operators.aggregate import derive_season, season_filter, team_game_features
from spreadline.operators.contracts import not_null_rules, validate
from spreadline.operators.profile import table_info
from spreadline.presets import football as fb
from spreadline.sources.landing import land_files
from spreadline.sources.parquet import COMPLETE_MARKER, completed_partitions, read_seasons, read_table, write_if_absent


def read_plays(spark: SparkSession, uri: str) -> DataFrame:
    """Plays with the declared 29-column contract checked (extra columns allowed)."""
    return read_table(spark, uri, fb.PLAY_COLUMNS, "plays")


def validate_plays(plays: DataFrame, strict: bool = False) -> DataFrame:
    """(column, rule, violations) for the 17 rules of the raw play contract."""
    return validate(plays, fb.PLAY_COLUMNS, fb.PLAY_RULES, strict=strict, what="plays")


def validate_features(features: DataFrame, strict: bool = False) -> DataFrame:
    """(column, 'not_null', violations) for the 24 declared feature columns."""
    declared = {c: fb.FEATURE_COLUMNS[c] for c in fb.FEATURE_CONTRACT_COLUMNS}
    return validate(features, declared, not_null_rules(fb.FEATURE_CONTRACT_COLUMNS), strict=strict,
                    what="team-game features")


def write_seasons(spark: SparkSession, features: DataFrame, root: str, seasons: Iterable[int]) -> None:
    """Write the given seasons' rows partitioned by season in one job, then mark each complete.

    Dynamic partition overwrite replaces only the written seasons' folders, so an
    unfinished earlier attempt of a season is replaced and other seasons stay.
    """
    seasons = sorted(set(int(s) for s in seasons))
    if not seasons:
        return
    rows = features.filter(F.col("season_year").isin(seasons))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("season_year").parquet(root))
    for s in seasons:
        ss.write_marker(spark, f"{root.rstrip('/')}/season_year={s}/{COMPLETE_MARKER}", "complete")


@dataclass
class FeatureBuild:
    features: DataFrame
    input_report: DataFrame
    output_report: DataFrame
    summary: DataFrame
    written: list[int]
    skipped: list[int]


def build_features(spark: SparkSession, plays: DataFrame, output: str | None = None,
                   seasons: Iterable[int] | None = None, strict: bool = False) -> FeatureBuild:
    """Plays → validated team-game features; write seasons missing from ``output``."""
    input_report = validate_plays(plays, strict=strict)
    features = team_game_features(plays, seasons).persist(StorageLevel.MEMORY_AND_DISK)
    output_report = validate_features(features, strict=strict)
    summary = table_info(features)
    written, skipped = [], []
    if output is not None:
        present = {int(r[0]) for r in features.select("season_year").distinct().collect()}
        done = {int(v) for v in completed_partitions(spark, output, "season_year") if v.lstrip("-").isdigit()}
        skipped = sorted(present & done)
        written = sorted(present - done)
        write_seasons(spark, features, output, written)
    return FeatureBuild(features, input_report, output_report, summary, written, skipped)


def plays_seasons(plays: DataFrame) -> list[int]:
    """Distinct seasons that have plays with a game id (a grouped aggregation, small output)."""
    rows = (derive_season(plays.filter(F.col("game_id").isNotNull()).select("game_id"))
            .select("season_year").distinct().collect())
    return sorted(int(r[0]) for r in rows if r[0] is not None)


def features_incremental(spark: SparkSession, plays: DataFrame, output: str,
                         seasons: Iterable[int] | None = None) -> DataFrame:
    """Write features only for requested seasons that are not complete in ``output``.

    One row per requested season that has plays: 'skipped' (complete, untouched)
    or 'written', with the season's row count in the output afterwards. A season
    is complete only once its marker exists, which is written after its rows.
    """
    available = set(plays_seasons(plays.filter(season_filter(seasons)) if seasons is not None else plays))
    wanted = sorted(available if seasons is None else available & {int(s) for s in seasons})
    done = {int(v) for v in completed_partitions(spark, output, "season_year") if v.lstrip("-").isdigit()}
    to_write = [s for s in wanted if s not in done]
    if to_write:
        write_seasons(spark, team_game_features(plays, to_write), output, to_write)
    rows_after = {}
    if wanted:
        stored = spark.read.parquet(output).filter(F.col("season_year").isin(wanted))
        rows_after = {int(r[0]): r[1] for r in stored.groupBy("season_year").count().collect()}
    report = [(s, "skipped" if s in done else "written", int(rows_after.get(s, 0))) for s in wanted]
    return spark.createDataFrame(report, "season_year int, action string, rows bigint")


def manifest_reason():
    """Why a manifest row is rejected: 'missing_url', 'bad_scheme' (not http:// or https://), else NULL."""
    return (F.when(F.col("url").isNull(), F.lit("missing_url"))
            .when(~(F.col("url").startswith("http://") | F.col("url").startswith("https://")),
                  F.lit("bad_scheme")))


@dataclass
class IngestResult:
    report: DataFrame
    failed: bool


def ingest_seasons(spark: SparkSession, manifest: DataFrame, landing: str,
                   open_url: Callable[[str], BinaryIO] = urlopen) -> IngestResult:
    """Check every manifest row, then land each accepted season's file once.

    Rows are taken in listed_at order (ties: season, url). If any row is rejected
    (NULL url or a scheme other than http/https) nothing lands: rejected rows say
    why and all others are 'blocked', and the run is marked failed. Otherwise the
    first listing of a target file lands it unless the landing folder already has
    it; later listings and present targets are 'skipped'. A landed season is an
    exact copy of the published file.
    """
    checked = (manifest.select("season", "url", "listed_at")
               .withColumn("target_file", F.concat(F.col("season"), F.lit("_pbp_data.parquet")))
               .withColumn("reason", manifest_reason())
               .orderBy("listed_at", "season", "url"))
    rows = checked.collect()  # the manifest holds one row per season listing
    any_rejected = any(r["reason"] is not None for r in rows)
    report, taken, wanted = [], set(), {}
    for r in rows:
        if any_rejected:
            status = "rejected" if r["reason"] is not None else "blocked"
        else:
            target = f"{landing.rstrip('/')}/{r['target_file']}"
            if r["target_file"] in taken or ss.path_exists(spark, target):
                status = "skipped"
            else:
                wanted[target] = r["url"]
                status = "landed"
            taken.add(r["target_file"])
        report.append((r["season"], r["url"], r["target_file"], status, r["reason"]))
    land_files(spark, wanted, open_url)
    out = spark.createDataFrame(report, "season string, url string, target_file string, status string, "
                                        "reason string")
    return IngestResult(out, any_rejected)


def features_from_season_files(spark: SparkSession, published: Mapping[int, str], landing: str, output: str,
                               years: Iterable[int] = range(2020, 2025),
                               open_url: Callable[[str], BinaryIO] = urlopen) -> DataFrame:
    """Team-game features of the chosen years, built from their published play files.

    ``published`` maps years to URLs. Files not yet in ``landing`` are copied
    there. The result is written as ``features_<first>-<last>`` in ``output``, with
    all years in the name if some between are left out, unless it exists. A year without a file is an error, and so are files with
    different columns.
    """
    years = sorted(set(years))
    absent = [y for y in years if y not in published]
    if absent:
        raise FileNotFoundError(f"no published play file for {absent}")
    targets = {f"{landing.rstrip('/')}/{y}_pbp_data.parquet": published[y] for y in years}
    land_files(spark, {t: url for t, url in targets.items() if not ss.path_exists(spark, t)}, open_url)
    plays = read_seasons(spark, f"{landing.rstrip('/')}/{{year}}_pbp_data.parquet", years, tag_col="file_year")
    named = years if len(years) <= years[-1] - years[0] else (years[0], years[-1])
    table = f"{output.rstrip('/')}/features_{'-'.join(map(str, named))}"
    write_if_absent(team_game_features(plays), table)
    return spark.read.parquet(table)
