"""Roll raw plays up to one row per (season, game, team in possession).

The 22 measures run in a single ``groupBy().agg()``: Spark computes partial
aggregates on the map side and shuffles only one partial row per group and
map partition, so the exchange is bounded by the number of team-games, not plays.
Groups are (season, game, team), so a team that has the ball in a large share of
all plays still spreads over many small groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadline.functions.exprs import safe_ratio, zero_sum
from spreadline.presets import football as fb


def derive_season(df: DataFrame, id_col: str = "game_id", out: str = "season_year") -> DataFrame:
    """``season_year`` = first ``_``-separated token of the game id as int.

    Under ANSI mode a non-integer token fails the job, as the contract requires.
    """
    token = F.split_part(F.col(id_col), F.lit("_"), F.lit(1))
    return df.withColumn(out, token.cast("int"))


def season_filter(seasons: Iterable[int] | None, id_col: str = "game_id") -> Column | None:
    """A game-id prefix predicate for the requested seasons.

    It is written on the stored column so Parquet can push it down
    (``StringStartsWith``) and skip row groups of other seasons.
    """
    if seasons is None:
        return None
    preds = [F.col(id_col).startswith(f"{int(s)}_") for s in seasons]
    if not preds:
        return F.lit(False)
    out = preds[0]
    for p in preds[1:]:
        out = out | p
    return out


def drop_null_keys(df: DataFrame, keys: Sequence[str] = ("game_id", "posteam")) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond)


def _first_by_order(value: str, order_cols: Sequence[str]) -> Column:
    """Value of the row with the least order key, NULL included.

    Rows tied on the whole order key are broken by the value itself, NULL first,
    so the result never depends on which copy a task happens to see first.
    """
    order = F.struct(*[F.col(c) for c in order_cols], F.col(value).alias("_v"))
    return F.min_by(F.col(value), order)


def team_game_measures(order_cols: Sequence[str] = fb.PLAY_ORDER) -> list[Column]:
    """The 22 measures of a team-game row, in output order."""
    def cond_mean(flag: str, value: str) -> Column:
        return F.avg(F.when(F.col(flag) == 1, F.col(value)))

    conversions = zero_sum("third_down_converted") + zero_sum("fourth_down_converted")
    attempts = conversions + zero_sum("third_down_failed") + zero_sum("fourth_down_failed")
    return [
        F.avg("epa").alias("avg_epa"),
        F.avg("success").alias("success_rate"),
        F.avg("drive_ended_with_score").alias("pct_drives_scored"),
        F.avg("drive_yards_penalized").alias("avg_drive_yards_penalized"),
        zero_sum("epa").alias("total_epa"),
        zero_sum("penalty_yards").alias("penalty_yards_total"),
        _first_by_order("posteam_type", order_cols).alias("home_away_flag"),
        _first_by_order("roof", order_cols).alias("roof_type"),
        _first_by_order("surface", order_cols).alias("surface"),
        F.max("home_score").alias("final_home_score"),
        F.max("away_score").alias("final_away_score"),
        F.max("temp").alias("temp"),
        F.max("wind").alias("wind"),
        cond_mean("pass_attempt", "epa").alias("pass_epa_mean"),
        cond_mean("pass_attempt", "passing_yards").alias("pass_yards_avg"),
        cond_mean("pass_attempt", "complete_pass").alias("comp_pct"),
        cond_mean("rush_attempt", "epa").alias("rush_epa_mean"),
        cond_mean("rush_attempt", "rushing_yards").alias("rush_yards_avg"),
        F.avg(F.when(F.col("yardline_100") <= 20, F.col("touchdown"))).alias("td_rate_in_redzone"),
        F.avg((F.col("yards_gained") > 15).cast("double")).alias("pct_plays_over_15yds"),
        zero_sum(F.col("interception") + F.col("fumble_lost")).alias("turnover_count"),
        safe_ratio(conversions, attempts, 0.0).alias("third_down_success_rate"),
    ]


def team_game_features(
    plays: DataFrame,
    seasons: Iterable[int] | None = None,
    keys: Sequence[str] = fb.FEATURE_KEYS,
    order_cols: Sequence[str] = fb.PLAY_ORDER,
) -> DataFrame:
    """Plays -> one row per (season_year, game_id, posteam) with the 22 measures.

    Every stored row counts (repeats and corrections included). The "first"
    measures take the value of the least (play_id, ingested_at) row, because a
    positional first is meaningless after a shuffle.
    """
    df = plays
    pred = season_filter(seasons)
    if pred is not None:
        df = df.filter(pred)
    df = derive_season(df)
    if seasons is not None:
        df = df.filter(F.col("season_year").isin([int(s) for s in seasons]))
    df = drop_null_keys(df)
    out = df.groupBy(*keys).agg(*team_game_measures(order_cols))
    return out.select(*[F.col(c).cast(t).alias(c) for c, t in fb.FEATURE_COLUMNS.items()])
