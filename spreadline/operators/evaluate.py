"""Error metrics of points predictions: row-level, paired per game, and per scored season.

Each metric set is one grouped aggregation. Per-game values come from a window
partitioned by game, whose partitions hold one game's few team rows, so there is
one shuffle by game and no join back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spreadline.functions.exprs import is_finite

SPLITS = ("train", "test")


def _r2(n: Column, sse: Column, sst: Column) -> Column:
    """1 − SSE/SST, NaN for one row, 1 or 0 for constant labels, NULL for no rows."""
    return (F.when(n == 0, F.lit(None).cast("double"))
            .when(n == 1, F.lit(float("nan")))
            .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
            .otherwise(F.lit(1.0) - F.try_divide(sse, sst)))


def _error_aggs(y: Column, p: Column, prefix: str = "") -> list[Column]:
    """n, mae, rmse, r2 over rows where both are finite."""
    fin = is_finite(y) & is_finite(p)
    e = F.when(fin, p.cast("double") - y.cast("double"))
    yf = F.when(fin, y.cast("double"))
    n = F.count_if(fin)
    sse = F.sum(e * e)
    sst = F.var_pop(yf) * n
    return [
        n.alias(f"{prefix}n"),
        F.avg(F.abs(e)).alias(f"{prefix}mae"),
        F.sqrt(F.avg(e * e)).alias(f"{prefix}rmse"),
        _r2(n, sse, sst).alias(f"{prefix}r2"),
    ]


def _with_groups(df: DataFrame, group_col: str, groups: Sequence[str] | None) -> DataFrame:
    """Left-join the aggregated rows onto the list of expected groups so empty groups still appear."""
    if groups is None:
        return df
    spark = df.sparkSession
    names = spark.createDataFrame([(g,) for g in groups], f"{group_col} string")
    return names.join(df, on=group_col, how="left")


def regression_metrics(df: DataFrame, label: str, pred: str, group_col: str = "split",
                       groups: Sequence[str] | None = SPLITS) -> DataFrame:
    """Per group: n, mae, rmse, r2 over finite (label, prediction) pairs."""
    agg = df.groupBy(group_col).agg(*_error_aggs(F.col(label), F.col(pred)))
    out = _with_groups(agg, group_col, groups)
    return out.select(group_col, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                      "mae", "rmse", "r2")


def pair_sides(df: DataFrame, pred: str, label: str, group_col: str = "split", game_col: str = "game_id",
               is_home_col: str = "is_home", order_col: str = "posteam") -> DataFrame:
    """One row per (group, game) with home and away prediction and label side by side.

    Each side takes the row with the least ``order_col`` among that side's rows,
    even when its values are NULL; games with any NULL of the four are dropped.
    """
    home_key = F.when(F.col(is_home_col) == 1, F.col(order_col))
    away_key = F.when(F.col(is_home_col) == 0, F.col(order_col))
    paired = df.groupBy(group_col, game_col).agg(
        F.min_by(F.col(pred).cast("double"), home_key).alias("home_pred"),
        F.min_by(F.col(pred).cast("double"), away_key).alias("away_pred"),
        F.min_by(F.col(label), home_key).alias("home_actual"),
        F.min_by(F.col(label), away_key).alias("away_actual"),
        F.count_if(F.col(is_home_col) == 1).alias("_h"),
        F.count_if(F.col(is_home_col) == 0).alias("_a"),
    )
    complete = ((F.col("_h") > 0) & (F.col("_a") > 0) & F.col("home_pred").isNotNull()
                & F.col("away_pred").isNotNull() & F.col("home_actual").isNotNull()
                & F.col("away_actual").isNotNull())
    return paired.filter(complete).select(
        group_col, game_col, "home_pred", "away_pred",
        F.col("home_actual").cast("int"), F.col("away_actual").cast("int"))


def spread_total_metrics(pairs: DataFrame, group_col: str = "split",
                         groups: Sequence[str] | None = SPLITS) -> DataFrame:
    """Per group: n_games and spread/total MAE and RMSE over paired games. NaN predictions give NaN."""
    se = (F.col("home_pred") - F.col("away_pred")) - (F.col("home_actual") - F.col("away_actual")).cast("double")
    te = (F.col("home_pred") + F.col("away_pred")) - (F.col("home_actual") + F.col("away_actual")).cast("double")
    agg = pairs.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n_games"),
        F.avg(F.abs(se)).alias("spread_mae"),
        F.sqrt(F.avg(se * se)).alias("spread_rmse"),
        F.avg(F.abs(te)).alias("total_mae"),
        F.sqrt(F.avg(te * te)).alias("total_rmse"),
    )
    out = _with_groups(agg, group_col, groups)
    return out.select(group_col, F.coalesce(F.col("n_games"), F.lit(0)).cast("bigint").alias("n_games"),
                      "spread_mae", F.col("spread_mae").alias("spread_abs_mae"), "spread_rmse",
                      "total_mae", "total_rmse")


def evaluate_splits(df: DataFrame, pred: str, label: str, group_col: str = "split",
                    groups: Sequence[str] | None = SPLITS) -> DataFrame:
    """All eight metrics per split: row-level on finite pairs, game-level on complete games."""
    rows = regression_metrics(df, label, pred, group_col, groups).withColumnRenamed("n", "n_rows")
    games = spread_total_metrics(pair_sides(df, pred, label, group_col), group_col, groups)
    return rows.join(games, on=group_col, how="full").select(
        group_col, "n_rows", "mae", "rmse", "r2", "n_games", "spread_mae", "spread_abs_mae", "spread_rmse",
        "total_mae", "total_rmse")


def metric_rows(wide: DataFrame, group_col: str = "split",
                metrics: Sequence[str] = ("mae", "rmse", "r2", "spread_mae", "spread_abs_mae", "spread_rmse",
                                          "total_mae", "total_rmse")) -> DataFrame:
    """(split, metric, value) long form of an ``evaluate_splits`` result."""
    return (wide.select(group_col, *[F.col(m).cast("double") for m in metrics])
            .unpivot([group_col], list(metrics), "metric", "value"))


def game_spreads(df: DataFrame, pred: str = "predicted_points", game_col: str = "game_id",
                 is_home_col: str = "is_home", order_col: str = "posteam") -> DataFrame:
    """Attach each game's predicted and actual spread and total to every team row of the game.

    Adds pred_home, pred_away, game_home_score, game_away_score, predicted_spread,
    actual_spread, actual_total and prediction_error; a one-sided game keeps its
    rows with a NULL predicted spread.
    """
    g = Window.partitionBy(game_col)
    home_key = F.when(F.col(is_home_col) == 1, F.col(order_col))
    away_key = F.when(F.col(is_home_col) == 0, F.col(order_col))
    out = (df.withColumn("pred_home", F.min_by(F.col(pred).cast("double"), home_key).over(g))
           .withColumn("pred_away", F.min_by(F.col(pred).cast("double"), away_key).over(g))
           .withColumn("game_home_score", F.max("final_home_score").over(g))
           .withColumn("game_away_score", F.max("final_away_score").over(g)))
    return (out.withColumn("predicted_spread", F.col("pred_home") - F.col("pred_away"))
            .withColumn("actual_spread", (F.col("game_home_score") - F.col("game_away_score")).cast("int"))
            .withColumn("actual_total", (F.col("game_home_score") + F.col("game_away_score")).cast("int"))
            .withColumn("prediction_error", F.col("predicted_spread") - F.col("actual_spread").cast("double")))


def inference_metrics(spreads: DataFrame, game_col: str = "game_id", order_col: str = "posteam") -> DataFrame:
    """One row: spread metrics over team rows, total metrics over complete games counted once.

    Every row of a game carries the same game values, so the game-level metrics
    read one marked row per game (a window over the game's few rows) and both
    sets come out of a single aggregation.
    """
    ps, ac = F.col("predicted_spread"), F.col("actual_spread")
    first = F.row_number().over(Window.partitionBy(game_col).orderBy(order_col)) == 1
    marked = spreads.withColumn("_game_row", first)
    fin = (F.col("_game_row") & is_finite("pred_home") & is_finite("pred_away") & is_finite("actual_total"))
    te = F.when(fin, F.col("pred_home") + F.col("pred_away") - F.col("actual_total").cast("double"))
    out = marked.agg(*_error_aggs(ac, ps), F.count_if(fin).alias("n_games"),
                     F.sqrt(F.avg(te * te)).alias("total_rmse"), F.avg(F.abs(te)).alias("total_mae"))
    return out.select(
        F.col("n").cast("bigint").alias("n_rows"), "rmse", "mae", "r2",
        F.col("rmse").alias("spread_rmse"), F.col("mae").alias("spread_mae"),
        F.col("n_games").cast("bigint"), "total_rmse", "total_mae")


def inference_metrics_reference_total(spreads: DataFrame, home_score_col: str = "final_home_score") -> DataFrame:
    """Spread metrics as ``inference_metrics``; totals per team row as the row's home score + predicted spread."""
    ps, ac = F.col("predicted_spread"), F.col("actual_spread")
    pt = F.col(home_score_col).cast("double") + ps
    at = F.col("actual_total").cast("double")
    fin = is_finite(pt) & is_finite(at)
    te = F.when(fin, pt - at)
    out = spreads.agg(*_error_aggs(ac, ps), F.count_if(fin).alias("n_total_rows"),
                      F.sqrt(F.avg(te * te)).alias("total_rmse"), F.avg(F.abs(te)).alias("total_mae"))
    return out.select(
        F.col("n").cast("bigint").alias("n_rows"), "rmse", "mae", "r2",
        F.col("rmse").alias("spread_rmse"), F.col("mae").alias("spread_mae"),
        F.col("n_total_rows").cast("bigint"), "total_rmse", "total_mae")
