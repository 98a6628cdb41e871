"""Row-level reshaping of the team-game table: labels, indicators, splits and alignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spreadline.functions.exprs import exact_flag
from spreadline.functions.repeats import with_repeat_mark
from spreadline.functions.selection import with_global_position
from spreadline.presets import football as fb


def indicator_flags(df: DataFrame, home_col: str = "home_away_flag", surface_col: str = "surface",
                    home_value: str = fb.HOME_FLAG_VALUE, turf_value: str = fb.TURF_VALUE) -> DataFrame:
    """Add ``is_home`` and ``is_turf`` (tinyint, exact text match, NULL stays NULL).

    An existing ``is_home`` column is cast instead; having neither source is an error.
    """
    if home_col in df.columns:
        df = df.withColumn("is_home", exact_flag(home_col, home_value))
    elif "is_home" in df.columns:
        df = df.withColumn("is_home", F.col("is_home").cast("tinyint"))
    else:
        raise ValueError(f"neither {home_col!r} nor 'is_home' is present")
    if surface_col in df.columns:
        df = df.withColumn("is_turf", exact_flag(surface_col, turf_value))
    return df


def points_target(df: DataFrame, is_home_col: str = "is_home", out: str = fb.LABEL,
                  home_score: str = "final_home_score", away_score: str = "final_away_score") -> DataFrame:
    """Points scored by the row's team: home score when the flag is 1, else (0 or NULL) the away score."""
    if is_home_col not in df.columns:
        raise ValueError(f"column {is_home_col!r} is required")
    return df.withColumn(out, F.when(F.col(is_home_col) == 1, F.col(home_score)).otherwise(F.col(away_score)))


def drop_leakage(df: DataFrame, columns: Sequence[str] = fb.SCORE_COLUMNS) -> DataFrame:
    """Drop whichever score columns exist."""
    return df.drop(*[c for c in columns if c in df.columns])


def training_frame(features: DataFrame) -> DataFrame:
    """Indicators, the points label, and the leaking score columns removed."""
    df = indicator_flags(features)
    df = points_target(df)
    keep = [c for c in df.columns
            if c not in ("home_away_flag", "surface", "is_home", "is_turf", fb.LABEL) and c not in fb.SCORE_COLUMNS]
    return df.select(*keep, "is_home", "is_turf", F.col(fb.LABEL).cast("int"))


def current_records(records: DataFrame, keys: Sequence[str], delivered: str) -> DataFrame:
    """One record per key: the one delivered last, with all its columns.

    Of records delivered at the same time, the first in column order stays: NULL
    before all values, NaN after them. Records that are alone with their key
    stay where they are; only the others are moved to be compared.
    """
    marked = with_repeat_mark(records, [F.col(k) for k in keys], "_again")
    age = F.expr(f"timestamp_ntz'9999-01-01 00:00:00' - {delivered}")
    least = F.min(F.struct(age.alias("_age"), F.struct(*records.columns).alias("_record")))
    latest = marked.where("_again").groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(least.alias("_least")).select("_least._record.*")
    return marked.where("not _again").drop("_again").unionByName(latest)


def season_form(frame: DataFrame, kickoffs: DataFrame, measures: Sequence[str] = (*fb.MEAN_MEASURES, fb.LABEL)) -> DataFrame:
    """Means of measures over a team's earlier games of the season, as known before kickoff.

    Games that start together don't count for each other. A team's first game
    has ``prior_games`` 0 and NULL forms. A window holds one team's season.
    """
    season = Window.partitionBy("season_year", "posteam")
    earlier = season.orderBy("_turn").rangeBetween(Window.unboundedPreceding, -1)
    rows = frame.join(kickoffs, "game_id").withColumn("_turn", F.dense_rank().over(season.orderBy("kickoff")))
    return rows.select("season_year", "game_id", "posteam", "kickoff", F.count("*").over(earlier).alias("prior_games"),
                       *[F.avg(m).over(earlier).alias(f"form_{m}") for m in measures])


def time_split(df: DataFrame, season_col: str = fb.SEASON_COL,
               cutoff: int = fb.CUTOFF_SEASON) -> tuple[DataFrame, DataFrame]:
    """Train = seasons before the cutoff, test = the cutoff season. Later and NULL seasons go nowhere."""
    if season_col not in df.columns:
        raise ValueError(f"column {season_col!r} is required")
    return df.filter(F.col(season_col) < cutoff), df.filter(F.col(season_col) == cutoff)


def tag_splits(df: DataFrame, season_col: str = fb.SEASON_COL, cutoff: int = fb.CUTOFF_SEASON) -> DataFrame:
    """One frame holding both splits with a ``split`` column; rows of other seasons are dropped."""
    split = (F.when(F.col(season_col) < cutoff, F.lit("train"))
             .when(F.col(season_col) == cutoff, F.lit("test")))
    return df.withColumn("split", split).filter(F.col("split").isNotNull())


def split_summary(df: DataFrame, season_col: str = fb.SEASON_COL, cutoff: int = fb.CUTOFF_SEASON) -> DataFrame:
    """Per split: rows, ascending distinct seasons, and the training share. An empty side is an error."""
    tagged = tag_splits(df, season_col, cutoff)
    per = (tagged.groupBy("split")
           .agg(F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_set(season_col)).alias("seasons")))
    rows = per.collect()
    sizes = {r["split"]: r["rows"] for r in rows}
    for side in ("train", "test"):
        if not sizes.get(side):
            raise ValueError(f"the {side} split is empty at cutoff {cutoff}")
    frac = sizes["train"] / (sizes["train"] + sizes["test"])
    return per.select(F.col("split"), F.col("rows").cast("bigint"),
                      F.col("seasons").cast("array<int>"), F.lit(frac).cast("double").alias("train_fraction"))


def tuning_holdout(train: DataFrame, share: float = fb.HOLDOUT_SHARE,
                   order_cols: Sequence[str] = fb.FEATURE_KEYS, game_col: str = "game_id") -> DataFrame:
    """Label each training row 'fit' or 'validate', cutting in (season, game, team) order between games.

    With b = floor(share·n), the game that holds row b + 1 and all later games are
    'validate'. Only the keys are sorted, to find that game.
    """
    boundary = int(share * train.count())
    games = [order_cols[0], game_col]
    at = with_global_position(train.select(*order_cols), list(order_cols), "_pos").where(F.col("_pos") == boundary).first()
    fits = F.struct(*games) < F.struct(*[F.lit(at[c]) for c in games]) if at else F.lit(True)
    return train.withColumn("part", F.when(fits, "fit").otherwise("validate"))


def numeric_feature_columns(df: DataFrame, target: str, exclude: Sequence[str] = fb.SCORE_COLUMNS) -> list[str]:
    """Numeric and Boolean columns in table order, the target and score columns left out."""
    if target not in df.columns:
        raise ValueError(f"target column {target!r} is missing")
    numeric = ("tinyint", "smallint", "int", "bigint", "float", "double", "boolean")
    cols = [f.name for f in df.schema.fields
            if f.name != target and f.name not in exclude
            and (f.dataType.simpleString() in numeric or f.dataType.simpleString().startswith("decimal"))]
    if not cols:
        raise ValueError("no numeric feature columns")
    return cols


def align_features(df: DataFrame, expected: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Exactly the expected columns in order: present ones read as double, absent ones 0, NULL/NaN → 0.

    Under ANSI mode a present value that cannot be read as a number fails the job.
    """
    cols = []
    for name in expected:
        if name in df.columns:
            x = F.col(name).cast("double")
            cols.append(F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x).alias(name))
        else:
            cols.append(F.lit(0.0).alias(name))
    return df.select(*[F.col(k) for k in keep], *cols)
