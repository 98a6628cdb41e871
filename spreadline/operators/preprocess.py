"""Train-fitted preprocessing as saveable ``pyspark.ml`` stages.

Every statistic (clipping bounds, team ids, roof categories)
is learned from training rows only and stored in the fitted stage's params, so
a saved pipeline applies the same transformation at scoring time. Fitting runs
distributed aggregations; only the small fitted state reaches the driver. Team
ids are a table, saved beside the stage and joined to the rows.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadline.functions.exprs import clip
from spreadline.functions.selection import Target, approx_positions, key_stats, nearest_rank, select_positions, with_global_position
from spreadline.operators.frames import indicator_flags, points_target
from spreadline.presets import football as fb


def _check_quantiles(lower: float, upper: float) -> None:
    if not (0.0 <= lower < upper <= 1.0):
        raise ValueError(f"need 0 <= lower < upper <= 1, got lower={lower}, upper={upper}")


def _long_form(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(key, value) rows of the listed columns, values as double; NULLs are dropped."""
    return (df.select(*[F.col(c).cast("double").alias(c) for c in columns])
            .unpivot([], list(columns), "key", "value")
            .filter(F.col("value").isNotNull()))


def fit_winsor_bounds(train: DataFrame, columns: Sequence[str] = fb.WINSOR_COLUMNS,
                      lower: float = fb.WINSOR_LOWER, upper: float = fb.WINSOR_UPPER,
                      rank_tolerance: float | None = None) -> dict[str, tuple[float | None, float | None]]:
    """Lower and upper bound per present column: the value at position floor((n − 1)·q + 0.5).

    Exact by default; with ``rank_tolerance`` the position may be off by at most
    that share of n, which lets very large columns use one approximate pass.
    """
    _check_quantiles(lower, upper)
    cols = [c for c in columns if c in train.columns]
    if not cols:
        return {}
    long = _long_form(train, cols)
    stats = key_stats(long)
    targets, tid = [], 0
    index = {}
    for c in cols:
        n = stats.get(c, {"n": 0})["n"]
        for side, q in (("lo", lower), ("hi", upper)):
            index[(c, side)] = tid
            targets.append(Target(tid, c, nearest_rank(n, q) if n else 0))
            tid += 1
    if rank_tolerance is None:
        found = select_positions(long, targets, stats=stats)
    else:
        found = approx_positions(long, targets, rank_tolerance, stats=stats)
    return {c: (found.get(index[(c, "lo")]), found.get(index[(c, "hi")])) for c in cols}


def bounds_frame(spark, bounds: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    return spark.createDataFrame([(c, lo, hi) for c, (lo, hi) in bounds.items()],
                                 "column string, lower_bound double, upper_bound double")


class _JsonParams(Params):
    state = Param(Params._dummy(), "state", "fitted state as JSON", typeConverter=TypeConverters.toString)

    def _state(self):
        return json.loads(self.getOrDefault(self.state))


class WinsorizerModel(Model, _JsonParams, DefaultParamsReadable, DefaultParamsWritable):
    """Clips each fitted column to its bounds; NULL and NaN pass, a NULL bound clips nothing."""

    @keyword_only
    def __init__(self, state: str = "{}"):
        super().__init__()
        self._set(state=state)

    def bounds(self) -> dict[str, tuple[float | None, float | None]]:
        return {c: tuple(v) for c, v in self._state().items()}

    def _transform(self, df: DataFrame) -> DataFrame:
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        clipped = {c: clip(c, lo, hi, types[c]) for c, (lo, hi) in self.bounds().items() if c in df.columns}
        return df.withColumns(clipped) if clipped else df


class Winsorizer(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits clipping bounds at the lower and upper quantiles of training rows."""

    columns = Param(Params._dummy(), "columns", "columns to clip", typeConverter=TypeConverters.toListString)
    lower = Param(Params._dummy(), "lower", "lower quantile", typeConverter=TypeConverters.toFloat)
    upper = Param(Params._dummy(), "upper", "upper quantile", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, columns: Sequence[str] = fb.WINSOR_COLUMNS, lower: float = fb.WINSOR_LOWER,
                 upper: float = fb.WINSOR_UPPER):
        super().__init__()
        _check_quantiles(lower, upper)
        self._set(columns=list(columns), lower=lower, upper=upper)

    def _fit(self, df: DataFrame) -> WinsorizerModel:
        bounds = fit_winsor_bounds(df, self.getOrDefault(self.columns), self.getOrDefault(self.lower),
                                   self.getOrDefault(self.upper))
        return WinsorizerModel(state=json.dumps({c: [lo, hi] for c, (lo, hi) in bounds.items()}))


def sorted_vocabulary(df: DataFrame, column: str) -> DataFrame:
    """(value, id): the distinct non-NULL values, numbered from 0 in code-point order."""
    values = df.select(F.col(column).alias("value")).where("value is not null").distinct()
    return with_global_position(values, ["value"], "id")


def vocabulary_lookup(df: DataFrame, column: str, vocabulary: DataFrame, out: str, missing: int | None) -> DataFrame:
    """Add each value's id in ``vocabulary``; ``missing`` when unseen or NULL."""
    ids = vocabulary.select(F.col("value").alias("_value"), F.col("id").alias("_id"))
    return df.join(ids, F.col(column) == F.col("_value"), "left").withColumn(
        out, F.coalesce("_id", F.lit(missing).cast("bigint"))).drop("_value", "_id")


class _VocabularyWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.vocabulary().write.parquet(f"{path}/vocabulary")


class _VocabularyReader(DefaultParamsReader):
    def load(self, path: str) -> TeamIndexerModel:
        model = super().load(path)
        model._vocabulary = self.sparkSession.read.parquet(f"{path}/vocabulary")
        return model


class TeamIndexerModel(Model, MLWritable, MLReadable):
    """Adds ``posteam_id``: the team's rank among training teams, −1 when unseen."""

    def __init__(self, vocabulary: DataFrame | None = None):
        super().__init__()
        self._vocabulary = vocabulary

    def vocabulary(self) -> DataFrame:
        return self._vocabulary

    def write(self) -> DefaultParamsWriter:
        return _VocabularyWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _VocabularyReader(cls)

    def _transform(self, df: DataFrame) -> DataFrame:
        return vocabulary_lookup(df, "posteam", self._vocabulary, "posteam_id", -1)


class TeamIndexer(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    def _fit(self, df: DataFrame) -> TeamIndexerModel:
        return TeamIndexerModel(sorted_vocabulary(df, "posteam"))


class RoofEncoderModel(Model, _JsonParams, DefaultParamsReadable, DefaultParamsWritable):
    """One 0/1 int column ``roof_type_{value}`` per training category; NULL or unseen gives zeros."""

    @keyword_only
    def __init__(self, state: str = "[]"):
        super().__init__()
        self._set(state=state)

    def categories(self) -> list[str]:
        return self._state()

    def _transform(self, df: DataFrame) -> DataFrame:
        dummies = {f"roof_type_{v}": F.when(F.col("roof_type") == F.lit(v), F.lit(1)).otherwise(F.lit(0))
                   for v in self.categories()}
        out = df.withColumns(dummies) if dummies else df
        return out.drop("roof_type")


class RoofEncoder(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    def _fit(self, df: DataFrame) -> RoofEncoderModel:
        # Each category becomes a column, so the driver needs their names.
        found = df.select("roof_type").where("roof_type is not null").distinct().collect()
        return RoofEncoderModel(state=json.dumps(sorted(r[0] for r in found)))


class TrainingFrame(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``is_home``/``is_turf`` and, when the scores are present, the points label."""

    def _transform(self, df: DataFrame) -> DataFrame:
        df = indicator_flags(df)
        if "final_home_score" in df.columns and "final_away_score" in df.columns:
            df = points_target(df).withColumn(fb.LABEL, F.col(fb.LABEL).cast("int"))
        return df


class FeatureSelector(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Keeps key columns, the label if present, and the listed features as double (absent ones 0)."""

    features = Param(Params._dummy(), "features", "feature names", typeConverter=TypeConverters.toListString)
    passthrough = Param(Params._dummy(), "passthrough", "columns kept as they are",
                        typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, features: Sequence[str] = fb.MODEL_FEATURES,
                 passthrough: Sequence[str] = ("split", "game_id", "posteam", fb.LABEL)):
        super().__init__()
        self._set(features=list(features), passthrough=list(passthrough))

    def _transform(self, df: DataFrame) -> DataFrame:
        feats = self.getOrDefault(self.features)
        keep = [c for c in self.getOrDefault(self.passthrough) if c in df.columns]
        cols = [F.col(c) for c in keep if c not in feats]
        for name in feats:
            cols.append((F.col(name).cast("double") if name in df.columns else F.lit(0.0)).alias(name))
        return df.select(*cols)


CATEGORY_COLUMNS = (("team", "posteam"), ("roof_type", "roof_type"))


def unseen_categories(train: DataFrame, test: DataFrame,
                      columns: Sequence[tuple[str, str]] = CATEGORY_COLUMNS) -> DataFrame:
    """Distinct non-NULL test values absent from train, with the number of test rows holding each.

    An anti-join on the value: both sides are distinct values, so the shuffle is
    bounded by category counts, not rows.
    """
    out = None
    for kind, column in columns:
        test_counts = (test.filter(F.col(column).isNotNull()).groupBy(column)
                       .agg(F.count(F.lit(1)).alias("rows")))
        seen = train.select(column).filter(F.col(column).isNotNull()).distinct()
        part = (test_counts.join(seen, on=column, how="left_anti")
                .select(F.lit(kind).alias("kind"), F.col(column).cast("string").alias("value"),
                        F.col("rows").cast("bigint")))
        out = part if out is None else out.unionByName(part)
    return out
