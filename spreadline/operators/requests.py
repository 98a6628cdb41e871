"""Prediction requests: parse raw JSON bodies, validate them, and build placeholder features.

Bodies are parsed into Spark's VARIANT type, which keeps each field's JSON type,
so "absent", "JSON null" and "not a string" can be told apart without a Python
parser. Everything here is a stateless projection, so the same plan serves a
batch table and a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadline.functions.exprs import md5_bucket
from spreadline.presets import football as fb

REQUEST_FIELDS = ("home_team", "away_team", "game_id", "location", "spread")
REQUEST_STRUCT = "struct<home_team:string,away_team:string,game_id:string,location:string,spread:double>"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _json_type(v: Column, name: str) -> Column:
    """Variant type name of a field; NULL when absent or JSON null."""
    f = _field(v, name)
    return F.when(f.isNotNull() & ~F.is_variant_null(f), F.schema_of_variant(f))


def _is_number(t: Column) -> Column:
    return t.isin(*NUMERIC_TYPES) | t.startswith("DECIMAL")


def parse_requests(requests: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``valid``, ``reasons`` and ``input`` (the parsed five-field request) to each row.

    A body that is not one JSON object gets only 'malformed_json'. Otherwise the
    reasons are, in order: missing home or away team (absent, NULL or not a
    string), a present non-string game id or location, a spread that is neither
    a number nor decimal text, and a spread outside −50..50.
    """
    # A repeated field is valid JSON; the last one counts.
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = F.col(body_col)
    # The parser ignores what follows the first value. Inside brackets nothing may
    # follow, and a body can't close both kinds of brackets itself.
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    held = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}")))
    v = F.variant_get(listed, "$[0]", "variant")
    is_object = F.coalesce(held.isNotNull() & F.variant_get(listed, "$[1]", "variant").isNull()
                           & F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    t = {name: _json_type(v, name) for name in REQUEST_FIELDS}
    spread_text = F.try_variant_get(v, "$.spread", "string")
    spread_is_text = (t["spread"] == "STRING") & spread_text.rlike(DECIMAL_TEXT)
    spread_ok = _is_number(t["spread"]) | spread_is_text
    spread_value = F.when(spread_ok, F.try_variant_get(v, "$.spread", "double"))
    limit = F.lit(fb.SPREAD_LIMIT)
    reasons = F.array_compact(F.array(
        F.when((t["home_team"].isNull()) | (t["home_team"] != "STRING"), F.lit("home_team_missing")),
        F.when((t["away_team"].isNull()) | (t["away_team"] != "STRING"), F.lit("away_team_missing")),
        F.when(t["game_id"].isNotNull() & (t["game_id"] != "STRING"), F.lit("game_id_invalid")),
        F.when(t["location"].isNotNull() & (t["location"] != "STRING"), F.lit("location_invalid")),
        F.when(t["spread"].isNotNull() & ~spread_ok, F.lit("spread_invalid")),
        F.when(spread_value.isNotNull() & ((spread_value < -limit) | (spread_value > limit) | F.isnan(spread_value)),
               F.lit("spread_out_of_range")),
    ))
    reasons = F.when(is_object, reasons).otherwise(F.array(F.lit("malformed_json")))

    def text(name: str) -> Column:
        return F.when(t[name] == "STRING", F.try_variant_get(v, f"$.{name}", "string"))

    parsed = F.struct(text("home_team").alias("home_team"), text("away_team").alias("away_team"),
                      text("game_id").alias("game_id"), text("location").alias("location"),
                      spread_value.cast("double").alias("spread"))
    return (requests.withColumn("reasons", reasons.cast("array<string>"))
            .withColumn("valid", F.size("reasons") == 0)
            .withColumn("input", F.when(is_object, parsed).cast(REQUEST_STRUCT)))


def request_feature_columns(team: Column, year: int, is_home: float = 1.0,
                            team_ids: Column | None = None) -> dict[str, Column]:
    """The model's 25 placeholder features for one side of a request, as named double columns.

    ``season_year`` is the given year and a few weather and passing features take
    fixed values; ``posteam_id`` is ``team_ids`` where that is non-NULL (a fitted
    vocabulary lookup) and otherwise a stable MD5 bucket of the team code.
    """
    bucket = md5_bucket(team, fb.REQUEST_TEAM_BUCKETS).cast("double")
    team_id = F.coalesce(team_ids.cast("double"), bucket) if team_ids is not None else bucket
    values = {name: F.lit(0.0) for name in fb.MODEL_FEATURES}
    values.update({k: F.lit(float(v)) for k, v in fb.REQUEST_DEFAULTS.items()})
    values["season_year"] = F.lit(float(year))
    values["is_home"] = F.lit(float(is_home))
    values["posteam_id"] = team_id
    return {n: values[n].cast("double") for n in fb.MODEL_FEATURES}


def request_features(valid: DataFrame, year: int) -> DataFrame:
    """Placeholder features of the home side of each valid request."""
    cols = request_feature_columns(F.col("input.home_team"), year)
    return valid.select("request_id", "received_at", *[c.alias(n) for n, c in cols.items()])
