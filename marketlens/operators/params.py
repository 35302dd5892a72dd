"""Per-token settings: label move, probability threshold and risk fractions.

``token_params`` is a dimension table with one row per listed token.  Its joins carry no
broadcast hint: Spark broadcasts it when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (AQE re-checks at run time) and shuffles
otherwise.  Tokens without a row take the defaults and have no risk fractions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens import config

SETTING_COLUMNS = ("label_move", "min_probability", "take_profit", "stop_loss")


def with_settings(df: DataFrame, params: DataFrame, token: str = "token") -> DataFrame:
    """Attach ``listed`` and the four settings, with defaults for unlisted tokens."""
    p = params.select(F.col("token").alias(token), F.lit(True).alias("listed"),
                      *[F.col(c).alias(f"_p_{c}") for c in SETTING_COLUMNS])
    j = df.join(p, token, "left")
    return j.select(
        *[F.col(c) for c in df.columns],
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("_p_label_move", F.lit(config.DEFAULT_LABEL_MOVE)).alias("label_move"),
        F.coalesce("_p_min_probability", F.lit(config.DEFAULT_MIN_PROBABILITY)).alias("min_probability"),
        F.col("_p_take_profit").alias("take_profit"),
        F.col("_p_stop_loss").alias("stop_loss"),
    )


def token_settings(tokens: DataFrame, params: DataFrame) -> DataFrame:
    """One row per distinct token with its settings and whether it is listed."""
    distinct = tokens.select("token").filter(F.col("token").isNotNull()).distinct()
    return with_settings(distinct, params).select("token", "listed", *SETTING_COLUMNS)
