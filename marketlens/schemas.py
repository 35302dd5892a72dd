"""Declared schemas of the stored and landed tables."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
_NTZ, _TS = T.TimestampNTZType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TICKS = _struct(("tick_id", _L), ("ticker", _S), ("ts", _NTZ), ("price", _D), ("size", _D),
                ("received_at", _TS))
BAR_HISTORY = _struct(("token", _S), ("ts", _NTZ), ("open", _D), ("high", _D), ("low", _D),
                      ("close", _D), ("volume", _D), ("load_id", _L))
BAR_EXPORTS = _struct(("file_name", _S), ("exported_at", _NTZ), ("line_no", _I), ("header", _S),
                      ("c1", _S), ("c2", _S), ("c3", _S), ("c4", _S), ("c5", _S), ("c6", _S))
TOKEN_PARAMS = _struct(("token", _S), ("ticker", _S), ("label_move", _D), ("min_probability", _D),
                       ("take_profit", _D), ("stop_loss", _D))
ARTICLE_RESPONSES = _struct(("response_id", _L), ("fetched_at", _NTZ), ("lang", _S), ("body", _S))
NEWS_LOG = _struct(("id", _L), ("source_name", _S), ("title", _S), ("description", _S), ("url", _S),
                   ("published_at", _NTZ), ("sentiment", _S), ("created_at", _NTZ))
SIGNAL_LOG = _struct(("id", _L), ("token", _S), ("price", _D), ("probability", _D),
                     ("signal_status", _S), ("take_profit", _D), ("stop_loss", _D),
                     ("created_at", _NTZ))
ALERT_OUTBOX = _struct(("kind", _S), ("alert_key", _S), ("text", _S), ("parse_mode", _S),
                       ("created_at", _NTZ))
LEXICON = _struct(("word", _S), ("valence", _D))

BARS = _struct(("token", _S), ("ts", _NTZ), ("open", _D), ("high", _D), ("low", _D), ("close", _D),
               ("volume", _D))

# The part of a search response body the news jobs read.
ARTICLE_BODY = T.StructType([
    T.StructField("status", _S),
    T.StructField("articles", T.ArrayType(T.StructType([
        T.StructField("source", T.StructType([T.StructField("name", _S)])),
        T.StructField("title", _S),
        T.StructField("description", _S),
        T.StructField("url", _S),
        T.StructField("publishedAt", _S),
    ]))),
])

TABLES = {
    "ticks": TICKS,
    "bar_history": BAR_HISTORY,
    "bar_exports": BAR_EXPORTS,
    "token_params": TOKEN_PARAMS,
    "article_responses": ARTICLE_RESPONSES,
    "news_log": NEWS_LOG,
    "signal_log": SIGNAL_LOG,
    "alert_outbox": ALERT_OUTBOX,
    "lexicon": LEXICON,
}
