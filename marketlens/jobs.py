"""Runnable jobs, one per query: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the stored tables as ``{name}.parquet``.  Jobs that write (stores,
quarantine tables, models, logs, outboxes) write into a new folder under the shared
``spark.checkpoint.dir`` of the session, so reruns never touch earlier outputs and a
lost executor can always recompute from stored inputs.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import config
from marketlens.functions.parsing import parse_published, token_of
from marketlens.functions.text import article_text
from marketlens.operators import alerts as AL
from marketlens.operators import bars as BR
from marketlens.operators import gaps as GP
from marketlens.operators import leaders as LD
from marketlens.operators import models as M
from marketlens.operators import news as NW
from marketlens.operators import outcomes as OC
from marketlens.operators import sentiment as SE
from marketlens.operators import signals as SG
from marketlens.operators import trades as TR
from marketlens.operators import views as VW
from marketlens.operators.params import token_settings as _token_settings
from marketlens.plans import backtest as BT
from marketlens.plans import features as FT
from marketlens.plans import hourly_store as HS
from marketlens.plans import modeling as MD
from marketlens.plans import news_ingest as NI
from marketlens.plans import scan as SC
from marketlens.plans import sync as SY
from marketlens.session import ensure_checkpoint_dir, materialize, new_workspace, written
from marketlens.sources import sinks
from marketlens.sources.articles import article_parse_rejects as _article_parse_rejects
from marketlens.sources.articles import parse_article_responses as _parse_articles
from marketlens.sources.bar_exports import bar_export_rejects as _bar_export_rejects
from marketlens.sources.bar_exports import read_bar_exports as _read_bar_exports
from marketlens.sources.bar_exports import usable_export_bars
from marketlens.sources.bar_files import read_bar_files
from marketlens.sources.tables import Tables

AS_OF = config.RUN_AS_OF


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# ---------------------------------------------------------------- bar store

def read_bar_exports(spark, tables_dir):
    """Typed hourly bars from landed CSV export lines, each read by its own header."""
    return _read_bar_exports(_t(spark, tables_dir).bar_exports)


def bar_export_rejects(spark, tables_dir):
    """Export lines whose time or close cannot be parsed, written to a quarantine table."""
    ws = new_workspace(spark, "bar_export_rejects")
    path = sinks.write_version(_bar_export_rejects(_t(spark, tables_dir).bar_exports),
                               os.path.join(ws, "bar_export_rejects"))
    return spark.read.parquet(path)


def clean_bars(spark, tables_dir):
    """One clean bar per token and time from the stored history."""
    return BR.clean_bars(_t(spark, tables_dir).bar_history)


def bar_freshness(spark, tables_dir):
    """Missing, stale or current per known token at the run time."""
    tb = _t(spark, tables_dir)
    tokens = BR.known_tokens(tb.token_params, tb.bar_history, tb.bar_exports)
    return BR.bar_freshness(tb.bar_history, tokens, AS_OF)


def upsert_bars(spark, tables_dir):
    """Stored bars merged with every parsed export bar; the later arrival wins."""
    tb = _t(spark, tables_dir)
    return BR.upsert_bars(tb.bar_history, usable_export_bars(tb.bar_exports))


def sync_bar_store(spark, tables_dir):
    """Bootstrap, refresh or keep each token; writes the quarantine and the store."""
    tb = _t(spark, tables_dir)
    ws = new_workspace(spark, "sync_bar_store")
    out = SY.run_sync(tb.bar_history, tb.bar_exports, tb.token_params, ws, AS_OF)
    return SY.stored_bars(spark, out["store"]).select(*BR.BAR_COLUMNS)


def hourly_bar_store(spark, tables_dir):
    """One proper bar per token and hour, written as a new store version."""
    tb = _t(spark, tables_dir)
    root = os.path.join(new_workspace(spark, "hourly_bar_store"), "bars")
    return spark.read.parquet(sinks.write_version(HS.hourly_bars(tb.bar_history, tb.ticks), root))


def refetch_plan(spark, tables_dir):
    """Stretches of missing hours to request again, and whether the weekly refresh covers them."""
    tb = _t(spark, tables_dir)
    missing = GP.missing_stretches(HS.hourly_bars(tb.bar_history, tb.ticks), AS_OF - dt.timedelta(hours=1))
    refresh = F.lit(AS_OF - dt.timedelta(days=config.REFRESH_DAYS)).cast("timestamp_ntz")
    return missing.withColumn("by_refresh", F.col("first_hour") >= refresh)


def choose_anchor(spark, tables_dir):
    """Tokens ranked by how well their volatility announces the others' moves."""
    tb = _t(spark, tables_dir)
    return LD.rank_anchors(HS.hourly_bars(tb.bar_history, tb.ticks))


def import_csv_store(spark, folder):
    """Load a folder of CSV files, one per token, into a new typed bar store."""
    root = os.path.join(new_workspace(spark, "import_csv_store"), "bars")
    return spark.read.parquet(sinks.write_version(read_bar_files(spark, folder), root))


def news_reaction(spark, tables_dir):
    """Each token's price move after positive, negative and neutral articles."""
    return HS.news_reaction(hourly_bar_store(spark, tables_dir), _t(spark, tables_dir).news_log)


def resample_ticks_hourly(spark, tables_dir):
    """Hourly OHLCV bars per token from all ticks, by event time."""
    return BR.resample_ticks(_t(spark, tables_dir).ticks, 3600)


def resample_ticks_minute(spark, tables_dir):
    """One-minute OHLCV bars per token from all ticks, by event time."""
    return BR.resample_ticks(_t(spark, tables_dir).ticks, 60)


def ticks_to_flat_bars(spark, tables_dir):
    """One flat bar per distinct tick."""
    return BR.ticks_to_flat_bars(_t(spark, tables_dir).ticks)


def append_live_bars(spark, tables_dir):
    """Create a store from the history, append the flat bars of all ticks once."""
    tb = _t(spark, tables_dir)
    ws = new_workspace(spark, "append_live_bars")
    store = os.path.join(ws, "bar_store")
    sinks.append(BR.history_as_store(tb.bar_history), store)
    return append_ticks_to_store(spark, store, tb.ticks)


def append_ticks_to_store(spark, store_path, ticks):
    """Append flat bars of ``ticks`` to the store at ``store_path``, skipping recorded tick_ids."""
    current = spark.read.parquet(store_path)
    recorded = current.filter(F.col("tick_id").isNotNull()).select("tick_id")
    flat = BR.ticks_to_flat_bars(ticks).join(recorded, "tick_id", "left_anti")
    rows = flat.select(*BR.BAR_COLUMNS, F.lit(None).cast("long").alias("load_id"), "tick_id")
    # Stage first: the plan reads the store, so it must not write into it directly.
    staged = os.path.join(os.path.dirname(store_path), f"staged-{uuid.uuid4().hex[:12]}")
    rows.write.parquet(staged)
    sinks.append(spark.read.parquet(staged), store_path)
    return spark.read.parquet(store_path).select(*BR.BAR_COLUMNS, "load_id", "tick_id")


def resolve_tickers(spark, tables_dir):
    """Each ticker seen in the ticks, its token and whether the parameters list it."""
    tb = _t(spark, tables_dir)
    return BR.resolve_tickers(tb.ticks, tb.token_params)


def latest_tick_per_token(spark, tables_dir):
    """The newest tick of each token."""
    return BR.latest_tick_per_token(_t(spark, tables_dir).ticks)


def token_settings(spark, tables_dir):
    """Settings per token of the parameters, the history and the ticks, with defaults."""
    tb = _t(spark, tables_dir)
    tokens = (tb.token_params.select("token").unionByName(tb.bar_history.select("token"))
              .unionByName(tb.ticks.select(token_of("ticker").alias("token"))))
    return _token_settings(tokens, tb.token_params)


# ---------------------------------------------------------------- indicators

def bar_returns(spark, tables_dir):
    """1-, 3- and 12-bar returns of every clean bar."""
    f = FT.clean_series_indicators(_t(spark, tables_dir).bar_history, ema=False)
    return f.select("token", "ts", "close", "return_1", "return_3", "return_12")


def ema_trend(spark, tables_dir):
    """50-bar recursive EMA and trend of every clean bar."""
    f = FT.clean_series_indicators(_t(spark, tables_dir).bar_history, ema=True)
    return f.select("token", "ts", "close", "ema", "trend")


def bollinger_bands(spark, tables_dir):
    """Twelve-bar Bollinger bands, position and bandwidth of every clean bar."""
    f = FT.clean_series_indicators(_t(spark, tables_dir).bar_history, ema=False)
    return f.select("token", "ts", "close", "ma", "std", "bb_upper", "bb_lower", "bb_position", "bb_bandwidth")


def volatility_regime(spark, tables_dir):
    """Bandwidth over its 24-bar mean for every clean bar."""
    f = FT.clean_series_indicators(_t(spark, tables_dir).bar_history, ema=False)
    return f.select("token", "ts", "bb_bandwidth", "volatility_regime")


def volume_ratio(spark, tables_dir):
    """Volume over its 12-bar mean for every clean bar."""
    f = FT.clean_series_indicators(_t(spark, tables_dir).bar_history, ema=False)
    return f.select("token", "ts", "volume", "volume_ratio")


def anchor_volatility(spark, tables_dir):
    """Absolute 1- and 3-bar returns of the anchor; fails without anchor bars."""
    clean = BR.clean_bars(_t(spark, tables_dir).bar_history)
    FT.require_anchor(clean)
    return FT.anchor_volatility(clean)


def nearest_anchor_join(spark, tables_dir):
    """Every clean bar with the anchor volatility at the nearest anchor time."""
    clean = BR.clean_bars(_t(spark, tables_dir).bar_history)
    FT.require_anchor(clean)
    j = FT.with_anchor(clean.select("token", "ts"), FT.anchor_volatility(clean))
    return j.select("token", "ts", "anchor_ts", "anchor_vol_1", "anchor_vol_3")


def forward_labels(spark, tables_dir):
    """1 when the 3-bar-ahead absolute move reaches the token's threshold."""
    tb = _t(spark, tables_dir)
    f = FT.clean_series_indicators(tb.bar_history, ema=False, params=tb.token_params)
    return f.select("token", "ts", "close", "move", "label")


def band_squeeze_board(spark, tables_dir):
    """Latest hourly band position and volatility state per token, from live ticks."""
    hourly = BR.resample_ticks(_t(spark, tables_dir).ticks, 3600)
    f = FT.owned(FT.indicator_frame(hourly.select("token", "ts", "close", "volume"), ema=False))
    last = f.groupBy("token").agg(F.max_by(F.struct("ts", "close", "bb_position", "bb_bandwidth",
                                                    "volatility_regime"), "ts").alias("r"))
    return last.select("token", "r.ts", "r.close", "r.bb_position", "r.bb_bandwidth", "r.volatility_regime",
                       (F.col("r.volatility_regime") > F.lit(1.0)).alias("elevated"))


def minute_bar_features(spark, tables_dir):
    """Returns, bands, regime and EMA over the one-minute bars of all ticks."""
    minute = BR.resample_ticks(_t(spark, tables_dir).ticks, 60)
    return FT.minute_bar_features(minute)


def training_set(spark, tables_dir):
    """Labelled, lagged, complete feature rows of every token."""
    tb = _t(spark, tables_dir)
    return FT.training_set(tb.bar_history, tb.token_params)


def inference_set(spark, tables_dir):
    """The newest unlagged, gap-filled feature row of each token."""
    return FT.inference_set(_t(spark, tables_dir).bar_history)


def filled_features(spark, tables_dir):
    """Unlagged, forward- then back-filled features of every clean bar."""
    return FT.filled_features(_t(spark, tables_dir).bar_history)


def feature_vectors(spark, tables_dir):
    """The nine training features of each row as one ordered array."""
    return FT.feature_vectors(training_set(spark, tables_dir))


# ---------------------------------------------------------------- models

def trainable_tokens(spark, tables_dir):
    """Training-row count per token and whether it gets a model."""
    return M.trainable_tokens(training_set(spark, tables_dir))


def class_balance(spark, tables_dir):
    """Label counts per token and their ratio."""
    return M.class_balance(training_set(spark, tables_dir))


def _written_training_set(spark, tables_dir):
    """Training rows written once, for jobs that read them from several branches."""
    return materialize(training_set(spark, tables_dir))


def force_positive_label(spark, tables_dir):
    """Training labels with a forced positive for tokens that have none."""
    return M.weighted_labels(_written_training_set(spark, tables_dir)).select("token", "ts", "label", "forced")


def class_weights(spark, tables_dir):
    """Class-balancing row weights per token."""
    return M.weighted_labels(_written_training_set(spark, tables_dir)).select("token", "ts", "label", "weight")


def stratified_split(spark, tables_dir):
    """Seeded 75/25 split within each token and label."""
    labelled = M.weighted_labels(_written_training_set(spark, tables_dir))
    return M.stratified_split(labelled).select("token", "ts", "label", "split")


def _input_fingerprint(spark, tables_dir: str, names) -> str:
    """Identity of the stored inputs: path, size and modification time of each table."""
    parts = []
    for n in names:
        p = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(tables_dir, f"{n}.parquet"))
        fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
        st = fs.getFileStatus(p)
        parts.append(f"{st.getPath()}:{fs.getContentSummary(p).getLength()}:{st.getModificationTime()}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def model_registry(spark, tables_dir: str) -> str:
    """Model folder for the models trained on these stored tables."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, "marketlens", "models",
                        _input_fingerprint(spark, tables_dir, ["bar_history", "token_params"]))


def _train(spark, tables_dir, model_root, series=None):
    tb = _t(spark, tables_dir)
    training = FT.training_set(tb.bar_history if series is None else series, tb.token_params)
    ws = new_workspace(spark, "train_token_models")
    report, _ = MD.train_models(spark, training, model_root, ws)
    return report


def train_token_models(spark, tables_dir):
    """Fit and save a new version of one boosted-tree model per trainable token."""
    return _train(spark, tables_dir, model_registry(spark, tables_dir))


def _ensure_models(spark, tables_dir, series=None) -> str:
    root = model_registry(spark, tables_dir)
    if not sinks.list_versions(spark, root):
        _train(spark, tables_dir, root, series)
    return root


def _newest_scores(spark, tables_dir):
    """Scores of each token's newest bar; models still to be trained share the series with them."""
    series = written(FT.anchored_series(_t(spark, tables_dir).bar_history), "series")
    root = _ensure_models(spark, tables_dir, series)
    return MD.score_latest(spark, FT.inference_set(series), root)


def model_status(spark, tables_dir):
    """Ready or Missing per token with the stored feature order."""
    tb = _t(spark, tables_dir)
    if sinks.list_versions(spark, model_registry(spark, tables_dir)):
        bars = BR.clean_bars(tb.bar_history)
    else:  # Training prepares the clean bars anyway.
        bars = written(FT.anchored_series(tb.bar_history), "series")
    root = _ensure_models(spark, tables_dir, bars)
    tokens = bars.select("token").unionByName(tb.token_params.select("token"))
    return MD.model_status(spark, tokens, root)


def score_latest(spark, tables_dir):
    """Class-1 probability of each token's newest feature row."""
    return _newest_scores(spark, tables_dir)


def scan_signals(spark, tables_dir):
    """Score, decide and set levels for every token; log the rows and alert new LONGs."""
    tb = _t(spark, tables_dir)
    scored = _newest_scores(spark, tables_dir)
    rows = SC.scan_signals(scored, tb.token_params, AS_OF)
    ws = new_workspace(spark, "scan_signals")
    out = SC.run_scan(rows, tb.signal_log, tb.alert_outbox, ws)
    return spark.read.parquet(out["rows"]).select(*SC.SCAN_COLUMNS)


def backtest_scanner(spark, tables_dir):
    """Every bar of the newest week as the scan would have scored it then, with older models."""
    tb = _t(spark, tables_dir)
    out = BT.backtest(tb.bar_history, tb.token_params, AS_OF - config.BACKTEST_SPAN,
                      new_workspace(spark, "backtest_scanner"))
    return spark.read.parquet(out["backtest"])


def batch_run(spark, tables_dir):
    """Sync the store, train on it, then scan every token with the fresh models."""
    tb = _t(spark, tables_dir)
    ws = new_workspace(spark, "batch_run")
    synced = SY.run_sync(tb.bar_history, tb.bar_exports, tb.token_params, ws, AS_OF)
    series = written(FT.anchored_series(SY.stored_bars(spark, synced["store"])), "series")
    training = FT.training_set(series, tb.token_params)
    model_root = os.path.join(ws, "models")
    MD.train_models(spark, training, model_root, ws)
    scored = MD.score_latest(spark, FT.inference_set(series), model_root)
    rows = SC.scan_signals(scored, tb.token_params, AS_OF)
    out = SC.run_scan(rows, tb.signal_log, tb.alert_outbox, ws)
    return spark.read.parquet(out["rows"]).select(*SC.SCAN_COLUMNS)


# ---------------------------------------------------------------- news

def parse_article_responses(spark, tables_dir):
    """One row per article of each landed search response."""
    return _parse_articles(_t(spark, tables_dir).article_responses)


def article_parse_rejects(spark, tables_dir):
    """Responses without a readable article array, written to a quarantine table."""
    ws = new_workspace(spark, "article_parse_rejects")
    path = sinks.write_version(_article_parse_rejects(_t(spark, tables_dir).article_responses),
                               os.path.join(ws, "article_rejects"))
    return spark.read.parquet(path)


def parse_published_times(spark, tables_dir):
    """Strict publish time per article, or the fetch time as fallback."""
    a = parse_article_responses(spark, tables_dir)
    strict = parse_published("published_raw", F.lit(None).cast("timestamp_ntz"))
    return a.select("response_id", "position", "published_raw",
                    F.coalesce(strict, F.col("fetched_at")).alias("published_at"),
                    strict.isNull().alias("fallback"))


def newest_articles(spark, tables_dir):
    """Ten newest articles of each response by publish time."""
    r = NW.rank_newest(parse_article_responses(spark, tables_dir))
    return r.select("response_id", "position", F.col("rank").cast("int"), "title", "published_raw")


def drop_removed_articles(spark, tables_dir):
    """Articles with a present, non-removed title."""
    return NW.drop_removed(parse_article_responses(spark, tables_dir))


def topic_articles(spark, tables_dir):
    """English articles on geopolitics, macro or regulation that mention crypto."""
    return NW.topic_articles(parse_article_responses(spark, tables_dir))


def new_articles(spark, tables_dir):
    """First arrival of each topic title not yet stored."""
    tb = _t(spark, tables_dir)
    return NW.selected_new_articles(_parse_articles(tb.article_responses), tb.news_log)


def merge_lexicon(spark, tables_dir):
    """The base lexicon with the domain overrides."""
    base = _t(spark, tables_dir).lexicon
    return SE.merge_lexicon(base, SE.override_lexicon(spark))


def article_texts(spark, tables_dir):
    """The text each article is scored on."""
    a = parse_article_responses(spark, tables_dir).filter(F.col("title").isNotNull())
    return a.select("response_id", "position", article_text("title", "description").alias("text"))


def article_sentiment(spark, tables_dir):
    """Compound sentiment and label of each article's text."""
    texts = article_texts(spark, tables_dir)
    lex = NI.scoring_lexicon(_t(spark, tables_dir).lexicon)
    scored = SE.score_sentiment(texts, ["response_id", "position"], "text", lex, carry=["text"])
    return scored.select("response_id", "position", "text", "compound", "sentiment")


def _run_ingest(spark, tables_dir):
    tb = _t(spark, tables_dir)
    ws = new_workspace(spark, "ingest_news")
    return NI.run_ingest(tb.article_responses, tb.news_log, NI.scoring_lexicon(tb.lexicon), ws)


def ingest_news(spark, tables_dir):
    """New topic articles stored by this run, with alerts and quarantine written."""
    out = _run_ingest(spark, tables_dir)
    return spark.read.parquet(out["stored"]).select(*NI.STORED_COLUMNS)


def news_alerts(spark, tables_dir):
    """One HTML outbox alert per article stored by the ingest."""
    out = _run_ingest(spark, tables_dir)
    return spark.read.parquet(out["alerts"]).select("alert_key", "kind", "parse_mode", "text", "created_at")


# ---------------------------------------------------------------- signals and views

def rederive_signals(spark, tables_dir):
    """Logged signals recomputed from price and probability, flagged when they differ."""
    tb = _t(spark, tables_dir)
    return SG.rederive_signals(tb.signal_log, tb.token_params)


def signal_board(spark, tables_dir):
    """Latest logged signal per token with its activity."""
    return SG.signal_board(_t(spark, tables_dir).signal_log)


def signal_display(spark, tables_dir):
    """Display texts of the signal board."""
    return VW.signal_display(signal_board(spark, tables_dir))


def signal_outcomes(spark, tables_dir):
    """Whether later trades reached each LONG signal's take-profit or stop-loss first."""
    tb = _t(spark, tables_dir)
    return OC.signal_outcomes(tb.signal_log, tb.ticks)


def paper_trades(spark, tables_dir):
    """What the logged signals earn a trader who holds one position per token at a time."""
    return TR.paper_trades(signal_outcomes(spark, tables_dir))


def apply_rescores(spark, tables_dir):
    """Write stand-in scores back into a new version of the signal log by id."""
    tb = _t(spark, tables_dir)
    log = tb.signal_log
    scores = log.filter((F.col("id") % 2 == 0) & F.col("probability").isNotNull()) \
        .select("id", (F.lit(1.0) - F.col("probability") / F.lit(100.0)).alias("p"))
    updated = SG.apply_scores(log, scores, tb.token_params)
    ws = new_workspace(spark, "apply_rescores")
    path = sinks.write_version(updated, os.path.join(ws, "signal_log"))
    return spark.read.parquet(path)


def signal_alerts(spark, tables_dir):
    """New LONG alerts per token and bar hour, appended to an outbox."""
    tb = _t(spark, tables_dir)
    alerts = AL.signal_alerts(tb.signal_log, tb.alert_outbox)
    ws = new_workspace(spark, "signal_alerts")
    path = sinks.append(alerts, os.path.join(ws, "new_signal_alerts"))
    sinks.append(spark.read.parquet(path).select(*AL.OUTBOX_COLUMNS), os.path.join(ws, "alert_outbox"))
    return spark.read.parquet(path)


def news_feed(spark, tables_dir):
    """Ten newest stored articles with display label, colour and short title."""
    return VW.news_feed(_t(spark, tables_dir).news_log)


def feed_sentiment_counts(spark, tables_dir):
    """Exact sentiment counts over the ten newest stored articles."""
    return VW.feed_sentiment_counts(news_feed(spark, tables_dir))


def latest_news(spark, tables_dir):
    """The stored article with the largest id."""
    return VW.latest_news(_t(spark, tables_dir).news_log)


def unsent_news(spark, tables_dir):
    """The latest article unless its title was already sent."""
    tb = _t(spark, tables_dir)
    return VW.unsent_news(VW.latest_news(tb.news_log), tb.alert_outbox)


def dashboard_views(spark, tables_dir):
    """The dashboard's three result sets as (view, key, row JSON)."""
    tb = _t(spark, tables_dir)
    v = VW.dashboard_views(tb.signal_log, tb.news_log)
    board = v["signal_board"].select(F.lit("signal_board").alias("view"), F.col("token").alias("key"),
                                     F.to_json(F.struct("*")).alias("row"))
    feed = v["news_feed"].select(F.lit("news_feed").alias("view"), F.col("rank").cast("string").alias("key"),
                                 F.to_json(F.struct("*")).alias("row"))
    counts = v["sentiment_counts"].select(F.lit("sentiment_counts").alias("view"), F.lit("all").alias("key"),
                                          F.to_json(F.struct("*")).alias("row"))
    return board.unionByName(feed).unionByName(counts)


# ---------------------------------------------------------------- streams
#
# Each stream reads one stored table as files landing in ``tables_dir`` and runs until
# everything available is processed; the checkpoint and outputs live in a new folder.

def _stream_dirs(spark, name):
    ws = new_workspace(spark, name)
    return ws, os.path.join(ws, "checkpoint")


def stream_tick_bars(spark, tables_dir):
    """Flat bars of arriving ticks, appended once per tick id."""
    from marketlens.streaming.bars import stream_tick_bars as run
    from marketlens.streaming.bars import tick_bars

    ws, ckpt = _stream_dirs(spark, "stream_tick_bars")
    store = run(spark, tables_dir, os.path.join(ws, "bar_store"), ckpt, glob="ticks.parquet")
    return tick_bars(spark, store).select(*BR.BAR_COLUMNS, "tick_id")


def _stream_bars(spark, tables_dir, name, seconds):
    from marketlens.streaming.bars import ohlcv_bars, stream_ohlcv_bars

    ws, ckpt = _stream_dirs(spark, name)
    out = stream_ohlcv_bars(spark, tables_dir, ws, ckpt, seconds, glob="ticks.parquet")
    return ohlcv_bars(spark, out["bars"])


def stream_hourly_bars(spark, tables_dir):
    """Hourly OHLCV bars by event time from arriving ticks, late ticks accepted up to 7 hours."""
    return _stream_bars(spark, tables_dir, "stream_hourly_bars", 3600)


def stream_minute_bars(spark, tables_dir):
    """One-minute OHLCV bars by event time from arriving ticks."""
    return _stream_bars(spark, tables_dir, "stream_minute_bars", 60)


def stream_news_ingest(spark, tables_dir):
    """Articles stored by the continuous ingest of arriving search responses."""
    from marketlens.streaming.news import stored_articles, stream_news_ingest as run

    tb = _t(spark, tables_dir)
    ws, ckpt = _stream_dirs(spark, "stream_news_ingest")
    out = run(spark, tables_dir, tb.news_log, NI.scoring_lexicon(tb.lexicon), ws, ckpt,
              glob="article_responses.parquet")
    return stored_articles(spark, out["stored"])


def stream_news_alerts(spark, tables_dir):
    """One alert per distinct stored title, never repeating a title already sent."""
    from marketlens.streaming.news import sent_alerts, stream_news_alerts as run

    ws, ckpt = _stream_dirs(spark, "stream_news_alerts")
    path = run(spark, tables_dir, _t(spark, tables_dir).alert_outbox, ws, ckpt, glob="news_log.parquet")
    return sent_alerts(spark, path)


def stream_signal_board(spark, tables_dir):
    """The latest signal per token, kept current as signal rows arrive."""
    from marketlens.streaming.signals import latest_board, stream_signal_board as run

    ws, ckpt = _stream_dirs(spark, "stream_signal_board")
    return latest_board(spark, run(spark, tables_dir, ws, ckpt, glob="signal_log.parquet"))


def stream_signal_scan(spark, tables_dir):
    """Signal rows logged by scanning every token on each batch of arriving ticks."""
    from marketlens.streaming.signals import logged_signals, stream_signal_scan as run

    tb = _t(spark, tables_dir)
    root = _ensure_models(spark, tables_dir)
    ws, ckpt = _stream_dirs(spark, "stream_signal_scan")
    out = run(spark, tables_dir, tb.bar_history, tb.token_params, tb.signal_log, tb.alert_outbox, root, ws, ckpt,
              AS_OF, glob="ticks.parquet")
    return logged_signals(spark, out["signal_log"])


def stream_live_cycle(spark, tables_dir):
    """The last scan of the live loop: each batch of ticks updates the store, the models and the signals."""
    from marketlens.streaming.signals import latest_scan, stream_live_cycle as run

    tb = _t(spark, tables_dir)
    ws, ckpt = _stream_dirs(spark, "stream_live_cycle")
    out = run(spark, tables_dir, tb.bar_history, tb.token_params, tb.signal_log, tb.alert_outbox, ws, ckpt,
              AS_OF, glob="ticks.parquet")
    return latest_scan(spark, out["signal_log"])
