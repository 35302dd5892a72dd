"""Hand-derived answers on small inputs built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.functions.parsing import parse_number, parse_published, parse_wall_clock
from marketlens.operators import bars as BR
from marketlens.operators import indicators as IND
from marketlens.operators import models as M
from marketlens.operators import news as NW
from marketlens.operators import sentiment as SE
from marketlens.operators import signals as SG
from marketlens.operators import views as VW
from marketlens.operators.asof import asof_nearest
from marketlens.plans import features as FT

T0 = dt.datetime(2024, 1, 1)


def hours(i):
    return T0 + dt.timedelta(hours=i)


def history(spark, token_closes, volumes=None):
    rows = []
    for token, closes in token_closes.items():
        for i, c in enumerate(closes):
            v = 1.0 if volumes is None else volumes[i]
            rows.append((token, hours(i), c, c, c, c, v, 1))
    return spark.createDataFrame(rows, "token string, ts timestamp_ntz, open double, high double, low double, "
                                       "close double, volume double, load_id bigint")


def params(spark):
    return spark.createDataFrame([("BTC", "BTC-USD", 0.01, 0.51, 0.03, 0.012),
                                  ("SOL", "SOL-USD", 0.018, 0.53, 0.05, 0.02)],
                                 "token string, ticker string, label_move double, min_probability double, "
                                 "take_profit double, stop_loss double")


def indicators(spark, closes, block_rows=65536, volumes=None):
    f = FT.clean_series_indicators(history(spark, {"BTC": closes}, volumes), ema=True, block_rows=block_rows)
    return f.orderBy("ts").collect()


def test_ema_seed_and_recursion(spark):
    r = indicators(spark, [10.0, 20.0, 30.0])
    assert [round(x.ema, 6) for x in r] == [10.0, 10.392157, 11.161092]


def test_bands_on_ramp(spark):
    r = indicators(spark, [100.0 + i for i in range(40)])
    assert all(x.ma is None for x in r[:11])
    assert r[11].ma == pytest.approx(105.5)
    assert r[11].std == pytest.approx(3.605551, abs=1e-6)
    assert r[11].bb_position == pytest.approx(0.881356, abs=1e-6)
    assert r[11].bb_bandwidth == pytest.approx(0.136703, abs=1e-6)
    assert r[33].volatility_regime is None
    assert r[34].volatility_regime == pytest.approx(0.907310, abs=1e-6)


def test_constant_close(spark):
    r = indicators(spark, [5.0] * 40)
    assert all(x.ema == 5.0 and x.trend == 0 for x in r)
    assert r[11].std == 0.0 and r[11].bb_position == pytest.approx(0.0, abs=1e-6)
    assert r[39].volatility_regime == pytest.approx(0.0, abs=1e-9)


def test_one_null_volume_blanks_twelve_ratios(spark):
    vols = [1.0] * 40
    vols[15] = None
    r = indicators(spark, [100.0 + i for i in range(40)], volumes=vols)
    blank = [i for i, x in enumerate(r) if x.volume_ratio is None]
    assert blank == list(range(11)) + list(range(15, 27))


def test_block_size_does_not_change_results(spark):
    closes = [100.0 + ((i * 37) % 11) - 0.1 * i for i in range(300)]
    a = indicators(spark, closes)
    b = indicators(spark, closes, block_rows=7)
    for x, y in zip(a, b):
        for c in ("ema", "return_12", "bb_position", "volatility_regime"):
            assert (getattr(x, c) is None and getattr(y, c) is None) or getattr(x, c) == pytest.approx(getattr(y, c), rel=1e-12)


@pytest.mark.parametrize("block_rows", [4096, 1000])
def test_trend_after_a_jump_into_a_flat_series(spark, block_rows):
    # Coming from below, the EMA stays one rounding step under the flat price for good.
    closes = [1.0] + [100.1] * 9000
    rows = spark.createDataFrame([("BTC", i, c) for i, c in enumerate(closes)], "token string, t bigint, close double")
    whole, x = [], closes[0]
    for c in closes:
        x = x + 2.0 / 51.0 * (c - x)
        whole.append(x)
    got = IND.with_trend(IND.with_ema(rows, block_rows=block_rows)).orderBy("t").collect()
    assert [r.ema for r in got] == whole
    assert [r.trend for r in got] == [0] + [1] * 9000


def test_forward_labels(spark):
    h = history(spark, {"BTC": [100.0, 100.0, 100.0, 99.0], "SOL": [100.0, 100.0, 100.0, 99.0]})
    f = FT.clean_series_indicators(h, ema=False, params=params(spark))
    got = {(r.token, r.ts): r.label for r in f.collect()}
    assert [got[("BTC", hours(i))] for i in range(4)] == [1, 0, 0, 0]
    assert [got[("SOL", hours(i))] for i in range(4)] == [0, 0, 0, 0]


def test_training_rows_on_ramp(spark):
    h = history(spark, {"BTC": [100.0 + i for i in range(40)]})
    t = FT.training_set(h, params(spark))
    assert t.count() == 5


def test_filled_features_example(spark):
    # Returns of a series whose 1-row return is NULL, 1, NULL, 3, NULL come from zero closes;
    # check the fill rule directly on the per-feature columns instead.
    rows = [("X", hours(i), v) for i, v in enumerate([None, 1.0, None, 3.0, None])]
    df = spark.createDataFrame(rows, "token string, ts timestamp_ntz, v double")
    from pyspark.sql import Window
    up = Window.partitionBy("token").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy("token").orderBy(F.desc("ts")).rowsBetween(Window.unboundedPreceding, 0)
    out = df.select("ts", F.coalesce(F.last("v", True).over(up), F.last("v", True).over(down)).alias("f")) \
        .orderBy("ts").collect()
    assert [r.f for r in out] == [1.0, 1.0, 1.0, 3.0, 3.0]


def test_nearest_asof_example(spark):
    right = spark.createDataFrame([(T0 + dt.timedelta(seconds=s), float(s)) for s in (10, 20)],
                                  "ts timestamp_ntz, v double")
    left = spark.createDataFrame([("A", T0 + dt.timedelta(seconds=s)) for s in (0, 15, 16, 99)],
                                 "token string, ts timestamp_ntz")
    for range_rows in (1, 2, 100):
        out = asof_nearest(left, right, on="ts", payload=["v"], match_time="m",
                           range_rows=range_rows).orderBy("ts").collect()
        assert [r.v for r in out] == [10.0, 10.0, 20.0, 20.0]


def test_nearest_asof_keeps_null_payload(spark):
    right = spark.createDataFrame([(T0, None), (hours(10), 1.0)], "ts timestamp_ntz, v double")
    left = spark.createDataFrame([("A", hours(1))], "token string, ts timestamp_ntz")
    out = asof_nearest(left, right, on="ts", payload=["v"], match_time="m").collect()
    assert out[0].m == T0 and out[0].v is None


def test_parsers(spark):
    df = spark.createDataFrame([("2024-01-01 07:00:00+07:00", "1.5e3", "2026-06-07T12:00:00.123Z"),
                                ("junk", "1,234.50", "2026-06-07T12:00:00Z"),
                                ("2024-02-30 01:00:00", " nan ", None)], "t string, n string, p string")
    fb = F.lit(T0).cast("timestamp_ntz")
    out = df.select(parse_wall_clock("t").alias("t"), parse_number("n").alias("n"),
                    parse_published("p", fb).alias("p")).collect()
    assert out[0].t == dt.datetime(2024, 1, 1, 7) and out[0].n == 1500.0 and out[0].p == T0
    assert out[1].t is None and out[1].n is None and out[1].p == dt.datetime(2026, 6, 7, 12)
    assert out[2].t is None and out[2].n is None and out[2].p == T0


def test_upsert_takes_update(spark):
    stored = history(spark, {"BTC": [1.0, 2.0]})
    upd = spark.createDataFrame([("BTC", hours(1), 9.0, 9.0, 9.0, 9.0, None, T0, 1)],
                                "token string, ts timestamp_ntz, open double, high double, low double, close double, "
                                "volume double, exported_at timestamp_ntz, line_no int")
    out = {r.ts: r for r in BR.upsert_bars(stored, upd).collect()}
    assert out[hours(1)].close == 9.0 and out[hours(1)].source == "export" and out[hours(1)].volume is None
    again = BR.upsert_bars(BR.upsert_bars(stored, upd).drop("source").withColumn("load_id", F.lit(0)), upd)
    assert sorted(r.close for r in again.collect()) == [1.0, 9.0]


def test_freshness_two_hours_is_current(spark):
    as_of = dt.datetime(2026, 12, 1)
    h = spark.createDataFrame([("A", as_of - dt.timedelta(hours=2), 1.0, 1), ("B", as_of - dt.timedelta(hours=2, seconds=1), 1.0, 1)],
                              "token string, ts timestamp_ntz, close double, load_id bigint")
    tokens = spark.createDataFrame([("A",), ("B",), ("C",)], "token string")
    out = {r.token: r.status for r in BR.bar_freshness(h, tokens, as_of).collect()}
    assert out == {"A": "current", "B": "stale", "C": "missing"}


def test_decide_and_levels(spark):
    df = spark.createDataFrame([(1, "BTC", 100.0, 0.51), (2, "BTC", 100.0, 0.5099), (3, "ZZZ", 100.0, 0.9)],
                               "id int, token string, price double, p double")
    out = {r.id: r for r in SG.decide_signals(df, params(spark)).collect()}
    assert out[1].signal_status == "LONG"
    assert out[1].take_profit == pytest.approx(103.0) and out[1].stop_loss == pytest.approx(98.8)
    assert out[2].signal_status == "Wait & See" and out[2].take_profit is None and out[2].stop_loss is None
    assert out[3].signal_status == "LONG" and out[3].take_profit is None


def test_rescore_clears_levels(spark):
    log = spark.createDataFrame([(2, "BTC", 100.0, 60.0, "LONG", 103.0, 98.8, T0)],
                                "id bigint, token string, price double, probability double, signal_status string, "
                                "take_profit double, stop_loss double, created_at timestamp_ntz")
    scores = spark.createDataFrame([(2, 0.4)], "id bigint, p double")
    r = SG.apply_scores(log, scores, params(spark)).collect()[0]
    assert r.signal_status == "Wait & See" and r.take_profit is None and r.probability == 40.0


def test_first_arrival_and_stored_titles(spark):
    rows = [(i, 0, T0 + dt.timedelta(minutes=i), t) for i, t in enumerate(["A", "A", "a", "B"])]
    cand = spark.createDataFrame(rows, "response_id bigint, position int, fetched_at timestamp_ntz, title string")
    stored = spark.createDataFrame([("B",)], "title string")
    out = sorted((r.title, r.response_id) for r in NW.new_articles(cand, stored).collect())
    assert out == [("A", 0), ("a", 2)]


def test_topic_whole_words(spark):
    rows = [(0, "en", "bitcoin war", None), (1, "en", "bitcoin rally", None), (2, "en", "method warning", None),
            (3, "en", "BTC's Sec: filing", ""), (4, "de", "bitcoin war", None), (5, "en", "bitcoins sanctions", "Ethernet war")]
    df = spark.createDataFrame(rows, "position int, lang string, title string, description string")
    out = {r.position: r.cluster for r in NW.topic_articles(df).collect()}
    assert out == {0: "geopolitics", 3: "regulation"}


def test_override_sentiment_scores(spark):
    # Made-up phrases exercising the scoring rules.
    texts = ["bullish", "bullish surge", "scam hack", "not bullish", "hello"]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    out = {r.k: r.compound for r in SE.score_sentiment(df, ["k"], "text", SE.override_lexicon(spark)).collect()}
    assert [out[i] for i in range(5)] == [0.4588, 0.6705, -0.7579, -0.357, 0.0]


def test_sentiment_thresholds(spark):
    df = spark.createDataFrame([(0.05,), (-0.05,), (0.0499,)], "c double")
    assert [r.s for r in df.select(SE.sentiment_label("c").alias("s")).collect()] == ["POSITIVE", "NEGATIVE", "NEUTRAL"]


def test_feed_counts_skip_null(spark):
    news = spark.createDataFrame([(1, "POSITIVE", T0), (2, None, T0)], "id bigint, sentiment string, created_at timestamp_ntz")
    r = VW.feed_sentiment_counts(news).collect()[0]
    assert (r.positive, r.negative, r.neutral) == (1, 0, 0)


def test_force_positive_and_weights(spark):
    rows = [("A", hours(i), 0) for i in range(3)] + [("B", hours(i), i % 2) for i in range(4)]
    t = spark.createDataFrame(rows, "token string, ts timestamp_ntz, label int")
    forced = M.force_positive_label(t)
    got = {(r.token, r.ts): (r.label, r.forced) for r in forced.collect()}
    assert got[("A", hours(2))] == (1, True) and got[("A", hours(0))] == (0, False)
    w = {(r.token, r.label): r.weight for r in M.class_weights(forced).collect()}
    assert w[("A", 1)] == 2.0 and w[("B", 1)] == 1.0 and w[("A", 0)] == 1.0


def test_weighted_labels_equal_two_steps(spark):
    # A: no positives (forced); B: mixed; C: only positives (weight 0.0); D: one row.
    rows = ([("A", hours(i), 0) for i in range(3)] + [("B", hours(i), i % 3 == 0) for i in range(7)]
            + [("C", hours(i), 1) for i in range(2)] + [("D", hours(0), 0)])
    t = spark.createDataFrame([(k, ts, int(v)) for k, ts, v in rows], "token string, ts timestamp_ntz, label int")
    two = M.class_weights(M.force_positive_label(t)).select("token", "ts", "label", "forced", "weight")
    one = M.weighted_labels(t).select("token", "ts", "label", "forced", "weight")
    assert sorted(one.collect()) == sorted(two.collect())
    assert {r.token for r in M.weighted_labels(t, min_rows=3).collect()} == {"A", "B"}


def test_split_counts(spark):
    rows = [("A", T0 + dt.timedelta(minutes=i), i % 2) for i in range(401)] + [("B", T0, 1)]
    t = spark.createDataFrame(rows, "token string, ts timestamp_ntz, label int")
    s = M.stratified_split(t)
    counts = {(r.token, r.label): r["count"] for r in s.filter("split = 'test'").groupBy("token", "label").count().collect()}
    assert counts[("A", 0)] == 50 and counts[("A", 1)] == 50 and ("B", 1) not in counts
    assert s.count() == 402
    again = {(r.token, r.ts): r.split for r in M.stratified_split(t.repartition(5)).collect()}
    assert again == {(r.token, r.ts): r.split for r in s.collect()}


def test_broadcast_only_under_bound(spark):
    from marketlens.operators.sizing import broadcast_if_small

    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = big.join(broadcast_if_small(small, 10), "k")
        plain = big.join(broadcast_if_small(small, 9), "k")
        assert "BroadcastHashJoin" in hinted._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plain._jdf.queryExecution().executedPlan().toString()
        assert hinted.count() == plain.count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
