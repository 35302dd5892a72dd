"""Streams over files landing in several batches, with redelivery, late rows and restarts.

All ticks and signals here are made up for the test.
"""

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from marketlens import jobs, schemas
from marketlens.operators import bars as BR
from marketlens.operators import signals as SG
from marketlens.streaming.bars import IDS_PER_RANGE, ohlcv_bars, stream_ohlcv_bars, stream_tick_bars
from marketlens.streaming.signals import latest_board, stream_signal_board

T0 = dt.datetime(2024, 3, 1, 10, 0)
UTC = dt.timezone.utc


def tick(i, ticker, minutes, price, size=1.0):
    ts = T0 + dt.timedelta(minutes=minutes)
    return (i, ticker, ts, price, size, ts.replace(tzinfo=UTC))


_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64(),
          "timestamp_ntz": pa.timestamp("us"), "timestamp": pa.timestamp("us", tz="UTC")}


def land(spark, folder, name, rows, schema):
    """One Parquet file landing in ``folder``, as the stream sources expect."""
    fields = [(f.name, _ARROW[f.dataType.simpleString()]) for f in schema.fields]
    cols = {n: pa.array([r[i] for r in rows], type=t) for i, (n, t) in enumerate(fields)}
    pq.write_table(pa.table(cols, schema=pa.schema(fields)), os.path.join(folder, f"{name}.parquet"))
    return folder


def landing(tmp_path, name):
    path = tmp_path / name
    path.mkdir()
    return str(path)


def test_tick_bars_dedup_across_batches_and_restart(spark, tmp_path):
    src = landing(tmp_path, "ticks")
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    first = [tick(i, "BTC-USD", i, 100.0 + i) for i in range(1, 6)]
    # Ticks 4 and 5 are delivered again in the second file; tick 9 has no price.
    second = [tick(i, "BTC-USD", i, 100.0 + i) for i in range(4, 9)] + [tick(9, "ETH-USD", 9, None)]
    land(spark, src, "a", first, schemas.TICKS)
    stream_tick_bars(spark, src, store, ckpt)
    land(spark, src, "b", second, schemas.TICKS)
    stream_tick_bars(spark, src, store, ckpt)
    stream_tick_bars(spark, src, store, ckpt)  # restart with nothing new: no new rows
    got = spark.read.parquet(store)
    assert sorted(r.tick_id for r in got.collect()) == list(range(1, 9))
    row = got.filter("tick_id = 3").first()
    assert (row.token, row.open, row.high, row.low, row.close, row.volume) == ("BTC", 103.0, 103.0, 103.0, 103.0, 0.0)


def test_a_tick_delivered_again_days_later_is_appended_once(spark, tmp_path):
    src = landing(tmp_path, "ticks")
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    far = 3 * IDS_PER_RANGE
    land(spark, src, "a", [tick(1, "BTC-USD", 0, 5.0), tick(far, "BTC-USD", 1, 6.0)], schemas.TICKS)
    land(spark, src, "b", [tick(2, "BTC-USD", 9000, 7.0)], schemas.TICKS)
    stream_tick_bars(spark, src, store, ckpt, max_files_per_trigger=1)
    # An old tick comes late for the first time, between two that are known.
    again = [tick(1, "BTC-USD", 0, 5.0), tick(3, "BTC-USD", -9000, 4.0), tick(far, "BTC-USD", 1, 6.0)]
    land(spark, src, "c", again, schemas.TICKS)
    stream_tick_bars(spark, src, store, ckpt)
    assert sorted(r.tick_id for r in spark.read.parquet(store).collect()) == [1, 2, 3, far]


def test_a_stream_stopped_before_its_commit_writes_no_batch_twice(spark, tmp_path):
    src = landing(tmp_path, "ticks")
    store, ckpt = str(tmp_path / "store"), tmp_path / "ckpt"
    for name, ids in (("a", (1, 2)), ("b", (2, 3))):
        land(spark, src, name, [tick(i, "BTC-USD", i, 5.0) for i in ids], schemas.TICKS)
        stream_tick_bars(spark, src, store, str(ckpt))
    # The state that a stop between the write and the commit of the last batch leaves behind.
    stopped = tmp_path / "stopped"
    shutil.copytree(ckpt, stopped, ignore=lambda folder, names: [
        n for n in names if os.path.basename(folder) == "commits" and n.strip(".").startswith("1")])
    land(spark, src, "c", [tick(3, "BTC-USD", 3, 5.0), tick(4, "BTC-USD", 4, 5.0)], schemas.TICKS)
    stream_tick_bars(spark, src, store, str(stopped))
    assert sorted(r.tick_id for r in spark.read.parquet(store).collect()) == [1, 2, 3, 4]


def test_hourly_stream_matches_batch_and_drops_late(spark, tmp_path):
    src = landing(tmp_path, "ticks")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    early = [tick(i, "BTC-USD", 20 * i, 100.0 + i, size=float(i)) for i in range(1, 10)]
    early += [tick(100 + i, "SOL-USD", 30 * i, 20.0 - i) for i in range(0, 6)]
    later = [tick(i, "BTC-USD", 20 * i, 100.0 + i, size=float(i)) for i in range(9, 16)]  # tick 9 repeats
    late = [tick(999, "BTC-USD", -600, 1.0)]  # ten hours before the newest event
    land(spark, src, "a", early, schemas.TICKS)
    land(spark, src, "b", later, schemas.TICKS)
    first = stream_ohlcv_bars(spark, src, out, ckpt, 3600, lateness="2 hours", max_files_per_trigger=1)
    land(spark, src, "c", late, schemas.TICKS)
    res = stream_ohlcv_bars(spark, src, out, ckpt, 3600, lateness="2 hours", max_files_per_trigger=1)
    assert first["dropped_late"] == 0 and res["dropped_late"] == 1
    got = sorted(ohlcv_bars(spark, res["bars"]).collect())
    everything = spark.createDataFrame(early + later, schemas.TICKS)
    want = sorted(BR.resample_ticks(everything, 3600).collect())
    assert got == want


def test_signal_board_stream_matches_batch(spark, tmp_path):
    src = landing(tmp_path, "signals")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def sig(i, token, minutes, p, status):
        return (i, token, 10.0 + i, p, status, None, None, T0 + dt.timedelta(minutes=minutes))

    a = [sig(1, "BTC", 0, 61.0, "LONG"), sig(2, "SOL", 0, 40.0, "Wait & See")]
    # A later signal for BTC, and an older one for SOL that must not replace the newer.
    b = [sig(3, "BTC", 5, 30.0, "Wait & See"), sig(4, "SOL", -5, 90.0, "LONG"), sig(5, "XRP", 1, 0.0, "LONG")]
    land(spark, src, "a", a, schemas.SIGNAL_LOG)
    board_path = stream_signal_board(spark, src, out, ckpt)
    land(spark, src, "b", b, schemas.SIGNAL_LOG)
    stream_signal_board(spark, src, out, ckpt)
    got = sorted(latest_board(spark, board_path).collect())
    want = sorted(SG.signal_board(spark.createDataFrame(a + b, schemas.SIGNAL_LOG))
                  .select(*[F.col(c) for c in latest_board(spark, board_path).columns]).collect())
    assert got == want
    assert {r.token: r.id for r in got} == {"BTC": 3, "SOL": 2, "XRP": 5}


@pytest.mark.parametrize("name, source", [
    ("stream_live_cycle", "ticks"),
    ("stream_signal_scan", "ticks"),
    ("stream_signal_board", "signal_log"),
    ("stream_news_alerts", "news_log"),
    ("stream_news_ingest", "article_responses"),
])
def test_a_stream_whose_table_has_no_file_yet_gives_no_rows(spark, sf0001, tmp_path, name, source):
    for table in schemas.TABLES:
        if table != source:
            (tmp_path / f"{table}.parquet").symlink_to(os.path.join(sf0001, f"{table}.parquet"))
    found = getattr(jobs, name)(spark, str(tmp_path))
    assert found.count() == 0 and {"created_at"} <= set(found.columns)


def test_replayed_batch_keeps_its_output(spark, tmp_path):
    from marketlens.streaming.common import read_batches, write_batch

    path = str(tmp_path / "out")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    write_batch(rows, path, 0)
    write_batch(rows, path, 0)  # the same batch replayed after a failure
    write_batch(rows.limit(1), path, 1)
    got = read_batches(spark, path, "k bigint, v string")
    assert sorted((r.k, r.batch_id) for r in got.collect()) == [(1, 0), (1, 1), (2, 0)]


def test_output_of_a_stopped_attempt_is_not_read(spark, tmp_path):
    from marketlens.streaming.common import read_batches, write_batch

    path = str(tmp_path / "out")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    # An attempt that was stopped after some of its files.
    rows.write.parquet(os.path.join(path, "_attempts", "0-stopped"))
    write_batch(rows, path, 0)
    assert sorted(r.k for r in read_batches(spark, path, "k bigint, v string").collect()) == [1, 2]


def test_signal_scan_sees_all_history_and_retrains(spark, tmp_path):
    from marketlens.plans import features as FT
    from marketlens.plans import modeling as MD
    from marketlens.operators import models as M
    from marketlens.streaming.signals import BATCH, stream_signal_scan, with_flat_bars

    # SOL ended long before the anchor's newest bars.
    bars = [(token, T0 - dt.timedelta(hours=h), c, c, c, c, 1.0, 1)
            for token, hours in (("BTC", range(1, 400)), ("SOL", range(250, 400)))
            for h in hours for c in [100.0 + (h * 37) % 11]]
    history = spark.createDataFrame(bars, "token string, ts timestamp_ntz, open double, high double, low double, "
                                          "close double, volume double, load_id bigint")
    params = spark.createDataFrame([("BTC", "BTC-USD", 0.01, 0.0, 0.03, 0.012)], schemas.TOKEN_PARAMS)
    log = spark.createDataFrame([(7, "BTC", 1.0, 50.0, "LONG", None, None, T0)], schemas.SIGNAL_LOG)
    outbox = spark.createDataFrame([], schemas.ALERT_OUTBOX)
    src, out = landing(tmp_path, "ticks"), str(tmp_path / "out")
    models = str(tmp_path / "models")
    stores = []

    def retrain(store, batch_id):
        stores.append(store)
        if len(stores) == 2:
            raise RuntimeError("training is down")
        MD.train_models(spark, FT.training_set(store, params), models, str(tmp_path / f"work-{batch_id}"),
                        params={"maxIter": 2})

    for name, rows in (("a", [tick(1, "BTC-USD", 1, 101.0)]), ("b", [tick(2, "BTC-USD", 2, 104.0)]),
                       ("c", [tick(2, "BTC-USD", 2, 104.0), tick(3, "BTC-USD", 3, 99.0)])):
        land(spark, src, name, rows, schemas.TICKS)
        paths = stream_signal_scan(spark, src, history, params, log, outbox, models, out, str(tmp_path / "ckpt"),
                                   retrain=retrain)
    assert M.latest_version(spark, models) == 2  # the second batch used the first one's models
    rows = spark.read.parquet(paths["signal_log"]).orderBy("id").collect()
    assert [r.id for r in rows] == list(range(8, 14))
    assert [r.price for r in rows if r.token == "BTC"] == [101.0, 104.0, 99.0]
    # min_probability is 0, so every BTC row is LONG; all lie in one hour, which gets one alert.
    assert [r.alert_key for r in spark.read.parquet(paths["alerts"]).collect()] == ["BTC|2024-03-01T10:00:00"]

    ticks = spark.createDataFrame([tick(i, "BTC-USD", i, p) for i, p in ((1, 101.0), (2, 104.0), (3, 99.0))],
                                  schemas.TICKS).withColumn(BATCH, F.lit(0))
    want = {r.token: r for r in FT.inference_set(with_flat_bars(history, ticks)).collect()}
    got = {r.token: r for r in FT.inference_set(stores[-1]).collect()}
    assert got == want and got["SOL"].anchor_vol_1 > 0
    scored = {r.token: r.probability for r in MD.score_latest(spark, FT.inference_set(stores[-1]), models).collect()}
    last = {r.token: r.probability for r in rows[-2:]}
    assert last["BTC"] == pytest.approx(100 * scored["BTC"], abs=0.01)


def test_live_cycle_ends_alike_however_ticks_arrive(spark, tmp_path):
    from marketlens.operators import models as M
    from marketlens.streaming.signals import latest_scan, stream_live_cycle

    bars = [("BTC", T0 - dt.timedelta(hours=h), c, c, c, c, 1.0, 1) for h in range(1, 200) for c in [100.0 + (h * 37) % 11]]
    history = spark.createDataFrame(bars, "token string, ts timestamp_ntz, open double, high double, low double, "
                                          "close double, volume double, load_id bigint")
    params = spark.createDataFrame([("BTC", "BTC-USD", 0.01, 0.0, 0.03, 0.012)], schemas.TOKEN_PARAMS)
    log = spark.createDataFrame([(7, "BTC", 1.0, 50.0, "LONG", None, None, T0)], schemas.SIGNAL_LOG)
    outbox = spark.createDataFrame([], schemas.ALERT_OUTBOX)
    # The second file brings a redelivered tick, an earlier one and a token without stored bars.
    files = [[tick(1, "BTC-USD", 1, 101.0), tick(2, "BTC-USD", 5, 104.0)],
             [tick(2, "BTC-USD", 5, 104.0), tick(3, "BTC-USD", 3, 99.0), tick(4, "NEW-USD", 70, 5.0)]]
    ends = []
    for name, batches in (("two", files), ("one", [files[0] + files[1]])):
        src, out = landing(tmp_path, f"cycle-{name}"), str(tmp_path / f"out-{name}")
        for i, rows in enumerate(batches):
            land(spark, src, str(i), rows, schemas.TICKS)
            paths = stream_live_cycle(spark, src, history, params, log, outbox, out, str(tmp_path / f"ckpt-{name}"),
                                      model_params={"maxIter": 2})
        assert M.latest_version(spark, paths["models"]) == len(batches)
        assert [r.alert_key for r in spark.read.parquet(paths["alerts"]).collect()] == ["BTC|2024-03-01T10:00:00"]
        ids = sorted(r.id for r in spark.read.parquet(paths["signal_log"]).collect())
        assert ids == list(range(8, 8 + len(ids)))
        ends.append(sorted((r.token, r.bar_ts, r.price) for r in latest_scan(spark, paths["signal_log"]).collect()))
    assert ends[0] == ends[1] == [("BTC", T0, 104.0), ("NEW", T0 + dt.timedelta(hours=1), 5.0)]
