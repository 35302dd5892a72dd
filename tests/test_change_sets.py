"""Tables kept as a whole copy and change sets read like one table that was rewritten each time."""

import datetime as dt
import random

import pytest

from compare import compare
from marketlens import config
from marketlens.plans import sync
from marketlens.sources import change_sets
from marketlens.sources.tables import read_table
from marketlens.streaming import bars
from marketlens.streaming.common import write_batch

SCHEMA, KEYS = "k int, part int, v string", ["k"]


@pytest.mark.parametrize("merge_after", [1, 100])
def test_newest_row_of_each_key(spark, tmp_path, monkeypatch, merge_after):
    monkeypatch.setattr(change_sets, "MERGE_AFTER", merge_after)
    rng, root, expected = random.Random(1), str(tmp_path / "table"), {}
    assert change_sets.read_current(spark, root, SCHEMA, KEYS).count() == 0
    for step in (0, 3, 4, 9):
        rows = {k: (k, k % 3, rng.choice([None, f"v{step}"])) for k in rng.sample(range(12), 5)}
        expected |= rows
        changed = spark.createDataFrame(list(rows.values()), SCHEMA)
        change_sets.write_changes(changed, root, step, SCHEMA, KEYS, partition_by=["part"])
        # A step that comes again changes nothing.
        change_sets.write_changes(changed.limit(1), root, step, SCHEMA, KEYS, partition_by=["part"])
    assert change_sets.last_step(spark, root) == 9
    found = change_sets.read_current(spark, root, SCHEMA, KEYS)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == [expected[k] for k in sorted(expected)]
    some = change_sets.read_current(spark, root, SCHEMA, KEYS, only="part = 1")
    assert {r.k for r in some.collect()} == {k for k in expected if k % 3 == 1}


def test_only_touched_bars_are_written_again(spark, tmp_path):
    partials, store = str(tmp_path / "partials"), str(tmp_path / "bars")
    ticks = "token string, ts timestamp_ntz, tick_id long, price double, size double"
    t0 = dt.datetime(2026, 1, 1)

    def arrive(batch, rows):
        frame = spark.createDataFrame([("SOL", t0 + dt.timedelta(hours=h), i, p, 1.0) for i, h, p in rows], ticks)
        write_batch(bars.partial_bars(frame, 3600), partials, batch)

    arrive(0, [(1, 0.5, 5.0), (2, 1.5, 6.0), (3, 30, 7.0)])
    bars.merge_new_partials(spark, partials, store)
    arrive(1, [(4, 1.2, 4.0)])
    arrive(2, [(5, 1.8, 9.0)])
    bars.merge_new_partials(spark, partials, store)
    bars.merge_new_partials(spark, partials, store)
    assert change_sets.steps(spark, store) == (None, [0, 2])
    assert spark.read.parquet(f"{store}/changes/step=2").count() == 1
    found = {r.ts: tuple(r)[2:] for r in bars.ohlcv_bars(spark, store).collect()}
    assert found == {t0: (5.0, 5.0, 5.0, 5.0, 1.0, 1), t0 + dt.timedelta(hours=1): (4.0, 9.0, 4.0, 9.0, 3.0, 3),
                     t0 + dt.timedelta(hours=30): (7.0, 7.0, 7.0, 7.0, 1.0, 1)}


def test_a_later_sync_writes_only_its_refresh(spark, sf0001, tmp_path):
    history, exports, params = (read_table(spark, sf0001, t) for t in ("bar_history", "bar_exports", "token_params"))
    run_at, out = config.RUN_AS_OF, str(tmp_path / "out")
    store = sync.run_sync(history, exports, params, out, run_at - dt.timedelta(days=3))["store"]
    before = sync.stored_bars(spark, store)
    expected = sync.sync_bar_store(before, exports, params, run_at).toPandas()
    sync.run_sync(history, exports, params, out, run_at)
    assert change_sets.steps(spark, store) == (0, [1])
    written = spark.read.parquet(f"{store}/changes/step=1")
    assert 0 < written.count() < before.count()
    assert written.agg({"ts": "min"}).first()[0] >= run_at - dt.timedelta(days=7)
    assert not compare(sync.stored_bars(spark, store).toPandas(), expected)
