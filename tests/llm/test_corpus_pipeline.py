"""The pipeline's stages on rows without a doc_id and on repeated rows, all made up for the tests."""

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def prose(rng, n):
    return " ".join(f"{rng.choice(['sun', 'sea', 'boat', 'wind'])}{rng.randint(0, 99)}" for _ in range(n))


def test_stages_tell_rows_without_or_with_equal_ids_apart(spark, table, tmp_path):
    rng = random.Random(1)
    fine, twice, leaked, late = (prose(rng, 40) for _ in range(4))
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = table([(None, fine), (None, "too short"), (None, leaked), (7, twice), (7, twice), (None, twice),
                  (9, late), (8, late)])
    for stage, kept in [
        (corpus_pipeline.keep_good, [fine, leaked, twice, twice, twice, late, late]),
        (corpus_pipeline.keep_one_of_each, [fine, leaked, twice, late]),
        (corpus_pipeline.drop_benchmark_passages, [fine, twice, late]),
    ]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "stage")
        assert Counter(r.text for r in docs.collect()) == Counter(kept)
    assert {r.doc_id for r in docs.collect()} == {None, 7, 8}


def test_mix_takes_repeated_rows_and_rows_without_id_once_each(spark, table, tmp_path):
    text = prose(random.Random(2), 40)
    docs = table([(None, text), (None, text), (7, text), (7, text), (7, text)])
    mixed = corpus_pipeline.mix_sources(spark, docs, str(tmp_path))
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == {None: 2, 7: 3}


def test_a_very_long_document_leaves_room_for_its_source(spark, table, tmp_path):
    rng = random.Random(5)
    rows = [(i, prose(rng, 20), "a") for i in range(40)] + [(99, prose(rng, 2000), "a")]
    rows += [(100 + i, prose(rng, 50), "b") for i in range(20)] + [(200, prose(rng, 900), "c")]
    mixed = corpus_pipeline.mix_sources(spark, table(rows), str(tmp_path)).collect()
    taken = Counter()
    for r in mixed:
        taken[r.source] += len(r.text.split())
    # Of 4,700 words a gets a sixth, which only its short documents can give; c has but one document.
    assert 99 not in {r.doc_id for r in mixed}
    assert abs(taken["a"] - 4700 / 6) <= 10 and taken["c"] in (1800, 2700)


def test_the_whole_run_gives_shards_with_their_texts(spark, table, tmp_path):
    rng = random.Random(3)
    texts = [prose(rng, 60) for _ in range(60)]
    leaked = " ".join(texts[5].split()[10:25])
    spark.createDataFrame([("x", leaked)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(i, t, "web") for i, t in enumerate(texts)] + [(70, texts[7], "web"), (71, "too short", "web"), (72, None, None)]
    # Columns whose names the stages use themselves.
    docs = table(rows).withColumns({c: F.lit(1) for c in ("_row_key", "size", "shard", "row", "kept")})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    sharded = corpus_pipeline.stored(corpus_pipeline.run(spark, str(tmp_path)), "sharded")
    placed = sharded.collect()
    assert {r.document.text for r in placed} == set(texts) - {texts[5]}
    assert all(r.document.doc_id == r.doc_id and r.document._row_key == 1 for r in placed)
    slots = Counter(r.shard for r in placed)
    assert {(r.shard, r.slot) for r in placed} == {(s, i) for s, n in slots.items() for i in range(n)}


def test_the_manifest_counts_every_source_of_every_shard(spark, table, tmp_path):
    rng = random.Random(4)
    docs = table([(i, prose(rng, 30), rng.choice(["a", "b", None])) for i in range(50)])
    sharded = corpus_pipeline.stored(corpus_pipeline.shard(spark, docs, str(tmp_path)), "sharded")
    by_source, by_shard, documents = Counter(), Counter(), Counter()
    for r in sharded.collect():
        by_source[r.document.source] += r.size - 1
        by_shard[r.shard] += r.size - 1
        documents[r.shard, r.document.source] += 1
    found = {(r.shard, r.source): r for r in corpus_pipeline.manifest(sharded).collect()}
    assert {k: r.documents for k, r in found.items()} == documents
    for (number, source), r in found.items():
        assert r.shard_share == r.n_bytes / by_shard[number]
        assert r.corpus_share == by_source[source] / by_source.total()


def test_stages_take_empty_tables(spark, table, tmp_path):
    spark.createDataFrame([], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    table([(1, "x")]).limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
