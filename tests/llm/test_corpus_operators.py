"""Each operator against a brute-force version on small built texts.

All texts, addresses, numbers and credentials here are made up for the tests.
"""

import hashlib
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import (
    decontaminate, host_quality, language_id, mixing, near_duplicates, personal_data,
    repeated_passages, secret_scan, sharding, token_counts,
)
from marketlens.llm.components import components

ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "é ü"), (5, "é ü"), (None, "no id here"),
       (6, "x" * 30_000), (7, "a b " * 5_000)]


def prose(rng, n, words=("the", "sun", "sea", "red", "old", "boat", "wind", "runs", "far", "home")):
    return " ".join(rng.choice(words) + str(rng.randint(0, 30)) for _ in range(n))


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


@pytest.mark.parametrize("apply", [
    personal_data.find_personal_data, host_quality.judge, sharding.assign_shards,
    repeated_passages.remove_repeated, mixing.taken_words, near_duplicates.near_duplicates,
    secret_scan.scan, lambda d: decontaminate.find_passages(d, d.withColumnRenamed("doc_id", "item_id")),
    lambda d: language_id.identify(d, language_id.fit_languages(d)),
], ids=["personal", "quality", "shards", "passages", "mix", "near", "secrets", "benchmark", "language"])
def test_odd_rows_and_clashing_columns_give_one_row_each(table, apply):
    docs = table(ODD).withColumns({c: F.lit("x") for c in ("kept", "size", "words", "shard", "spans", "n", "row")})
    assert apply(docs).count() == len(ODD)
    assert apply(docs.limit(0)).count() == 0


def test_personal_data_spans(table):
    text = "é a.b@mail.example.org, 10.0.0.300, 1.2.3.4, 4111 1111 1111 1111, +1 (555) 010-9999, 4111111111111112"
    found = by_id(personal_data.find_personal_data(table([(1, text), (2, "nothing")])))
    base = [(personal_data.KINDS[s.kind], text[s.start:s.end]) for s in found[1].spans if s.base]
    assert base == [("email", "a.b@mail.example.org"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"),
                    ("phone", "+1 (555) 010-9999")]
    assert found[2].spans == []


def test_repeated_words_and_lines(table):
    rng = random.Random(1)
    texts = ["\n".join(prose(rng, rng.randint(0, 9), ("a", "b")) for _ in range(12)).replace("1", "") for _ in range(40)]
    found = by_id(host_quality.measure(table(enumerate(texts))))
    for i, text in enumerate(texts):
        words = text.split()
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        count = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if x.strip()]
        assert (found[i].n_words, found[i].n_repeat_words, found[i].n_dup_lines) == (
            len(words), len(covered), len(lines) - len(set(lines)))


def test_strict_hosts_tolerate_no_failed_rule(table):
    rng = random.Random(2)
    good = [(i, prose(rng, 40), "good", None) for i in range(60)]
    marked = [(100 + i, prose(rng, 40).replace(" ", " # "), "bad", None) for i in range(40)]
    one = [(200, prose(rng, 40).replace(" ", " # "), "good", None), (201, prose(rng, 40), "bad", None)]
    found = by_id(host_quality.judge(table(good + marked + one)))
    assert all(found[i].kept for i, *_ in good) and not any(found[i].kept for i, *_ in marked)
    assert found[200].kept and found[201].kept


def test_equal_hosts_keep_tables_but_not_symbol_junk(table):
    rng = random.Random(12)
    rows = []
    for i in range(400):
        text = prose(rng, 40)
        if i % 20 < 2:  # a made-up table, or made-up junk
            text = text.replace(" ", " | " if i % 20 else "### ")
        rows.append((i, text, f"host{i // 20 % 4}", None))
    found = by_id(host_quality.judge(table(rows)))
    assert {i for i in found if not found[i].kept} == {i for i in range(400) if i % 20 == 0}


def test_smallest_capacity_and_whole_groups(spark):
    rng = random.Random(3)
    for _ in range(4):
        sizes = [rng.randint(1, 50) for _ in range(12)]
        atoms = spark.createDataFrame(list(enumerate(sizes)), "atom long, size long")
        cuts = sharding.minimax_cuts(atoms, 4)
        edges = [0, *cuts, 12]
        largest = max(sum(sizes[a:b]) for a, b in zip(edges, edges[1:]))
        assert largest == min(
            max(sum(sizes[a:b]) for a, b in zip((0, *c), (*c, 12))) for c in combinations(range(1, 12), 3))


def test_shards_hold_copies_together_without_gaps(table):
    rng = random.Random(4)
    texts = [prose(rng, rng.randint(1, 30)) for _ in range(150)] + ["same text"] * 50
    rows = sharding.assign_shards(table(enumerate(texts)), 4).collect()
    assert {r.text_crc32 for r in rows} == {zlib.crc32(t.encode()) for t in texts}
    assert len({r.shard for r in rows if texts[r.doc_id] == "same text"}) == 1
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_repeated_passages_to_the_byte(table):
    rng = random.Random(5)
    shared = [prose(rng, 40) for _ in range(4)]
    texts = [prose(rng, 20) + "é" * rng.randint(0, 3) + rng.choice(shared)[rng.randint(0, 90):] + prose(rng, 5)
             for _ in range(40)] + shared + ["z" * 400, shared[0]]
    found = by_id(repeated_passages.remove_repeated(table(enumerate(texts))))
    seen = set()
    for i, text in enumerate(texts):
        raw = text.encode()
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - 99):
            if raw[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(raw[k:k + 100])
        kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
        assert (found[i].n_removed, found[i].kept_sha256) == (gone.sum(), hashlib.sha256(kept).hexdigest())


def test_cover_meets_every_offset():
    cover = repeated_passages.COVER
    assert {(a - b) % repeated_passages.CYCLE for a in cover for b in cover} == set(range(repeated_passages.CYCLE))


def test_token_counts_match_whole_encoding(table, tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    letters = pre_tokenizers.ByteLevel.alphabet()
    own = Tokenizer(models.BPE(vocab={c: i for i, c in enumerate(sorted(letters))} | {"aa": 256}, merges=[("a", "a")]))
    own.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    own.save(str(tmp_path / "own.json"))
    rng = random.Random(6)
    texts = ["".join(rng.choices(["a", "aa", " ", "\n", "é", "'s", "1", "."], k=30)) for _ in range(50)] + ["", "a " * 9_000]
    found = by_id(token_counts.token_counts(table(enumerate(texts)), str(tmp_path / "own.json")))
    assert [found[i].n_tokens for i in range(len(texts))] == [len(own.encode(t)) for t in texts]


def test_known_parts_stay_within_their_memory(tmp_path):
    from tokenizers import Tokenizer, models

    Tokenizer(models.BPE(vocab={"a": 0}, merges=[])).save(str(tmp_path / "own.json"))
    lengths = token_counts.TokenLengths(str(tmp_path / "own.json"), known_bytes=10_000)
    for n in range(1, 200):
        assert lengths.of(["a" * n * 10]) == [n * 10]
        assert sum(map(len, lengths.known)) < 12_000


def test_long_spans_add_no_features(table):
    texts = [(n, f"write to {'a' * n}@mail.example.org") for n in range(1, 300, 3)]
    found = personal_data.find_candidates(table(texts)).select(F.explode("candidates.features").alias("f"))
    lengths = found.select(F.explode("f").alias("f")).distinct().filter("f like 'length%'")
    assert lengths.count() <= personal_data.LONGEST + 1


def test_mix_meets_targets_and_repeats(table):
    rng = random.Random(7)
    docs = table([(i, prose(rng, rng.randint(1, 60)), rng.choice(["a", "b", "c", None]), None) for i in range(300)]
                 + [(999, "tiny source", "d", None)])
    source = {r.doc_id: r.source for r in docs.collect()}
    rows = mixing.taken_words(docs).collect()
    taken, target = Counter(), {}
    for r in rows:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert r.taken <= 3 * r.size
    assert all(abs(taken[s] - target[s]) <= 1 for s in target) and target["d"] == 6
    assert abs(sum(target.values()) - sum(r.size for r in rows)) < 1e-6
    assert sorted(rows) == sorted(mixing.taken_words(docs).collect())


def test_shards_take_what_their_quotas_say(table, monkeypatch):
    rng = random.Random(12)
    docs = table([(i, prose(rng, 20), "abc"[i % 3], None) for i in range(300)])
    rows = mixing.taken_words(docs, shards=4).collect()
    assert all(sum(r.shard_words) == r.taken for r in rows)
    assert all(abs(sum(r.shard_words[k] for r in rows) - 1500) < 300 for k in range(4))

    def one_shard_each(quotas, shards, seed):
        return quotas.select(F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block"), "source_no",
                             F.col("source_no").alias("shard"))

    monkeypatch.setattr(mixing, "deal_blocks", one_shard_each)
    for r in mixing.taken_words(docs, shards=4).collect():
        assert r.shard_words[r.doc_id % 3 + 1] == r.taken


def test_blocks_are_dealt_once_and_evenly(spark):
    quotas = spark.createDataFrame([(1, 100), (2, 37), (3, 0)], "source_no int, n_blocks int")
    rows = mixing.deal_blocks(quotas, 4, seed=1).collect()
    assert len({(r.source_no, r.block) for r in rows}) == len(rows) == 137
    assert set(Counter(r.shard for r in rows).values()) <= {34, 35}


def test_near_duplicates_match_all_pairs(table):
    rng = random.Random(8)
    texts = []
    for _ in range(25):
        words = prose(rng, rng.choice([3, 30, 80])).split()
        for _ in range(rng.randint(1, 5)):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy).title())
    sets = []
    for text in texts:
        w = text.lower().split()
        sets.append({tuple(w[k:k + 4]) for k in range(len(w) - 3)} or {tuple(w)})
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    found = by_id(near_duplicates.near_duplicates(table(enumerate(texts)), shingle=4))
    assert [found[i].component_id for i in range(len(texts))] == group


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {k: 0 for k in range(61)} | {100: 100, 101: 100}


def test_automaton_fires_where_a_trigger_occurs():
    rng = random.Random(9)
    parts = ["token", "secret", "pass", "word", "=", ":", " ", "'", "AKIA", "AB12", "0123456789abcdef", "\n", "é", "eyJ", "."]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))).encode() for _ in range(3_000)]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    rules = secret_scan.BASE_RULES + secret_scan.FURTHER_RULES
    fired = secret_scan.Automaton([r.trigger for r in rules]).fires(np.frombuffer(b"".join(texts), np.uint8), offsets)
    assert set(fired.tolist()) == {i for i, t in enumerate(texts) if any(re.search(r.trigger, t) for r in rules)}


def test_secret_spans(table):
    text = 'é Token = "abcdefgh12" secret: short AKIAABCDEFGH1234 ' + "0f" * 16
    found = by_id(secret_scan.scan(table([(1, text)])))[1].secrets
    assert [(s.kind, text[s.start:s.end]) for s in found] == [
        ("assign", 'Token = "abcdefgh12'), ("access", "AKIAABCDEFGH1234"), ("hex", "0f" * 16)]


@pytest.mark.parametrize("pattern_bytes", [decontaminate.PATTERN_BYTES, 200])
def test_benchmark_words_match_brute_force(spark, table, monkeypatch, pattern_bytes):
    monkeypatch.setattr(decontaminate, "PATTERN_BYTES", pattern_bytes)
    rng = random.Random(10)
    items = [(k, prose(rng, n)) for k, n in enumerate([25, 14, 10, 3, 0])] + [(9, None)]
    texts = []
    for _ in range(40):
        source = rng.choice(items[:4])[1].split()
        cut = rng.randint(0, 5)
        texts.append(f"{prose(rng, 12)}, {' '.join(source[cut:]).upper()}! {prose(rng, 9)}")
    found = by_id(decontaminate.find_passages(
        table(enumerate(texts)), spark.createDataFrame(items, "item_id long, text string")))
    for i, text in enumerate(texts):
        words = re.findall("[0-9a-z]+", text.lower())
        hit, labels = set(), set()
        for k, item in items:
            own = (item or "").split()
            size = min(10, len(own))
            for a in range(len(own) - size + 1 if size else 0):
                for b in range(len(words) - size + 1):
                    if words[b:b + size] == own[a:a + size]:
                        hit.update(range(b, b + size))
                        labels.add(str(k))
        assert found[i]["items"] == sorted(labels)
        assert {w for r in found[i].hits for w in range(r.start, r.end)} == hit


def test_items_without_id_are_found_but_not_named(spark, table):
    item = " ".join(f"w{k}" for k in range(12))
    found = by_id(decontaminate.find_passages(
        table([(1, f"so {item} ends"), (2, "nothing of it")]),
        spark.createDataFrame([(None, item)], "item_id long, text string")))
    assert [(r.start, r.end) for r in found[1].hits] == [(1, 13)] and found[1]["items"] == []
    assert found[2].hits == []


def test_language_of_held_out_texts(table):
    rng = random.Random(11)
    words = {"en": ["the", "which", "through", "with"], "de": ["der", "nicht", "schon", "auch"],
             "fr": ["les", "avec", "pour", "dans"], "es": ["los", "para", "como", "pero"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=12)), None, lang) for i, lang in enumerate(list(words) * 40)]
    model = language_id.fit_languages(table(rows[:80]))
    found = by_id(language_id.identify(table([*rows[80:], (900, "12 !"), (901, None)]), model))
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, _, _, lang in rows[80:])
    assert found[900].lang_pred == found[901].lang_pred == "und"


def test_relatives_are_told_apart_in_pairs():
    rng = np.random.default_rng(13)
    languages = np.array(["es", "fr", "it", "pt"] * 60, object)
    x = rng.normal(0, 0.1, (240, 8)).astype(np.float32)
    for k, name in enumerate(["es", "fr", "it", "pt"]):
        x[languages == name, k] += 1
    relatives = language_id.Relatives(x[:120], languages[:120])
    assert relatives.weights.shape == (9, 6)
    found, score = relatives.predict(x[120:])
    assert (found == languages[120:]).all() and ((score > 0.5) & (score <= 1)).all()
    alone = language_id.Relatives(x[:1], languages[:1])
    assert alone.predict(x[:3])[0].tolist() == ["es"] * 3
