"""Shared passages, aligned tokens and conversation tries against brute-force versions.

All texts and chat turns here are made up for the tests.
"""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import prefix_trie, queries, shared_passages, token_alignment
from marketlens.llm.sparse import Rows
from marketlens.llm.suffix_automaton import SuffixAutomaton

ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "é ü"), (5, "é ü"), (None, "no id here"), (5, "another"),
       (6, "x" * 30_000), (7, "a b " * 3_000)]


def digest(words):
    return hashlib.sha256(" ".join(words).encode()).hexdigest()


def brute_removal(texts, length):
    words = [[w for w in (t or "").replace("\n", " ").replace("\t", " ").split(" ") if w] for t in texts]
    seen = Counter(tuple(w[i:i + length]) for w in words for i in range(len(w) - length + 1))
    for w in words:
        gone = {j for i in range(len(w) - length + 1) if seen[tuple(w[i:i + length])] > 1 for j in range(i, i + length)}
        yield len(w), len(gone), digest(x for i, x in enumerate(w) if i not in gone)


@pytest.mark.parametrize("most_common", [1 << 19, 60, 1], ids=["all by automata", "some", "none"])
def test_shared_passages(spark, table, most_common, monkeypatch):
    monkeypatch.setattr(shared_passages, "SHARD_WORDS", 40)
    rng = random.Random(1)
    common = [[f"{c}{i}" for i in range(n)] for c, n in (("p", 9), ("q", 5), ("r", 14), ("s", 4))]
    texts = [t for _, t in ODD]
    for _ in range(60):
        parts = [rng.choice(common)[rng.randint(0, 2):] if rng.random() < 0.5 else [str(rng.random())] for _ in range(6)]
        texts.append("  ".join(w for p in parts for w in p))
    texts += texts[-3:]
    docs = table([(i % 50, t) for i, t in enumerate(texts)]).withColumns({c: F.lit("x") for c in ("row", "keys", "n")})
    got = Counter(tuple(r)[1:] for r in shared_passages.remove_shared(docs, 5, most_common).collect())
    assert got == Counter(brute_removal(texts, 5))
    assert shared_passages.remove_shared(docs.limit(0), 5).count() == 0


def test_automaton_knows_all_runs_and_no_others():
    rng = random.Random(2)
    for _ in range(30):
        held = [[rng.randint(0, 3) for _ in range(rng.randint(1, 12))] for _ in range(3)]
        text = [rng.randint(0, 4) for _ in range(40)]
        automaton = SuffixAutomaton(held)
        automaton.start()
        runs = {tuple(h[i:i + 3]) for h in held for i in range(len(h) - 2)}
        want = [i for i in range(3, 41) if tuple(text[i - 3:i]) in runs]
        assert automaton.matches(np.array(text, np.uint64), 3).tolist() == want


def test_products_of_sparse_rows_equal_dense_ones():
    rng = np.random.default_rng(3)
    for _ in range(20):
        a, b = rng.random((4, 6)) < 0.4, rng.random((6, 5)) < 0.4
        rows = [Rows(np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1], m.shape[1]) for m in (a, b)]
        dense = np.zeros((4, 5), int)
        i, j, n = rows[0].times(rows[1])
        dense[i, j] = n
        assert (dense == a.astype(int) @ b.astype(int)).all()
        assert (rows[0].transposed().columns == np.nonzero(a.T)[1]).all()


@pytest.fixture
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(folder, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_alignment_of_whole_texts(spark, table, files, monkeypatch):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_alignment, "KNOWN_BYTES", 1000)
    rng = random.Random(4)
    words = ["straße", "don't", "1234567", "<|endoftext|>", "</s>", "  two", "東京都", "\n", "a\tb", "tokenizer", "😀!"]
    texts = [t for _, t in ODD] + [" ".join(rng.choices(words, k=30)) for _ in range(20)] + ["a ▁b", "\x00 x"]
    docs = table([(i, t) for i, t in enumerate(texts)]).withColumn("n_a", F.lit(1))
    got = {r.doc_id: tuple(r)[1:8] for r in token_alignment.align(docs, *files).collect()}

    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    known = token_alignment.Alignments(*files)
    total, whole = Counter(), {}
    for i, text in enumerate(texts):
        if not text or "▁" in text:
            continue
        sides = [[(t, known.bytes_a[t]) for t in a.encode(" " + text, add_special_tokens=False).ids],
                 [(t, known.bytes_b[t]) for t in b.encode(text)]]
        ends = [np.cumsum([len(x) for _, x in side]).tolist() for side in sides]
        assert all(b"".join(x for _, x in side) == (" " + text).encode() for side in sides)
        groups, links, last = [], [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            own = [[t for (t, _), e in zip(side, es) if last < e <= end] for side, es in zip(sides, ends)]
            groups.append("|".join(",".join(map(str, ids)) for ids in own))
            links.append((own[0][-1], own[1][-1]))
            last = end
        total.update(links)
        whole[i] = (len(sides[0]), len(sides[1]), links, hashlib.sha256(";".join(groups).encode()).hexdigest())
    best = defaultdict(int)
    for (_, piece), n in total.items():
        best[piece] = max(best[piece], n)
    assert got == {i: (0, 0, 0, 0, 0, 0, "") if i not in whole else (
        *whole[i][:2], len(whole[i][2]), len(whole[i][2]), sum(total[p] == best[p[1]] for p in whole[i][2]),
        sum(total[p] for p in whole[i][2]), whole[i][3]) for i in range(len(texts))}
    assert token_alignment.align(docs.limit(0), *files).count() == 0


@pytest.mark.parametrize("band", [1, 3, 64])
def test_trie_of_conversations(spark, band, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BAND", band)
    rng = random.Random(band)
    told = {c: [(rng.choice(["user", None]), rng.choice(["hi", "so", ""])) for _ in range(rng.randint(1, 7))] for c in range(40)}
    told |= {50: told[3], 51: []}
    rows = [(c, i if i else None, *turn) for c, turns in told.items() for i, turn in enumerate(turns)] + [(None, 1, "a", "b")]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("depth", F.lit(9))
    ids = spark.createDataFrame([(51,)], "conv_id long")
    got = {(r.conv_id, r.depth): tuple(r)[2:] for r in prefix_trie.prefix_trie(turns, ids).collect()}

    paths = {c: [(role or "", text) for role, text in ts] for c, ts in told.items()}
    members = defaultdict(list)
    for c in sorted(paths):
        for d in range(len(paths[c]) + 1):
            members[tuple(paths[c][:d])].append(c)
    want = {}
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in members)]
        ends = ",".join(str(c) for c in own if len(paths[c]) == len(node))
        want[own[0], len(node)] = (
            members[node[:-1]][0] if node else None, len(own), sum(len(n) == len(node) + 1 for n in below), len(leaves),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest())
    assert got == want
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_corpus_jobs_return_their_columns(spark, table, files, tmp_path):
    table(ODD).write.parquet(str(tmp_path / "documents.parquet"))
    removed, aligned = (q(spark, str(tmp_path)) for q in (queries.shared_passages_removed, queries.aligned_tokens))
    assert removed.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    assert aligned.columns[:8] == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert removed.count() == aligned.count() == len(ODD)
