"""Text operators against plain Python over small rows, odd ones included. All texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from voltaic.llm import chat, chunk_dedup, fingerprints, line_dedup, mixing, packing, quality, shingle_join, substring_dedup
from voltaic.llm.suffixes import sort_suffixes

SCHEMA = "doc_id long, text string, source string, n_lines int, id string, component string"
WORD = re.compile("[^\x20\x09-\x0d]+")


def lower(text):
    return text.translate({c: c + 32 for c in range(65, 91)})


@pytest.fixture(scope="module")
def texts():
    """Prose of invented words with copies, near copies, shared lines and passages, and odd rows."""
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: "".join(rng.choice(words) + rng.choice("     \n.") for _ in range(n))
    passage, line = prose(80), "A line that Many documents hold"
    rows = {i: prose(rng.choice([3, 40, 150, 400])) for i in range(60)}
    for i in range(60, 130):
        own = rows[rng.randrange(60)].split(" ")
        for _ in range(rng.choice([0, 1, 1, 4])):
            own[rng.randrange(len(own))] = rng.choice(words)
        rows[i] = " ".join(own)
    for i in range(0, 130, 7):
        rows[i] += f"\n{line.upper() if i % 2 else '  ' + line}\t\n" + passage
    rows |= {130: None, 131: "", 132: " \n\t ", 133: "one", 134: "ONE", 135: "x " * 3000, 136: "y" * 5000, 137: line, 138: "\n" * 50}
    return {k * 3 - 40: v for k, v in rows.items()}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, [None, "a", "b", "é"][k % 4], 5, "x", "y") for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def groups(texts, percent=80):
    sets = {}
    for k, t in texts.items():
        w = WORD.findall(lower(t or ""))
        sets[k] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()}
    root = {k: k for k in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: (len(sets[k]), find(k)) for k in sets}


@pytest.mark.parametrize("hot", [48, 2])
def test_shingle_join_finds_every_link(docs, texts, monkeypatch, hot):
    monkeypatch.setattr(shingle_join, "HOT_TEXTS", hot)
    monkeypatch.setattr(shingle_join, "BLOCK_TEXTS", 8)
    rows = shingle_join.shingle_join(docs).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == groups(texts)


def test_sizes_at_the_limit_link_where_many_texts_share_a_shingle(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "HOT_TEXTS", 2)
    monkeypatch.setattr(shingle_join, "BLOCK_TEXTS", 3)
    words = [f"w{i}" for i in range(900)]
    # beginnings of one text: two link when the shorter has 80% of the longer one's shingles
    sizes = [n for least in (4, 8, 20, 40, 80, 160, 320, 640) for n in (least, least * 5 // 4)] + [31, 63, 127, 509]
    rows = {i: " ".join(words[: n + 4]) for i, n in enumerate(sizes)}
    got = shingle_join.shingle_join(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == groups(rows)


def test_repeated_rows_count_once_in_the_shingle_join(spark):
    same = " ".join("abcdefgh")
    df = spark.createDataFrame([(1, same), (1, same), (2, same), (None, same)], "doc_id long, text string")
    assert sorted(map(tuple, shingle_join.shingle_join(df).collect())) == [(1, 4, 1), (2, 4, 1)]


def test_lines_stay_in_the_last_document(docs, texts):
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = collections.defaultdict(set)
    for k, t in texts.items():
        for line in (t or "").split("\n"):
            holders[key(line)].add(k)
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in line_dedup.dedupe_lines(docs).collect()}
    for k, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or k == max(holders[key(x)])]
        assert got[k] == (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert sum(n for _, n, _ in got.values())


def test_suffixes_are_in_order():
    rng = np.random.default_rng(2)
    for high in (2, 3, 250):
        text = rng.integers(0, high, 700).astype(np.uint8)
        text = np.concatenate((text, text[:200], np.full(150, 1, np.uint8), text))
        raw = text.tobytes() + bytes(200)
        found = sort_suffixes(text, 100)
        keys = [raw[i : i + 100] for i in found]
        assert sorted(found) == list(range(len(text))) and keys == sorted(keys)


def test_repeated_substrings_are_cut(docs, texts):
    got = {r.doc_id: r for r in substring_dedup.without_repeats(docs).collect()}
    seen, total = set(), 0
    for k in sorted(texts):
        raw = (texts[k] or "").encode()
        covered = np.zeros(len(raw), bool)
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                covered[i : i + 100] = True
            seen.add(raw[i : i + 100])
        total += covered.sum()
        assert bytes(got[k].kept) == bytes(b for b, c in zip(raw, covered) if not c)
        assert got[k].n_bytes == len(raw)
    assert total


def test_chunks_cover_texts_and_survive_insertions(docs, texts):
    chunks = collections.defaultdict(list)
    for r in chunk_dedup.text_chunks(docs).collect():
        chunks[r.doc_id].append((r.start, r.length, bytes(r.digest)))
    for k, t in texts.items():
        own = sorted(chunks[k])
        assert [s for s, _, _ in own] == list(np.cumsum([0, *[n for _, n, _ in own]]))[: len(own)]
        assert sum(n for _, n, _ in own) == len((t or "").encode())


def test_chunks_do_not_depend_on_the_text_before():
    rng = np.random.default_rng(8)
    text = rng.integers(97, 123, 120).astype(np.uint8)
    cuts = set()
    for _ in range(200):
        before = rng.integers(97, 123, 50).astype(np.uint8)
        ends = chunk_dedup.cut_points(np.concatenate((before, text)), np.array([0, 50, 170]), 5, 16, 256)
        cuts.add(tuple(ends[ends > 50] - 50))
    assert cuts == {tuple(chunk_dedup.cut_points(text, np.array([0, 120]), 5, 16, 256))}


def test_short_copies_are_removed_whole(spark):
    rng = random.Random(12)
    prose = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    copied = [prose(110) for _ in range(40)]
    rows = list(enumerate(x for text in 2 * copied for x in (prose(70), text)))
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    cut = {r.doc_id: r.n_removed for r in chunk_dedup.without_spans(df, chunk_dedup.repeated_spans(df)).collect()}
    assert cut == {k: 110 if k > 80 and k % 2 else 0 for k, _ in rows}


def test_repeated_passages_point_at_an_earlier_place(docs, texts):
    spans = chunk_dedup.repeated_spans(docs)
    cut = {r.doc_id: r for r in chunk_dedup.without_spans(docs, spans).collect()}
    assert {r.doc_id for r in spans.collect()} >= {k for k in texts if (k + 40) // 3 % 7 == 0 and 7 <= (k + 40) // 3 < 130}
    assert cut[-40 + 130 * 3].n_removed == 0 and cut[-40 + 133 * 3].text == "one"


def test_mix_meets_its_targets(docs, texts):
    documents, schedule = mixing.mix_sources(docs, slot_words=64)
    size = {k: len(WORD.findall(t or "")) for k, t in texts.items()}
    rows = {r.doc_id: r for r in documents.collect()}
    assert {k: r["size"] for k, r in rows.items()} == size
    taken, slots = collections.Counter(), collections.defaultdict(set)
    for r in schedule.collect():
        taken[r.doc_id] += r.words
        slots[r.slot].add(rows[r.doc_id].source)
    assert all(taken[k] <= 3 * size[k] for k in size) and all(len(s) == 1 for s in slots.values())
    totals, targets, own = collections.Counter(), {}, collections.Counter()
    for k, r in rows.items():
        totals[r.source] += taken[k]
        own[r.source] += size[k]
        targets[r.source] = r.target
    assert all(abs(totals[s] - targets[s]) <= 1 for s in targets)
    # the same shares by pouring the excess over again and again
    order = sorted(own, key=lambda s: (s is None, s))
    weight, share, full = {s: i % 3 + 1 for i, s in enumerate(order)}, {}, set()
    while True:
        left = sum(own.values()) - sum(3 * own[s] for s in full)
        open_ = [s for s in order if s not in full]
        share = {s: 3 * own[s] for s in full} | {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > 3 * own[s]}
        if not over:
            break
        full |= over
    assert targets == pytest.approx(share)


def test_mixed_documents_hold_the_words_taken(docs, texts):
    documents, schedule = mixing.mix_sources(docs)
    taken = schedule.agg(F.sum("words")).first()[0]
    assert sum(len(WORD.findall(r.text)) for r in mixing.mixed_documents(docs).collect()) == taken


def test_mixed_documents_are_in_the_order_of_the_mix(docs, tmp_path):
    _, schedule = mixing.mix_sources(docs, slot_words=64)
    first = schedule.groupBy("doc_id", "turn").agg(F.min("slot").alias("slot")).collect()
    mixing.mixed_documents(docs, slot_words=64).write.parquet(str(tmp_path / "mixed"))
    files = sorted((tmp_path / "mixed").glob("part-*.parquet"))
    got = [i for f in files for i in pq.read_table(f).column("doc_id").to_pylist()]
    assert got == [r.doc_id for r in sorted(first, key=lambda r: (r.slot, r.doc_id, r.turn))]


def test_packing_gives_back_every_id(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = {1000: "it's 'super'll  \n\n 're　x <|endoftext|> 12a", 1001: "'s's  \r\n '", 1002: "  I'VE i've"}
    more = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(list(odd.items()), "doc_id long, text string"))
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.pack_documents(more, path).collect():
        pieces[r.doc_id].append((r.start, r.length, bytes(r.tokens), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    encode = Tokenizer.from_file(path).encode
    for k, t in (texts | odd).items():
        ids = np.array(encode(t or "", add_special_tokens=False).ids + [0], np.uint32)
        assert b"".join(p[2] for p in sorted(pieces[k])) == ids.tobytes()
        assert {p[3] for p in pieces[k]} == {len(ids)}
    for own in sequences.values():
        own.sort()
        total = sum(n for _, n in own)
        assert [o for o, _ in own] == list(np.cumsum([0, *[n for _, n in own]]))[:-1]
        assert total <= 1024 and total & (total - 1) == 0


def test_fingerprints_estimate_generalised_jaccard(docs, texts):
    got = {r.doc_id: r.fingerprint for r in fingerprints.fingerprints(docs.select("doc_id", "text"), ["doc_id"]).collect()}
    count = {k: collections.Counter(WORD.findall(t or "")) for k, t in texts.items()}
    errors = []
    keys = sorted(k for k in texts if sum(count[k].values()) > 30)
    for a, b in zip(keys, keys[1:] + keys[:1]):
        true = sum((count[a] & count[b]).values()) / sum((count[a] | count[b]).values())
        same = sum(got[a][i : i + 4] == got[b][i : i + 4] for i in range(0, 256, 4)) / 64
        errors.append(same - true)
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.12
    assert len({got[k] for k in texts if not (texts[k] or "").strip()}) == 1
    for a in texts:
        for b in texts:
            assert texts[a] != texts[b] or got[a] == got[b]


def test_quality_follows_its_labels(spark):
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefg") for _ in range(5)) for _ in range(300)]
    good = lambda: " ".join(rng.choice(words) for _ in range(80))
    rows = [(i, good() if i % 4 else "!! ".join(rng.choice(words).upper() for _ in range(80)), int(i % 4 > 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 200] + [(5000, 1), (None, 0), (3, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.7) == bool(q) for i, _, q in rows if i >= 200]) > 0.95
    none = quality.fit_quality(docs, labels.limit(0))
    assert {r.score for r in quality.score_quality(docs, none).collect()} == {1.0}


def test_conversations_that_begin_longer_ones_go(spark):
    talk = [("user", "hi"), ("bot", "hello"), ("user", "more"), ("assistant", "done")]
    rows = [(c, i, *talk[i]) for c, n in [(1, 2), (2, 4), (3, 4), (4, 1)] for i in range(n)]
    rows += [(5, 0, "user", "hi"), (5, 1, "user", "other"), (6, None, None, "alone"), (7, 0, "user", None), (None, 0, "user", "x")]
    rows += [(2, 0, "user", "hi")]  # a repeated row
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: (r.n_turns, r.snapshots, r.text) for r in chat.render_conversations(df).collect()}
    assert {k: v[:2] for k, v in got.items()} == {2: (4, 2), 5: (2, 1), 6: (1, 1)}
    assert got[5][2] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>user\nother<|im_end|>\n"


def test_empty_tables(nothing, spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pairs = nothing.select("doc_id", "text")
    for df in (
        shingle_join.shingle_join(nothing), line_dedup.dedupe_lines(nothing), substring_dedup.without_repeats(nothing),
        chunk_dedup.repeated_spans(nothing), *mixing.mix_sources(nothing), mixing.mixed_documents(nothing),
        fingerprints.fingerprints(pairs, ["doc_id"]), packing.pack_documents(nothing, path),
        chat.render_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")),
    ):
        assert df.count() == 0
