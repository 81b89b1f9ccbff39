"""Shards, tokenizer alignment and resampling against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest

from voltaic.llm import alignment, resampling, sharding
from voltaic.llm.tokens import WordPieceTokenizer

SCHEMA = "doc_id long, text string, size string, shard string, piece string, rank int"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdeXYZé7ß-") for _ in range(rng.randint(1, 8))) for _ in range(300)] + ["the", "of", "house", "あい"]
    rows = {i: "".join(rng.choice(words) + rng.choice("     \n.") for _ in range(rng.choice([3, 19, 60, 300]))) for i in range(150)}
    rows |= {i: rows[3] for i in range(150, 190)}  # copies
    odd = [None, "", " ", "  two  spaces  ", "\n\t\n", "x" * 3000 + " y", "a▁b", "<|endoftext|> and </s> <0x41>", "\x00", "ﬁ Å é", "🙂 ok", "." * 200]
    return {3 * i - 50: t for i, t in enumerate([*rows.values(), *odd])}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "s", "t", "u", 1) for k, t in texts.items()], SCHEMA).repartition(6)


def test_shards_have_equal_bytes_and_gapless_slots(docs, texts, monkeypatch):
    monkeypatch.setattr(sharding, "PIECE_BYTES", 4000)  # several pieces a shard
    dealt = sharding.shard_documents(docs, shards=5)
    assert set(dealt.columns) == set(docs.columns) | {"slot"}
    rows = dealt.collect()
    sizes = {k: len((t or "").encode()) + 16 for k, t in texts.items()}
    assert {r.doc_id: (r.size, r.text) for r in rows} == {k: (sizes[k], t) for k, t in texts.items()}
    slots, total = collections.defaultdict(list), collections.Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        total[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(total.values()) - min(total.values()) <= 2 * max(sizes.values())
    assert {(r.doc_id, r.shard, r.slot) for r in sharding.shard_documents(docs.repartition(3), shards=5).collect()} == {(r.doc_id, r.shard, r.slot) for r in rows}


def test_repeated_rows_and_missing_ids_have_shards(spark):
    df = spark.createDataFrame([(1, "a")] * 5 + [(None, None), (None, "b"), (2, None)], "doc_id long, text string")
    rows = sharding.shard_documents(df, shards=3).collect()
    assert len(rows) == 8 and len({r.shard for r in rows if r.doc_id == 1}) == 1
    assert len({(r.shard, r.slot) for r in rows}) == 8


def test_splitters_meet_their_tolerance(spark):
    keys = spark.range(20000).selectExpr("xxhash64(id) as key", "10 + id % 7 as size")
    cuts, below = sharding.splitters(keys, 8, 0.01)
    own = np.sort(np.array([r.key for r in keys.select("key").collect()], np.int64).view(np.uint64) ^ np.uint64(1 << 63))
    assert below.tolist() == np.searchsorted(own, cuts).tolist()
    assert np.abs(np.diff([0, *below.tolist(), 20000]) - 2500).max() < 60


def plain_alignment(texts):
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}

    def piece(i):
        name = second.id_to_piece(i)
        return bytes([int(name[1:-1], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    links, out = {}, {}
    for k, text in texts.items():
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes, b_bytes = [bytes(byte[c] for c in first.id_to_token(i)) for i in a], [piece(i) for i in b]
        if not text or not (b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode()):
            links[k], out[k] = [], (0, 0, 0, "")
            continue
        spans = []
        for tokens in (a_bytes, b_bytes):
            ends = np.cumsum([len(t) for t in tokens]).tolist()
            spans.append(list(zip([0, *ends[:-1]], ends)))
        links[k] = [(x, y) for x, (s, e) in zip(a, spans[0]) for y, (u, v) in zip(b, spans[1]) if s < v and u < e]
        groups, last = [], 0
        for end in sorted({e for _, e in spans[0]} & {e for _, e in spans[1]}):
            own = [[str(i) for i, (s, e) in zip(ids, sp) if last <= s and e <= end] for ids, sp in zip((a, b), spans)]
            groups.append("|".join(map(",".join, own)))
            last = end
        out[k] = (len(a), len(b), len(groups), ";".join(groups))
    counts = collections.Counter(pair for own in links.values() for pair in set(own))
    best = collections.Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return {
        k: (*out[k], len(own), sum(counts[p] == best[p[0]] for p in own), sum(counts[p] for p in own)) for k, own in links.items()
    }


def test_alignment_equals_brute_force(docs, texts, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_TOKENS", 700)
    monkeypatch.setattr(alignment, "FAN_IN", 2)
    folder = os.environ["TOKENIZER_DIR"]
    found = alignment.align_tokenizers(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.groups, r.n_links, r.n_best, r.count_sum) for r in found.collect()}
    short = {k: t for k, t in texts.items()}
    expected = plain_alignment(short)
    assert {k: v for k, v in got.items() if v != expected[k]} == {}
    assert len(got) == len(texts) and sum(v[0] == 0 for v in got.values()) == 3


def test_perfect_hash_has_no_gaps():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 50_000))
    assert np.array_equal(np.sort(alignment.PerfectHash(keys)(keys)), np.arange(len(keys)))
    assert alignment.PerfectHash(keys[:0])(keys[:3]).tolist() == [-1] * 3


def test_words_with_changed_bytes_are_marked():
    encode = WordPieceTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert encode.encode(" a▁") == [encode.changed] and encode.encode(" ") == [encode.space]


def plain_resampling(texts, target, percent=25):
    def features(text):
        plain = (text or "").translate({c: c + 32 for c in range(65, 91)})
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", plain)
        return words, [zlib.crc32(f.encode()) % 10000 for f in [*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))]]

    own = {k: features(t) for k, t in texts.items()}
    have = collections.Counter(b for _, found in own.values() for b in found)
    want = collections.Counter(b for t in target for b in features(t)[1])
    s_all, t_all = sum(have.values()) + 10000, sum(want.values()) + 10000
    gain = lambda b: math.floor(1000 * math.log((want[b] + 1) * s_all / ((have[b] + 1) * t_all)))
    out = {}
    for k, (words, found) in own.items():
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16)
        out[k] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    fit = sorted((k for k in own if len(own[k][0]) >= 20), key=lambda k: (-out[k][2], k))
    for i, k in enumerate(fit[: len(fit) * percent // 100], 1):
        out[k][3] = i
    return {k: tuple(v) for k, v in out.items()}


def test_resampling_equals_brute_force(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(resampling, "SEGMENT_ROWS", 16)
    monkeypatch.setattr(resampling, "SAMPLE_STEP", 4)
    target = [texts[-50], texts[-20], None, "the house of the house"]
    rows = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    got = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in rows}
    assert len(rows) == len(texts) and got == plain_resampling(texts, target)


def test_rows_between_splitters():
    rng = np.random.default_rng(3)
    scores, ids = rng.integers(0, 5, 500), rng.integers(0, 40, 500)
    order = np.lexsort((ids, -scores))[::37]
    found = resampling._segment(scores, ids, scores[order], ids[order])
    cuts = [(-s, i) for s, i in zip(scores[order].tolist(), ids[order].tolist())]
    assert found.tolist() == [sum(c <= (-s, i) for c in cuts) for s, i in zip(scores.tolist(), ids.tolist())]


def test_empty_tables(spark, docs):
    nothing, folder = docs.limit(0), os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert sharding.shard_documents(nothing).count() == alignment.align_tokenizers(nothing, *files).count() == 0
    assert resampling.resample(nothing, docs.select("text")).count() == 0
    assert resampling.resampled_documents(docs, nothing.select("text")).columns == docs.columns
