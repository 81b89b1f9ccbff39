"""Token ids of whole blocks of text, for byte-level BPE tokenizers.

A byte-level BPE never merges across the pieces of its split pattern, so a
block of texts is cut into pieces with array operations, and only pieces not
seen before go through the tokenizer.  Ids equal the tokenizer's own.
"""

from __future__ import annotations

import json
import unicodedata
from itertools import chain

import numpy as np

from voltaic.llm.hashing import mix, slice_hashes

LETTER, NUMBER, OTHER, SPACE = range(4)
SPACES = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# endings that stay with their apostrophe
CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]
MOST_PIECES = 200_000  # kept between blocks; their table takes about 200 bytes each


class BlockTokenizer:
    """Wraps the ``tokenizers`` file at ``path``; it must split as byte-level BPE does."""

    def __init__(self, path: str) -> None:
        self.path, self.tokenizer = path, None
        with open(path) as f:
            spec = json.load(f)
        splitter = spec.get("pre_tokenizer") or {}
        if splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError(f"{path} is no plain byte-level BPE")
        self.special = [t["content"].encode() for t in spec.get("added_tokens", [])]
        self.encode = self._single_pieces(spec["model"])
        # bytes of every token: a character of its entry each, but for special ones
        names = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.token_sizes = np.zeros(max(names.values()) + 1, np.int64)
        for name, i in names.items():
            self.token_sizes[i] = len(name)
        kinds = np.full(0x110000, OTHER, np.uint8)
        for i in range(0x110000):
            group = unicodedata.category(chr(i))[0]
            if group in "LN":
                kinds[i] = LETTER if group == "L" else NUMBER
        kinds[SPACES] = SPACE
        self.kinds = kinds
        self._forget()

    @staticmethod
    def _single_pieces(model: dict):
        """Encodes one piece; merges are by rank, which here must be the order of ids."""
        import tiktoken

        # the printable stand-ins that such vocabularies use for bytes
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        merged = [model["vocab"][a + b] for a, b in merges]
        if merged != sorted(merged):
            raise ValueError("merges are not in the order of their ids")
        tokens = [c for c in byte] + [a + b for a, b in merges]
        ranks = {bytes(byte[c] for c in t): model["vocab"][t] for t in tokens}
        return tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.flat, self.starts, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _plain(self, text: str) -> np.ndarray:
        """Ids of a text that may hold special tokens, by the tokenizer itself."""
        if self.tokenizer is None:
            from tokenizers import Tokenizer

            self.tokenizer = Tokenizer.from_file(self.path)
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _cut(self, c: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where the pieces of the split pattern start."""
        kind = self.kinds[c]
        first = np.zeros(len(c) + 1, bool)
        first[offsets] = True
        run = np.ones(len(c) + 1, bool)
        run[1:-1] = kind[1:] != kind[:-1]
        run |= first
        starts = run[:-1].copy()
        # a white-space run before other text gives up its last character, a space joins that text
        after = np.flatnonzero(run[:-1] & ~first[:-1] & (kind != SPACE))
        after = after[kind[after - 1] == SPACE]
        starts[after - 1] = True
        starts[after[c[after - 1] == 32]] = False
        marks = np.flatnonzero(starts & (c == 39))
        ends = np.append(offsets[1:], len(c))[np.searchsorted(offsets[1:], marks, side="right")] if len(marks) else marks
        open_ = np.ones(len(marks), bool)
        for ending in CONTRACTIONS:
            fits = open_ & (marks + len(ending) < ends)
            for k, letter in enumerate(ending, 1):
                fits[fits] = c[marks[fits] + k] == ord(letter)
            open_ &= ~fits
            at = marks[fits]
            starts[at + 1] = False
            past = at + len(ending) + 1
            starts[past[past < ends[fits]]] = True
        return np.flatnonzero(starts)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and each text's offset among them."""
        raw = data.tobytes()
        if any(s in raw for s in self.special):
            ids = [self._plain(raw[a:b].decode()) for a, b in zip(offsets[:-1], offsets[1:])]
            return np.concatenate(ids), np.cumsum([0, *map(len, ids)])
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        text = raw.decode()
        c = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
        starts = self._cut(c, chars)
        hashes = slice_hashes(mix(c.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)), starts, np.append(starts[1:], len(c)))
        unique, at, back = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > MOST_PIECES:
            self._forget()
        keys = unique.tolist()
        slots = np.array([self.known.get(k, -1) for k in keys])
        new = np.flatnonzero(slots < 0)
        if len(new):
            ends = np.append(starts[1:], len(c))
            pieces = [text[a:b] for a, b in zip(starts[at[new]].tolist(), ends[at[new]].tolist())]
            ids = list(map(self.encode, pieces))
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            slots[new] = len(self.sizes) + np.arange(len(new))
            self.known.update(zip([keys[i] for i in new.tolist()], slots[new].tolist()))
            self.starts = np.concatenate((self.starts, len(self.flat) + np.cumsum(sizes) - sizes))
            self.sizes = np.concatenate((self.sizes, sizes))
            self.flat = np.concatenate((self.flat, np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))))
        slots = slots[back]
        sizes = self.sizes[slots]
        total = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.flat[np.repeat(self.starts[slots] - total[:-1], sizes) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, chars)]


class WordPieceTokenizer(BlockTokenizer):
    """Wraps the ``sentencepiece`` BPE model at ``path`` for texts that start with a space.

    Its pieces hold spaces only at their front, so merges never cross the
    place between a word and the space after it.  The model adds a space of
    its own, which stands for the text's first.  ``changed`` marks words that
    do not come back byte for byte.
    """

    def __init__(self, path: str) -> None:
        import sentencepiece

        self.path, self.special = path, []
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.changed = model.unk_id()
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        if any("\u2581" in name.lstrip("\u2581") for name in names):
            raise ValueError(f"{path} has pieces that cross words")
        self.tokens = [bytes([int(name[1:-1], 16)]) if model.is_byte(i) else name.replace("\u2581", " ").encode() for i, name in enumerate(names)]
        self.token_sizes = np.array(list(map(len, self.tokens)))
        self.space = model.piece_to_id("\u2581")
        self._forget()

    def encode(self, word: str) -> list[int]:
        ids = self.model.encode(word[1:]) if len(word) > 1 else [self.space]
        return ids if b"".join([self.tokens[i] for i in ids]) == word.encode() else [self.changed]

    def _cut(self, c: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where spaces follow other text."""
        starts = c == 32
        starts[1:] &= c[:-1] != 32
        starts[offsets[offsets < len(c)]] = True
        return np.flatnonzero(starts)
