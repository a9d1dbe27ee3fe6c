"""Word-level byte-pair encoding of whole texts, exactly as a ``tokenizer.json`` file defines it.

A text is split into pre-tokens once, and only pre-tokens that a worker has not
met before go through the merges, many at a time in flat numpy arrays.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable

import numpy as np
from tokenizers import Tokenizer

# Texts made of these characters alone need no Unicode tables beyond Latin:
# they are already composed, lower-casing keeps them in range, and the two
# classes below are their letters and numerals after lower-casing.
_PLAIN = re.compile("[^\t\n\r -~¡-įı-ſ]")
_LETTER, _NUMERAL = "a-zªµºß-öø-ſ", "0-9²³¹¼-¾"
_WORD = re.compile(f"'(?:[stmd]|re|ve|ll)|[{_LETTER}]+|[{_NUMERAL}]|[^\\s{_LETTER}{_NUMERAL}]+")
# The split that the fast path stands for; a file with another one uses the library's splitter throughout.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies use for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = (b for b in range(256) if b not in printable)
    return [chr(c) for _, c in sorted([*zip(printable, printable), *((b, 256 + n) for n, b in enumerate(rest))])]


class WordBpe:
    """Splits texts into pre-tokens and encodes pre-tokens in batches."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        end = model["end_of_word_suffix"] or ""
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self._fast = _SPLIT in json.dumps(spec["pre_tokenizer"]).replace("\\\\", "\\")
        self.tokens = [""] * (1 + max(*vocab.values(), *self.special.values(), 0))
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        letters = byte_characters()
        self._bytes = {c: b for b, c in enumerate(letters)}
        self._inner = np.array([vocab[c] for c in letters], np.int64)
        self._last = np.array([vocab[c + end] for c in letters], np.int64)
        # One sorted table of mergeable pairs: left id and right id in one key, with rank and result.
        pairs = [p if isinstance(p, list) else p.split(" ") for p in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys, self._rank, self._made = keys[order], np.append(order, len(order)), made[order]

    def split(self, text: str | None) -> list[str]:
        """The pre-tokens of a text; a special token's string is one pre-token of its own."""
        if not text:
            return []
        if self._special is None or "<" not in text or not self._special.search(text):
            return self._split(text)
        return [w for part in self._special.split(text) if part for w in ([part] if part in self.special else self._split(part))]

    def _split(self, text: str) -> list[str]:
        if self._fast and not _PLAIN.search(text):
            return _WORD.findall(text.lower())
        normal = self.library.normalizer.normalize_str(text) if self.library.normalizer else text
        return [bytes(map(self._bytes.__getitem__, piece)).decode()
                for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]

    def encode(self, words: list[str]) -> list[np.ndarray]:
        """Token ids of each pre-token.

        Every round finds, in each word that can still merge, the pair of lowest
        rank and merges all its occurrences from the left.
        """
        done: list[np.ndarray] = [np.empty(0, np.int64)] * len(words)
        raw = [w.encode("utf-8") for w in words]
        live = np.array([n for n, w in enumerate(words) if w not in self.special and raw[n]], np.int64)
        for n, w in enumerate(words):
            if w in self.special:
                done[n] = np.array([self.special[w]])
        if not len(live):
            return done
        data = np.frombuffer(b"".join(raw[n] for n in live), np.uint8)
        sizes = np.array([len(raw[n]) for n in live])
        starts = np.cumsum(sizes) - sizes
        symbols = self._inner[data]
        symbols[starts + sizes - 1] = self._last[data[starts + sizes - 1]]
        never = len(self._keys)

        def search(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            """Where the pairs stand in the sorted table; ``never`` for those that do not merge."""
            pair = left << 32 | right
            at = np.minimum(np.searchsorted(self._keys, pair), never - 1)
            return np.where(self._keys[at] == pair, at, never)

        # For each symbol, the place of the pair that it begins.
        at = np.append(search(symbols[:-1], symbols[1:]), never)
        at[starts + sizes - 1] = never
        while len(live):
            rank = self._rank[at]
            lowest = np.minimum.reduceat(rank, starts)
            over = lowest == never
            for n, a, b in zip(live[over].tolist(), starts[over].tolist(), (starts + sizes)[over].tolist()):
                done[n] = symbols[a:b]
            hit = np.flatnonzero((rank == np.repeat(lowest, sizes)) & (rank < never))
            # In a chain of overlapping pairs (aaaa) every second one merges.
            nth = np.arange(len(hit))
            chain = np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) != 1, nth, 0))
            hit = hit[(nth - chain) % 2 == 0]
            symbols = symbols.copy()
            symbols[hit] = self._made[at[hit]]
            stays = np.repeat(~over, sizes)
            stays[hit + 1] = False
            place = np.cumsum(stays) - 1
            sizes = np.add.reduceat(stays.astype(np.int64), starts)[~over]
            live, symbols, at, hit = live[~over], symbols[stays], at[stays], place[hit]
            starts = np.cumsum(sizes) - sizes
            # Only pairs with a merged symbol are new.
            new = np.concatenate([hit, hit[hit > 0] - 1])
            new = new[new < len(symbols) - 1]
            at[new] = search(symbols[new], symbols[new + 1])
            at[starts + sizes - 1] = never
        return done


class WordMemo(dict):
    """What ``make`` gives for each pre-token met so far, at most ``limit`` of them."""

    def __init__(self, bpe: WordBpe, make: Callable[[np.ndarray], object], limit: int = 500_000) -> None:
        super().__init__()
        self.bpe, self.make, self.limit = bpe, make, limit

    def look_up(self, texts: list[list[str]]) -> list[list]:
        """The entry of every pre-token of several texts; new ones are encoded together.

        With more than ``limit`` entries all are forgotten first.
        """
        found = [[*map(self.get, words)] for words in texts]
        holes = [n for n, entries in enumerate(found) if None in entries]
        new = list({w for n in holes for w, entry in zip(texts[n], found[n]) if entry is None})
        if len(self) + len(new) > self.limit:
            self.clear()
        fresh = {}
        for k in range(0, len(new), 4000):
            part = new[k:k + 4000]
            fresh.update(zip(part, map(self.make, self.bpe.encode(part))))
        self.update(fresh)
        for n in holes:
            found[n] = [fresh[w] if entry is None else entry for w, entry in zip(texts[n], found[n])]
        return found


_LOADED: dict[str, WordBpe] = {}


def word_bpe(path: str) -> WordBpe:
    """The encoder of a file, loaded once per Python process."""
    if path not in _LOADED:
        _LOADED[path] = WordBpe(path)
    return _LOADED[path]


def text_groups(texts: list[str | None], characters: int = 2_000_000) -> Iterable[range]:
    """Ranges of consecutive texts of about so many characters together, to bound memory."""
    first, held = 0, 0
    for n, text in enumerate(texts):
        held += len(text or "")
        if held >= characters:
            yield range(first, n + 1)
            first, held = n + 1, 0
    if first < len(texts):
        yield range(first, len(texts))
