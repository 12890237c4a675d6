"""Exact SentencePiece segmentation in one left-to-right pass.

An Aho-Corasick automaton over the vocabulary reports, at every character,
all pieces that end there (its output links).  Each of them can extend the
best segmentation that stops where it starts, so one pass fills a table with
the last piece and the token count of *every* prefix:

* unigram models keep the candidate with the highest summed score (Viterbi);
* BPE models have no path score.  There, the encoding of a prefix ends in the
  one piece that its merges never join with the piece before it, so a
  candidate counts only if that pair stays apart (`_stay_apart`).

Both give the ids of the sentencepiece library itself.
"""

from __future__ import annotations

import re
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import sentencepiece

SPACE = "▁"  # how vocabularies write a space
_WORDS = re.compile(r" +[^ ]*")
_RUNS = re.compile(r" *[^\W\d_]+| *(?:[^\w ]|[\d_])+| +")


class PieceModel:
    """A SentencePiece model file's content, ready to encode, count and decode.

    ``kind`` is "bpe" or "unigram".  Only models with the identity normaliser, a
    dummy leading space and byte fallback are taken; others raise ValueError.
    """

    def __init__(self, content: bytes, kind: str = "bpe", cached_words: int = 800_000):
        if kind not in ("bpe", "unigram"):
            raise ValueError(f"unknown model kind {kind!r}")
        sp = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.kind, self.cached_words = kind, cached_words
        self.surface: list[bytes] = []
        self.byte_ids = np.zeros(256, dtype="<i4")
        self.score: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.automaton = ahocorasick.Automaton()
        for i in range(sp.vocab_size()):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.surface.append(bytes([int(piece[3:5], 16)]))
            elif sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i):
                self.surface.append(b"")
            else:
                text = piece.replace(SPACE, " ")
                self.surface.append(text.encode())
                self.ids[text], self.score[text] = i, sp.get_score(i)
                self.automaton.add_word(text, text)
        if not self.byte_ids.any() or sp.encode("ﬁ  a ") != sp.encode("ﬁ  a ".replace(" ", SPACE)) \
                or sp.decode(sp.encode(" ﬁ  a ")) != " ﬁ  a ":
            raise ValueError("the model must keep text as it is and fall back to bytes")
        self.automaton.make_automaton()
        self.unknown_score = min(self.score.values()) - 10
        self.by_word = not any(" " in text.lstrip(" ") for text in self.ids)
        # Words split further into runs of letters and of other characters, but for the few pieces that hold both.
        self.mixed = [text for text in self.ids if len(_RUNS.findall(text)) > 1]
        self.apart: dict[tuple[str, str], bool] = {}
        self.borders: dict[int, dict[str, list[tuple[str, float]]]] = {0: {}, -1: {}}
        self.encoded: dict[str, bytes] = {}
        self.encoded_runs: dict[str, bytes] = {}
        self.counted: dict[str, int] = {}
        self.counted_runs: dict[str, int] = {}

    def table(self, text: str) -> tuple[list[str | None], list[int]]:
        """For every prefix of ``text`` (already in vocabulary form): its last piece and its token count.

        A last piece of None is a character outside the vocabulary, written as one token per byte.
        """
        last: list[str | None] = [None] * (len(text) + 1)
        count = [0] * (len(text) + 1)
        best = [0.0] * (len(text) + 1)
        done, unigram = 0, self.kind == "unigram"

        def unknown(end: int) -> None:
            count[end] = count[end - 1] + len(text[end - 1].encode("utf-8", "replace"))
            best[end] = best[end - 1] + self.unknown_score

        found = False
        for end, piece in self.automaton.iter(text):
            end += 1
            if end != done:
                if done and not found:
                    unknown(done)
                for gap in range(done + 1, end):
                    unknown(gap)
                done, found = end, False
            start = end - len(piece)
            if unigram:
                total = best[start] + self.score[piece]
                if not found or total > best[end]:
                    last[end], count[end], best[end], found = piece, count[start] + 1, total, True
            elif not found and (last[start] is None or self._stay_apart(last[start], piece)):
                last[end], count[end], found = piece, count[start] + 1, True
        if done and not found:
            unknown(done)
        for gap in range(done + 1, len(text) + 1):
            unknown(gap)
        return last, count

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether BPE merging of ``left + right`` never joins characters across the border of the two pieces.

        Merges run in rank order, so the symbols at the border grow along `_border`.  The pieces are joined
        if at some time the two symbols there have a merge that comes before either is merged away from it.
        """
        known = self.apart.get((left, right))
        if known is not None:
            return known
        before, after = self._border(left, -1), self._border(right, 0)
        i = j = 0
        while known is None:
            a, a_ends = before[i]
            b, b_ends = after[j]
            joined = self.score.get(a + b)
            if joined is not None and -joined < a_ends and -joined <= b_ends:
                known = False
            elif a_ends > b_ends:
                j += 1
            elif a_ends < inf:
                i += 1
            else:
                known = True
        if len(self.apart) >= self.cached_words:
            self.apart.clear()
        self.apart[left, right] = known
        return known

    def _border(self, piece: str, side: int) -> list[tuple[str, float]]:
        """The symbols at one side (0 left, -1 right) of a piece while it is merged, each with the rank that ends it."""
        known = self.borders[side].get(piece)
        if known is None:
            if len(piece) == 1:
                known = [(piece, inf)]
            else:
                inner = self._border(self._last_merge(piece)[side], side)
                known = [*inner[:-1], (inner[-1][0], -self.score[piece]), (piece, inf)]
            self.borders[side][piece] = known
        return known

    def _last_merge(self, piece: str) -> list[str]:
        """The two pieces whose merge makes this one."""
        parts = list(piece)
        while len(parts) > 2:
            i = min((-self.score[joined], i) for i in range(len(parts) - 1)
                    if (joined := parts[i] + parts[i + 1]) in self.score)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def words(self, text: str) -> list[str]:
        """The text cut before its runs of spaces, each part without its first space."""
        text = text.replace(SPACE, " ")
        if not text:
            return []
        if not self.by_word:
            return [text]
        if "  " not in text and text[0] != " ":
            return text.split(" ")
        return [part[1:] for part in _WORDS.findall(" " + text)]

    def _runs(self, word: str) -> list[str]:
        word = " " + word
        if len(self.mixed) > 50 or any(piece in word for piece in self.mixed):
            return [word]
        return _RUNS.findall(word)

    def _encode_run(self, run: str) -> bytes:
        last, _ = self.table(run)
        out: list[bytes] = []
        end = len(run)
        while end:
            piece = last[end]
            if piece is None:
                out.append(self.byte_ids[list(run[end - 1].encode("utf-8", "replace"))].tobytes())
                end -= 1
            else:
                out.append(self.ids[piece].to_bytes(4, "little"))
                end -= len(piece)
        return b"".join(reversed(out))

    def _remember(self, cache: dict, key: str, value):
        if len(key) <= 64:
            if len(cache) >= self.cached_words:
                cache.clear()
            cache[key] = value
        return value

    def _word_ids(self, word: str) -> bytes:
        out = []
        for run in self._runs(word):
            ids = self.encoded_runs.get(run)
            out.append(self._remember(self.encoded_runs, run, self._encode_run(run)) if ids is None else ids)
        return self._remember(self.encoded, word, b"".join(out))

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a whole text."""
        get = self.encoded.get
        parts = [self._word_ids(w) if (ids := get(w)) is None else ids for w in self.words(text)]
        return np.frombuffer(b"".join(parts), dtype="<i4")

    def _word_count(self, word: str) -> int:
        total = 0
        for run in self._runs(word):
            n = self.counted_runs.get(run)
            total += self._remember(self.counted_runs, run, self.table(run)[1][-1]) if n is None else n
        return self._remember(self.counted, word, total)

    def word_counts(self, text: str) -> list[int]:
        """Token count of each of the text's `words`; their running sum is the count of every prefix that ends a word."""
        get = self.counted.get
        return [self._word_count(w) if (n := get(w)) is None else n for w in self.words(text)]

    def _inside(self, word: str) -> list[int]:
        """Token count after each character of a word and the space before it."""
        counts: list[int] = []
        for run in self._runs(word):
            base = counts[-1] if counts else 0
            counts += [base + n for n in self.table(run)[1][1:]]
        return counts

    def prefix_counts(self, text: str) -> np.ndarray:
        """Exact token count of every prefix of the text, from the empty one to the whole."""
        counts, before = [0], 0
        for i, word in enumerate(self.words(text)):
            inside = self._inside(word)
            counts += [before + n for n in inside[i == 0:]]  # the space before the first word is not in the text
            before += inside[-1]
        return np.array(counts, dtype=np.int64)

    def longest_prefix(self, text: str, limit: int) -> int:
        """Characters of the longest prefix that encodes into at most ``limit`` tokens."""
        before, at = 0, -1
        for word, n in zip(self.words(text), self.word_counts(text)):
            if before + n > limit:
                return max([at, 0, *(at + k for k, c in enumerate(self._inside(word), 1) if before + c <= limit)])
            before += n
            at += len(word) + 1
        return len(text)

    def decode(self, ids) -> str:
        """The text of ids that `encode` made."""
        surface = self.surface
        return b"".join([surface[i] for i in ids]).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def loaded_model(content: bytes, kind: str) -> PieceModel:
    """The model in this Python worker, built once and kept with its word cache."""
    return PieceModel(content, kind)
