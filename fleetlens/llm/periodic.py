"""Periodic runs of words: boilerplate, loops of generated text and other stretches that repeat themselves.

A run is a stretch of consecutive words with smallest period q (words q apart are
equal) that is at least two periods long and that no neighbouring word extends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

LEAST_WORDS = 12
WORDS_AT_ONCE = 500_000


def suffix_tree(symbols: list[int]) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Suffix tree of ``symbols`` after Ukkonen, in linear time; the last symbol must occur once.

    Returns, for every inner node, its children by first symbol, and where its
    edge label starts and ends.  Node 0 is the root.  A negative child ~k is the
    leaf of the suffix that starts at k.
    """
    kids: list[dict[int, int]] = [{}]
    begin, end, link = [0], [0], [0]
    label: list[int] = []  # where each leaf's edge label starts
    node = length = first = pending = 0
    for at, symbol in enumerate(symbols):
        pending += 1
        fresh = 0  # the inner node made last, which still lacks its suffix link
        while pending:
            if not length:
                first = at
            child = kids[node].get(symbols[first])
            if child is None:
                kids[node][symbols[first]] = ~len(label)
                label.append(at)
                if fresh:
                    link[fresh] = node
                    fresh = 0
            else:
                if child >= 0:
                    start = begin[child]
                    span = end[child] - start
                    if length >= span:
                        node, first, length = child, first + span, length - span
                        continue
                else:
                    start = label[~child]
                if symbols[start + length] == symbol:
                    length += 1
                    if fresh:
                        link[fresh] = node
                    break
                inner = len(kids)
                kids.append({symbols[start + length]: child, symbol: ~len(label)})
                label.append(at)
                begin.append(start)
                end.append(start + length)
                link.append(0)
                kids[node][symbols[first]] = inner
                if child >= 0:
                    begin[child] = start + length
                else:
                    label[~child] = start + length
                if fresh:
                    link[fresh] = inner
                fresh = inner
            pending -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                first = at - pending + 1
    return kids, begin, end


class CommonExtension:
    """How far two suffixes of a sequence agree, each answer in constant time.

    A tour of the suffix tree notes the shallowest node passed between each
    leaf and the next.  The lowest common ancestor of two leaves is the shallowest
    node between them, which a table of minima over 1, 2, 4, ... steps gives.
    """

    def __init__(self, symbols: np.ndarray):
        kids, begin, end = suffix_tree(symbols.tolist() + [-1])
        leaves, passed = [], []
        stack = [(0, 0, 0)]
        while stack:
            node, above, between = stack.pop()
            if node < 0:
                leaves.append(~node)
                passed.append(between)
                continue
            depth = above + end[node] - begin[node]
            ordered = sorted(kids[node].items(), reverse=True)
            stack.extend((child, depth, depth) for _, child in ordered[:-1])
            stack.append((ordered[-1][1], depth, between))
        self.rank = np.empty(len(leaves), dtype=np.int64)
        self.rank[leaves] = np.arange(len(leaves))
        self.minima = [np.array(passed, dtype=np.int32)]
        while 2 << len(self.minima) - 1 <= len(leaves):
            last, step = self.minima[-1], 1 << len(self.minima) - 1
            self.minima.append(np.minimum(last[:-step], last[step:]))

    def __call__(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Common length of the suffixes at each two different places; the place after the end is allowed."""
        ranks = self.rank[one], self.rank[other]
        low, high = np.minimum(*ranks) + 1, np.maximum(*ranks) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(low), dtype=np.int64)
        for k in np.unique(level):
            of = np.flatnonzero(level == k)
            out[of] = np.minimum(self.minima[k][low[of]], self.minima[k][high[of] - (1 << k)])
        return out


def _next_lower(ranks: list[int]) -> np.ndarray:
    """For each place the next one with a lower rank, or the length."""
    out, open_places = [len(ranks)] * len(ranks), []
    for at, rank in enumerate(ranks):
        while open_places and ranks[open_places[-1]] > rank:
            out[open_places.pop()] = at
        open_places.append(at)
    return np.array(out, dtype=np.int64)


def maximal_runs(symbols: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """All runs of at least ``least`` symbols: rows of start, length and period, in that order.

    Every run holds a Lyndon word of its period, under the order of the symbols or
    its reverse, that is the longest one at its place.  So the longest Lyndon word at
    every place, under both orders, gives all candidates; each is extended both ways.
    The end counts as the lowest symbol, so as the highest in reverse, where a word that
    would reach it is none.
    """
    n = len(symbols)
    ahead, behind = CommonExtension(symbols), CommonExtension(symbols[::-1])
    ranks = ahead.rank[:n]
    found = []
    for order, last in ((ranks, n), (-ranks, n - 1)):
        after = _next_lower(order.tolist())
        places = np.flatnonzero(after <= last)
        after = after[places]
        period = after - places
        left = behind(n - places, n - after)
        length = left + period + ahead(places, after)
        runs = np.stack([places - left, length, period], axis=1)
        found.append(runs[length >= np.maximum(2 * period, least)])
    return np.unique(np.concatenate(found), axis=0)


def _stretches(words: np.ndarray, part: np.ndarray, least: int) -> np.ndarray:
    """For each word the number of the stretch that can hold runs and that it lies in; -1 for words in no run.

    In a run of 12 or more words every word lies in a window of six words that the run
    repeats; in shorter ones, of least // 2.  So only stretches covered by windows that
    occur again in the same stretch are left, until no more words go.
    """
    size = max(min(6, least // 2), 1)
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    places = np.arange(len(words))
    while len(places) >= size:
        inside = part[places]
        windows = np.zeros(len(places) - size + 1, dtype=np.uint64)
        for k in range(size):
            windows = windows * np.uint64(0xBF58476D1CE4E5B9) + mixed[places[k:len(places) - size + 1 + k]]
        windows = (windows ^ windows >> np.uint64(31)) + inside[:len(windows)].astype(np.uint64) * np.uint64(0x94D049BB133111EB)
        whole = np.flatnonzero(inside[:len(windows)] == inside[size - 1:])
        order = whole[np.argsort(windows[whole], kind="stable")]
        same = windows[order][1:] == windows[order][:-1]
        again = order[np.r_[same, False] | np.r_[False, same]]
        change = np.bincount(again, minlength=len(places) + 1) - np.bincount(again + size, minlength=len(places) + 1)[:len(places) + 1]
        covered = np.cumsum(change[:len(places)]) > 0
        kept = places[covered]
        if not len(kept):
            break
        breaks = (np.diff(kept) > 1) | (np.diff(part[kept]) != 0)
        number = np.r_[0, np.cumsum(breaks)]
        long_enough = np.bincount(number)[number] >= least
        part = np.full(len(words), -1)
        part[kept[long_enough]] = number[long_enough]
        if long_enough.all() and len(kept) == len(places):
            return part
        places = kept[long_enough]
    return np.full(len(words), -1)


def runs_of_texts(texts: list[list[bytes]], least: int = LEAST_WORDS) -> list[np.ndarray]:
    """The runs of each text, given as its words."""
    sizes = np.array([len(words) for words in texts], dtype=np.int64)
    ends = np.cumsum(sizes)
    numbers = pa.array([word for words in texts for word in words], pa.binary()).dictionary_encode().indices
    numbers = numbers.to_numpy(zero_copy_only=False).astype(np.int64)
    part = _stretches(numbers, np.repeat(np.arange(len(texts)), sizes), least)
    places = np.flatnonzero(part >= 0)
    found: list[list[np.ndarray]] = [[] for _ in texts]
    for stretch in np.split(places, np.flatnonzero(np.diff(part[places])) + 1) if len(places) else []:
        text = int(np.searchsorted(ends, stretch[0], side="right"))
        runs = maximal_runs(np.unique(numbers[stretch], return_inverse=True)[1], least)
        found[text].append(runs + [stretch[0] - (ends[text] - sizes[text]), 0, 0])
    return [np.concatenate(runs) if runs else np.empty((0, 3), dtype=np.int64) for runs in found]


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    if len(runs):
        edges = np.bincount(runs[:, 0] + runs[:, 2], minlength=len(words) + 1) - np.bincount(runs[:, 0] + runs[:, 1], minlength=len(words) + 1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """All periodic runs of at least ``least`` words in every document, and its text without the repeats.

    Returns doc_id, runs (start as a word number from 0, length and period in words,
    ordered by start, then period) and collapsed: the words joined by one space, of each
    run only the first period.  Words are split at ASCII white space and compared byte
    by byte.  A null or blank text has no runs and collapses to the empty string.
    Repeated rows give repeated rows; other columns are not read.  Documents are not
    shuffled.  Memory beyond the text itself grows with its longest periodic stretch, by
    some 500 bytes a word.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def answer(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        runs = runs_of_texts(texts, least)
        rows = np.concatenate(runs)
        structs = pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(3)], fields=list(run))
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0] + [len(r) for r in runs]), pa.int32()), structs)
        collapsed = pa.array([_collapsed(words, r) for words, r in zip(texts, runs)], pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([ids, lists, collapsed], names=["doc_id", "runs", "collapsed"])

    def find(batches):
        for batch in batches:
            texts, size, begin = [], 0, 0
            for at, text in enumerate(batch.column("text").cast(pa.binary())):
                texts.append((text.as_py() or b"").split())
                size += len(texts[-1])
                if size >= WORDS_AT_ONCE or at == batch.num_rows - 1:
                    yield answer(batch.column("doc_id").slice(begin, len(texts)), texts)
                    texts, size, begin = [], 0, at + 1

    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
              "runs array<struct<start: long, length: long, period: long>>, collapsed string")
