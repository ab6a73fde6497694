"""Benchmark decontamination with a generalised suffix automaton of the benchmark items.

Documents are streamed word by word through an automaton that holds every item. It knows at each
word the longest run of item words that ends there. Runs of ``window`` words, and shorter items as
a whole, are hits. Only stretches of a document whose word pairs all occur in items are streamed;
no other stretch can hold a hit, except of one-word items, for which single words are tested.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.llm.textarrays import PUNCTUATION, WordHasher, chain64, share, shared_value, slices, text_bytes

WINDOW_WORDS = 10
#: Benchmark words per automaton; a larger benchmark is split over several, applied in turn.
AUTOMATON_WORDS = 2_000_000
_TABLE_BITS = 22

_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_FOUND = T.StructType(
    [
        T.StructField("words", T.LongType()),
        T.StructField("hits", T.LongType()),
        T.StructField(
            "spans",
            T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])),
        ),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


class ItemAutomaton:
    """Suffix automaton over the word hashes of all items, with the items of each window."""

    def __init__(self, window: int) -> None:
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.items: list[tuple[str, list[int]]] = []
        self.table = np.zeros(1 << _TABLE_BITS, np.bool_)
        self.shortest = window

    def _state(self, length: int, edges: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.next.append(edges)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, source: int, word: int, target: int) -> int:
        """The state for ``source`` plus ``word`` alone, cut off from a state of longer strings."""
        if self.length[target] == self.length[source] + 1:
            return target
        clone = self._state(self.length[source] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while source >= 0 and self.next[source].get(word) == target:
            self.next[source][word] = clone
            source = self.link[source]
        return clone

    def add(self, item_id: str, words: np.ndarray) -> None:
        if not len(words):
            return
        last, symbols = 0, words.tolist()
        for word in symbols:
            known = self.next[last].get(word)
            if known is not None:
                last = self._split(last, word, known)
                continue
            state, at = self._state(self.length[last] + 1, {}, 0), last
            while at >= 0 and word not in self.next[at]:
                self.next[at][word] = state
                at = self.link[at]
            if at >= 0:
                self.link[state] = self._split(at, word, self.next[at][word])
            last = state
        self.items.append((item_id, symbols))
        self.shortest = min(self.shortest, len(symbols))

    def finish(self) -> ItemAutomaton:
        """Mark each state with the windows that end in it, shortest first."""
        own: dict[int, tuple[int, set[str]]] = {}
        for item_id, symbols in self.items:
            size, state = min(self.window, len(symbols)), 0
            for k, word in enumerate(symbols, 1):
                state = self.next[state][word]
                if k >= size:
                    at = state
                    while self.length[self.link[at]] >= size:
                        at = self.link[at]
                    # a state holds strings of several lengths; windows of each length count apart
                    own.setdefault((at, size), set()).add(item_id)
        marks: dict[int, list[tuple[int, tuple[str, ...]]]] = {}
        for (at, size), ids in own.items():
            marks.setdefault(at, []).append((size, tuple(ids)))
        self.ends: list[tuple] = [()] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.ends[state] = (*self.ends[self.link[state]], *sorted(marks.get(state, [])))
        for _, symbols in self.items:
            self.table[_slots(np.array(symbols, np.uint64), self.shortest)] = True
        self.items = []
        return self

    def scan(self, words: list[int]) -> Iterator[tuple[int, int, tuple[str, ...]]]:
        """(first word, last word + 1, items) of every window in a stretch of words."""
        state = length = 0
        for k, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
                for size, ids in self.ends[state]:
                    if size <= length:
                        yield k - size, k, ids


def _slots(words: np.ndarray, shortest: int) -> np.ndarray:
    """Places of the words, or word pairs where no item has one word only, in the test table."""
    keys = chain64(words, 1 if shortest == 1 else 2)
    return (keys >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


def _stretches(automaton: ItemAutomaton, doc: np.ndarray, words: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of words, each within a document, that may hold a window."""
    if not len(words):
        return
    known = automaton.table[_slots(words, automaton.shortest)]
    extra = 0 if automaton.shortest == 1 else 1
    if extra:
        known = known & (doc[1:] == doc[:-1])
    bounds = np.flatnonzero(np.diff(np.concatenate(([False], known, [False])).astype(np.int8)))
    for a, b in bounds.reshape(-1, 2)[np.diff(bounds)[::2] >= automaton.shortest - extra].tolist():
        if extra:
            yield a, b + 1
        else:
            cuts = (np.flatnonzero(np.diff(doc[a:b])) + a + 1).tolist()
            yield from zip([a, *cuts], [*cuts, b], strict=True)


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with overlapping and touching ones joined."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _automata(benchmark: DataFrame, window: int) -> list[ItemAutomaton]:
    hasher = WordHasher(PUNCTUATION)
    out, size = [ItemAutomaton(window)], 0
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text")
    for item_id, text in items.toLocalIterator():
        data, offsets = text_bytes(pa.array([text], pa.string()))
        words = hasher.words(data, offsets).hash
        if size and size + len(words) > AUTOMATON_WORDS:
            out.append(ItemAutomaton(window))
            size = 0
        out[-1].add(item_id, words)
        size += len(words)
    return [a.finish() for a in out]


def _marker(automaton, text: str, keep: list[str]):
    """A function over Arrow batches that adds a document's hits to those found before."""

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, hasher = shared_value(automaton), WordHasher(PUNCTUATION)
        for batch in batches:
            row = batch.column(0)
            data, offsets = text_bytes(pc.struct_field(row, text))
            n = batch.num_rows
            spans: dict[int, list[tuple[int, int]]] = {}
            items: dict[int, set[str]] = {}
            if batch.num_columns > 1:
                for k, found in enumerate(batch.column(1).to_pylist()):
                    if found["items"]:
                        spans[k] = [(s["start"], s["end"]) for s in found["spans"]]
                        items[k] = set(found["items"])
            counts, hits = np.zeros(n, np.int64), np.zeros(n, np.int64)
            for lo, hi in slices(offsets):
                words = hasher.words(data, offsets[lo : hi + 1])
                counts[lo:hi] = np.bincount(words.doc, minlength=hi - lo)
                for a, b in _stretches(scanner, words.doc, words.hash):
                    k = lo + int(words.doc[a])
                    for first, last, ids in scanner.scan(words.hash[a:b].tolist()):
                        start, end = words.start[a + first], words.end[a + last - 1]
                        spans.setdefault(k, []).append((int(start - offsets[k]), int(end - offsets[k])))
                        items.setdefault(k, set()).update(ids)
                for k in spans.keys() & set(range(lo, hi)):
                    spans[k] = merge_spans(spans[k])
                    edges = np.searchsorted(words.start, np.array(spans[k]) + offsets[k])
                    hits[k] = (edges[:, 1] - edges[:, 0]).sum()
            found = [
                pa.array(counts),
                pa.array(hits),
                pa.array([[{"start": a, "end": b} for a, b in spans.get(k, ())] for k in range(n)], pa.list_(_SPAN)),
                pa.array([sorted(items.get(k, ())) for k in range(n)], pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.StructArray.from_arrays([pc.struct_field(row, c) for c in keep], names=keep),
                    pa.StructArray.from_arrays(found, names=["words", "hits", "spans", "items"]),
                ],
                names=["row", "found"],
            )

    return mark


def find_benchmark_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) as struct ``row``, with struct ``found``.

    ``found`` holds the number of words and of hit words, the merged byte spans of the hits and the
    ids of the items that they belong to. Words are runs of ASCII letters (A-Z as a-z), digits and
    non-ASCII characters. A NULL or empty text has no words. A NULL item text has no windows; a NULL
    item id is reported as an empty string. Repeated ids count once.
    """
    out = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    kept = list(docs.columns if keep is None else keep)
    automata = _automata(benchmark, window)
    for k, automaton in enumerate(automata):
        names = kept if k == len(automata) - 1 else docs.columns
        row = T.StructType([T.StructField(c, docs.schema[c].dataType) for c in names])
        shared = share(docs.sparkSession, automaton)
        schema = T.StructType([T.StructField("row", row), T.StructField("found", _FOUND)])
        out = out.mapInArrow(_marker(shared, text, names), schema)
    return out


def remove_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_span_words: int = 0,
    max_coverage: float = 0.5,
) -> DataFrame:
    """``docs`` without the passages that they share with the benchmark.

    A document with at most ``max_span_words`` hit words stays as it is. One with more than
    ``max_coverage`` of its words hit is dropped. Any other loses the hit spans from its text.
    Rows without hits, NULL and empty texts among them, pass unchanged, as do all other columns.
    """
    found = find_benchmark_windows(docs, benchmark, window)
    cut = F.col("found.hits") > max_span_words
    raw = F.encode(F.col("row.text"), "UTF-8")
    spans = F.col("found.spans")
    # the bytes from each span's end to the next one's start, and those before the first
    starts = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.octet_length(raw).cast("bigint")))
    ends = F.concat(F.array(F.lit(0).cast("bigint")), F.transform(spans, lambda s: s["end"]))
    pieces = F.transform(
        F.arrays_zip(ends.alias("a"), starts.alias("b")),
        lambda p: F.decode(F.substring(raw, (p["a"] + 1).cast("int"), (p["b"] - p["a"]).cast("int")), "UTF-8"),
    )
    text = F.when(cut, F.array_join(pieces, "")).otherwise(F.col("row.text"))
    kept = found.filter(~cut | (F.col("found.hits") <= max_coverage * F.col("found.words")))
    return kept.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
