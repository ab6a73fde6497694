"""Byte-level BPE: texts to token ids by the ranks of a public vocabulary, and back to bytes.

A text is split by a pattern, and each distinct word of a batch is encoded once: its bytes are folded
by merging the pair of lowest rank again and again. The words of a batch are folded side by side in
numpy. Decoding concatenates the tokens' byte strings.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.textarrays import ranges, share, shared_value, slices, text_bytes

#: The published split pattern of the .tiktoken rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words whose tokens a task remembers.
_REMEMBERED = 500_000
_NO_MERGE = np.int32(2**31 - 1)
_WIDTHS = (8, 16, 32, 64)


class Ranks(NamedTuple):
    """``pairs`` holds (left << 32 | right) of all tokens that join to a token, sorted; ``merged`` that token."""

    tokens: dict[bytes, int]
    pairs: np.ndarray
    merged: np.ndarray


def read_ranks(spark: SparkSession, path: str) -> Ranks:
    """Read a rank file: per line a base64 token and its rank. Vocabularies are small by nature."""
    lines = spark.sparkContext.binaryFiles(path).values().first().split(b"\n") if "://" in path else open(path, "rb").read().split(b"\n")
    tokens = {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())}
    pairs = {}
    for token, rank in tokens.items():
        for k in range(1, len(token)):
            left, right = tokens.get(token[:k]), tokens.get(token[k:])
            if left is not None and right is not None:
                pairs[left << 32 | right] = rank
    keys = np.array(sorted(pairs), np.int64)
    return Ranks(tokens, keys, np.array([pairs[k] for k in keys.tolist()], np.int32))


class Encoder:
    """Encodes words by folding merges in rank order."""

    def __init__(self, ranks: Ranks) -> None:
        self.ranks = ranks
        self.bytes = np.array([ranks.tokens.get(bytes([b]), -1) for b in range(256)], np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair joins to, or ``_NO_MERGE``; -1 marks places without a token."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        at = np.minimum(np.searchsorted(self.ranks.pairs, keys), len(self.ranks.pairs) - 1)
        return np.where((self.ranks.pairs[at] == keys) & (left >= 0) & (right >= 0), self.ranks.merged[at], _NO_MERGE)

    def encode(self, words: list[bytes]) -> list[list[int]]:
        out: list[list[int]] = [[self.ranks.tokens.get(w, -1)] for w in words]
        open_ = [k for k, ids in enumerate(out) if ids[0] < 0]
        low = 0
        for width in _WIDTHS:
            some = [k for k in open_ if low < len(words[k]) <= width]
            low = width
            if some:
                for k, ids in zip(some, self._fold([words[k] for k in some], width), strict=True):
                    out[k] = ids
        for k in open_:
            if len(words[k]) > low:
                out[k] = self._fold_long(words[k])
        return out

    def _fold(self, words: list[bytes], width: int) -> list[list[int]]:
        """Fold words of up to ``width`` bytes side by side, one merge for each in a step."""
        sizes = np.array([len(w) for w in words])
        ids = np.full((len(words), width + 1), -1, np.int32)
        ids[np.arange(width + 1) < sizes[:, None]] = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        rank = self._rank(ids[:, :-1], ids[:, 1:])
        done = ids.copy()
        rows, places = np.arange(len(words)), np.arange(width + 1)
        while len(rows):
            best = rank.argmin(axis=1)
            token = rank[np.arange(len(rows)), best]
            ends = token == _NO_MERGE
            if ends.any():
                done[rows[ends]] = ids[ends]
                rows, ids, rank, best, token = rows[~ends], ids[~ends], rank[~ends], best[~ends], token[~ends]
            own = np.arange(len(rows))
            shifted = np.minimum(places + (places > best[:, None]), width)
            ids = np.take_along_axis(ids, shifted, axis=1)
            ids[:, -1] = -1
            ids[own, best] = token
            rank = np.take_along_axis(rank, np.minimum(shifted[:, :-1], width - 1), axis=1)
            rank[:, -1] = _NO_MERGE
            rank[own, best] = self._rank(token, ids[own, best + 1])
            before = np.maximum(best - 1, 0)
            rank[own, before] = np.where(best > 0, self._rank(ids[own, before], token), rank[own, before])
        return [row[:n] for row, n in zip(done.tolist(), (done >= 0).sum(axis=1).tolist(), strict=True)]

    def _fold_long(self, word: bytes) -> list[int]:
        """The same fold for one long word, with a heap of its pairs."""
        ids = self.bytes[np.frombuffer(word, np.uint8)]
        first = self._rank(ids[:-1], ids[1:])
        heap = [(r, k, k + 1) for k, r in enumerate(first.tolist()) if r != _NO_MERGE]
        heapq.heapify(heap)
        ids = ids.tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        merged = dict(zip(self.ranks.pairs.tolist(), self.ranks.merged.tolist(), strict=True))
        while heap:
            rank, k, n = heapq.heappop(heap)
            if ids[k] < 0 or after[k] != n or n >= len(ids) or merged.get(ids[k] << 32 | ids[n]) != rank:
                continue
            ids[k], ids[n], after[k] = rank, -1, after[n]
            if after[n] < len(ids):
                before[after[n]] = k
            for a, b in ((before[k], k), (k, after[k])):
                if a >= 0 and b < len(ids) and (r := merged.get(ids[a] << 32 | ids[b])) is not None:
                    heapq.heappush(heap, (r, a, b))
        return [i for i in ids if i >= 0]


def _encoder(shared):
    """A function over (row, text) batches that replaces the text by its token ids."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, split = Encoder(shared_value(shared)), regex.compile(SPLIT_PATTERN)
        codes: dict[str, int] = {}
        tokens, starts = np.zeros(0, np.int32), np.zeros(1, np.int64)
        for batch in batches:
            _, offsets = text_bytes(batch.column(1))
            for lo, hi in slices(offsets):
                if len(codes) > _REMEMBERED:
                    codes, tokens, starts = {}, tokens[:0], starts[:1]
                part = batch.slice(lo, hi - lo)
                words = [split.findall(text or "") for text in part.column(1).to_pylist()]
                new = list(dict.fromkeys(w for own in words for w in own if w not in codes))
                if new:
                    found = encoder.encode([w.encode() for w in new])
                    codes.update(zip(new, range(len(codes), len(codes) + len(new)), strict=True))
                    starts = np.concatenate((starts, starts[-1] + np.cumsum([len(f) for f in found])))
                    tokens = np.concatenate((tokens, np.array([t for f in found for t in f], np.int32)))
                flat = np.fromiter((codes[w] for own in words for w in own), np.int64)
                sizes = starts[flat + 1] - starts[flat]
                ends = np.r_[0, np.cumsum(sizes)][np.cumsum([0, *map(len, words)])]
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens[ranges(starts[flat], sizes)]))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=["row", "tokens"])

    return encode


def encode_documents(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """The other columns of ``docs`` as struct ``row``, and the text's token ids as ``tokens``.

    Each match of the split pattern is encoded separately, without special tokens. A NULL or empty
    text has no tokens.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others).alias("row"), "text")
    schema = rows.select("row", F.array().cast("array<int>").alias("tokens")).schema
    return rows.mapInArrow(_encoder(share(docs.sparkSession, ranks)), schema)


def _decoder(shared):
    """A function over (row, tokens) batches that appends the bytes that the tokens stand for."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_rank = {rank: token for token, rank in shared_value(shared).tokens.items()}
        pieces = [by_rank.get(k, b"") for k in range(max(by_rank) + 1)]
        data = np.frombuffer(b"".join(pieces), np.uint8)
        lengths = np.array([len(p) for p in pieces])
        starts = np.cumsum(lengths) - lengths
        for batch in batches:
            sizes = pc.list_value_length(batch.column(1)).fill_null(0).to_numpy()
            for lo, hi in slices(np.r_[0, np.cumsum(sizes)].astype(np.int64), 1 << 20):
                part = batch.slice(lo, hi - lo)
                ids = part.column(1).flatten().to_numpy()
                text = data[ranges(starts[ids], lengths[ids])]
                ends = np.r_[0, np.cumsum(lengths[ids])][np.r_[0, np.cumsum(sizes[lo:hi])]].astype(np.int64)
                raw = pa.Array.from_buffers(pa.large_binary(), hi - lo, [None, pa.py_buffer(ends), pa.py_buffer(text)])
                yield pa.RecordBatch.from_arrays([*part.columns, raw.cast(pa.binary())], names=["row", "tokens", "decoded"])

    return decode


def decode_documents(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """``encoded`` (row, tokens) with the binary column ``decoded``; no tokens give no bytes."""
    schema = encoded.select("*", F.lit(b"").cast("binary").alias("decoded")).schema
    return encoded.mapInArrow(_decoder(share(encoded.sparkSession, ranks)), schema)


def token_digests(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of an exact round trip of every text."""
    both = decode_documents(encode_documents(docs.select("doc_id", "text"), ranks), ranks)
    ids = F.concat_ws(" ", F.col("tokens").cast("array<string>"))
    return both.select(
        "row.doc_id",
        F.size("tokens").cast("bigint").alias("n_tokens"),
        F.sha2(F.encode(ids, "UTF-8"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
