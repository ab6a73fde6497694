"""Removal of repeated byte strings by a depth-limited radix sort of suffixes.

Every string of ``LENGTH`` bytes contains an anchor: the position of the smallest hash among the short
byte runs in it. Equal strings have the same anchor, so only suffixes near equal anchors are sorted.

A first pass over hashes alone finds the runs that more than one document has. Only the surroundings of
those anchors are shuffled. They meet in one partition, and passes over eight bytes at a time, from the
first on, split them into groups. A group with a single document leaves at once. After ``LENGTH`` bytes
the groups that remain are exactly the strings that several documents share.

Copies of whole texts are set aside, and equal surroundings are combined before the shuffle. An anchor that is still frequent is dealt out
string by string, so no group grows with the number of documents that share a passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.components import Scratch
from sightline.llm.textarrays import mix64, ranges, slices, text_bytes

LENGTH = 50
#: From so many places on, an anchor's surroundings are dealt out string by string.
FREQUENT = 10_000
_RUN = 18
_BEFORE = LENGTH - _RUN
_WIDTH = _BEFORE + LENGTH
_DIGITS = (*range(0, LENGTH - 8, 8), LENGTH - 8)
_SORTED_ANCHORS = 20_000
#: Anchors that a task finds before it passes them on, and whose bytes it copies at a time.
_HELD_ANCHORS, _COPIED_ANCHORS = 1 << 20, 1 << 16
#: Bytes of text whose anchors meet in one task.
_KEYED_BYTES = 16 << 20
_BASE = 0x5851F42D4C957F2D
_BYTE_VALUES = mix64(np.arange(1, 257, dtype=np.uint64))
_NEAR = "key bigint, doc_id bigint, version int, before int, near binary, places binary"
_NEAR_NAMES = ["key", "doc_id", "version", "before", "near", "places"]
_SPANS = "doc_id bigint, version int, spans binary"


def _run_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of the ``_RUN`` bytes from each position."""
    h, size, sizes = _BYTE_VALUES[data], 1, {}
    while size * 2 <= _RUN:
        sizes[size] = h
        h = h[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + h[size:]
        size *= 2
    rest = sizes[_RUN - size]
    total = len(data) - _RUN + 1
    return h[:total] * np.uint64(pow(_BASE, _RUN - size, 1 << 64)) + rest[size : size + total]


def _sliding_least(x: np.ndarray, size: int) -> np.ndarray:
    """The minimum of each ``size`` neighbours."""
    total, own = len(x) - size + 1, 1
    while own * 2 <= size:
        x = np.minimum(x[:-own], x[own:])
        own *= 2
    return np.minimum(x[:total], x[size - own : size - own + total])


class Anchors(NamedTuple):
    """Anchors of a slice of texts: row, position, key, and the span of the strings that each stands for.

    ``hashes`` start at position ``origin``.
    """

    row: np.ndarray
    at: np.ndarray
    key: np.ndarray
    first: np.ndarray
    last: np.ndarray
    hashes: np.ndarray
    origin: int


def _anchors_of(data: np.ndarray, offsets: np.ndarray) -> Iterator[Anchors]:
    """Each string of ``LENGTH`` bytes within a text belongs to one anchor, its first smallest run."""
    for lo, hi in slices(offsets, 1 << 20):
        origin = int(offsets[lo])
        own = data[origin : offsets[hi]]
        if len(own) < LENGTH:
            continue
        hashes = _run_hashes(own)
        order = hashes * np.uint64(0x9E3779B97F4A7C15) & np.uint64(0xFFFFFFFF << 32) | np.arange(len(hashes), dtype=np.uint64)
        at = (_sliding_least(order, _BEFORE + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        whole = np.ones(len(at), np.bool_)
        cut = np.unique(offsets[lo + 1 : hi] - origin)
        across = ranges(np.maximum(cut - LENGTH + 1, 0), np.minimum(cut, LENGTH - 1))
        whole[across[across < len(at)]] = False
        start = np.flatnonzero(whole)
        if len(start):
            at = at[start]
            new = np.flatnonzero(_changes(at))
            at, last = at[new], start[np.r_[new[1:], len(start)] - 1] + LENGTH
            row = np.searchsorted(offsets, at + origin, side="right") - 1
            key = (mix64(hashes[at]) >> np.uint64(16)).astype(np.int64)
            yield Anchors(row, at + origin, key, start[new] + origin, last + origin, hashes, origin)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row of sorted columns differs from the one before; the first row does."""
    new = np.ones(len(columns[0]), np.bool_)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _key_finder(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to each anchor key once with its number of places.

    A key that several documents of the batch have is listed for each of them as well, with 0 places.
    """
    for batch in batches:
        found = [(a.key, a.row) for a in _anchors_of(*text_bytes(batch.column(1)))]
        if not found:
            continue
        key, row = (np.concatenate(c) for c in zip(*found, strict=True))
        order = np.lexsort((row, key))
        key, row = key[order], row[order]
        first, pair = np.flatnonzero(_changes(key)), np.flatnonzero(_changes(key, row))
        rows = np.diff(np.r_[np.searchsorted(pair, first), len(pair)])
        shared = pair[np.repeat(rows > 1, rows)]
        places = np.r_[np.diff(np.r_[first, len(key)]), np.zeros(len(shared), np.int64)].astype(np.int32)
        some = np.r_[first, shared]
        by_row = np.argsort(row[some], kind="stable")
        some = some[by_row]
        yield pa.RecordBatch.from_arrays(
            [pa.array(key[some]), batch.column(0).take(pa.array(row[some])), pa.array(places[by_row])],
            names=["key", "doc_id", "places"],
        )


def _key_matcher(least: int):
    """Keys with places to (key, doc_id) of those listed more than once.

    Keys with ``least`` places or more also come without id.
    """

    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, kept = ["key", "doc_id"], []
        for batch in batches:
            key, doc, places = (c.to_numpy() for c in batch.columns)
            listed = places == 0
            yield pa.RecordBatch.from_arrays([pa.array(key[listed]), pa.array(doc[listed])], names=names)
            kept.append((key[~listed], doc[~listed], places[~listed]))
        if kept and sum(len(k[0]) for k in kept):
            key, doc, places = (np.concatenate(c) for c in zip(*kept, strict=True))
            order = np.argsort(key)
            key, doc, places = key[order], doc[order], places[order]
            first = np.flatnonzero(_changes(key))
            sizes = np.diff(np.r_[first, len(key)])
            again = np.repeat(sizes > 1, sizes)
            yield pa.RecordBatch.from_arrays([pa.array(key[again]), pa.array(doc[again])], names=names)
            frequent = key[first[np.add.reduceat(places.astype(np.int64), first) >= least]]
            yield pa.RecordBatch.from_arrays([pa.array(frequent), pa.nulls(len(frequent), pa.int64())], names=names)

    return match


def _binaries(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive pieces of ``data`` with the given sizes in bytes."""
    places = np.r_[0, np.cumsum(sizes)].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(places), pa.py_buffer(np.ascontiguousarray(data))])


def _merged(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of numbered texts, in order, with those that touch or overlap made one."""
    base = text.astype(np.int64) << 40
    order = np.argsort(base + start)
    start, end = (base + start)[order], np.maximum.accumulate((base + end)[order])
    first = np.flatnonzero(np.r_[True, start[1:] > end[:-1]][: len(start)])
    last = np.r_[first[1:], len(start)][: len(first)] - 1
    inside = (1 << 40) - 1
    return start[first] >> 40, start[first] & inside, end[last] & inside


def _spans_by_text(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Each text with spans, and its merged spans as pairs of 64-bit numbers."""
    text, start, end = _merged(text, start, end)
    first = np.flatnonzero(_changes(text))
    return text[first], _binaries(np.column_stack([start, end]).astype(np.int64), np.diff(np.r_[first, len(text)]) * 16)


def _version(digest: bytes) -> int:
    """Tells apart the texts of rows that share an id."""
    return int.from_bytes(digest[:4], "little", signed=True)


def _resolved(text: np.ndarray, spans: pa.Array, ids: np.ndarray, versions: np.ndarray) -> pa.RecordBatch:
    """Rows for spans known to be repeats, spread over all partitions."""
    version, none = pa.array(versions[text]), pa.nulls(len(text), pa.binary())
    columns = [version.cast(pa.int64()), pa.array(ids[text]), version, pa.array(np.zeros(len(text), np.int32)), none, spans]
    return pa.RecordBatch.from_arrays(columns, names=_NEAR_NAMES)


def _flat(column: pa.Array) -> np.ndarray:
    return np.unique(column.flatten().to_numpy())


def _surroundings(
    found: list[tuple[np.ndarray, ...]], data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, versions: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Rows for anchors (row, position, key, first, last, content hash), equal surroundings combined."""
    if not found:
        return
    row, at, key, first, last, content = (np.concatenate(c) for c in zip(*found, strict=True))
    if not len(row):
        return
    order = np.lexsort((versions[row], ids[row], content))
    row, at, key, first, last, content = (c[order] for c in (row, at, key, first, last, content))
    size, before = last - first, at - first
    new = _changes(content, size, before)
    same = np.flatnonzero(~new)
    if len(same):  # equal hashes are not proof
        for lo in range(0, len(same), _COPIED_ANCHORS):
            some = same[lo : lo + _COPIED_ANCHORS]
            differs = data[ranges(first[some], size[some])] != data[ranges(first[some - 1], size[some])]
            new[some] = np.logical_or.reduceat(differs, np.r_[0, np.cumsum(size[some])[:-1]])
    doc = ids[row]
    later = doc > doc[np.flatnonzero(new)][np.cumsum(new) - 1]
    if later.any():
        base = offsets[row[later]]
        yield _resolved(*_spans_by_text(row[later], first[later] - base, last[later] - base), ids, versions)
    stays = np.flatnonzero(~later)
    lead = np.flatnonzero((new | _changes(versions[row]))[stays])
    places = _binaries((at - offsets[row])[stays].astype(np.int64), np.diff(np.r_[lead, len(stays)]) * 8)
    order = np.argsort(row[stays[lead]], kind="stable")  # shuffled rows compress better in this order
    for lo in range(0, len(order), _COPIED_ANCHORS):
        some = order[lo : lo + _COPIED_ANCHORS]
        one = stays[lead[some]]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(key[one]),
                pa.array(doc[one]),
                pa.array(versions[row[one]]),
                pa.array(before[one].astype(np.int32)),
                _binaries(data[ranges(first[one], size[one])], size[one]),
                places.take(pa.array(some)),
            ],
            names=_NEAR_NAMES,
        )


def _finder(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text, keys, frequent, copied) to the surroundings of the anchors with these keys.

    ``keys`` are the low halves of keys: a wrong hit costs a row and changes nothing. Texts with a digest
    in ``copied`` are repeats as a whole.
    Of equal surroundings, those of the smallest document go on. The others are repeats, and leave as
    spans: rows without ``near`` whose ``places`` hold starts and ends.
    """
    for batch in batches:
        batch = batch.filter(batch.column(0).is_valid())
        data, offsets = text_bytes(batch.column(1))
        ids = batch.column(0).to_numpy()
        digests = [hashlib.sha256(data[a:b]).digest() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        versions = np.array([_version(d) for d in digests], np.int32)
        copy = np.array([d in (c or ()) for d, c in zip(digests, batch.column(4).to_pylist(), strict=True)], np.bool_)
        if copy.any():
            yield _resolved(*_spans_by_text(np.flatnonzero(copy), np.zeros(copy.sum(), np.int64), np.diff(offsets)[copy]), ids, versions)
        keys, frequent = _flat(batch.column(2)), _flat(batch.column(3))
        found, held = [], 0
        for a in _anchors_of(data, offsets):
            often = np.isin(a.key, frequent)
            some = np.flatnonzero((often | np.isin(a.key.astype(np.int32), keys)) & ~copy[a.row])
            row, at, key, first, last = (c[some] for c in a[:5])
            often = often[some]
            strings = np.where(often, last - first - LENGTH + 1, 1)
            one = np.repeat(np.arange(len(at)), strings)
            first = ranges(first, strings)
            last = np.where(often[one], first + LENGTH, last[one])
            row, at, key = row[one], at[one], key[one]
            content = (at - first).astype(np.uint64) << np.uint64(8) | (last - first).astype(np.uint64)
            for place in (first, first + 16, first + _BEFORE, last - LENGTH, last - LENGTH + 16, last - _RUN):
                content = mix64(content + a.hashes[place - a.origin])
            found.append((row, at, np.where(often[one], content.view(np.int64), key), first, last, content))
            held += len(row)
            if held >= _HELD_ANCHORS:
                yield from _surroundings(found, data, offsets, ids, versions)
                found, held = [], 0
        yield from _surroundings(found, data, offsets, ids, versions)


def _repeats(doc: np.ndarray, key: np.ndarray, before: np.ndarray, near: pa.Array):
    """(row, start, end) of what an earlier document has too, relative to each row's anchor."""
    data, offsets = text_bytes(near)
    sizes = np.diff(offsets)
    text = np.zeros((len(near), _WIDTH), np.uint64)
    column = ranges(_BEFORE - before, sizes)
    text[np.repeat(np.arange(len(near)), sizes), column] = data[offsets[0] : offsets[-1]]
    for shift in (1, 2, 4):  # from here on, a column holds the eight bytes from there on
        text = text[:, :-shift] << np.uint64(8 * shift) | text[:, shift:]
    start = np.arange(_BEFORE + 1)
    fits = (start >= (_BEFORE - before)[:, None]) & (start + LENGTH <= (_BEFORE - before + sizes)[:, None])
    row, start = np.nonzero(fits)
    group = key[row] * (_BEFORE + 1) + start  # equal strings have their common anchor at the same distance
    for digit in _DIGITS:
        if not len(row):
            break
        value = text[row, start + digit]
        order = np.lexsort((value, group))
        row, start, group, value = row[order], start[order], group[order], value[order]
        new = np.r_[True, (group[1:] != group[:-1]) | (value[1:] != value[:-1])]
        first, group = np.flatnonzero(new), np.cumsum(new) - 1
        lowest, highest = (f.reduceat(doc[row], first) for f in (np.minimum, np.maximum))
        stays = (lowest < highest)[group]
        row, start, group, earliest = row[stays], start[stays], group[stays], lowest[group[stays]]
    later = doc[row] > earliest if len(row) else np.zeros(0, np.bool_)
    row, start = row[later], start[later]
    return row, start - _BEFORE, start - _BEFORE + LENGTH


def _sorter(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Surroundings sorted by key to repeated spans; a key's anchors are sorted together."""
    names = ["doc_id", "version", "spans"]

    def spans(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        key, doc, version, before = (rows.column(k).to_numpy() for k in range(4))
        row, start, end = _repeats(doc, np.cumsum(_changes(key)), before, rows.column(4).combine_chunks())
        if len(row):
            data, offsets = text_bytes(rows.column(5).combine_chunks())
            places = np.frombuffer(data.tobytes(), np.int64)
            sizes = np.diff(offsets)[row] // 8
            at = places[ranges(offsets[row] // 8, sizes)]
            order = np.lexsort((version, doc))
            text = np.empty(len(doc), np.int64)
            text[order] = np.cumsum(_changes(doc[order], version[order])) - 1
            lead = order[_changes(doc[order], version[order])]
            text, packed = _spans_by_text(np.repeat(text[row], sizes), at + np.repeat(start, sizes), at + np.repeat(end, sizes))
            yield pa.RecordBatch.from_arrays([pa.array(doc[lead[text]]), pa.array(version[lead[text]]), packed], names=names)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        near = batch.column(4)
        done = batch.filter(near.is_null())
        yield pa.RecordBatch.from_arrays([done.column(k) for k in (1, 2, 5)], names=names)
        held.append(batch.filter(near.is_valid()))
        if sum(b.num_rows for b in held) >= _SORTED_ANCHORS:
            rows = pa.Table.from_batches(held)
            key = rows.column(0).to_numpy()
            whole = int(np.searchsorted(key, key[-1]))  # the last key may go on
            if whole:
                yield from spans(rows.slice(0, whole))
                held = rows.slice(whole).to_batches()
    if sum(b.num_rows for b in held):
        yield from spans(pa.Table.from_batches(held))


def _cutter(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text, found spans) to the bytes that stay."""
    kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    for batch in batches:
        rows = []
        for doc_id, text, found in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            raw = (text or "").encode()
            version = _version(hashlib.sha256(raw).digest()) if found else 0
            own = np.frombuffer(b"".join(f["spans"] for f in found or () if f["version"] == version), np.int64)
            _, start, end = _merged(np.zeros(len(own) // 2, np.int64), own[::2], own[1::2])
            edges = [0, *np.column_stack([start, end]).ravel().tolist(), len(raw)]
            kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append((doc_id, len(raw), len(raw) - len(kept), len(start), hashlib.sha256(kept).hexdigest(), kept))
        columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def remove_repeats(docs: DataFrame, frequent_places: int = FREQUENT) -> DataFrame:
    """Every row's bytes without those in a 50-byte string that starts in a document of smaller id too.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs), kept_sha256 and the bytes ``kept``, for
    ``docs`` (doc_id, text). A NULL text is empty. A row without id keeps all and removes nothing
    elsewhere. Rows that share an id count as one document. ``frequent_places`` sets how work is dealt out,
    not the result.
    """
    scratch = Scratch(docs.sparkSession, "substrings")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    listed = rows.filter("doc_id IS NOT NULL").mapInArrow(_key_finder, "key bigint, doc_id bigint, places int")
    place = F.when(F.col("places") == 0, F.col("doc_id")).otherwise(F.col("key"))
    # A task holds the keys that it gets, so their number must not grow with the table.
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // _KEYED_BYTES))
    dealt = listed.repartition(tasks, place)
    shared = scratch.keep(dealt.mapInArrow(_key_matcher(frequent_places), "key bigint, doc_id bigint"))

    frequent = shared.filter("doc_id IS NULL").select("key", F.lit(True).alias("often"))
    own = shared.filter("doc_id IS NOT NULL").join(frequent, "key", "left")
    low = F.call_function("shiftright", F.call_function("shiftleft", "key", F.lit(32)), F.lit(32)).cast("int")
    keys = own.groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("often").isNull(), low)).alias("keys"),
        F.collect_list(F.when(F.col("often"), F.col("key"))).alias("frequent"),
    )
    texts = rows.filter(f"doc_id IS NOT NULL AND octet_length(text) >= {LENGTH}").select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    owners = texts.groupBy("digest").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).filter("owner < last")
    copies = texts.join(owners, "digest").filter("doc_id > owner").groupBy("doc_id").agg(F.collect_set("digest").alias("copied"))
    # These joins keep all texts and are on doc_id alone, so that Spark shuffles the texts once.
    marked = rows.join(keys, "doc_id", "left").join(copies, "doc_id", "left")
    near = marked.select("doc_id", "text", "keys", "frequent", "copied")
    found = near.mapInArrow(_finder, _NEAR).repartition("key").sortWithinPartitions("key").mapInArrow(_sorter, _SPANS)
    spans = found.groupBy("doc_id").agg(F.collect_list(F.struct("version", "spans")).alias("found"))
    return rows.join(spans, "doc_id", "left").select("doc_id", "text", "found").mapInArrow(
        _cutter, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    )
