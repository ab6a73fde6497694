"""Near-duplicate passages: candidates by MinHash banding, links by their exact Jaccard similarity.

Lines are cut into passages where their own words say so, so that a text repeated inside two unlike lines
is cut alike in both. Passages with the same word shingles are copies and count as one set. A set's
MinHash signature is cut into bands. Sets that agree in a band are compared by outlines of their shingles,
and those that may be similar belong to one block. Within a block, every set is joined to all that are
similar enough, so dissimilar neighbours hide no pair. Of each group, the passage of the smallest
document stays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.components import Scratch, connected_components
from sightline.llm.ngram_join import likely_links, linked_components, outlines, packed
from sightline.llm.textarrays import WHITE_SPACE, WordHasher, chain64, mix64, ranges, shingle_sets, slices, text_bytes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Chance at least with which two passages of just that similarity share a band.
RECALL = 0.99
#: A line is cut before a word whose hash is the least among this many words on either side. Passages
#: have twice as many words on average, so a repeated text of 50 words nearly always holds a whole one.
CUT_WORDS = 6
#: Few rows need few bands; what meets by chance is told apart by the exact comparison.
_BAND_ROWS = 2
#: Buckets of a passage's outline, a power of two.
_OUTLINE = 16
#: Shingles hashed at once (about), so that they stay in the processor's cache.
_STEP = 1 << 15


def band_count(similarity: float, rows: int = _BAND_ROWS, recall: float = RECALL) -> int:
    """Bands of ``rows`` hashes needed to find pairs of that similarity with chance ``recall``."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))


#: A set's first place, another place of it, a set with a band's key, and two sets that share a band.
_FIRST, _COPY, _MEET, _LINK = range(4)
#: For places, ``id`` is the document and ``other`` the number of shingles.
_EVENTS = "key bigint, kind tinyint, id bigint, other bigint, start int, end int, outline binary"


#: Events on their way to the partition of their key: one row holds those of one kind and bucket of keys.
_PACKED = "bucket int, kind tinyint, data binary"
_BUCKET_BITS = 16
_FIELDS = {
    _COPY: [("key", "u8"), ("id", "i8"), ("other", "i4"), ("start", "i4"), ("end", "i4"), ("outline", f"V{_OUTLINE}")],
    _MEET: [("key", "u8"), ("id", "u8")],
}


def _pack(kind: int, *columns: np.ndarray) -> pa.RecordBatch:
    """Rows of ``_PACKED`` for the columns of that kind; the first one is the key."""
    bucket = (columns[0] >> np.uint64(64 - _BUCKET_BITS)).astype(np.uint16)
    order = np.argsort(bucket, kind="stable")
    rows, bucket = np.empty(len(order), _FIELDS[kind]), bucket[order]
    for (name, _), column in zip(_FIELDS[kind], columns, strict=True):
        rows[name] = column[order]
    begins = np.flatnonzero(_heads(bucket))
    edges = (np.r_[begins, len(rows)] * rows.itemsize).astype(np.int32)
    data = pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(edges), pa.py_buffer(rows.tobytes())])
    kinds = np.full(len(begins), kind, np.int8)
    return pa.RecordBatch.from_arrays([pa.array(bucket[begins].astype(np.int32)), pa.array(kinds), data], names=["bucket", "kind", "data"])


def _events(kind: int, rows: np.ndarray) -> pa.RecordBatch:
    """Rows of ``_EVENTS`` for unpacked ones."""
    columns = [rows["key"].astype("i8"), np.full(len(rows), kind, np.int8)]
    for name, of in (("id", "i8"), ("other", "i8"), ("start", "i4"), ("end", "i4")):
        columns.append(rows[name].astype(of) if name in rows.dtype.names else np.zeros(len(rows), of))
    if kind == _FIRST:
        outline = packed(np.frombuffer(rows["outline"].tobytes(), np.uint8).reshape(-1, _OUTLINE))
    else:
        outline = pa.nulls(len(rows), pa.binary())
    names = ["key", "kind", "id", "other", "start", "end", "outline"]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), outline], names=names)


def _begins(hashes: np.ndarray, fresh: np.ndarray) -> np.ndarray:
    """Which words begin a passage; ``fresh`` marks the first word of each line."""
    begins = np.zeros(len(hashes), np.bool_)
    pairs = chain64(hashes, 2)
    first = np.flatnonzero(fresh)
    sizes = np.diff(np.r_[first, len(hashes)])
    after = np.arange(len(hashes)) - np.repeat(first, sizes)
    inner = (after >= CUT_WORDS) & (np.repeat(sizes, sizes) - after > CUT_WORDS + 1)
    begins[: len(pairs)] = inner[: len(pairs)]
    for k in range(1, CUT_WORDS + 1):
        begins[k : len(pairs)] &= pairs[k:] < pairs[:-k]
        begins[: max(len(pairs) - k, 0)] &= pairs[:-k] <= pairs[k:]
    return begins | fresh


def passages(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The passages of a text column, their rows, and the UTF-8 bytes where they start and end in the row.

    A passage takes the white space behind it along, so a row's passages are its whole text. Rows without
    words have none.
    """
    data, offsets = text_bytes(column)
    hasher, rows, starts = WordHasher(WHITE_SPACE), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for lo, hi in slices(offsets):
        words = hasher.words(data, offsets[lo : hi + 1])
        breaks = np.flatnonzero(data[offsets[lo] : offsets[hi]] == 10) + offsets[lo]
        line = np.searchsorted(breaks, words.start)
        head = _heads(words.doc)
        begins = _begins(words.hash, head | _heads(line))
        rows.append(words.doc[begins] + lo)
        starts.append(np.where(head, offsets[:-1][words.doc + lo], words.start)[begins])
    row, start = np.concatenate(rows), np.concatenate(starts)
    edges = np.r_[start, offsets[-1]].astype(np.int64)
    texts = pa.Array.from_buffers(pa.large_string(), len(row), [None, pa.py_buffer(edges), pa.py_buffer(data)])
    return texts, row, start - offsets[row], np.minimum(edges[1:], offsets[row + 1]) - offsets[row]


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to (doc_id, start, text) for each passage."""
    for batch in batches:
        texts, row, start, _ = passages(batch.column(1))
        columns = [batch.column(0).take(pa.array(row)), pa.array(start.astype(np.int32)), texts.cast(pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "text"])


def _heads(keys: np.ndarray) -> np.ndarray:
    """Where a run of equal keys begins."""
    return np.r_[True, keys[1:] != keys[:-1]][: len(keys)]


def _stars(keys: np.ndarray, sets: np.ndarray) -> np.ndarray:
    """Distinct (set, least set of its key) for all but the least sets."""
    order = np.argsort(keys)
    keys, sets = keys[order], sets[order]
    new = _heads(keys)
    least = np.minimum.reduceat(sets, np.flatnonzero(new)) if len(sets) else sets
    other = least[np.cumsum(new) - 1]
    apart = sets != other
    return np.unique(np.stack([sets[apart], other[apart]], axis=1), axis=0)


def _band_keys(values: np.ndarray, offsets: np.ndarray, bands: int) -> np.ndarray:
    """The key of each band (rows) for each set (columns); no set is empty."""
    odd = mix64(2 * np.arange(bands * _BAND_ROWS, dtype=np.uint64) + np.uint64(1)) | np.uint64(1)
    keys = np.repeat(np.arange(bands, dtype=np.uint64)[:, None], len(offsets) - 1, axis=1)
    lo = 0
    while lo < len(offsets) - 1:
        hi = max(int(np.searchsorted(offsets, offsets[lo] + _STEP, side="right")) - 1, lo + 1)
        some, starts = values[offsets[lo] : offsets[hi]], offsets[lo:hi] - offsets[lo]
        mixed = np.empty_like(some)
        for row, factor in enumerate(odd):
            np.multiply(some, factor, out=mixed)
            band = keys[row // _BAND_ROWS, lo:hi]
            band[:] = mix64(band + np.minimum.reduceat(mixed, starts))
        lo = hi
    return keys


def _signer(bands: int):
    """(doc_id, text) to the places of each set, and to the sets of each band."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, row, start, end = passages(batch.column(1))
            if not len(row):
                continue
            values, offsets = shingle_sets(texts, SHINGLE_WORDS)
            sizes = np.diff(offsets)
            sets = mix64(np.add.reduceat(mix64(values), offsets[:-1]) + sizes.astype(np.uint64))
            outline = outlines(values, offsets, _OUTLINE).view(f"V{_OUTLINE}").ravel()
            yield _pack(_COPY, sets, batch.column(0).to_numpy()[row], sizes, start, end, outline)
            sets, once = np.unique(sets, return_index=True)
            values = values[ranges(offsets[once], sizes[once])]
            keys = _band_keys(values, np.r_[0, np.cumsum(sizes[once])], bands)
            yield _pack(_MEET, keys.ravel(), np.tile(sets, bands))

    return sign


def _meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of the sets that reached this partition with one key, and each set's first place."""
    gathered: dict[int, list[bytes]] = {kind: [] for kind in _FIELDS}
    for batch in batches:
        for kind, data in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            gathered[kind].append(data)
    meets, places = (np.frombuffer(b"".join(gathered.pop(kind)), _FIELDS[kind]) for kind in (_MEET, _COPY))
    found = _stars(meets["key"], meets["id"])
    links = np.zeros(len(found), [("key", "u8"), ("id", "u8"), ("other", "u8")])
    links["id"], links["other"] = found.T
    yield _events(_LINK, links)
    places = places[np.lexsort((places["start"], places["id"], places["key"]))]
    first = _heads(places["key"])
    yield _events(_FIRST, places[first])
    yield _events(_COPY, places[~first])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end, kept_doc_id, kept_start) for every passage that repeats an earlier one.

    ``docs`` has doc_id and text. Places count the bytes of the text in UTF-8, from 0, end exclusive.
    Shingles have five words; a shorter passage is one shingle. NULL and blank texts and rows without id
    have no repeats, and rows that repeat both id and text count as one.
    """
    scratch = Scratch(docs.sparkSession, "paragraphs")
    texts = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = texts.mapInArrow(_signer(band_count(SIMILARITY)), _PACKED)
    events = scratch.keep(signed.repartition("bucket").mapInArrow(_meet, _EVENTS))
    met = events.filter(F.col("kind") == _LINK).select(F.lit(0).cast("bigint").alias("class"), F.col("id").alias("doc_id"), F.col("other").alias("leader"))
    outlined = events.filter(F.col("kind") == _FIRST).select(F.col("key").alias("doc_id"), F.col("other").alias("n"), "outline")
    percent = round(100 * SIMILARITY)
    blocks = connected_components(likely_links(met, outlined, percent).select("doc_id", "other"), scratch)
    place = F.struct(F.col("id").alias("doc_id"), "start", "end").alias("place")
    firsts = events.filter(F.col("kind") == _FIRST).select(F.col("key").alias("node"), place, F.col("other").alias("n"))
    placed = blocks.withColumnRenamed("component", "block").join(firsts, "node")
    totals = placed.groupBy("block").agg(F.sum("n").alias("total"))
    wanted = placed.join(totals, "block").select("place.doc_id", "place.start", "node", "n", "block", "total")
    cut = texts.mapInArrow(_cut, "doc_id bigint, start int, text string")
    members = cut.join(wanted, ["doc_id", "start"]).select(F.col("node").alias("doc_id"), "text", "n", "block", "total")
    parts = linked_components(members, scratch, SHINGLE_WORDS, percent)
    grouped = parts.join(firsts, "node")
    heads = grouped.groupBy("component").agg(F.min("place").alias("kept"))
    moved = scratch.keep(grouped.join(heads, "component").select("node", "place", "kept"))
    copies = events.filter(F.col("kind") == _COPY).select(F.col("key").alias("node"), place)
    again = copies.join(firsts.select("node", F.col("place").alias("first")), "node").join(moved.select("node", "kept"), "node", "left")
    found = moved.select("place", "kept").union(again.select("place", F.coalesce("kept", "first")))
    return found.filter("place != kept").select(
        "place.*", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.start").alias("kept_start")
    )


def remove_passages(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with the passages of ``found`` (doc_id, start, end) cut out of ``text``; all rows stay."""
    spans = found.groupBy(F.col("doc_id").alias("_id")).agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_cut"))
    raw = F.encode("text", "UTF-8")
    starts = F.concat(F.array(F.lit(0)), F.col("_cut.end"))
    stops = F.concat(F.col("_cut.start"), F.array(F.octet_length("text")))
    part = lambda a, b: F.decode(F.substring(raw, a + 1, b - a), "UTF-8")
    rest = F.array_join(F.zip_with(starts, stops, part), "")
    joined = docs.join(spans, docs["doc_id"] == spans["_id"], "left")
    text = F.when(F.col("_cut").isNull(), F.col("text")).otherwise(rest).alias("text")
    return joined.select(*[text if c == "text" else docs[c] for c in docs.columns])
