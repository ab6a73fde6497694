"""Exact similarity join of documents on their sets of word n-grams, with prefix trees.

Two documents link when the Jaccard similarity of their sets reaches a limit. The join runs in steps:

1. *Meeting places.* A set is cut into parts by the value of its n-grams. Sets that are similar enough
   differ in at most D n-grams, so of D+1 parts at least one is equal in both. Documents with an equal
   part are candidates. Only one link per document and part is kept, to the smallest document there,
   so a part shared by many costs no more than their number.
2. *Blocks.* Documents that share a smallest document are compared by outlines, which count their
   n-grams in a few buckets. Sets whose counts differ by more than similar sets may are told apart
   without their texts. What may still be similar is grouped into connected blocks, for each class of
   set sizes by itself. A large block is cut into chunks.
3. *Trees.* Within a chunk, n-grams are ordered from rare to common, so that paths of unlike sets
   part at once, and the sets form a prefix tree. A set walks the tree, carries the overlap with each
   shared prefix along, and leaves a subtree as soon as no set below can reach the limit, or when all
   of them belong to its own component.
4. *Chunks of one block* are joined by representatives of their components first. What is still apart
   is then compared in full: the documents outside the block's largest component against all others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.components import Scratch, connected_components
from sightline.llm.textarrays import mix64, ranges, shingle_sets

#: N-grams that the sets of one chunk hold together (about); a single document may have more.
CHUNK_NGRAMS = 1_000_000
#: An n-gram is widespread when at least one of so many documents has it.
_WIDESPREAD = 1333
#: Counters that the n-grams of all documents share, a power of two, in blocks of equal size.
_COUNTERS, _COUNTER_BLOCK = 1 << 20, 1 << 12
_CLASSES = 256
#: Buckets of a document's outline, a power of two.
_OUTLINE = 256
#: Groups of so many sets at most are compared side by side, larger ones set by set.
_FEW = 16


def _spare_parts(apart: int, size: int) -> int:
    """Spare parts to allow for nearly all the empty parts of sets of that size; 2 for small sets."""
    for spare in range(2, apart + 3):
        parts = apart + 1 + spare
        empty = parts * np.exp(-size / parts)
        if spare >= empty + 4 * np.sqrt(empty):
            return spare
    return 2


class SizeClasses:
    """Classes of set sizes such that similar sets lie in the same or in neighbouring classes."""

    def __init__(self, percent: int, largest: int) -> None:
        starts = [1]
        while starts[-1] <= largest:
            starts.append(starts[-1] * 100 // percent + 1)
        self.starts = np.array([*starts, starts[-1] * 100 // percent + 1])
        small = self.starts[1:] - 1
        apart = (small + small * 100 // percent) * (100 - percent) // (100 + percent)
        self.spare = np.array([_spare_parts(int(d), int(n)) for d, n in zip(apart, self.starts, strict=False)])
        self.parts = np.where(apart > 0, apart + 1 + self.spare, 1)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, sizes, side="right") - 1


def part_keys(
    values: np.ndarray, offsets: np.ndarray, percent: int, widespread: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of the parts of each set. Any two similar sets share a key.

    Parts leave n-grams out whose counter is ``widespread``, so that a common passage alone makes no
    candidates. Similar sets agree in more parts than are spare. Where more are empty, the set gets the keys of its parts
    with all n-grams besides; and where even of those more are empty, keys for the empty parts.
    A key's lowest bits are the size class of the smaller set of the pairs that it stands for.
    """
    sizes = np.diff(offsets)
    classes = SizeClasses(percent, int(sizes.max(initial=1)))
    own = classes.of(sizes)
    row = np.repeat(np.arange(len(sizes)), sizes)
    grams = values
    if widespread is not None and widespread.any():
        rare = ~widespread[_counter(values)]
        row, grams = row[rare], values[rare]
    mixed = mix64(grams)
    rows, keys, again = [], [], np.zeros(len(sizes), np.bool_)
    for lower in (0, 1):  # as the smaller and as the larger set of a pair
        group = own - lower
        there = (sizes > 0) & (group >= 0)
        parts = np.where(there, classes.parts[np.maximum(group, 0)], 0)
        part = ((grams >> np.uint64(20)) * parts[row].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        used = parts[row] > 0
        place = (row << 32 | part)[used]
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]][: len(place)])
        sums = np.add.reduceat(mixed[used], first) if len(first) else np.zeros(0, np.uint64)
        at, which = place[first] >> 32, place[first] & 0xFFFFFFFF
        many = parts - np.bincount(at, minlength=len(sizes)) > np.where(parts > 1, classes.spare[np.maximum(group, 0)], 0)
        if widespread is not None:
            again |= many
        elif many.any():
            some = np.flatnonzero(many)
            every = np.repeat(some, parts[some]) << 32 | ranges(np.zeros(len(some), np.int64), parts[some])
            missing = np.setdiff1d(every, place[first])
            at, which = np.r_[at, missing >> 32], np.r_[which, missing & 0xFFFFFFFF]
            sums = np.r_[sums, np.zeros(len(missing), np.uint64)]
        name = (group[at].astype(np.uint64) << np.uint64(33)) + which.astype(np.uint64) * np.uint64(2)
        name += np.uint64(widespread is None)
        low = np.uint64(_CLASSES - 1)
        rows.append(at)
        keys.append(mix64(sums + mix64(name + np.uint64(1))) & ~low | group[at].astype(np.uint64) & low)
    if again.any():
        some = np.flatnonzero(again)
        more, their_keys = part_keys(values[ranges(offsets[some], sizes[some])], np.r_[0, np.cumsum(sizes[some])], percent)
        rows.append(some[more])
        keys.append(their_keys)
    return np.concatenate(rows), np.concatenate(keys)


def _counter(grams: np.ndarray) -> np.ndarray:
    return (grams & np.uint64(_COUNTERS - 1)).astype(np.int64)


def _gram_counter(n: int):
    """Texts to the documents per counter, in blocks of counters."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, documents = np.zeros(_COUNTERS, np.int64), 0
        for batch in batches:
            documents += batch.num_rows
            total += np.bincount(_counter(shingle_sets(batch.column(0), n)[0]), minlength=_COUNTERS)
        if documents:
            blocks = [b.tobytes() for b in total.astype(np.int32).reshape(-1, _COUNTER_BLOCK)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(blocks)), pa.int32()), pa.array([documents] * len(blocks), pa.int64()), pa.array(blocks, pa.binary())],
                names=["block", "documents", "counts"],
            )

    return count


def _widespread_counters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of counts to the counters that stand out from the mean of their block."""
    documents, counts = {}, {}
    for batch in batches:
        for block, own, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            documents[block] = documents.get(block, 0) + own
            counts[block] = counts.get(block, 0) + np.frombuffer(packed, np.int32).astype(np.int64)
    for block, total in counts.items():
        least = max(documents[block] / _WIDESPREAD, 2) + total.mean()
        found = np.flatnonzero(total > least) + block * _COUNTER_BLOCK
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], names=["counter"])


def widespread_ngrams(docs: DataFrame, n: int) -> np.ndarray:
    """Whether n-grams of each counter are widespread, from all documents.

    N-grams share a fixed number of counters, so the counts take the same memory for any number of
    documents. A rare n-gram may share the counter of a widespread one. That affects speed, not results.
    """
    counts = docs.select("text").mapInArrow(_gram_counter(n), "block int, documents bigint, counts binary")
    found = counts.repartition("block").mapInArrow(_widespread_counters, "counter bigint").toArrow()
    widespread = np.zeros(_COUNTERS, np.bool_)
    widespread[found.column(0).to_numpy()] = True
    return widespread


def _stars(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Distinct (id, smallest id of its key, size class) for all but the smallest ids."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    first = np.r_[True, keys[1:] != keys[:-1]][: len(keys)]
    leaders = ids[first][np.cumsum(first) - 1]
    apart = ids != leaders
    classes = (keys[apart] & np.uint64(_CLASSES - 1)).astype(np.int64)
    return np.unique(np.stack([ids[apart], leaders[apart], classes], axis=1), axis=0)


_MEET, _LINK, _SIZE = 0, 1, 2
_EVENTS = "key bigint, kind tinyint, doc_id bigint, other bigint, outline binary"


def _events(key, kind: int, ids, other, outline=None) -> pa.RecordBatch:
    other = np.zeros(len(ids), np.int64) if other is None else other
    ids = ids if isinstance(ids, pa.Array) else pa.array(ids, pa.int64())
    outline = pa.nulls(len(ids), pa.binary()) if outline is None else packed(outline)
    return pa.RecordBatch.from_arrays(
        [pa.array(key.view(np.int64)), pa.array(np.full(len(ids), kind, np.int8)), ids, pa.array(other, pa.int64()), outline],
        names=["key", "kind", "doc_id", "other", "outline"],
    )


def _links(found: np.ndarray) -> pa.RecordBatch:
    """Links as events, spread over partitions; the key's lowest bits are the size class."""
    docs, others, classes = (np.ascontiguousarray(c) for c in found.T)
    spread = mix64(docs.view(np.uint64)) & ~np.uint64(_CLASSES - 1) | classes.astype(np.uint64)
    return _events(spread, _LINK, docs, others)


def _signer(n: int, percent: int, widespread):
    """(doc_id, text) to set sizes with outlines, and keys with their documents."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, offsets = shingle_sets(batch.column(1), n)
            ids, known = batch.column(0).fill_null(0).to_numpy(), batch.column(0).is_valid().to_numpy(False)
            spread = mix64(ids.view(np.uint64) + np.uint64(7))
            yield _events(spread, _SIZE, batch.column(0), np.diff(offsets), outlines(values, offsets, _OUTLINE))
            rows, keys = part_keys(values, offsets, percent, widespread.value)
            yield _events(keys[known[rows]], _MEET, ids[rows[known[rows]]], None)

    return sign


def _meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the documents that reached this partition with the same key; the rest passes."""
    keys, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for batch in batches:
        meets = batch.column(1).to_numpy() == _MEET
        keys.append(batch.column(0).to_numpy()[meets].view(np.uint64))
        ids.append(batch.column(2).fill_null(0).to_numpy()[meets])
        yield batch.filter(pa.array(~meets))
    yield _links(_stars(np.concatenate(keys), np.concatenate(ids)))


def outlines(values: np.ndarray, offsets: np.ndarray, buckets: int) -> np.ndarray:
    """How many n-grams of each set (rows) lie in each bucket of hashes (columns), 255 at most."""
    sizes = np.diff(offsets)
    place = np.repeat(np.arange(len(sizes)) * buckets, sizes) + (values & np.uint64(buckets - 1)).astype(np.int64)
    counts = np.bincount(place, minlength=len(sizes) * buckets)
    return np.minimum(counts, 255).astype(np.uint8).reshape(-1, buckets)


def packed(outline: np.ndarray) -> pa.Array:
    """Outlines as a binary column."""
    edges = np.arange(len(outline) + 1, dtype=np.int32) * outline.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(outline), [None, pa.py_buffer(edges), pa.py_buffer(outline.tobytes())])


def likely_pairs(groups: np.ndarray, sizes: np.ndarray, outline: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one group whose sets may be similar; enough to connect all rows that may be.

    ``groups`` is sorted. The counts of two outlines differ by no more than the sets do.
    """

    def likely(a, b, x, y):
        differ = (np.maximum(x, y) - np.minimum(x, y)).sum(axis=1, dtype=np.int64)
        return differ * (100 + percent) <= (sizes[a] + sizes[b]) * (100 - percent)

    begins = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]][: len(groups)])
    counts = np.diff(np.r_[begins, len(groups)])
    few = np.repeat(counts <= _FEW, counts)
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for step in range(1, min(_FEW, len(groups))):
        a = np.flatnonzero(few[step:] & (groups[step:] == groups[:-step]))
        a = a[likely(a, a + step, outline[a], outline[a + step])]
        left.append(a)
        right.append(a + step)
    for begin, count in zip(begins[counts > _FEW], counts[counts > _FEW], strict=True):
        rest, reached = np.arange(begin, begin + count), []
        theirs = outline[rest]
        while len(rest):
            if not reached:
                reached, rest, theirs = [rest[0]], rest[1:], theirs[1:]
            own = reached.pop()
            hit = likely(own, rest, outline[own], theirs)
            if hit.any():
                left.append(np.full(hit.sum(), own))
                right.append(rest[hit])
                reached.extend(rest[hit])
                rest, theirs = rest[~hit], theirs[~hit]
    return np.concatenate(left), np.concatenate(right)


def _pair_finder(percent: int):
    """Batches of (class, leader, doc_id, n, outline), sorted by group, to pairs that may be similar."""

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        size_class, leader, ids, sizes = (rows.column(k).to_numpy() for k in range(4))
        fresh = (size_class[1:] != size_class[:-1]) | (leader[1:] != leader[:-1])
        outline = np.frombuffer(b"".join(rows.column(4).to_pylist()), np.uint8).reshape(len(ids), -1)
        a, b = likely_pairs(np.cumsum(np.r_[0, fresh]), sizes, outline, percent)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (size_class[a], ids[a], ids[b])], names=["class", "doc_id", "other"])

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # begins with a group that may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            size_class, leader = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            others = np.flatnonzero((size_class != size_class[-1]) | (leader != leader[-1]))
            cut = int(others[-1]) + 1 if len(others) else 0
            if held and not cut and (held[-1].column(0)[-1].as_py(), held[-1].column(1)[-1].as_py()) == (size_class[-1], leader[-1]):
                held.append(batch)
                continue
            if held or cut:
                yield pairs(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = [batch.slice(cut)]
        if held:
            yield pairs(pa.Table.from_batches(held))

    return find


def likely_links(links: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(class, doc_id, other) between sets that may be similar, from (class, doc_id, leader) of candidates.

    ``sets`` has doc_id, the number n of n-grams and the outline. Candidates are all that share a leader,
    and the leader. Sets that are similar are linked, if only by way of others.
    """
    met = links.union(links.select("class", "leader", "leader")).distinct()
    rows = met.join(sets, "doc_id").select("class", "leader", "doc_id", F.col("n").cast("bigint"), "outline")
    grouped = rows.repartition("class", "leader").sortWithinPartitions("class", "leader")
    return grouped.mapInArrow(_pair_finder(percent), "class bigint, doc_id bigint, other bigint")


class PrefixTree:
    """Sets of n-gram ranks as paths from a root; nodes hold the n-grams up to the next branch.

    Sets lie in lexicographic order, so a node's sets are a range; the nodes below one are neighbours
    in all arrays. ``component`` has a label for each stored set, and one more for a visitor.
    """

    def __init__(self, sets: list[np.ndarray], ranks: int, percent: int) -> None:
        self.percent, self.member = percent, np.zeros(ranks, np.bool_)
        self.order = sorted(range(len(sets)), key=lambda k: sets[k].astype(">i4").tobytes())
        self.sets = [sets[k] for k in self.order]
        self.component = np.arange(len(sets) + 1)
        sizes = np.array([len(s) for s in self.sets])
        shared = np.zeros(len(sets) + 1, np.int64)  # n-grams that a set begins with like the one before
        for k in range(1, len(sets)):
            n = min(sizes[k - 1], sizes[k])
            differ = self.sets[k - 1][:n] != self.sets[k][:n]
            shared[k] = differ.argmax() if differ.any() else n
        nodes, kids, grams = [(0, len(sets), 0, 0)], [], [np.zeros(0, np.int32)]
        for lo, hi, _, end in nodes:  # grows while it is read
            ended = int(np.searchsorted(sizes[lo:hi] > end, True)) if sizes[lo] == end else 0
            cuts = [lo + ended, *(np.flatnonzero(shared[lo + ended + 1 : hi] == end) + lo + ended + 1).tolist(), hi]
            kids.append((len(nodes), lo + ended))
            for first, last in zip(cuts[:-1], cuts[1:], strict=True):
                if first < last:
                    stop = int(shared[first + 1 : last].min(initial=sizes[first]))
                    nodes.append((first, last, end, stop))
                    grams.append(self.sets[first][end:stop])
        self.lo, self.hi, _, self.end = np.array(nodes).T
        self.kids = np.array([k for k, _ in kids] + [len(nodes)])
        self.ended = np.array([k for _, k in kids])
        self.at = np.cumsum([0, *map(len, grams)])
        self.grams = np.concatenate(grams)
        self.least = np.array([sizes[lo:hi].min() for lo, hi, *_ in nodes])
        self.most = np.array([sizes[lo:hi].max() for lo, hi, *_ in nodes])

    def _similar(self, both, a, b):
        return 100 * both >= self.percent * (a + b - both)

    def _join(self, x: int, y: int) -> None:
        a, b = self.component[x], self.component[y]
        if a != b:
            self.component[self.component == b] = a

    def link(self, grams: np.ndarray, own: int, after: int = -1) -> None:
        """Join set ``own`` to the component of every similar stored set at a place beyond ``after``."""
        self.member[grams] = True
        size, stack = len(grams), [(0, 0)]
        while stack:
            node, both = stack.pop()
            first, last = self.kids[node], self.kids[node + 1]
            if first == last:
                continue
            lo, hi = self.lo[first], self.hi[last - 1]
            apart = self.component[lo:hi] != self.component[own]
            apart[: max(after + 1 - lo, 0)] = False
            open_ = np.logical_or.reduceat(apart, self.lo[first:last] - lo)
            open_ &= (self.least[first:last] * self.percent <= 100 * size) & (self.most[first:last] * 100 >= self.percent * size)
            at = np.flatnonzero(open_) + first
            if not len(at):
                continue
            lengths = self.at[at + 1] - self.at[at]
            starts = np.cumsum(lengths) - lengths
            places = np.repeat(self.at[at] - starts, lengths) + np.arange(lengths.sum())
            shared = both + np.add.reduceat(self.member[self.grams[places]].astype(np.int64), starts)
            depth = self.end[at]
            passed = np.searchsorted(grams, self.grams[self.at[at + 1] - 1], side="right")
            # of the n-grams met so far, those that only one of the two sets has
            theirs, ours = depth - shared, passed - shared
            other = np.clip(size - ours + theirs, self.least[at], self.most[at])
            likely = self._similar(np.minimum(size - ours, other - theirs), size, other)
            for k in np.flatnonzero(likely & (self.ended[at] > self.lo[at]) & self._similar(shared, size, depth)):
                self._join(own, self.lo[at[k]])
            stack.extend(zip(at[likely].tolist(), shared[likely].tolist(), strict=True))
        self.member[grams] = False


def _link_chunk(sets: list[tuple[int, bool, np.ndarray]], percent: int) -> Iterator[tuple[int, int]]:
    """(document, other document of its component) for the (id, stored, set) of one chunk."""
    grams, ranks, counts = np.unique(np.concatenate([s for _, _, s in sets]), return_inverse=True, return_counts=True)
    order = np.empty(len(grams), np.int32)
    order[np.argsort(counts, kind="stable")] = np.arange(len(grams))
    ranks = [np.sort(r) for r in np.split(order[ranks], np.cumsum([len(s) for _, _, s in sets])[:-1])]
    stored = [k for k, (_, keep, _) in enumerate(sets) if keep]
    if not stored:
        return
    tree = PrefixTree([ranks[k] for k in stored], len(grams), percent)
    ids = [sets[stored[k]][0] for k in tree.order]
    for node in np.flatnonzero(tree.ended > tree.lo + 1):  # equal sets
        tree.component[tree.lo[node] : tree.ended[node]] = tree.lo[node]
    for place, own in enumerate(tree.sets):
        tree.link(own, place, after=place)
    visitor = len(ids)
    for k, (doc_id, keep, _) in enumerate(sets):
        if not keep:
            tree.component[visitor] = visitor
            tree.link(ranks[k], visitor)
            similar = np.flatnonzero(tree.component[:visitor] == tree.component[visitor])
            if len(similar):
                tree.component[similar] = similar[0]
                yield doc_id, ids[similar[0]]
    for place, head in enumerate(tree.component[:visitor]):
        if place != head:
            yield ids[place], ids[head]


def _tree_joiner(n: int, percent: int):
    """Batches of (block, chunk, doc_id, stored, text), sorted by chunk, to links."""

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sets = None, []

        def links() -> pa.RecordBatch:
            found = list(_link_chunk(sets, percent)) if len(sets) > 1 else []
            return pa.RecordBatch.from_arrays(
                [pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["doc_id", "other"]
            )

        for batch in batches:
            values, offsets = shingle_sets(batch.column(4), n)
            rows = zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True)
            for k, (block, chunk, doc_id, stored) in enumerate(rows):
                if (block, chunk) != current:
                    yield links()
                    current, sets = (block, chunk), []
                if offsets[k + 1] > offsets[k]:
                    sets.append((doc_id, stored, values[offsets[k] : offsets[k + 1]].copy()))
        yield links()

    return join


def _join_chunks(members: DataFrame, n: int, percent: int) -> DataFrame:
    """Links within each (block, chunk) of ``members``; sets that aren't stored only look for others."""
    rows = members.select("block", "chunk", "doc_id", "stored", "text").repartition("block", "chunk")
    return rows.sortWithinPartitions("block", "chunk").mapInArrow(_tree_joiner(n, percent), "doc_id bigint, other bigint")


def _chunk(total: str) -> F.Column:
    """A chunk number for a document of a block with ``total`` n-grams."""
    return F.pmod(F.xxhash64("doc_id"), F.ceil(F.col(total) / CHUNK_NGRAMS))


def _join_across(members: DataFrame, links: DataFrame, scratch: Scratch, n: int, percent: int) -> DataFrame:
    """All links of blocks with several chunks, given those within the chunks."""
    while True:
        parts = connected_components(links, scratch)
        labelled = members.join(parts, members["doc_id"] == parts["node"], "left").select(
            members["*"], F.coalesce("component", "doc_id").alias("part")
        )
        heads = labelled.join(labelled.groupBy("block", "part").agg(F.min("doc_id").alias("doc_id")).drop("part"), ["block", "doc_id"])
        totals = heads.groupBy("block").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("heads"))
        apart = heads.drop("total").join(totals.filter("heads > 1"), "block").withColumn("chunk", _chunk("total"))
        more = scratch.keep(_join_chunks(apart, n, percent))
        if more.isEmpty():
            break
        links = scratch.keep(links.union(more))
    sizes = labelled.groupBy("block", "part").agg(F.sum("n").alias("size"))
    rest = sizes.groupBy("block").agg(F.max_by("part", F.struct("size", "part")).alias("largest"), F.sum("size").alias("all"), F.max("size").alias("top"))
    rest = rest.filter(F.col("all") > F.col("top")).select("block", "largest", (F.col("all") - F.col("top")).alias("outside"), "all")
    open_blocks = labelled.join(rest, "block")
    builds, probes = F.ceil(F.col("outside") / CHUNK_NGRAMS), F.ceil(F.col("all") / CHUNK_NGRAMS)
    outside = open_blocks.filter("part != largest").select(
        "block", F.pmod(F.xxhash64("doc_id"), builds).alias("build"), F.explode(F.sequence(F.lit(0), probes - 1)).alias("probe"),
        "doc_id", F.lit(True).alias("stored"), "text",
    )
    others = open_blocks.select(
        "block", F.explode(F.sequence(F.lit(0), builds - 1)).alias("build"), F.pmod(F.xxhash64("doc_id"), probes).alias("probe"),
        "doc_id", F.lit(False).alias("stored"), "text",
    )
    pairs = outside.union(others).withColumn("chunk", F.col("build") * (1 << 32) + F.col("probe"))
    return links.union(_join_chunks(pairs, n, percent))


def linked_components(members: DataFrame, scratch: Scratch, n: int, percent: int) -> DataFrame:
    """(node, component) for every document that links to another one of its block.

    ``members`` has doc_id, text, the number n of n-grams, the block and the block's total of them.
    """
    members = scratch.keep(members.withColumn("chunk", _chunk("total")).withColumn("stored", F.lit(True)))
    links = scratch.keep(_join_chunks(members, n, percent))
    large = members.filter(F.col("total") > CHUNK_NGRAMS)
    if not large.isEmpty():
        links = _join_across(large, links, scratch, n, percent)
    parts = connected_components(links, scratch)
    scratch.drop(members)
    return parts


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Words are what stands between ASCII white space, with A-Z as a-z. A document's set holds its
    distinct n-grams; with fewer words, the whole sequence; a NULL text or one without words has none
    and no links. Documents link when 100 * intersection >= ``percent`` * union. The component id is
    the smallest id reachable by links. A row without id has no links and no component.
    """
    scratch = Scratch(docs.sparkSession, "similar")
    widespread = docs.sparkSession.sparkContext.broadcast(widespread_ngrams(docs, n))
    signed = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_signer(n, percent, widespread), _EVENTS)
    events = scratch.keep(signed.repartition("key").mapInArrow(_meet, _EVENTS))
    size_class = F.col("key").bitwiseAND(_CLASSES - 1).alias("class")
    met = events.filter(F.col("kind") == _LINK).select(size_class, "doc_id", F.col("other").alias("leader"))
    outlined = events.filter(F.col("kind") == _SIZE).select("doc_id", F.col("other").alias("n"), "outline")
    candidates = likely_links(met, outlined, percent).select(
        F.struct("class", "doc_id").alias("doc"), F.struct("class", F.col("other").alias("doc_id")).alias("other")
    )
    blocks = connected_components(candidates, scratch).select("node.doc_id", F.col("component").alias("block"))
    sizes = outlined.drop("outline")
    placed = blocks.join(sizes, "doc_id").withColumnRenamed("doc_id", "node")
    totals = placed.groupBy("block").agg(F.sum("n").alias("total"))
    members = docs.select("doc_id", "text").join(placed.join(totals, "block"), F.col("doc_id") == F.col("node")).drop("node")
    parts = linked_components(members, scratch, n, percent)
    return sizes.join(parts, sizes["doc_id"] == parts["node"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )
