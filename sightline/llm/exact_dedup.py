"""Exact deduplication of documents with a cuckoo filter over the digests of live documents.

Each shuffle partition owns the digests that hash to it and indexes them in a cuckoo filter whose
slots also name the stored record. A fingerprint hit is verified against the record's full digest.
When a newer copy takes over, the older record is deleted from the index and the newer one inserted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Copies of one text are first combined within this many bins, so no task meets them one by one.
_BINS = 32
_SLOTS = 4
_MAX_KICKS = 200


class CuckooIndex:
    """Live digests with a value each: 16-bit fingerprints in two candidate buckets of four slots.

    ``find`` verifies fingerprint hits against the stored digests, so it is exact. ``insert`` moves
    fingerprints to their other bucket when both are full, and doubles the table from the stored
    digests when that does not end.
    """

    def __init__(self, buckets: int = 1024) -> None:
        self.records: dict[int, tuple[bytes, int, int]] = {}
        self._next = 0
        self._allocate(buckets)

    def __len__(self) -> int:
        return len(self.records)

    def _allocate(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.prints = [0] * (buckets * _SLOTS)
        self.owners = [0] * (buckets * _SLOTS)

    @staticmethod
    def _print(digest: bytes) -> int:
        return int.from_bytes(digest[:2], "little") or 1

    def _first(self, digest: bytes) -> int:
        return int.from_bytes(digest[2:10], "little") & self.mask

    def _other(self, bucket: int, fingerprint: int) -> int:
        return bucket ^ (fingerprint * 0x5BD1E995 & self.mask)

    def find(self, digest: bytes) -> int | None:
        """The slot that holds this very digest."""
        fingerprint, bucket = self._print(digest), self._first(digest)
        for at in (bucket, self._other(bucket, fingerprint)):
            for slot in range(at * _SLOTS, at * _SLOTS + _SLOTS):
                if self.prints[slot] == fingerprint and self.records[self.owners[slot]][0] == digest:
                    return slot
        return None

    def value(self, slot: int) -> tuple[int, int]:
        return self.records[self.owners[slot]][1:]

    def insert(self, digest: bytes, keep_id: int, copies: int) -> None:
        owner, self._next = self._next, self._next + 1
        self.records[owner] = (digest, keep_id, copies)
        if not self._place(digest, owner):
            self._grow()

    def delete(self, slot: int) -> None:
        del self.records[self.owners[slot]]
        self.prints[slot] = 0

    def _place(self, digest: bytes, owner: int) -> bool:
        fingerprint, bucket = self._print(digest), self._first(digest)
        for at in (bucket, self._other(bucket, fingerprint)):
            for slot in range(at * _SLOTS, at * _SLOTS + _SLOTS):
                if not self.prints[slot]:
                    self.prints[slot], self.owners[slot] = fingerprint, owner
                    return True
        for kick in range(_MAX_KICKS):
            slot = bucket * _SLOTS + kick % _SLOTS
            fingerprint, self.prints[slot] = self.prints[slot], fingerprint
            owner, self.owners[slot] = self.owners[slot], owner
            bucket = self._other(bucket, fingerprint)
            for slot in range(bucket * _SLOTS, bucket * _SLOTS + _SLOTS):
                if not self.prints[slot]:
                    self.prints[slot], self.owners[slot] = fingerprint, owner
                    return True
        return False

    def _grow(self) -> None:
        placed, buckets = False, self.mask + 1
        while not placed:
            buckets *= 2
            self._allocate(buckets)
            placed = all(self._place(record[0], owner) for owner, record in self.records.items())


def _live_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The record that stays of each digest in a partition, with the number of copies."""
    index = CuckooIndex()
    for batch in batches:
        for digest, doc_id, copies in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            slot = index.find(digest)
            if slot is not None:
                live_id, live_copies = index.value(slot)
                index.delete(slot)
                copies += live_copies
                if doc_id is None or (live_id is not None and live_id > doc_id):
                    doc_id = live_id
            index.insert(digest, doc_id, copies)
    live = list(index.records.values())
    for lo in range(0, len(live), 50_000):
        digests, ids, copies = zip(*live[lo : lo + 50_000], strict=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(digests, pa.binary()), pa.array(ids, pa.int64()), pa.array(copies, pa.int64())],
            names=["digest", "keep_id", "group_size"],
        )


def text_digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes; NULL counts as empty."""
    return F.unhex(F.sha2(F.encode(F.coalesce(text, F.lit("")), "UTF-8"), 256))


def live_digests(docs: DataFrame) -> DataFrame:
    """(digest, keep_id, group_size) for every distinct text of ``docs`` (doc_id, text).

    The largest ``doc_id`` stays. A NULL id stays only where a text has no other id.
    """
    combined = (
        docs.select("doc_id", text_digest(F.col("text")).alias("digest"))
        .groupBy("digest", F.pmod(F.col("doc_id"), F.lit(_BINS)))
        .agg(F.max("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
        .select("digest", "doc_id", "copies")
    )
    return combined.repartition("digest").mapInArrow(
        _live_documents, "digest binary, keep_id bigint, group_size bigint"
    )


def mark_copies(docs: DataFrame) -> DataFrame:
    """Every row's doc_id and digest with the id that stays of its text and the number of copies.

    Texts are equal when their bytes are. Rows that repeat both text and id are all marked kept.
    """
    rows = docs.select("doc_id", text_digest(F.col("text")).alias("digest"))
    return rows.join(live_digests(docs), "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "digest",
    )


def remove_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row, of the largest id, for each distinct text; all columns unchanged.

    Of rows that repeat both text and id, a hash of the whole row decides, so reruns keep the same one.
    """
    rows = docs.select(F.struct("*").alias("row"), text_digest(F.col("text")).alias("digest"))
    stays = rows.join(live_digests(docs), "digest").filter(F.col("row.doc_id").eqNullSafe(F.col("keep_id")))
    place = F.row_number().over(Window.partitionBy("digest").orderBy(F.xxhash64("row")))
    return stays.withColumn("place", place).filter("place = 1").select("row.*")
