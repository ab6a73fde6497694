"""Language identification: averaged embeddings of hashed subwords under a linear softmax.

The model is trained by stochastic gradient descent on a bounded sample of labelled passages. Since
both layers are linear, embeddings and output weights fold into one table of evidence per subword and
language, so a document is scored by table lookups over its whole text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.textarrays import share, shared_value, slices, text_bytes

UNDETERMINED = "und"
#: Labelled documents to learn from at most (about), and passages of each.
SAMPLE_DOCUMENTS = 6000
#: Documents to learn from beyond that for each language that would have fewer (all, if it has fewer).
LANGUAGE_DOCUMENTS = 100
PASSAGES = 2
PASSAGE_CHARS = 300
#: Accuracy that predictions above the rejection limit have on the calibration passages.
TARGET_ACCURACY = 0.99

_BITS = 16
_SIZES = (2, 3, 4)
_DIMENSIONS = 16
_EPOCHS = 4
_RATE = 2.0
_FIXED_POINT = 1 << 16
_SLICE_BYTES = 1 << 20


class LanguageModel(NamedTuple):
    """``table`` has a row of fixed-point evidence per language for each hashed subword."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    accept: float


def _lower_case() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    table[65:91] += 32
    return table


def subword_slots(data: np.ndarray) -> list[np.ndarray]:
    """For 2, 3 and 4 bytes, the table row of the subword that starts at each byte."""
    low = _lower_case()[data]
    two = low[:-1] << np.uint32(8) | low[1:]
    shift, own = np.uint32(32 - _BITS), 1 << _BITS
    three = (two[:-1] * np.uint32(0x9E3779B1) + low[2:] * np.uint32(0x85EBCA77)) >> shift
    four = (two[:-2] * np.uint32(0xC2B2AE3D) + two[2:] * np.uint32(0x27D4EB2F)) >> shift
    return [two.astype(np.int64), three.astype(np.int64) + own, four.astype(np.int64) + 2 * own]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(passages: list[tuple[str, str]], seed: int = 0) -> LanguageModel:
    """Fit on (text, language) pairs; every fifth pair serves for calibration only."""
    languages = sorted({lang for _, lang in passages})
    rows, width = len(_SIZES) << _BITS, len(languages)
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (rows, _DIMENSIONS)).astype(np.float32)
    output = np.zeros((_DIMENSIONS, width), np.float32)
    bias = np.zeros(width, np.float32)
    examples = []
    for text, lang in passages:
        slots = subword_slots(np.frombuffer(text.encode(), np.uint8)) if len(text.encode()) > 3 else []
        if slots:
            ids, counts = np.unique(np.concatenate(slots), return_counts=True)
            examples.append((ids, (counts / counts.sum()).astype(np.float32), languages.index(lang)))
    fit, held = [e for k, e in enumerate(examples) if k % 5], examples[::5]
    steps = max(1, len(fit) * _EPOCHS)
    for step, k in enumerate(np.concatenate([rng.permutation(len(fit)) for _ in range(_EPOCHS)])):
        ids, weights, target = fit[int(k)]
        mean = weights @ embeddings[ids]
        error = _softmax(mean @ output + bias)
        error[target] -= 1
        rate = np.float32(_RATE * (1 - step / steps))
        back = output @ error
        output -= rate * np.outer(mean, error)
        bias -= rate * np.float32(0.1) * error
        embeddings[ids] -= rate * np.outer(weights, back) * np.float32(10)
    table = np.round(embeddings @ output * _FIXED_POINT).astype(np.int32)
    temperature, accept = 1.0, 0.0
    if held and width > 1:
        logits = np.array([w @ (table[i] / _FIXED_POINT) + bias for i, w, _ in held])
        truth = np.array([t for _, _, t in held])
        loss = {t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in np.geomspace(0.1, 10, 41)}
        temperature = float(min(loss, key=loss.get))
        scores = _softmax(logits / temperature)
        order = np.argsort(-scores.max(axis=1), kind="stable")
        right = np.cumsum((scores.argmax(axis=1) == truth)[order]) / np.arange(1, len(order) + 1)
        good = np.flatnonzero(right >= TARGET_ACCURACY)
        accept = float(scores.max(axis=1)[order][good[-1]]) if len(good) else 1.0
    return LanguageModel(languages, np.ascontiguousarray(table.T), bias.astype(np.float64), temperature, accept)


def sample_passages(labelled: DataFrame) -> list[tuple[str, str]]:
    """Passages spread over the texts of about ``SAMPLE_DOCUMENTS`` labelled documents at most.

    A language too rare for that sample adds up to about ``LANGUAGE_DOCUMENTS`` of its own. Rows are
    chosen by a hash of their id, so the sample doesn't depend on partitions.
    """
    rows = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return []
    share = SAMPLE_DOCUMENTS / sum(counts.values())
    rates = [(lang, round(1_000_000 * min(1.0, max(share, LANGUAGE_DOCUMENTS / n)))) for lang, n in sorted(counts.items())]
    rate = F.element_at(F.create_map(*[F.lit(x) for pair in rates for x in pair]), F.col("lang"))
    place = F.pmod(F.xxhash64("doc_id", "part"), F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(0)) + 1)
    chosen = (
        rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < rate)
        .select("doc_id", "text", "lang", F.explode(F.sequence(F.lit(1), F.lit(PASSAGES))).alias("part"))
        .select("doc_id", "part", F.substring("text", (place + 1).cast("int"), F.lit(PASSAGE_CHARS)).alias("text"), "lang")
    )
    found = sorted(chosen.collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0, r.part, r.text))
    return [(r.text, r.lang) for r in found]


def _scorer(shared):
    """A function over (row, text, has_letter) batches that adds language, score and confidence."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: LanguageModel = shared_value(shared)
        width = len(model.languages)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            sums = np.zeros((batch.num_rows, width), np.float64)
            sizes = np.diff(offsets)
            seen = sum(np.maximum(sizes - n + 1, 0) for n in _SIZES)
            for lo, hi in slices(offsets, _SLICE_BYTES):
                a, b = int(offsets[lo]), int(offsets[hi])
                for at in range(a, b, _SLICE_BYTES):  # a long document takes several steps
                    end = min(at + _SLICE_BYTES, b)
                    part = data[at : min(end + max(_SIZES) - 1, b)]
                    if len(part) < max(_SIZES):
                        part = np.concatenate((part, np.zeros(max(_SIZES) - len(part), np.uint8)))
                    for n, slots in zip(_SIZES, subword_slots(part), strict=True):
                        slots = slots[: end - at]
                        first = np.clip(offsets[lo:hi] - at, 0, len(slots))
                        last = np.clip(offsets[lo + 1 : hi + 1] - n + 1 - at, first, len(slots))
                        for k in range(width):
                            total = np.zeros(len(slots) + 1, np.int64)
                            np.cumsum(model.table[k][slots], out=total[1:])
                            sums[lo:hi, k] += total[last] - total[first]
            known = batch.column(2).fill_null(False).to_numpy(zero_copy_only=False) & (width > 0)
            best, score = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            if width:
                logits = sums / _FIXED_POINT / np.maximum(seen, 1)[:, None] + model.bias
                chances = _softmax(logits / model.temperature)
                best, score = chances.argmax(axis=1), np.where(known, np.round(chances.max(axis=1), 6), 0.0)
            names = np.array([*model.languages, UNDETERMINED], object)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(names[np.where(known, best, width)], pa.string()),
                    pa.array(score),
                    pa.array(known & (score >= model.accept)),
                ],
                names=["doc_id", "lang_pred", "score", "confident"],
            )

    return score


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """(doc_id, lang_pred, score, confident) for every row of ``docs`` (doc_id, text).

    ``labelled`` (doc_id, text, lang) is what the model may learn from. The score is a calibrated
    probability; ``confident`` is false below the score at which the predictions kept are 99% right.
    A NULL text or one without a letter is ``und`` with score 0, as is every text where no label is
    known. Only the text enters a prediction.
    """
    model = train(sample_passages(labelled))
    shared = share(docs.sparkSession, model)
    rows = docs.select(F.col("doc_id").cast("bigint"), "text", F.col("text").rlike(r"\p{L}").alias("has_letter"))
    return rows.mapInArrow(_scorer(shared), "doc_id bigint, lang_pred string, score double, confident boolean")
