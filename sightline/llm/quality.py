"""Quality classifier trained by co-training over two views of a document.

One classifier sees the text, the other the page's metadata (source, language, length). Both start
from the labelled documents. In each round, either view labels the documents that it is sure of in a
pool without labels, and the other view learns from them. The two calibrated views are then combined.
Training uses bounded samples; scoring covers every document and its whole text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.llm.textarrays import (
    PUNCTUATION,
    WHITE_SPACE,
    WordHasher,
    Words,
    mix64,
    share,
    shared_value,
    slices,
    text_bytes,
)

#: About how many labelled documents, and documents of the pool, are used for training at most.
LABELLED_SAMPLE = 8000
POOL_SAMPLE = 4000
ROUNDS = 3
#: Chance of being right from which a view passes a label on.
CONFIDENCE = 0.95
#: Share of the good calibration documents that the decision must keep.
KEEP_SHARE = 0.995

_BITS = 17
_STEM_BYTES = 4
_PRIOR_DOCUMENTS = 2.0
_MEASURES = 7


class Logistic(NamedTuple):
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.centre) / self.scale, -8, 8) @ self.weights[1:] + self.weights[0]


class Example(NamedTuple):
    """What training needs of a document; ``slots`` are its distinct words and stems, hashed."""

    slots: np.ndarray
    counts: np.ndarray
    measures: np.ndarray
    source: str | None
    lang: str | None
    n_chars: int | None


class TextView(NamedTuple):
    evidence: np.ndarray
    model: Logistic


class MetadataView(NamedTuple):
    sources: dict
    languages: dict
    model: Logistic


class QualityModel(NamedTuple):
    text: TextView
    metadata: MetadataView
    text_scale: Logistic
    metadata_scale: Logistic
    combined: Logistic
    threshold: float


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> Logistic:
    """Logistic regression on standardised columns by Newton's method."""
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    z = np.c_[np.ones(len(x)), np.clip((x - centre) / scale, -8, 8)]
    weights = np.zeros(z.shape[1])
    for _ in range(12):
        p = sigmoid(z @ weights)
        hessian = (z * (p * (1 - p))[:, None]).T @ z + penalty * np.eye(z.shape[1])
        weights -= np.linalg.solve(hessian, z.T @ (p - y) + penalty * weights)
    return Logistic(centre, scale, weights)


def _byte_classes() -> np.ndarray:
    """Rows: capital letters, signs, digits, line breaks."""
    table = np.zeros((4, 256), np.bool_)
    table[0, 65:91] = True
    table[1, [b for b in PUNCTUATION if b > 32 and b != 127]] = True
    table[2, 48:58] = True
    table[3, 10] = True
    return table


def _slots(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Evidence rows of each word and of its first bytes."""
    shift = np.uint64(64 - _BITS)
    stem = np.zeros(len(words.start), np.uint64)
    for k in range(_STEM_BYTES):
        at = words.start + k
        byte = np.where(at < words.end, data[np.minimum(at, len(data) - 1)], 0).astype(np.uint64)
        stem = stem << np.uint64(8) | np.where((byte >= 65) & (byte < 91), byte + np.uint64(32), byte)
    stems = (mix64(stem + np.uint64(1)) >> shift).astype(np.int64) + (1 << _BITS)
    return (words.hash >> shift).astype(np.int64), stems


def _measures(data: np.ndarray, offsets: np.ndarray, words: Words, classes: np.ndarray) -> np.ndarray:
    """Shares of capitals, signs, digits and line breaks, of repeated neighbours, word length, size."""
    rows = len(offsets) - 1
    size = np.maximum(np.diff(offsets), 1)
    counts = np.maximum(np.bincount(words.doc, minlength=rows), 1)
    out = np.zeros((rows, _MEASURES))
    part = data[offsets[0] : offsets[-1]]
    for k, members in enumerate(classes):
        places = np.flatnonzero(members[part]) + offsets[0]
        out[:, k] = np.diff(np.searchsorted(places, offsets)) / size
    same = (words.hash[1:] == words.hash[:-1]) & (words.doc[1:] == words.doc[:-1])
    out[:, 4] = np.bincount(words.doc[1:][same], minlength=rows) / counts
    out[:, 5] = np.minimum(size / counts, 50)
    out[:, 6] = np.log1p(np.bincount(words.doc, minlength=rows))
    return np.sqrt(out)


def _summary(strongest: np.ndarray, mean: np.ndarray, measures: np.ndarray) -> np.ndarray:
    return np.c_[strongest, mean, measures]


def _evidence(examples: Sequence[Example], good: np.ndarray) -> np.ndarray:
    """Per slot, the log odds that a document with it is bad, shrunk towards none."""
    seen = np.zeros((2, 2 << _BITS))
    for example, label in zip(examples, good, strict=True):
        seen[int(label), example.slots] += 1
    share = (np.array([(good == 0).sum(), (good == 1).sum()]) + 1) / (len(good) + 2)
    shrunk = seen + _PRIOR_DOCUMENTS * share[:, None]
    return np.log(shrunk[0] / shrunk[1]) - np.log(share[0] / share[1])


def _text_features(examples: Sequence[Example], evidence: np.ndarray) -> np.ndarray:
    strongest = np.array([evidence[e.slots].max(initial=0) for e in examples])
    mean = np.array([evidence[e.slots] @ e.counts / max(e.counts.sum(), 1) for e in examples])
    return _summary(strongest, mean, np.array([e.measures for e in examples]))


def fit_text(examples: Sequence[Example], good: np.ndarray) -> TextView:
    """Word evidence for each half comes from the other half, so the weights don't trust it too much."""
    half = np.arange(len(examples)) % 2 == 0
    features = np.zeros((len(examples), 2 + _MEASURES))
    for own in (half, ~half):
        others = _evidence([e for e, k in zip(examples, ~own, strict=True) if k], good[~own])
        if own.any():
            features[own] = _text_features([e for e, k in zip(examples, own, strict=True) if k], others)
    return TextView(_evidence(examples, good), fit_logistic(features, good))


def _value_evidence(values: Sequence, good: np.ndarray) -> dict:
    base = good.mean()
    sums: dict = {}
    for value, label in zip(values, good, strict=True):
        n, g = sums.get(value, (0, 0.0))
        sums[value] = n + 1, g + label
    rate = {v: (g + 20 * base + 0.5) / (n + 21) for v, (n, g) in sums.items()}
    return {v: float(np.log(r / (1 - r)) - np.log((base + 0.01) / (1.01 - base))) for v, r in rate.items()}


def _metadata_features(view: MetadataView | tuple, sources, languages, n_chars) -> np.ndarray:
    length = np.array([-1 if n is None else max(n, 0) for n in n_chars], float)
    return np.c_[
        [view[0].get(s, 0.0) for s in sources],
        [view[1].get(s, 0.0) for s in languages],
        np.log1p(np.maximum(length, 0)),
        length < 0,
    ]


def fit_metadata(examples: Sequence[Example], good: np.ndarray) -> MetadataView:
    tables = _value_evidence([e.source for e in examples], good), _value_evidence([e.lang for e in examples], good)
    x = _metadata_features(tables, *zip(*((e.source, e.lang, e.n_chars) for e in examples), strict=True))
    return MetadataView(*tables, fit_logistic(x, good))


def _text_logit(view: TextView, examples: Sequence[Example]) -> np.ndarray:
    return view.model.logit(_text_features(examples, view.evidence))


def _metadata_logit(view: MetadataView, examples: Sequence[Example]) -> np.ndarray:
    columns = zip(*((e.source, e.lang, e.n_chars) for e in examples), strict=True)
    return view.model.logit(_metadata_features(view, *columns))


def co_train(examples: Sequence[Example], good: np.ndarray, pool: Sequence[Example]) -> QualityModel | None:
    """Train both views on labelled ``examples`` and a ``pool`` without labels; None without examples.

    Every fourth example is left out of training and serves to calibrate and combine the views.
    """
    if len(examples) < 8:
        return None
    held = np.arange(len(examples)) % 4 == 3
    fit = [e for e, k in zip(examples, held, strict=True) if not k]
    check, truth = [e for e, k in zip(examples, held, strict=True) if k], good[held]
    views = [(fit_text, _text_logit), (fit_metadata, _metadata_logit)]
    sets = [(list(fit), good[~held]), (list(fit), good[~held])]
    taken = [np.zeros(len(pool), np.bool_) for _ in views]
    for turn in range(ROUNDS + 1):
        models = [train(*own) for (train, _), own in zip(views, sets, strict=True)]
        if turn == ROUNDS or not pool:
            break
        for k, (_, logit) in enumerate(views):
            scale = fit_logistic(logit(models[k], check)[:, None], truth)
            chance = sigmoid(scale.logit(logit(models[k], pool)[:, None]))
            sure = (np.maximum(chance, 1 - chance) >= CONFIDENCE) & ~taken[1 - k]
            taken[1 - k] |= sure
            more, labels = sets[1 - k]
            sets[1 - k] = more + [pool[i] for i in np.flatnonzero(sure)], np.r_[labels, chance[sure] > 0.5]
    logits = [logit(model, check)[:, None] for (_, logit), model in zip(views, models, strict=True)]
    scales = [fit_logistic(x, truth) for x in logits]
    both = np.c_[scales[0].logit(logits[0]), scales[1].logit(logits[1])]
    combined = fit_logistic(both, truth)
    kept = np.sort(sigmoid(combined.logit(both))[truth == 1])
    threshold = min(0.5, float(kept[int((1 - KEEP_SHARE) * len(kept))])) if len(kept) else 0.5
    return QualityModel(*models, *scales, combined, threshold)


def _examiner(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, other columns) to the training view of each document."""
    hasher, classes = WordHasher(WHITE_SPACE), _byte_classes()
    for batch in batches:
        data, offsets = text_bytes(batch.column(0))
        slots, counts, measures = [], [], []
        for lo, hi in slices(offsets):
            own = offsets[lo : hi + 1]
            words = hasher.words(data, own)
            measures.extend(_measures(data, own, words, classes).tolist())
            places = np.searchsorted(words.doc, np.arange(hi - lo + 1))
            both = _slots(data, words)
            for a, b in zip(places[:-1], places[1:], strict=True):
                ids, n = np.unique(np.concatenate([s[a:b] for s in both]), return_counts=True)
                slots.append(ids.astype(np.int32))
                counts.append(n.astype(np.int32))
        columns = [pa.array(x, pa.list_(kind)) for x, kind in ((slots, pa.int32()), (counts, pa.int32()), (measures, pa.float64()))]
        yield pa.RecordBatch.from_arrays([*columns, *batch.columns[1:]], names=["slots", "counts", "measures", *batch.schema.names[1:]])


def training_examples(docs: DataFrame, labels: DataFrame) -> tuple[list[Example], np.ndarray, list[Example]]:
    """Labelled examples with their labels, and the pool; rows are chosen by a hash of the id."""
    known = labels.filter(F.col("doc_id").isNotNull() & F.col("good").isNotNull())
    n_known, n_docs = known.count(), docs.count()
    within = lambda seed, bound, total: F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < int(
        1_000_000 * min(1.0, bound / max(total, 1))
    )
    chosen = known.filter(within(1, LABELLED_SAMPLE, n_known)).groupBy("doc_id").agg(F.min("good").alias("good"))
    rows = (
        docs.select("doc_id", "text", "source", "lang", "n_chars")
        .join(F.broadcast(chosen), "doc_id", "left")
        .filter(F.col("good").isNotNull() | within(2, POOL_SAMPLE, n_docs))
        .select("text", "doc_id", F.col("source").cast("string"), F.col("lang").cast("string"), F.col("n_chars").cast("bigint"), F.col("good").cast("int"))
    )
    found = rows.mapInArrow(
        _examiner,
        "slots array<int>, counts array<int>, measures array<double>, doc_id bigint, source string, lang string,"
        " n_chars bigint, good int",
    ).toArrow()
    found = found.sort_by([("doc_id", "ascending")]).combine_chunks()
    lists = [[x.values.to_numpy() for x in found[c]] for c in ("slots", "counts", "measures")]
    others = [found[c].to_pylist() for c in ("source", "lang", "n_chars")]
    examples = [Example(*values) for values in zip(*lists, *others, strict=True)]
    good = found["good"].to_pylist()
    return (
        [e for e, g in zip(examples, good, strict=True) if g is not None],
        np.array([g for g in good if g is not None], float),
        [e for e, g in zip(examples, good, strict=True) if g is None],
    )


def _scorer(shared, keep: list[str]):
    """A function over batches of struct ``row`` that adds the scores of both views and the decision."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: QualityModel | None = shared_value(shared)
        hasher, classes = WordHasher(WHITE_SPACE), _byte_classes()
        for batch in batches:
            row = batch.column(0)
            n = batch.num_rows
            chances = [np.full(n, 0.5)] * 3
            keeps = np.ones(n, np.bool_)
            if model is not None:
                data, offsets = text_bytes(pc.struct_field(row, "text"))
                features = np.zeros((n, 2 + _MEASURES))
                for lo, hi in slices(offsets):
                    own = offsets[lo : hi + 1]
                    words = hasher.words(data, own)
                    strongest, total = np.zeros(hi - lo), np.zeros(hi - lo)
                    filled = np.unique(words.doc)
                    for slots in _slots(data, words):
                        found = model.text.evidence[slots]
                        total += np.bincount(words.doc, found, minlength=hi - lo)
                        if len(filled):
                            most = np.maximum.reduceat(found, np.searchsorted(words.doc, filled))
                            strongest[filled] = np.maximum(strongest[filled], most)
                    counts = np.maximum(2 * np.bincount(words.doc, minlength=hi - lo), 1)
                    features[lo:hi] = _summary(strongest, total / counts, _measures(data, own, words, classes))
                text = model.text_scale.logit(model.text.model.logit(features)[:, None])
                columns = [pc.struct_field(row, c).to_pylist() for c in ("source", "lang", "n_chars")]
                metadata = model.metadata.model.logit(_metadata_features(model.metadata, *columns))
                metadata = model.metadata_scale.logit(metadata[:, None])
                chances = [sigmoid(text), sigmoid(metadata), sigmoid(model.combined.logit(np.c_[text, metadata]))]
                keeps = chances[2] >= model.threshold
            yield pa.RecordBatch.from_arrays(
                [
                    pa.StructArray.from_arrays([pc.struct_field(row, c) for c in keep], names=keep),
                    *[pa.array(np.round(c, 6)) for c in chances],
                    pa.array(keeps),
                ],
                names=["row", "text_score", "metadata_score", "quality_score", "keep"],
            )

    return score


def score_documents(docs: DataFrame, labels: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) as struct ``row``, with scores and decision.

    ``docs`` has doc_id, text, source, lang and n_chars; any may be NULL. ``labels`` (doc_id, good)
    holds 1 for good and 0 for bad documents; NULL labels are ignored and the lowest of several
    counts. Scores are calibrated chances of being good. A document is kept unless its combined
    score falls below nearly all good ones. With fewer than 8 labels every document is kept.
    """
    model = co_train(*training_examples(docs, labels))
    names = list(docs.columns if keep is None else keep)
    row = T.StructType([T.StructField(c, docs.schema[c].dataType) for c in names])
    schema = T.StructType([T.StructField("row", row)])
    for c in ("text_score", "metadata_score", "quality_score"):
        schema = schema.add(c, T.DoubleType())
    shared = share(docs.sparkSession, model)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.mapInArrow(_scorer(shared, names), schema.add("keep", T.BooleanType()))


def good_documents(labels: DataFrame) -> DataFrame:
    """(doc_id, good) from separate 0/1 labels: good quality and not toxic."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.coalesce(F.col("toxic"), F.lit(0)) == 0)).cast("int").alias("good"))
