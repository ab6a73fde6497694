"""Secret scans over every version of every file, with a ledger of what has been scanned.

A text is known by the digest of its content, so copies of a text, and versions that a file returns
to, are one blob. The ledger records per blob which rules, in which version, have been applied and
what they found. A run scans only the pairs of blob and rule version that the ledger lacks, appends
their findings, and joins the findings of all current rules back to every version that was asked for.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.components import Scratch
from sightline.sources import workspace


class Rule(NamedTuple):
    """What a kind of secret looks like. A new pattern needs a new version.

    Matches are taken from left to right without overlaps; those whose group ``measured`` has fewer
    than ``shortest`` characters are dropped.
    """

    kind: str
    version: int
    pattern: str
    measured: int = 0
    shortest: int = 0

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule(
        "assign",
        1,
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        measured=2,
        shortest=8,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", 1, r"[0-9a-f]{32,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*-----END [A-Z ]*PRIVATE KEY-----"),
)

_SPANS = "array<struct<rule string, start int, end int>>"
_LEDGER = f"digest binary, rules array<string>, spans {_SPANS}"
#: Parts that the versions of one blob are dealt to when findings are joined back.
_SALTS = 16


def _scanner(rules: Sequence[Rule]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function over batches of (digest, text, missing rules as bits): rows of the ledger."""
    plain = [(r.name, r.pattern, r.measured, r.shortest) for r in rules]
    span = pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = [(name, re.compile(pattern, re.ASCII), *size) for name, pattern, *size in plain]
        for batch in batches:
            done, found = [], []
            for text, missing in zip(batch.column(1), batch.column(2).to_pylist()):
                text = text.as_py().decode("utf-8", "replace")
                todo = [rule for k, rule in enumerate(ready) if missing >> k & 1]
                done.append([name for name, *_ in todo])
                found.append(
                    [
                        {"rule": name, "start": m.start(), "end": m.end()}
                        for name, pattern, measured, shortest in todo
                        for m in pattern.finditer(text)
                        if m.end(measured) - m.start(measured) >= shortest
                    ]
                )
            columns = [batch.column(0), pa.array(done, pa.list_(pa.string())), pa.array(found, pa.list_(span))]
            yield pa.RecordBatch.from_arrays(columns, ["digest", "rules", "spans"])

    return scan


def _read_ledger(like: DataFrame, ledger: str) -> DataFrame:
    spark = like.sparkSession
    if workspace.path_exists(spark, ledger):
        return spark.read.schema(_LEDGER).parquet(ledger)
    return spark.createDataFrame([], _LEDGER)


def scan_versions(
    versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(id, digest, spans) for every row of ``versions``, repeated rows each time.

    ``spans`` lists what the rules find in the row's whole text as (start, place, end, kind), where
    ``place`` is the rule's position in ``rules``: in code points, the end exclusive, by start and
    then by place. A NULL text counts as empty. ``id`` may name a path, have many versions and be
    NULL; other columns are ignored.

    ``ledger`` is a folder that this function creates and appends to. A run that fails leaves the
    ledger as it was, and two runs at once can only record the same findings twice, which counts once.
    """
    scratch = Scratch(versions.sparkSession, "secrets")
    content = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    blobs = versions.select(F.col(id).alias("id"), F.unhex(F.sha2(content, 256)).alias("digest"), content.alias("content"))
    paths = scratch.keep(blobs.select("id", "digest"))

    past = _read_ledger(versions, ledger)
    seen = past.select("digest", F.explode("rules").alias("rule")).groupBy("digest").agg(F.collect_set("rule").alias("seen"))
    known = lambda rule: F.coalesce(F.array_contains("seen", rule.name), F.lit(False))
    missing = sum((F.when(known(rule), 0).otherwise(1 << k) for k, rule in enumerate(rules)), F.lit(0))
    one_path = paths.groupBy("digest").agg(F.min("id").alias("id"))
    todo = one_path.join(seen, "digest", "left").select("id", "digest", missing.alias("missing")).filter("missing > 0")
    # Written first, so that Spark knows its size: few new blobs are broadcast and no text moves.
    todo = scratch.keep(todo)
    same = (blobs["digest"] == todo["digest"]) & blobs["id"].eqNullSafe(todo["id"])
    texts = blobs.join(todo.hint("shuffle_hash"), same).select(todo["digest"], "content", "missing")
    texts.mapInArrow(_scanner(rules), _LEDGER).write.mode("append").parquet(ledger)
    scratch.drop(todo)

    places = F.array(*[F.lit(rule.name) for rule in rules])
    spans = _read_ledger(versions, ledger).select("digest", F.explode("spans").alias("s")).distinct()
    current = spans.withColumn("place", F.array_position(places, F.col("s.rule")).cast("int") - 1).filter("place >= 0")
    span = F.struct("s.start", "place", "s.end", F.substring_index("s.rule", "@", 1).alias("kind"))
    found = current.groupBy("digest").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    salted = found.select("*", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt"))
    dealt = paths.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(_SALTS)).cast("int"))
    none = F.slice(F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("place"), F.lit(0).alias("end"), F.lit("").alias("kind"))), 1, 0)
    return dealt.join(salted, ["digest", "salt"], "left").select(F.col("id").alias(id), "digest", F.coalesce("spans", none).alias("spans"))
