"""All credentials and keys here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from sightline.llm import queries, secrets

ASSIGN = re.compile(
    r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|"""
    r"""[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def plain_scan(text):
    text = text or ""
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def random_texts(seed, count):
    rng = random.Random(seed)
    parts = ["Token", "api_key", "APIKEY", "paſſword", "toKen", "secret", "=", ":", '"', "'", " ", "  ", "AKIA", "AKIA" + "X9" * 6, "é日", "\n"]
    parts += ["a1" * 16, "f" * 31, "x/y+z.9-", "short", "token=secret\": abcdefgh1"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(count)]


def test_finds_what_a_plain_scan_finds(spark, scratch):
    texts = [None, "", "token=" + "a" * 2_000_000, "token" + " " * 500_000, "a" * 31 + "g" * 100_000, *random_texts(1, 400)]
    rows = [(k, t, "spans", b"x") for k, t in enumerate(texts)] + [(None, texts[9], "", b""), (7, texts[7], "", b""), (7, "secret = 'other-text'", "", b"")]
    versions = spark.createDataFrame(rows, "doc_id bigint, text string, spans string, digest binary")
    got = secrets.scan_versions(versions, f"{scratch}/ledger", secrets.RULES[:3]).collect()
    key = lambda pair: (-1 if pair[0] is None else pair[0], pair[1])
    want = sorted(((k, plain_scan(t)) for k, t, *_ in rows), key=key)
    assert sorted(((r.doc_id, [tuple(s) for s in r.spans]) for r in got), key=key) == want


def test_scans_each_pair_of_blob_and_rule_version_once(spark, scratch):
    ledger = f"{scratch}/ledger"
    frame = lambda rows: spark.createDataFrame(rows, "path string, text string")
    scan = lambda rows, rules: {r.path: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.scan_versions(frame(rows), ledger, rules, "path").collect()}
    scanned = lambda: sorted((bytes(r.digest).hex()[:4], tuple(r.rules)) for r in spark.read.parquet(ledger).collect())
    short = lambda text: hashlib.sha256(text.encode()).hexdigest()[:4]
    code, old = secrets.Rule("code", 1, "c[0-9]+"), "x c1 D2"
    assert scan([("a", old), ("b", old)], [code]) == {"a": [("code", 2, 4)], "b": [("code", 2, 4)]}
    assert scanned() == [(short(old), ("code@1",))]
    new = "c77"
    assert scan([("a", new), ("c", old)], [code]) == {"a": [("code", 0, 3)], "c": [("code", 2, 4)]}
    assert scanned() == sorted([(short(old), ("code@1",)), (short(new), ("code@1",))])
    wider = [code._replace(version=2, pattern="[cD][0-9]+"), secrets.Rule("x", 1, "x")]
    assert scan([("a", old)], wider) == {"a": [("x", 0, 1), ("code", 2, 4), ("code", 5, 7)]}
    assert scanned()[-1:] != [] and (short(old), ("code@2", "x@1")) in scanned() and len(scanned()) == 3
    assert scan([], [code]) == {} and len(scanned()) == 3


def test_private_keys_are_whole_blocks(spark, scratch):
    text = "-----BEGIN RSA PRIVATE KEY-----\nbm90IGEga2V5\n-----END RSA PRIVATE KEY-----"
    (row,) = secrets.scan_versions(spark.createDataFrame([(1, f"é {text}.")], "doc_id int, text string"), f"{scratch}/l").collect()
    assert [tuple(s) for s in row.spans] == [(2, 3, 2 + len(text), "private_key")]


def test_query_over_documents(spark, small_tables):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()}
    got = {r.doc_id: r for r in queries.leaked_secrets(spark, small_tables).collect()}
    assert got.keys() == texts.keys()
    for k, text in texts.items():
        spans = plain_scan(text)
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        counts = [sum(s[3] == kind for s in spans) for kind in ("assign", "access", "hex")]
        assert [got[k].n_assign, got[k].n_access, got[k].n_hex] == counts
        assert got[k].base_sha256 == hashlib.sha256(joined.encode()).hexdigest() and joined in got[k].spans
