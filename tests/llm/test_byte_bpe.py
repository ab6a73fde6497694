"""Texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import tiktoken

from sightline.llm.byte_bpe import SPLIT_PATTERN, decode_documents, encode_documents, read_ranks, token_digests

ODD = [
    None, "", " ", "\n\n  \n", "don't we'll I'D", "aaaa" * 900, "🙂🙃 naïve　全角 スペース", "x" * 70 + " " * 70 + "1234567",
    "<|endoftext|>", "  a\u0085b", "=-=-=-" * 40, "word " * 200_000,
]


def test_ids_equal_the_library_and_decode_to_the_text(spark, data_root):
    ranks = read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.tokens, special_tokens={})
    rng = random.Random(2)
    noise = ["".join(rng.choice("ab éß1.,!\n\t'sЖ中") for _ in range(rng.randint(1, 300))) for _ in range(150)]
    real = [r.text for r in spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).collect()]
    rows = list(enumerate(ODD + noise + real))
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, tokens string").repartition(3)
    encoded = encode_documents(docs, ranks)
    for r in decode_documents(encoded, ranks).collect():
        text = rows[r.row.doc_id][1] or ""
        assert r.tokens == known.encode_ordinary(text), text[:80]
        assert bytes(r.decoded) == text.encode() and r.row.tokens == "x"
    first = token_digests(docs.filter("doc_id = 4"), ranks).first()
    ids = known.encode_ordinary(rows[4][1])
    want = [4, len(ids), " ".join(map(str, ids)).encode(), rows[4][1].encode()]
    assert list(first) == want[:2] + [hashlib.sha256(x).hexdigest() for x in want[2:]]
    assert token_digests(docs.limit(0), ranks).count() == 0
