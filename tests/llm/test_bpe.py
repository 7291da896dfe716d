import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from hoverfleet.llm.bpe import (
    RANKS_PATTERN, Encoder, decode_texts, document_round_trip, encode_texts, read_tokenizer, round_trip_texts, vocabulary_path,
)


@pytest.fixture(scope="module")
def ranked():
    spec, ranks = read_tokenizer(vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    return spec, ranks, tiktoken.Encoding("own", pat_str=RANKS_PATTERN, mergeable_ranks=ranks, special_tokens={})


def random_texts(n):
    pool = ["a", "-", "=", "  ", "\n", "é", "ж", "中", "!", ".", "0", "th", "er", " ", "　", " ", " ", "\t", "'s", "'", "́", "😀", "_", "\x85", "\x1c", "İ"]
    draw = random.Random(1)
    for _ in range(n):
        some = draw.sample(pool, draw.choice([1, 1, 2, 3, 6]))
        yield "".join(draw.choice(some) for _ in range(draw.randint(0, 40)))


def test_pieces_encode_as_whole_texts(ranked):
    texts = [*random_texts(20_000), "", None, "x" * 5000, " "]
    for spec in (ranked[0], read_tokenizer(vocabulary_path("word_bpe_49k.json"))[0]):
        encoder = Encoder(spec)
        ids, counts = encoder.encode(pa.array(texts))
        own = np.split(ids, np.cumsum(counts)[:-1])
        for text, found in zip(texts, own, strict=True):
            expected = ranked[2].encode_ordinary(text or "") if spec is ranked[0] else encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
            assert found.tolist() == expected, repr(text)


def test_rows_with_offsets(spark, ranked):
    texts = ["Thé 😀 end", None, "", "日本語 text", "<|endoftext|>", "Thé 😀 end"]
    df = spark.createDataFrame([(k, t, "mine") for k, t in enumerate(texts)], "id int, text string, ids string")
    encoded = encode_texts(df, "text", ranked[0], ranked[1])
    rows = decode_texts(encoded, "ids", ranked[1]).orderBy("id").collect()
    for r, text in zip(rows, texts, strict=True):
        assert bytes(r["decoded"]) == (text or "").encode()
        at = 0
        for i, start in zip(r["ids"], r["starts"], strict=True):
            assert start == len((text or "").encode()[:at].decode(errors="ignore"))
            at += len(ranked[2].decode_single_token_bytes(i))
    together = round_trip_texts(df.withColumn("decoded", F.lit(1)), "text", ranked[0], ranked[1]).orderBy("id").collect()
    assert [(r["ids"], r["starts"], r["decoded"]) for r in together] == [(r["ids"], r["starts"], t or "") for r, t in zip(rows, texts)]
    # Lists cut inside a character join to the whole bytes again.
    halves = encoded.where("id = 0").select(F.explode(F.transform("ids", lambda i: F.array(i))).alias("ids"))
    assert b"".join(bytes(r["decoded"]) for r in decode_texts(halves, "ids", ranked[1]).collect()) == texts[0].encode()
    assert encode_texts(df.limit(0), "text", ranked[0], ranked[1]).count() == 0


def test_round_trip_of_documents(spark, ranked):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = document_round_trip(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = ranked[2].encode_ordinary(texts[r["doc_id"]])
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()
