import heapq
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from hoverfleet.llm.bpe import read_tokenizer, vocabulary_path
from hoverfleet.llm.token_files import Code, code_lengths, document_tokens, read_tokens, write_tokens
from hoverfleet.session import run_path


def huffman_bits(counts):
    """Bits in all, without a limit."""
    heap, total = list(map(int, counts)), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        pair = heapq.heappop(heap) + heapq.heappop(heap)
        total += pair
        heapq.heappush(heap, pair)
    return total


def test_lengths_are_shortest_within_the_limit():
    draw = np.random.default_rng(1)
    for n in (2, 3, 10, 1000):
        counts = draw.integers(1, 1000, n)
        assert (code_lengths(counts, 40) * counts).sum() == huffman_bits(counts)
    steep = 2 ** np.arange(30)
    lengths = code_lengths(steep, 8)
    assert lengths.max() == 8 and (0.5**lengths).sum() == 1
    assert code_lengths(np.ones(300), 8).max() == 9


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 70_000])
def test_code_round_trip(n):
    draw = np.random.default_rng(n)
    ids = (draw.zipf(1.3, n) % 60_000).astype(np.uint32) * 3
    known, counts = np.unique(ids, return_counts=True)
    code = Code(known.astype(np.int64), code_lengths(counts))
    assert (code.decode(*code.encode(ids), n) == ids).all()


def test_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    tokenizer, rows = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json")), document_tokens(spark, folder).collect()
    found, start = {r["doc_id"]: r for r in rows}, 0
    assert len(rows) == len(texts)
    for doc, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert tuple(found[doc]) == (doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_odd_rows(spark):
    spec, _ = read_tokenizer(vocabulary_path("word_bpe_49k.json"))
    df = spark.createDataFrame([(3, None, 1), (1, "", 1), (2, "a b " * 50_000, 1), (3, None, 1), (-5, "z", 1)], "doc_id int, text string, start int")
    path = run_path(spark, "token-files-test")
    write_tokens(df, spec, path)
    rows = sorted((r["start"], r["doc_id"], len(r["ids"])) for r in read_tokens(spark, path).collect())
    assert rows == [(0, -5, 2), (2, 1, 1), (3, 2, 100_001), (100_004, 3, 1), (100_005, 3, 1)]
    path = run_path(spark, "token-files-test")
    write_tokens(df.limit(0), spec, path)
    assert read_tokens(spark, path).count() == 0
