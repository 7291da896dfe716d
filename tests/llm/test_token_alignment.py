import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hoverfleet.llm import token_alignment
from hoverfleet.llm.token_alignment import SentenceEncoder, align_tokens, byte_level_vocabulary, document_alignment, piece_vocabulary, read_vocabularies

SPEC, MODEL = read_vocabularies()


def plain(rows):
    """The same result by loops over the tokens of each text, encoded whole."""
    tokenizer, model = Tokenizer.from_str(SPEC), SentencePieceProcessor(model_proto=MODEL)
    tokenizer.encode_special_tokens = True
    words = byte_level_vocabulary(SPEC).tokens(), piece_vocabulary(MODEL).tokens()
    out, counts = [], Counter()
    for key, text in rows:
        links, shown, ids = [], [], ([], [])
        if text:
            ids = tokenizer.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
            if any(b"".join(w[t] for t in own) != (" " + text).encode() for w, own in zip(words, ids)):
                ids = [], []
        i = j = end_a = end_b = 0
        group = [], []
        while i < len(ids[0]) or j < len(ids[1]):
            if end_a <= end_b:
                group[0].append(ids[0][i])
                end_a, i = end_a + len(words[0][ids[0][i]]), i + 1
            else:
                group[1].append(ids[1][j])
                end_b, j = end_b + len(words[1][ids[1][j]]), j + 1
            if end_a == end_b:
                shown.append("|".join(",".join(map(str, g)) for g in group))
                spans = []
                for side in (0, 1):
                    at, own = 0, []
                    for t in group[side]:
                        own.append((at, at + len(words[side][t]), t))
                        at = own[-1][1]
                    spans.append(own)
                links += [(a, b) for s, e, a in spans[0] for x, y, b in spans[1] if s < y and x < e]
                group = [], []
        counts.update(links)
        out.append((key, len(ids[0]), len(ids[1]), len(shown), links, hashlib.sha256(";".join(shown).encode()).hexdigest() if shown else ""))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return Counter((key, a, b, g, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest)
                   for key, a, b, g, links, digest in out)


def texts(n):
    pool = ["a", "the", " ", "  ", "\n", "\t", "é", "ж", "中文", "😀", ".", "123", "ing", "<s>", "</s>", "<|endoftext|>", "<0x41>", " Straße", "　", "\x00", "aaaa", "ﬁ"]
    draw = random.Random(4)
    return ["".join(draw.choice(pool) for _ in range(draw.randint(0, 40))) for _ in range(n)]


def test_pieces_encode_as_whole_texts():
    model, own = SentencePieceProcessor(model_proto=MODEL), [t for t in texts(3000) if t] + [" ", "  ", "a ", "a  "]
    ids, counts = SentenceEncoder(MODEL).encode(pa.array([" " + t for t in own]))
    for text, found in zip(own, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
        assert found.tolist() == model.encode(text), repr(text)


def test_equals_plain_loops(spark, monkeypatch):
    rows = [*enumerate(texts(400)), (None, "no key"), (5, None), (6, ""), (7, "twice"), (7, "twice"), (8, "a▁b"), (9, "word " * 5000)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_a int").repartition(4)
    for shares in (100_000, 50):  # with few shares most pairs are looked up by a join
        monkeypatch.setattr(token_alignment, "SHARES", shares)
        assert Counter(map(tuple, align_tokens(df, SPEC, MODEL).collect())) == plain(rows)
    assert align_tokens(df.limit(0), SPEC, MODEL).count() == 0


def test_given_documents(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert Counter(map(tuple, document_alignment(spark, sf001).collect())) == plain(rows)
