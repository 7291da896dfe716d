import os
from collections import Counter

import corpus_pipeline
from hoverfleet.llm.bpe import decode_texts, read_tokenizer, vocabulary_path
from hoverfleet.llm.near_duplicates import near_duplicates
from hoverfleet.llm.quality import judge_quality
from hoverfleet.session import materialize


def test_stages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = given = spark.read.parquet(f"{folder}/documents.parquet")
    after = []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(spark, stage(spark, docs, folder), name)
        after.append(docs)
    good, single, mixed, ids = after
    assert good.columns == single.columns == mixed.columns == given.columns
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    left = {r["doc_id"] for r in good.collect()}
    passable = {r["doc_id"] for r in judge_quality(given).where("NOT quality.base_failed").select("doc_id").collect()}
    clean = {d for d, q in labels.items() if q == 1 and d in passable}
    assert len(clean & left) >= 0.99 * len(clean)
    assert near_duplicates(single).where("NOT kept").isEmpty()
    times = Counter(r["doc_id"] for r in mixed.select("doc_id").collect())
    assert 1 <= min(times.values()) and max(times.values()) <= 3
    texts = {r["doc_id"]: r["text"] for r in mixed.collect()}
    ranks = read_tokenizer(vocabulary_path("byte_bpe_multi_50k.tiktoken"))[1]
    rows = decode_texts(ids, "ids", ranks).collect()
    assert len(rows) == sum(times.values())
    assert all(bytes(r["decoded"]).decode() == texts[r["doc_id"]] for r in rows)


def test_encoding_gives_starts_and_decodes(spark):
    texts = {1: "Plain words, twice: plain words.", 2: "日本語 é\n\n x", 3: ""}
    docs = spark.createDataFrame([(d, "en", "web", t) for d, t in texts.items()], "doc_id long, lang string, source string, text string")
    rows = corpus_pipeline.encode(spark, docs, "").collect()
    assert {r["doc_id"]: r["decoded"] for r in rows} == texts
    assert all(len(r["starts"]) == r["n_tokens"] and r["starts"][:1] in ([0], []) for r in rows)


def test_missing_and_repeated_ids(spark):
    """Made-up documents: equal ids with other texts, and none at all."""
    texts = [" ".join(f"{w}{k}" for w in ("alpha", "beta", "gamma", "delta") for _ in range(5)) for k in range(6)]
    rows = [(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (2, texts[4]), (2, texts[4]), (3, None), (4, texts[5])]
    docs = spark.createDataFrame([(d, t, "en", "web", 1) for d, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    single = materialize(spark, corpus_pipeline.drop_near_duplicates(spark, docs, ""), "single")
    assert Counter((r["doc_id"], r["text"]) for r in single.collect()) == Counter(set(rows))
    mixed = corpus_pipeline.mix_by_source(spark, single, "")
    assert mixed.columns == docs.columns and Counter((r["doc_id"], r["text"]) for r in mixed.where("text IS NOT NULL").collect()) == Counter(set(rows) - {(3, None)})
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = materialize(spark, stage(spark, empty, ""), "empty")
    assert empty.count() == 0
