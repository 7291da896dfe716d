import os
import re
from collections import Counter

from hoverfleet.llm.quality import THRESHOLDS, Threshold, document_quality, judge_quality

WORD = re.compile("[^\x20\x09-\x0d]+")


def counted(text):
    """The same counts, taken plainly."""
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    hit = {p for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for p in (k, k + 1, k + 2)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    failed = len(words) < 50 or 100 * len(hit) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(hit), failed


def test_counts_equal_plain_ones(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = document_quality(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == counted(texts[r["doc_id"]])
        assert not (r["kept"] and r["base_failed"])


def test_odd_texts(spark):
    texts = [None, "", " \t\n", "a", "a b", "a b c", "a b c a b c", "x x x x", "é\u00a0ü \x0b#|", "the a\nthe a\n\nthe a", "w " * 100_000,
             "a b c a b c"]
    df = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "id int, text string, quality int")
    rows = {r["id"]: r for r in judge_quality(df).collect()}
    assert rows[0].__fields__ == ["id", "text", "quality"]
    for k, t in enumerate(texts):
        q = rows[k]["quality"]
        assert (q["n_words"], q["word_chars"], q["n_symbols"], q["n_dup_lines"], q["n_repeat_words"], q["base_failed"]) == counted(t)
        assert not q["kept"]
    assert judge_quality(df.limit(0)).count() == 0


def test_thresholds_decide(spark):
    prose = " ".join(f"the word{k} of place{k}" for k in range(40))
    shouted, marked = prose.upper(), " ".join(f"{w}$$" for w in prose.split()) + " the of"
    df = spark.createDataFrame([(1, prose), (2, shouted), (3, marked)], "id int, text string")
    assert {r["id"]: r["quality"]["kept"] for r in judge_quality(df).collect()} == {1: True, 2: False, 3: False}
    strict = (*THRESHOLDS, Threshold("n_words", 1000))
    assert not any(r["quality"]["kept"] for r in judge_quality(df, strict).collect())
