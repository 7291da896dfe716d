import hashlib
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from hoverfleet.llm import exact_copies
from hoverfleet.llm.exact_copies import document_copies


def fold(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def plain(rows):
    """The same result by one dictionary of whole texts."""
    groups = defaultdict(list)
    for key, text in rows:
        groups[fold(text)].append(key)
    out = Counter()
    for text, keys in groups.items():
        best = max(keys, key=lambda k: (k is not None, k or 0))
        digest, left = hashlib.sha256(text.encode()).hexdigest(), 1
        for k in keys:
            out[k, best, len(keys), k == best and left == 1, digest] += 1
            left -= k == best
    return out


def check(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).withColumn("name", F.lit("x")).withColumn("kept", F.lit(1))
    assert Counter(map(tuple, exact_copies.exact_copies(df).collect())) == plain(rows)


def test_equals_a_dictionary_of_texts(spark):
    draw = random.Random(3)
    texts = ["", None, " ", "É", "é", "ABC", "abc", "x" * 9000, "x" * 9001, "X" * 9000, "x" * 8192, "é" * 6000 + "a", "é" * 6000 + "b", "a" + "é" * 6000]
    texts += ["".join(draw.choice("aB") for _ in range(draw.choice([3, 4097, 20_000]))) for _ in range(10)]
    rows = [(k, draw.choice(texts)) for k in range(300)]
    rows += [(None, "abc"), (None, "only here"), (None, None), (7, "x" * 9000), (7, "x" * 9000), (7, "x" * 9001), (500, "twice"), (500, "twice")]
    check(spark, rows)


def test_a_text_that_holds_most_rows(spark):
    check(spark, [(k, "Common " * 2000 if k % 3 else f"rare {k}") for k in range(3000)])


def test_empty_table_and_documents(spark, sf001):
    assert exact_copies.exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert Counter(map(tuple, document_copies(spark, sf001).collect())) == plain(rows)
