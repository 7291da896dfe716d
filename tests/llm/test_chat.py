import hashlib
import os
import re

from pyspark.sql import functions as F

from hoverfleet.llm.chat import CLOSE, best_paths, format_paths, formatted_digests, parse_turns


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def compare(spark, turns):
    said = {}
    for r in turns.collect():
        said.setdefault(r["conv_id"], []).append((r["turn"] is not None, r["turn"] or 0, r["role"] or "", r["text"] or ""))
    rows = formatted_digests(turns).collect()
    assert sorted(r["conv_id"] for r in rows) == sorted(said)
    for r in rows:
        own = sorted(said[r["conv_id"]])
        learnt = "".join(t for _, _, role, t in own if role == "assistant")
        assert (r["n_turns"], r["turns_sha256"]) == (len(own), digest("".join(f"{role}\n{t}\n" for _, _, role, t in own)))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learnt), digest(learnt))
        assert r["formatted_chars"] >= sum(len(role) + len(t) for _, _, role, t in own)


def test_round_trip_of_given_conversations(spark):
    for folder in ("sf0.01", "odd"):
        path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "conversations.parquet")
        if os.path.exists(path):
            compare(spark, spark.read.parquet(path))


def test_round_trip_of_control_strings(spark):
    # Turns made up for the test: they spell control strings, escaped ones, and other odd texts.
    odd = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|end|>", "<\\\\|x", "<", "<<|", "|says|>", "", None, "😀<|turn|>assistant<|says|>hi", "a\\", "[[INST]", "x" * 100_000]
    rows = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(odd)]
    rows += [(2, 0, None, "<|end|>"), (2, 0, None, "<|end|>"), (3, None, "assistant", "<"), (3, 0, "a\n<|says|>b", "|end|>"), (4, 0, "assistant", "z")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    compare(spark, turns)
    assert formatted_digests(turns.limit(0)).count() == 0


def test_branches_rank_by_score(spark):
    # A made-up tree: 1 is answered by 2 and 3, 3 by 4 and 5; 8 and 9 answer each other; 7's parent is missing.
    rows = [(1, 1, None, 0.0), (1, 2, 1, 0.5), (1, 3, 1, 0.2), (1, 4, 3, 9.0), (1, 5, 3, None), (2, 7, 99, 1.0), (3, 8, 9, 1.0), (3, 9, 8, 2.0), (1, 5, 3, None)]
    df = spark.createDataFrame([(*r, "assistant" if r[1] % 2 else "user", f"m{r[1]}", 0) for r in rows], "tree int, id int, parent int, score double, role string, text string, leaf int")
    found = {}
    for r in best_paths(df, None).collect():
        found.setdefault((r["tree"], r["leaf"], r["rank"]), []).append((r["depth"], r["id"]))
    assert {k: [i for _, i in sorted(v)] for k, v in found.items()} == {
        (1, 4, 1): [1, 3, 4], (1, 2, 2): [1, 2], (1, 5, 3): [1, 3, 5], (2, 7, 1): [7], (3, 9, 1): [9], (3, 8, 2): [8],
    }
    out = {r["tree"]: r for r in format_paths(df).withColumn("turns", parse_turns(F.col("formatted"))).collect()}
    assert [t["text"] for t in out[1]["turns"]] == ["m1", "m3", "m4"]
    assert [out[1]["formatted"][s["start"]:s["start"] + s["length"]] for s in out[1]["loss"]] == ["m1", "m3"]
    assert len(re.findall(re.escape(CLOSE), out[1]["formatted"])) == 3


def test_long_chain(spark):
    df = spark.range(300).select(F.lit(1).alias("tree"), "id", (F.when(F.col("id") > 0, F.col("id") - 1)).alias("parent"), F.lit(1.0).alias("score"))
    rows = best_paths(df).collect()
    assert sorted((r["depth"], r["id"]) for r in rows) == [(k + 1, k) for k in range(300)]
