import os

from pyspark.sql import functions as F

from hoverfleet.llm.urls import RULES, judge_urls, page_verdicts


def plain(url):
    """Host, path and longest fitting rule, taken plainly."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:end], rest[end:].split("?")[0].split("#")[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fit = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fit, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_rules_equal_plain_ones(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    urls = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect()}
    rows = page_verdicts(spark, folder).collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path, rule, verdict = plain(urls[r["page_id"]])
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict if verdict else r["verdict"] in ("allow", "block")


def test_odd_urls(spark):
    urls = [None, "", "x", "://", "http://", "HTTP://WWW.Example.COM/en/1", "http://a.com", "http://a.com?x=/", "a://b://c/d", "http://É.net/es/\n1#/",
            "http://net/es/", "http://xnet/es/", "http://h/" + "a/" * 50_000, "http://h/" + "9" * 50_000, "x"]
    df = spark.createDataFrame([(k, u, "mine") for k, u in enumerate(urls)], "page_id int, url string, host string")
    rows = {r["page_id"]: r for r in judge_urls(df).collect()}
    assert len(rows) == len(urls)
    for k, u in enumerate(urls):
        host, path, rule, verdict = plain(u)
        assert (rows[k]["host"], rows[k]["path"], rows[k]["rule"], rows[k]["verdict"]) == (host, path, rule, verdict or "allow")
    assert judge_urls(df.limit(0)).count() == 0


def test_templates_learn_from_labels(spark):
    rows = [(f"http://s.org/ads/{k}", True) for k in range(30)] + [(f"http://s.org/news/{k}", False) for k in range(30)]
    rows += [(f"http://s.org/promo/{k}", True) for k in range(30)]
    rows += [(f"http://s.org/user/name{'abcdefghij'[k % 10]}{'abc'[k // 10]}/spam", True if k < 20 else None) for k in range(30)]
    rows += [("http://s.org/ads/77", None), ("http://s.org/promo/x9", None), ("http://s.org/news/77", None), ("http://s.org/new", None), ("http://t.org/ads/1", None)]
    rows += [("http://s.org/ads/old/x", None), ("http://s.org/news/old/x", None), ("http://u.org/y", None), *[(f"http://u.org/x/{k}", True) for k in range(20)]]
    df = spark.createDataFrame([(k, u, b) for k, (u, b) in enumerate(rows)], "page_id int, url string, bad boolean")
    judged = {rows[r["page_id"]][0]: r["verdict"] for r in judge_urls(df, rules=(), bad=F.col("bad")).collect()}
    assert judged["http://s.org/ads/77"] == judged["http://s.org/promo/x9"] == "block"
    assert judged["http://s.org/news/77"] == judged["http://s.org/new"] == judged["http://t.org/ads/1"] == "allow"
    # A branch without labels takes those of the nearest one above it.
    assert judged["http://s.org/ads/old/x"] == judged["http://u.org/y"] == "block"
    assert judged["http://s.org/news/old/x"] == "allow"
    # Names that hardly repeat are a wildcard: labels of some users tell about the others.
    assert all(v == "block" for u, v in judged.items() if "/user/" in u)
