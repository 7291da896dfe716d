"""How two tokenizers cut the same texts, and which of their tokens stand for each other.

Where tokens of both end at the same byte, a text falls into groups. Most groups are one token of each
with the same bytes. As a token of the first vocabulary has at most one such partner, these are counted in a
vector over that vocabulary. Only tokens of other groups are counted in pairs.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverfleet.llm.bpe import Encoder, byte_characters, chunks, spread, text_bytes, vocabulary_path
from hoverfleet.llm.tables import read_table
from hoverfleet.session import materialize

#: Pairs with more than one in so many of all links are sent to every worker: fewer than this many.
SHARES = 100_000
SPACE = ord(" ")
#: Text that is aligned at a time, and pieces that each of a worker's two encoders remembers.
CHUNK_BYTES, REMEMBERED = 1 << 20, 150_000


class SentenceEncoder(Encoder):
    """Encodes with a sentencepiece model. Its tokens never hold a space after another character, so texts are cut there.

    Every text must begin with a space. The model would add one, so it is left out when encoding.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        # A space alone, as texts end in it, must not become an empty text.
        self.known = {" ": 0}
        self.flat, self.sizes = np.array([self.processor.piece_to_id("▁")], np.int32), np.ones(1, np.int64)
        self.tokenizer = self

    def encode_batch_fast(self, pieces: list[str], add_special_tokens: bool) -> list[Tokens]:
        return list(map(Tokens, self.processor.encode([p[1:] for p in pieces], num_threads=1)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, starts = text_bytes(texts)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        cut[starts[:-1]] = True
        cuts = np.flatnonzero(cut[:-1])
        ids, lengths = self.encode_pieces(data, cuts)
        before = np.concatenate([[0], np.cumsum(lengths)])
        return ids, np.diff(before[np.searchsorted(cuts, starts)])


@dataclass
class Tokens:
    ids: list[int]


@dataclass
class Vocabulary:
    """The bytes of all tokens on end, and how many each has."""

    flat: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Vocabulary:
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.array([len(t) for t in tokens], np.int64))

    def tokens(self) -> list[bytes]:
        ends = np.cumsum(self.sizes)
        return [self.flat[e - n : e].tobytes() for e, n in zip(ends, self.sizes)]


def byte_level_vocabulary(spec: str) -> Vocabulary:
    """The tokens of a byte-level tokenizers file (JSON)."""
    ids = json.loads(spec)["model"]["vocab"]
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    tokens = [b""] * (max(ids.values()) + 1)
    for token, k in ids.items():
        # Special tokens are text, not bytes; they are never met, as their strings count as plain text.
        tokens[k] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else b""
    return Vocabulary.of(tokens)


def piece_vocabulary(model: bytes) -> Vocabulary:
    """The tokens of a sentencepiece model."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=model)
    shown = [model.id_to_piece(k) for k in range(len(model))]
    return Vocabulary.of([bytes([int(p[3:-1], 16)]) if model.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(shown)])


def partners(first: Vocabulary, second: Vocabulary) -> np.ndarray:
    """For each token of ``first`` the token of ``second`` with the same bytes, or -1."""
    ids = {}
    for k, token in enumerate(second.tokens()):
        ids.setdefault(token, k)
    ids.pop(b"", None)
    return np.array([ids.get(t, -1) for t in first.tokens()], np.int64)


@lru_cache(1)
def encoders(spec: str, model: bytes) -> tuple[Encoder, SentenceEncoder]:
    """The worker's own encoders, kept for its next tasks."""
    both = Encoder(spec), SentenceEncoder(model)
    for encoder in both:
        encoder.remembered = REMEMBERED
    return both


def same_bytes(ids: np.ndarray, counts: np.ndarray, words: Vocabulary, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which texts the ids of their tokens spell in full."""
    ends = np.concatenate([[0], np.cumsum(words.sizes[ids])])[np.concatenate([[0], np.cumsum(counts)])]
    good = np.diff(ends) == np.diff(starts)
    spelt, _ = spread(words.flat, words.sizes, ids[np.repeat(good, counts)])
    text = np.repeat(np.flatnonzero(good), np.diff(starts)[good])
    good[text[spelt != data[np.repeat(good, np.diff(starts))]]] = False
    return good


def totals(values: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """The whole-number sum of ``values`` for each of ``n`` texts; ``text`` is sorted."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.searchsorted(text, np.arange(n + 1))])


def tally(text: np.ndarray, codes: np.ndarray, n: int, room: int) -> tuple[pa.Array, pa.Array]:
    """For each of ``n`` texts its different codes (below ``room``), and how often it has each."""
    found, counts = np.unique(text * room + codes, return_counts=True)
    ends = pa.array(np.searchsorted(found, np.arange(n + 1) * room).astype(np.int32))
    return pa.ListArray.from_arrays(ends, pa.array(found % room)), pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32)))


class Aligner:
    """Aligns batches of texts. ``decimal`` has each number up to the larger vocabulary, followed by one of ``,|;``."""

    def __init__(self, first: Vocabulary, second: Vocabulary, same: np.ndarray):
        self.first, self.second, self.same = first, second, same
        self.size = max(len(first.sizes), len(second.sizes))
        self.decimal = Vocabulary.of([f"{k}{mark}".encode() for mark in ",|;" for k in range(self.size)])

    def shown(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The text ``a1,a2|b1;a3|b2,b3;`` of all groups as bytes, and how many of them each token takes, by group."""
        groups = int(group_b[-1]) + 1 if len(group_b) else 0
        before_b = np.concatenate([[0], np.cumsum(np.bincount(group_b, minlength=groups))])
        through_a = np.cumsum(np.bincount(group_a, minlength=groups))
        codes = np.empty(len(a) + len(b), np.int64)
        last_a, last_b = np.append(np.diff(group_a) > 0, True)[: len(a)], np.append(np.diff(group_b) > 0, True)[: len(b)]
        codes[np.arange(len(a)) + before_b[group_a]] = a + last_a * self.size
        codes[np.arange(len(b)) + through_a[group_b]] = b + 2 * last_b * self.size
        return spread(self.decimal.flat, self.decimal.sizes, codes)

    def align(self, texts: pa.Array, spec: str, model: bytes) -> dict[str, pa.Array]:
        n = len(texts)
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string())))
        data, starts = text_bytes(texts)
        (a, count_a), (b, count_b) = (e.encode(texts) for e in encoders(spec, model))
        good = same_bytes(a, count_a, self.first, data, starts) & same_bytes(b, count_b, self.second, data, starts)
        a, b = a[np.repeat(good, count_a)].astype(np.int64), b[np.repeat(good, count_b)].astype(np.int64)
        count_a, count_b = count_a * good, count_b * good
        text_a = np.repeat(np.arange(n), count_a)
        # Tokens of both cover the same bytes, so each stretch between neighbouring ends is one link.
        end_a, end_b = np.cumsum(self.first.sizes[a]), np.cumsum(self.second.sizes[b])
        is_a, is_b = np.zeros((2, int(end_a[-1]) + 1 if len(a) else 1), bool)
        is_a[end_a], is_b[end_b] = True, True
        ends = np.flatnonzero(is_a | is_b)
        whole = (is_a & is_b)[ends]
        group = np.cumsum(whole) - whole
        at_a, at_b = np.cumsum(is_a[ends]) - is_a[ends], np.cumsum(is_b[ends]) - is_b[ends]
        text, link_a, link_b = text_a[at_a], a[at_a], b[at_b]
        alone = whole & np.concatenate([[True], whole[:-1]])[: len(whole)] & (self.same[link_a] == link_b)
        marks, sizes = self.shown(a, b, group[is_a[ends]], group[is_b[ends]])
        cuts = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(count_a + count_b)])]
        digests = [sha256(marks[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(cuts[:-1], cuts[1:])]
        paired, pair_counts = tally(text[~alone], link_a[~alone] * len(self.second.sizes) + link_b[~alone], n, len(self.first.sizes) * len(self.second.sizes))
        equal, equal_counts = tally(text[alone], link_a[alone], n, len(self.first.sizes))
        return {
            "n_a": pa.array(count_a), "n_b": pa.array(count_b), "n_groups": pa.array(totals(whole, text, n)),
            "n_links": pa.array(np.bincount(text, minlength=n)), "groups_sha256": pa.array(digests, pa.string()),
            "same": equal.cast(pa.list_(pa.int32())), "same_counts": equal_counts, "pairs": paired, "pair_counts": pair_counts,
        }


ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def align_texts(docs: DataFrame, key: str, text: str, spec: str, model: bytes) -> DataFrame:
    """Each text's groups and links: which tokens it has alone with their partner (same), which pairs else, and how often."""
    first, second = byte_level_vocabulary(spec), piece_vocabulary(model)
    shared = docs.sparkSession.sparkContext.broadcast((first, second, partners(first, second), spec, model))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *vocabularies, spec, model = shared.value
        aligner, row = Aligner(*vocabularies), TaskContext.get().partitionId() << 33
        for batch in chunks(batches, 1, CHUNK_BYTES):
            found = aligner.align(batch.column(1), spec, model)
            rows = pa.array(np.arange(row, row + batch.num_rows))
            row += batch.num_rows
            yield pa.RecordBatch.from_arrays([rows, batch.column(0), *found.values()], names=["row", "id", *found])

    lists = "same array<int>, same_counts array<int>, pairs array<long>, pair_counts array<int>"
    return docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
        run, f"row long, id {docs.schema[key].dataType.simpleString()}, {ALIGNED}, {lists}")


def weights(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64)


def count_alone(aligned: DataFrame, size: int) -> np.ndarray:
    """How often each token of the first vocabulary is alone with its partner, from one vector for each partition."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            np.add.at(total, batch.column(0).flatten().to_numpy(), weights(batch.column(1)))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[at])], names=["token", "links"])

    out = np.zeros(size, np.int64)
    for r in aligned.select("same", "same_counts").mapInArrow(add, "token int, links long").groupBy("token").agg(F.sum("links").alias("links")).collect():
        out[r["token"]] = r["links"]
    return out


def count_pairs(aligned: DataFrame) -> DataFrame:
    """How often each other pair is linked: pair, links."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, at = np.unique(batch.column(0).flatten().to_numpy(), return_inverse=True)
            links = np.zeros(len(pairs), np.int64)
            np.add.at(links, at, weights(batch.column(1)))
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(links)], names=["pair", "links"])

    return aligned.select("pairs", "pair_counts").mapInArrow(add, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))


@dataclass
class Counts:
    """Links of tokens with their partner, the most links of each token of the second vocabulary, and the frequent pairs."""

    alone: np.ndarray
    best: np.ndarray
    same: np.ndarray
    pairs: np.ndarray
    links: np.ndarray


def add_counts(aligned: DataFrame, counts: Counts) -> DataFrame:
    """Sums over each text's links, and its pairs that ``counts`` doesn't hold: rare."""
    shared = aligned.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = shared.value
        top = (c.same >= 0) & (c.alone == c.best[c.same])
        for batch in batches:
            n, (same, same_counts, pairs, pair_counts) = batch.num_rows, batch.columns[-4:]
            text = lambda lists: np.repeat(np.arange(n), lists.value_lengths().to_numpy())
            ids, often = same.flatten().to_numpy(), weights(same_counts)
            codes, times, owner = pairs.flatten().to_numpy(), weights(pair_counts), text(pairs)
            a, b = codes // len(c.best), codes % len(c.best)
            at = np.minimum(np.searchsorted(c.pairs, codes), len(c.pairs) - 1)
            partner = c.same[a] == b
            found = partner | (c.pairs[at] == codes)
            links = np.where(partner, c.alone[a], c.links[at]) * found
            n_best = totals(often * top[ids], text(same), n) + totals(times * (found & (links == c.best[b])), owner, n)
            count_sum = totals(often * c.alone[ids], text(same), n) + totals(times * links, owner, n)
            ends = pa.array(np.searchsorted(owner[~found], np.arange(n + 1)).astype(np.int32))
            rare = pa.StructArray.from_arrays([pa.array(codes[~found]), pa.array(times[~found])], names=["pair", "times"])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-4], pa.array(n_best), pa.array(count_sum), pa.ListArray.from_arrays(ends, rare)],
                names=[*batch.schema.names[:-4], "n_best", "count_sum", "rare"])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema.fields[:-4])
    return aligned.mapInArrow(run, f"{kept}, n_best long, count_sum long, rare array<struct<pair: long, times: long>>")


def align_tokens(docs: DataFrame, spec: str, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text cut by two tokenizers: ``key``, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    ``spec`` is a byte-level tokenizers file (JSON), ``model`` a sentencepiece model; both read the text
    after a space. Tokens are linked where they share a byte. A link's count is how many links of all
    texts hold the same two tokens; it is a best one if its second token has no pair with more.

    Texts that are null or empty, or that the tokens don't spell in full, have zeros and an empty
    digest. Rows that repeat a key, or have none, each have their own result. Other columns take no part. An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    aligned = materialize(spark, align_texts(docs, key, text, spec, model), "aligned")
    first, second = byte_level_vocabulary(spec), piece_vocabulary(model)
    same, size = partners(first, second), len(second.sizes)
    pairs = materialize(spark, count_pairs(aligned), "token-pairs")
    # Partners can also meet in groups with other tokens. These links are added to the vector.
    own = spark.createDataFrame([(k * size + int(b),) for k, b in enumerate(same) if b >= 0], "pair long")
    alone = count_alone(aligned, len(same))
    for r in pairs.join(F.broadcast(own), "pair").collect():
        alone[r["pair"] // size] += r["links"]
    others = pairs.join(F.broadcast(own), "pair", "left_anti")
    best = np.zeros(size, np.int64)
    np.maximum.at(best, same[same >= 0], alone[same >= 0])
    for r in others.groupBy((F.col("pair") % size).alias("token")).agg(F.max("links").alias("links")).collect():
        best[r["token"]] = max(best[r["token"]], r["links"])
    total = pairs.agg(F.sum("links")).first()[0] or 0
    frequent = F.col("links") * SHARES > total
    common = sorted(map(tuple, others.where(frequent).select("pair", "links").collect())) or [(-1, 0)]
    counts = Counts(alone, best, same, *np.array(common, np.int64).T)
    summed = materialize(spark, add_counts(aligned, counts), "aligned-sums")
    tops = spark.createDataFrame(list(enumerate(best.tolist())), "token int, most long")
    looked_up = others.where(~frequent).join(F.broadcast(tops), F.col("pair") % size == F.col("token")).select("pair", "links", (F.col("links") == F.col("most")).alias("is_best"))
    rare = summed.select("row", F.explode("rare").alias("r")).select("row", "r.*").join(looked_up, "pair").groupBy("row").agg(
        F.sum(F.col("times") * F.col("links")).alias("more"), F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("more_best"))
    plus = lambda a, b: (F.col(a) + F.coalesce(F.col(b), F.lit(0))).alias(a)
    return summed.join(rare, "row", "left").select(
        F.col("id").alias(key), "n_a", "n_b", "n_groups", "n_links", plus("n_best", "more_best"), plus("count_sum", "more"), "groups_sha256")


def read_vocabularies(folder: str | None = None) -> tuple[str, bytes]:
    """The byte-level tokenizer and the sentencepiece model in ``folder`` (by default the one that TOKENIZER_DIR names)."""
    with open(vocabulary_path("byte_bpe_50k.json", folder), encoding="utf-8") as spec, open(vocabulary_path("piece_bpe_32k.model", folder), "rb") as model:
        return spec.read(), model.read()


def document_alignment(spark: SparkSession, data_dir: str, vocabularies: str | None = None) -> DataFrame:
    """How two public tokenizers cut the documents."""
    return align_tokens(read_table(spark, data_dir, "documents"), *read_vocabularies(vocabularies))
