"""Byte-pair encoding of whole texts with the tokenizers library, over Arrow batches.

Texts repeat words a great deal, so a batch is cut into pieces where no token can cross, only its
different pieces are encoded, and the ids are spread back over the texts. The result equals
encoding each text whole. Nothing is trained: vocabularies are read from files.
"""

from __future__ import annotations

import base64
import os
import string
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType

from hoverfleet.llm.tables import read_table

#: How texts are split before merging, for vocabularies kept as ranks of byte strings.
RANKS_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text that is cut into pieces at a time; a longer text is taken alone.
CHUNK_BYTES = 1 << 23
#: The same where whole texts are returned too. A worker then needs about half the memory, and a little more time.
ROUND_TRIP_BYTES = 1 << 21
#: From so many pieces on, a worker remembers no more from one batch to the next. The common ones come early.
REMEMBERED = 600_000


@cache
def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def vocabulary_from_ranks(data: bytes) -> dict[bytes, int]:
    """The ranks of a file with one base64 token and its rank in each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


def tokenizer_from_ranks(ranks: dict[bytes, int], pattern: str = RANKS_PATTERN) -> str:
    """A tokenizers file (JSON) that encodes as the ranks say: the adjacent pair with the lowest merged rank merges first.

    Ranks don't say which two tokens formed a third, and any two that do may merge. So every split
    of a token into two known ones becomes a merge, in the order of the tokens' ranks.
    """
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    shown = byte_characters()
    text = {token: "".join(shown[b] for b in token) for token in ranks}
    merges = [
        (text[token[:k]], text[token[k:]])
        for token in sorted(ranks, key=ranks.get) for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks
    ]
    built = Tokenizer(models.BPE({text[t]: r for t, r in ranks.items()}, merges, ignore_merges=True))
    built.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    ])
    return built.to_str()


def read_tokenizer(path: str) -> tuple[str, dict[bytes, int] | None]:
    """The tokenizer in ``path`` as JSON; with its ranks where the file holds those (``.tiktoken``)."""
    with open(path, "rb") as file:
        data = file.read()
    if not path.endswith(".tiktoken"):
        return data.decode(), None
    ranks = vocabulary_from_ranks(data)
    return tokenizer_from_ranks(ranks), ranks


class Encoder:
    """Encodes arrays of texts; ``spec`` is a tokenizers file as JSON. Special tokens are ordinary text."""

    remembered = REMEMBERED

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the executor has given this worker one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, int] = {}
        self.flat, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` on end (null counts as empty), and how many each text has."""
        data, starts = text_bytes(texts)
        cuts = piece_starts(data, starts)
        ids, lengths = self.encode_pieces(data, cuts)
        # Texts may be empty, so the pieces of a text are counted by where they begin.
        before = np.concatenate([[0], np.cumsum(lengths)])
        return ids, np.diff(before[np.searchsorted(cuts, starts)])

    def encode_pieces(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces of ``data`` that begin at ``cuts``, and how many each piece has."""
        if not len(cuts):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        ends = np.append(cuts, len(data)).astype(np.int64)
        pieces = pa.LargeStringArray.from_buffers(len(cuts), pa.py_buffer(ends), pa.py_buffer(data)).dictionary_encode()
        flat, sizes, numbers = self.look_up(pieces.dictionary)
        return spread(flat, sizes, numbers[pieces.indices.to_numpy()])

    def look_up(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids on end, how many each piece has, and where in these the given different pieces stand."""
        pieces = pieces.to_pylist()
        numbers = np.fromiter(map(self.known.get, pieces, repeat(-1)), np.int64, len(pieces))
        new = [pieces[k] for k in np.flatnonzero(numbers < 0).tolist()]
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        numbers[numbers < 0] = np.arange(len(self.known), len(self.known) + len(new))
        both = np.concatenate([self.flat, np.fromiter(chain.from_iterable(encoded), np.int32, int(sizes.sum()))])
        sizes = np.concatenate([self.sizes, sizes])
        if len(self.known) < self.remembered:
            self.known.update(zip(new, range(len(self.known), len(sizes))))
            self.flat, self.sizes = both, sizes
        return both, sizes, numbers


@lru_cache(1)
def encoder_of(spec: str) -> Encoder:
    """The worker's own encoder, kept for its next tasks."""
    return Encoder(spec)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of ``texts`` on end, and where each begins, with the end of the last."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    own = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data is not None else np.zeros(0, np.uint8)
    return own, starts - starts[0]


def byte_mask(characters: str) -> np.ndarray:
    mask = np.zeros(256, bool)
    mask[list(characters.encode())] = True
    return mask


ALPHANUMERIC = byte_mask(string.ascii_letters + string.digits)
PUNCTUATION = byte_mask(string.punctuation)
#: What may follow a space that is cut off: no white space. Outside ASCII that begins with one of four bytes.
SOLID = ~np.isin(np.arange(256), [*range(33), 0xC2, 0xE1, 0xE2, 0xE3])


def piece_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where texts begin, and in them single spaces before a character, and punctuation after a word.

    Tokens never cross such a place, and what stands before it does not change how text after it
    is split.
    """
    cut = np.zeros(len(data) + 1, bool)
    last, this = data[:-1], data[1:]
    cut[:-2] = (last == 32) & SOLID[this]
    # Across texts nothing is known: a text's final space belongs to what stands before it.
    ends = starts[1:-1] - 1
    cut[ends[ends >= 0]] = False
    cut[1:-1] |= PUNCTUATION[this] & ALPHANUMERIC[last]
    cut[starts[:-1]] = True
    return np.flatnonzero(cut[:-1])


def spread(flat: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``flat`` (of these ``sizes``) that ``codes`` number, on end, and their lengths."""
    begin = np.cumsum(sizes) - sizes
    lengths = sizes[codes]
    shift = begin[codes] - (np.cumsum(lengths) - lengths)
    return flat[np.repeat(shift, lengths) + np.arange(int(lengths.sum()))], lengths


def chunks(batches: Iterable[pa.RecordBatch], column: int, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """``batches`` cut so that the texts in ``column`` have ``most`` bytes at most, or are one row."""
    for batch in batches:
        _, starts = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(starts, starts[at] + most, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def token_bytes(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens on end in the order of their ids, and how many each has."""
    known = {r: t for t, r in ranks.items()}
    tokens = [known.get(k, b"") for k in range(max(known) + 1)]
    return np.frombuffer(b"".join(tokens), np.uint8), np.array([len(t) for t in tokens], np.int64)


def character_starts(data: np.ndarray, begin: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each token the character, within its text, that its first byte belongs to."""
    characters = np.cumsum((data & 0xC0) != 0x80)
    at = characters[np.cumsum(lengths) - lengths] if len(lengths) else np.zeros(0, np.int64)
    base = characters[np.minimum(begin, max(len(data) - 1, 0))] if len(data) else np.zeros(len(begin), np.int64)
    return (at - np.repeat(base, counts)).astype(np.int32)


def encode_texts(df: DataFrame, text: str, spec: str, ranks: dict[bytes, int]) -> DataFrame:
    """``df`` with ``ids`` (array<int>) and ``starts`` (the character at which each token begins).

    A null text counts as empty and has no ids. Columns named ``ids`` or ``starts`` are replaced,
    others pass through. Rows are encoded where they lie, without a shuffle.
    """
    kept = [c for c in df.columns if c not in ("ids", "starts", text)] + [text]
    shared = df.sparkSession.sparkContext.broadcast((spec, ranks))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from encoded_batches(batches, len(kept) - 1, *shared.value)

    schema = df.select(*kept).schema.add("ids", ArrayType(IntegerType())).add("starts", ArrayType(IntegerType()))
    return df.select(*kept).mapInArrow(encode, schema)


def encoded_batches(
    batches: Iterable[pa.RecordBatch], column: int, spec: str, ranks: dict[bytes, int], most: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    encoder, (_, sizes) = encoder_of(spec), token_bytes(ranks)
    for batch in chunks(batches, column, most):
        ids, counts = encoder.encode(batch.column(column))
        data, begin = text_bytes(batch.column(column))
        offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
        starts = character_starts(data, begin[:-1], sizes[ids], counts)
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (ids, starts)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *lists], names=[*batch.schema.names, "ids", "starts"])


def decode_ids(ids: pa.ListArray, table: tuple[np.ndarray, np.ndarray]) -> pa.LargeBinaryArray:
    """The bytes that each list of ids stands for; ``table`` is from ``token_bytes``.

    A list that was cut inside a character gives that character's part as it is: bytes of lists on
    end are whole again, and ``bytes.decode(errors="replace")`` shows the part as one mark.
    """
    flat, lengths = spread(table[0], table[1], ids.flatten().to_numpy(zero_copy_only=False))
    counts = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(flat)])


def decode_texts(df: DataFrame, ids: str, ranks: dict[bytes, int]) -> DataFrame:
    """``df`` with ``decoded``: the bytes that the array ``ids`` stands for (null counts as empty).

    An id outside the vocabulary is an error.
    """
    kept = [c for c in df.columns if c not in ("decoded", ids)] + [ids]
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(shared.value)
        for batch in batches:
            found = decode_ids(batch.column(len(kept) - 1), table).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, "decoded"])

    return df.select(*kept).mapInArrow(decode, df.select(*kept).schema.add("decoded", "binary"))


def round_trip_texts(df: DataFrame, text: str, spec: str, ranks: dict[bytes, int]) -> DataFrame:
    """``df`` with ``ids`` and ``starts`` as from :func:`encode_texts`, and instead of ``text`` what the ids stand for: ``decoded``.

    Both steps share a worker, which keeps one vocabulary and passes each text on once. Texts and
    other columns are treated as in ``encode_texts``.
    """
    added = ("ids", "starts", "decoded")
    kept = [c for c in df.columns if c not in (*added, text)]
    shared = df.sparkSession.sparkContext.broadcast((spec, ranks))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(shared.value[1])
        for batch in encoded_batches(batches, len(kept), *shared.value, ROUND_TRIP_BYTES):
            *others, _, ids, starts = batch.columns
            yield pa.RecordBatch.from_arrays([*others, ids, starts, decode_ids(ids, table).cast(pa.string())], names=[*kept, *added])

    schema = df.select(*kept).schema.add("ids", ArrayType(IntegerType())).add("starts", ArrayType(IntegerType())).add("decoded", "string")
    return df.select(*kept, text).mapInArrow(run, schema)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_round_trip(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encodes every document and decodes its ids again: number of ids, and digests of ids and bytes."""
    spec, ranks = read_tokenizer(vocabulary or vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    shared = spark.sparkContext.broadcast((spec, ranks))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Encoding and decoding share one worker, so that ids need not pass through the JVM between.
        from hashlib import sha256

        table = token_bytes(shared.value[1])
        for batch in encoded_batches(batches, 1, *shared.value):
            ids = batch.column(2)
            flat, ends = ids.flatten().to_numpy().astype("<u4"), ids.offsets.to_numpy()
            digests = [sha256(flat[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:])]
            data, at = text_bytes(decode_ids(ids, table))
            decoded = [sha256(data[a:b]).hexdigest() for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(ends).astype(np.int64)), pa.array(digests, pa.string()), pa.array(decoded, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return docs.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
