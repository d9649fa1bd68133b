"""Byte-level BPE encoding and decoding with numpy.

The symbols of many words lie in one flat array. A round looks up every pair of
neighbouring symbols by binary search over the sorted merges, finds the lowest rank in each
word and merges that pair wherever the word holds it; words without a pair that merges
leave. As later merges build on earlier ones, this gives the same symbols as merging one pair at a time.
Each worker keeps the ids of the pieces of text it has met, so only new ones go through
the rounds.

Cases: NULL text is encoded as empty and decodes to the empty text. Special tokens written in a text become their own
ids, as in the tokenizers library, and decode to the same characters. Repeated rows get equal
results, an empty table gives an empty one, and other columns pass through untouched.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.llm.library_tokens import PIECE, byte_symbols, tokenizer_path, trimmed
from claimlens.llm.tables import documents
from claimlens.llm.words import text_slices

SLICE_BYTES = 1 << 20
#: Pieces that a worker keeps (about 60 MB), and words that go through the merge rounds together.
CACHE_PIECES = 250_000
_WORDS_PER_CALL = 20_000
#: How byte-level BPE files split text before merging (white space stays in front of a word).
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"


class ByteBpe:
    """Merge tables of a tokenizer file, and the pieces this process has encoded."""

    _loaded: dict[str, ByteBpe] = {}

    def __init__(self, definition: str):
        import regex

        data = json.loads(definition)
        vocab, symbols = data["model"]["vocab"], byte_symbols()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.first = np.array([vocab[s] for s in symbols], np.int32)
        byte = {s: bytes([b]) for b, s in enumerate(symbols)}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.bytes = [b""] * size
        for token, i in vocab.items():
            self.bytes[i] = b"".join(byte[c] for c in token)
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.split = regex.compile(SPLIT)
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.ids: dict[str, bytes] = {}

    @classmethod
    def shared(cls, definition: str) -> ByteBpe:
        if definition not in cls._loaded:
            cls._loaded[definition] = cls(definition)
        return cls._loaded[definition]

    def _ranks_at(self, place: np.ndarray, symbol: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The merge ranks of the pairs that begin at some places; the number of merges where none applies."""
        after = np.minimum(place + 1, len(word) - 1)
        key = symbol[place].astype(np.int64) << 32 | symbol[after]
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        merges = (self.keys[at] == key) & (word[after] == word[place]) & (after > place)
        return np.where(merges, self.ranks[at], len(self.ranks))

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids (32-bit little-endian) of words that the split pattern gave."""
        sizes = np.array([len(w) for w in words], np.int64)
        symbol = self.first[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        none = len(self.ranks)
        rank = self._ranks_at(np.arange(len(word)), symbol, word)
        done_word, done_symbol = [], []
        while len(symbol):
            new = np.ones(len(word), bool)
            new[1:] = word[1:] != word[:-1]
            begin = np.flatnonzero(new)
            least = np.repeat(np.minimum.reduceat(rank, begin), np.diff(np.append(begin, len(word))))
            over = least == none
            done_word.append(word[over])
            done_symbol.append(symbol[over])
            chosen = (rank == least) & ~over
            # In a run like "aaa" the pairs overlap: take the first, third, ... of each run.
            begins = chosen.copy()
            begins[1:] &= ~chosen[:-1]
            place = np.arange(len(chosen))
            chosen &= (place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0
            symbol[chosen] = self.merged[rank[chosen]]
            left = ~over
            left[1:] &= ~chosen[:-1]
            symbol, word, rank, changed = symbol[left], word[left], rank[left], chosen[left]
            # Only pairs with a merged symbol have a new rank.
            changed[:-1] |= changed[1:].copy()
            place = np.flatnonzero(changed)
            rank[place] = self._ranks_at(place, symbol, word)
        word = np.concatenate(done_word) if done_word else np.zeros(0, np.int64)
        order = np.argsort(word, kind="stable")
        data = np.concatenate(done_symbol)[order].astype("<i4").tobytes() if done_word else b""
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
        return [data[i:j] for i, j in zip([0, *ends[:-1]], ends, strict=True)]

    def _merged(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        for i in range(0, len(words), _WORDS_PER_CALL):
            group = words[i : i + _WORDS_PER_CALL]
            yield from zip(group, self.merge([w.encode() for w in group]), strict=True)

    def learn(self, pieces: set[str]) -> dict[str, bytes]:
        """The cache of ids, holding all of ``pieces``."""
        trimmed(self.ids, CACHE_PIECES)
        whole, parts = [], {}
        for piece in pieces.difference(self.ids):
            if self.at_special and self.at_special.search(piece):
                texts = self.at_special.split(piece)
                parts[piece] = [w for text in texts for w in ([text] if text in self.special else self.split.findall(text))]
            elif piece[1:].isalpha() and (piece[0] == " " or piece[0].isalpha()):
                whole.append(piece)
            else:
                parts[piece] = self.split.findall(piece)
        self.ids.update(self._merged(whole))
        known = dict(self._merged(list({w for row in parts.values() for w in row}.difference(self.special))))
        known.update((token, np.int32(i).tobytes()) for token, i in self.special.items())
        self.ids.update((piece, b"".join([known[w] for w in row])) for piece, row in parts.items())
        return self.ids

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the texts' offsets in it."""
        pieces = [PIECE.findall(text) for text in texts]
        known = self.learn(set().union(*pieces))
        ids = [b"".join(map(known.__getitem__, row)) for row in pieces]
        return np.frombuffer(b"".join(ids), "<i4"), np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids], dtype=np.int64)])

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


def _encode(definition) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe.shared(definition.value)
        for part in text_slices(batches, "text", SLICE_BYTES):
            ids, at = bpe.encode([text or "" for text in part.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(at.astype(np.int32), pa.array(ids))], ["row", "ids"])

    return encode


def _decode(definition) -> Callable:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe.shared(definition.value)
        for batch in batches:
            # A few thousand rows at a time, so that the texts of a whole batch never lie in memory.
            for begin in range(0, batch.num_rows, 1000):
                part = batch.slice(begin, 1000)
                ids = part.column(1)
                flat, at = ids.values.to_numpy(), ids.offsets.to_numpy()
                texts = [bpe.decode(flat[i:j]) for i, j in zip(at[:-1], at[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), ids, pa.array(texts, pa.string())], ["row", "ids", "decoded"])

    return decode


def _definition(spark: SparkSession, tokenizer: str):
    with open(tokenizer, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """The columns of ``docs`` as the struct ``row``, without the text, and the text's ``ids``."""
    carried = [F.col(f"`{c}`") for c in docs.columns if c != text]
    chosen = docs.select(F.struct(*carried).alias("row"), F.col(text).alias("text"))
    schema = T.StructType([chosen.schema["row"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return chosen.mapInArrow(_encode(_definition(docs.sparkSession, tokenizer)), schema)


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` (``row``, ``ids``) with the text that the ids stand for as ``decoded``."""
    schema = T.StructType([encoded.schema["row"], encoded.schema["ids"], T.StructField("decoded", T.StringType())])
    return encoded.select("row", "ids").mapInArrow(_decode(_definition(encoded.sparkSession, tokenizer)), schema)


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Number and digest of each document's ids, and the digest of the text decoded from them."""
    both = decode_ids(encode_texts(docs.select("doc_id", "text"), tokenizer), tokenizer)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return both.select(
        "row.doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the byte-level tokenizer, and decode its ids again."""
    return token_digests(documents(spark, data_dir), tokenizer_path("byte_bpe_50k.json"))
