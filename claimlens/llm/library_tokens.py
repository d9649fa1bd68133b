"""Cached use of a ``tokenizers`` file inside Spark's Python workers.

A tokenizer never joins text across certain white space, so a text can be cut there and
each distinct piece encoded once. Pieces that a worker has not met yet are encoded
together, joined by a special token whose id marks their ends.
"""

from __future__ import annotations

import itertools
import json
import os
import re
from array import array
from collections.abc import Iterable

import numpy as np

_ODD_SPACE = "".join(map(chr, [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
#: White space followed by other characters. A cut is made only between a character that is
#: certainly no white space and an ASCII one, because some tokenizers treat a run of white space as a whole.
PIECE = re.compile(rf"[ \t-\r]*[^ \t-\r]+(?:(?<=[{_ODD_SPACE}])[ \t-\r]+[^ \t-\r]*)*|[ \t-\r]+")

#: A lower-case word of Latin letters with the ASCII marks after it, in which no rule about apostrophes or special tokens can apply.
PLAIN_WORD = re.compile(r"([a-z\u00df-\u00f6\u00f8-\u024f]+)([!-&(-/:-@\[-`{-~]*)")

#: Pieces that a worker keeps: about 150 MB.
CACHE_PIECES = 500_000
#: Words that a worker keeps when it encodes to files: about 250 MB.
CACHE_WORDS = 1_000_000
_PIECES_PER_CALL = 2000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters from U+0100 on.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(other)) for b in range(256)]


def trimmed(cache: dict, limit: int = CACHE_PIECES) -> None:
    """Shrink a full cache to its older half, where the common pieces are."""
    if len(cache) > limit:
        kept = list(itertools.islice(cache.items(), limit // 2))
        cache.clear()
        cache.update(kept)


class PieceEncoder:
    """Ids of pieces, as the library gives them without adding special tokens."""

    _loaded: dict[str, PieceEncoder] = {}

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [t for t in json.loads(definition)["added_tokens"] if t["special"] and not t["lstrip"] and not t["rstrip"]]
        self.mark, self.mark_id = special[-1]["content"], special[-1]["id"]
        self.model, self.symbols = self.tokenizer.model, dict(enumerate(byte_symbols()))
        self.ids: dict[bytes, bytes] = {}
        self.counts: dict[str, int] = {}

    @classmethod
    def shared(cls, definition: str) -> PieceEncoder:
        """One encoder, with its caches, for each worker process and tokenizer."""
        if definition not in cls._loaded:
            cls._loaded[definition] = cls(definition)
        return cls._loaded[definition]

    def encode(self, pieces: Iterable[str]) -> list[tuple[str, np.ndarray]]:
        plain, out = [], []
        for piece in pieces:
            if self.mark in piece:
                out.append((piece, np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, np.int32)))
            else:
                plain.append(piece)
        groups = [plain[i : i + _PIECES_PER_CALL] for i in range(0, len(plain), _PIECES_PER_CALL)]
        for group in groups:
            joined = self.tokenizer.encode_batch_fast([self.mark.join(group)], add_special_tokens=False)[0]
            ids = np.array(joined.ids, np.int32)
            ends = np.append(np.flatnonzero(ids == self.mark_id), len(ids))
            begin = 0
            for piece, end in zip(group, ends.tolist(), strict=True):
                out.append((piece, ids[begin:end]))
                begin = end + 1
        return out

    def _encode_plain(self, word: bytes) -> bytes | None:
        """The ids of a plain word from the merge model alone; None for other words."""
        plain = PLAIN_WORD.fullmatch(word.decode().lower())
        if plain is None:
            return None
        ids = array("i")
        for run in plain.groups():
            if run:
                symbols = run if run.isascii() else run.encode().decode("latin-1").translate(self.symbols)
                ids.extend([token.id for token in self.model.tokenize(symbols)])
        return ids.tobytes()

    def learn_ids(self, words: set[bytes]) -> dict[bytes, bytes]:
        """The cache of ids (32-bit little-endian) of UTF-8 words, holding all of ``words``.

        For byte-level tokenizers that drop white space, turn text to lower case and treat letters and other characters
        apart. Most words then need no more than the merges, which skips the library's slower steps before them.
        """
        trimmed(self.ids, CACHE_WORDS)
        other = []
        for word in words.difference(self.ids):
            ids = self._encode_plain(word)
            if ids is None:
                other.append(word.decode())
            else:
                self.ids[word] = ids
        self.ids.update((word.encode(), ids.tobytes()) for word, ids in self.encode(other))
        return self.ids

    def learn_counts(self, pieces: set[str], known: dict[str, int]) -> dict[str, int]:
        """The cache of token counts, holding all of ``pieces`` that are not ``known``."""
        trimmed(self.counts)
        new = [p for p in pieces if p not in known and p not in self.counts]
        self.counts.update((piece, len(ids)) for piece, ids in self.encode(new))
        return self.counts
