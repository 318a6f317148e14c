"""Token ids of whole texts by a public tokenizer file, fast on long corpora.

Encoding a text costs far more than looking up its words, and most words of a
corpus repeat.  The word tokenizer lower-cases a text, drops white space and
encodes runs of letters, single digits and runs of other signs one by one, so
the ids of a text are those of its pieces put together.  Each worker keeps the
ids of the letter runs it has met.  Texts outside the Latin letters, where
normalisation can cross the borders of pieces, are encoded whole.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from itertools import islice

# Within the Latin blocks: runs of letters, single digits, runs of other signs.
_PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[A-Za-zªµºÀ-ÖØ-öø-ɏ]+|[0-9¹²³¼½¾]"
                    r"|[^A-Za-zªµºÀ-ÖØ-öø-ɏ0-9¹²³¼½¾\t-\r \x85\xa0]+")
_NOT_LATIN = re.compile(r"[^\x00-ɏ]|<\|")  # special tokens begin with <|
# Byte-level vocabularies write these bytes as the signs from U+0100 on, others as themselves.
_BYTE_SIGNS = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}
_KEEP = 600_000


class WordTokenizer:
    """Ids of texts as bytes of little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _piece(self, piece: str) -> bytes:
        letters = piece if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(_BYTE_SIGNS)
        ids = [token.id for token in self.model.tokenize(letters)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > _KEEP:
            self.known.clear()
        # A letter of the Latin blocks may have its lower-case form outside them, and the reverse.
        pieces = [None if _NOT_LATIN.search(t) or _NOT_LATIN.search(lower := t.lower()) else _PIECE.findall(lower)
                  for t in texts]
        flat = [p for found in pieces if found for p in found]
        ids = list(map(self.known.get, flat))
        if new := {p for p, known in zip(flat, ids, strict=True) if known is None}:
            self.known.update((p, self._piece(p)) for p in new)
            ids = [self.known[p] if known is None else known for p, known in zip(flat, ids, strict=True)]
        ids = iter(ids)
        return [self._whole(t) if found is None else b"".join(islice(ids, len(found)))
                for t, found in zip(texts, pieces, strict=True)]


@functools.lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)
