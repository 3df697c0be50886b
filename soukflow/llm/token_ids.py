"""Token ids of whole texts by a vocabulary file of the ``tokenizers`` library, cached by word.

The vocabulary's tokenizer drops white space and never joins across it, so a
text's ids are those of its space-separated chunks in order.  A chunk's ids are
computed once and looked up from then on.
"""

from __future__ import annotations

import unicodedata
from array import array

import numpy as np
import regex
from tokenizers import Tokenizer, pre_tokenizers

#: How the vocabulary splits a chunk into pieces that merges never cross.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_MOST_CACHED = 400_000


def _as_bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class _PieceIds(dict):
    """Ids of pieces, as 32-bit bytes, computed on first use."""

    def __init__(self, model):
        super().__init__()
        self._model = model
        self._bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, piece: str) -> bytes:
        # printable ASCII stands for its own bytes in the vocabulary
        symbols = piece if piece.isascii() else self._bytes.pre_tokenize_str(piece)[0][0]
        ids = self[piece] = _as_bytes([token.id for token in self._model.tokenize(symbols)])
        return ids


class _ChunkIds(dict):
    """Ids of chunks, as 32-bit bytes, computed on first use from those of their ``pieces``."""

    def __init__(self, whole: Tokenizer):
        super().__init__()
        self._whole = whole
        self._specials = tuple(t.content[:2] for t in whole.get_added_tokens_decoder().values())
        self.pieces = _PieceIds(whole.model)

    def __missing__(self, chunk: bytes) -> bytes:
        ids = self[chunk] = self._of(chunk.decode())
        return ids

    def _of(self, text: str) -> bytes:
        plain = text.isprintable() and unicodedata.is_normalized("NFC", text)
        if not plain or any(mark in text for mark in self._specials):
            return _as_bytes(self._whole.encode(text, add_special_tokens=False).ids)
        lowered = text.lower() if text.isascii() else "".join(map(str.lower, text))
        if lowered.isalpha():
            return self.pieces[lowered]
        return b"".join(map(self.pieces.__getitem__, _PIECES.findall(lowered)))


class WordTokenizer:
    """``ids(text)`` equals the vocabulary's own ``encode(text, add_special_tokens=False).ids``.

    Nothing here refers back to what holds it, so the looked-up ids are freed as soon
    as the tokenizer is dropped and do not pile up in a process that runs many tasks.
    """

    def __init__(self, path: str):
        self._chunks = _ChunkIds(Tokenizer.from_file(path))

    def ids(self, text: str | None) -> np.ndarray:
        """The ids of the whole text; none for a null or blank one."""
        for cache in (self._chunks, self._chunks.pieces):
            if len(cache) > _MOST_CACHED:
                cache.clear()
        return np.frombuffer(b"".join(map(self._chunks.__getitem__, (text or "").encode().split())), np.uint32)
