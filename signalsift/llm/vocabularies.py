"""Load public tokeniser vocabularies: SentencePiece ``.model`` files and byte-level ``.tiktoken`` rank files.

The file is read on the driver and shipped in the task closure, so executors do not need a local copy.
"""

import base64
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken

PIECE_BPE = "piece_bpe_32k.model"
BYTE_BPE = "byte_bpe_50k.tiktoken"

# Pre-tokenisation regex that byte-level vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken's regex engine overflows its stack on about a million consecutive whitespace characters.
_SAFE_RUN = 500_000


class Tokeniser(NamedTuple):
    """A tokeniser whose input texts are prefixed with ``lead``. ``is_fallback`` flags the raw-byte tokens."""

    encode_batch: Callable[[list[str]], list[list[int]]]
    lead: bytes
    is_fallback: np.ndarray
    end_of_text: int

    def encode(self, text: str) -> list[int]:
        """Encode one text as token ids."""
        return self.encode_batch([text])[0]

    def encode_all(
        self, pieces: pa.Array, prefix: str = ""
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 pieces and return the flattened token ids and the token count of each piece."""
        encoded = self.encode_batch(
            [prefix + piece.decode() for piece in pieces.to_numpy(zero_copy_only=False)]
        )
        return np.fromiter(chain.from_iterable(encoded), np.int32), np.fromiter(
            map(len, encoded), np.int64
        )

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Count the tokens in each full text."""
        return np.array(
            [len(self.encode((self.lead + text).decode())) for text in texts], np.int64
        )

    def documents(self, texts: list[bytes]) -> pa.Array:
        """Encode each full text and append the end-of-text token."""
        tokens = (
            [*self.encode((self.lead + text).decode()), self.end_of_text]
            for text in texts
        )
        return pa.array(tokens, pa.list_(pa.int32()))


def _load_sentencepiece(content: bytes) -> Tokeniser:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    is_byte = np.array([model.is_byte(token) for token in range(model.vocab_size())])

    def encode_batch(texts: list[str]) -> list[list[int]]:
        # Drop the leading space, since SentencePiece prepends its own.
        return model.encode([text[1:] for text in texts], num_threads=1)

    return Tokeniser(
        encode_batch,
        b" ",
        is_byte,
        model.eos_id() if model.eos_id() >= 0 else model.vocab_size(),
    )


def _load_tiktoken(content: bytes) -> Tokeniser:
    lines = (line.rpartition(b" ") for line in content.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    is_invalid_utf8 = np.zeros(max(ranks.values()) + 1, bool)
    is_invalid_utf8[
        [
            rank
            for token, rank in ranks.items()
            if token.decode(errors="ignore").encode() != token
        ]
    ] = True

    def encode(text: str) -> list[int]:
        if len(text) < _SAFE_RUN:
            return encoding.encode_ordinary(text)
        unsplit = tiktoken.Encoding(
            "unsplit", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}
        )
        return [
            token
            for piece in regex.findall(SPLIT_PATTERN, text)
            for token in unsplit.encode_ordinary(piece)
        ]

    # Rank files have no special tokens, so use the next available id as the end-of-text token.
    return Tokeniser(
        lambda texts: list(map(encode, texts)),
        b"",
        is_invalid_utf8,
        len(is_invalid_utf8),
    )


def tokeniser_loader(vocabulary: str) -> Callable[[], Tokeniser]:
    """Read a vocabulary file eagerly and return a function that builds its tokeniser inside a task.

    A bare file name is resolved against the directory in the ``TOKENIZER_DIR`` environment variable.
    """
    path = (
        Path(vocabulary)
        if os.sep in vocabulary
        else Path(os.environ.get("TOKENIZER_DIR", "."), vocabulary)
    )
    builders = {".model": _load_sentencepiece, ".tiktoken": _load_tiktoken}
    if path.suffix not in builders:
        raise ValueError(f"a vocabulary must be a {' or '.join(builders)} file: {path}")
    build = builders[path.suffix]
    content = path.read_bytes()
    return lambda: build(content)
