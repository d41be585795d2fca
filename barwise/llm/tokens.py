"""The two public tokenizers that corpora are encoded with, and the bytes behind their token ids."""

from __future__ import annotations

import base64
import os
import re
from functools import cached_property

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

#: Files in the tokenizer folder; both byte-level files hold the same vocabulary.
RANKS, BYTE_LEVEL, PIECES = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"
#: The split pattern of the byte-level tokenizer and its special token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


def _folder(folder: str | None) -> str:
    return folder or os.environ["TOKENIZER_DIR"]


class ByteTokenizer:
    """Byte-level BPE of the folder given, by default the one that TOKENIZER_DIR names on the worker.

    tiktoken encodes about five times faster than the tokenizers library but gives up on very long runs of white
    space. Such a text goes to the other library, whose ids are the same.
    """

    def __init__(self, folder: str | None = None):
        self.folder = _folder(folder)
        with open(os.path.join(self.folder, RANKS), "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens=SPECIAL)

    @cached_property
    def patient(self) -> Tokenizer:
        return Tokenizer.from_file(os.path.join(self.folder, BYTE_LEVEL))

    def encode(self, text: str, special: bool = False) -> list[int]:
        """Token ids; with ``special`` the special token's string becomes its id, else it is ordinary text."""
        try:
            return self.fast.encode(text, allowed_special="all") if special else self.fast.encode_ordinary(text)
        except BaseException as fault:  # an exhausted stack is a ValueError or, outside Exception, a PanicException
            if not isinstance(fault, ValueError) and type(fault).__name__ != "PanicException":
                raise
        self.patient.encode_special_tokens = not special
        return self.patient.encode(text, add_special_tokens=False).ids

    def token_bytes(self) -> list[bytes]:
        """The bytes of every ordinary token, by id."""
        return [token for token, _ in sorted(self.ranks.items(), key=lambda item: item[1])]


class PieceTokenizer:
    """BPE over pieces with byte fallback; it puts a space before every text."""

    def __init__(self, folder: str | None = None):
        self.model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(_folder(folder), PIECES))

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)

    def token_bytes(self) -> list[bytes]:
        """The bytes of every piece, by id: <0xHH> is one byte, and U+2581 stands for a space."""
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        return [
            bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode()
            for p in pieces
        ]


def token_lengths(tokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens))
