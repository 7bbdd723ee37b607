"""Byte-pair encoding of texts with a published vocabulary."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

# The split pattern and the only special token of the byte-level 50k vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}

# White space that the pattern takes as one piece, where it is too long for the
# encoder's own matcher.
_LONG_SPACE = re.compile(r"([^\S\x1c-\x1f]{10000,}(?!\S))")


def vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The rank file of a vocabulary, read once by the driver and sent to the tasks.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file, built once in each Python process."""
    pairs = map(bytes.split, ranks.splitlines())
    return tiktoken.Encoding(
        "ranks",
        pat_str=PATTERN,
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
        special_tokens=SPECIAL,
    )


def encode(encoder: tiktoken.Encoding, text: str | None, special: bool = True) -> np.ndarray:
    """The ids of a whole text; none for null.

    The name of a special token in the text stands for that token, or, without
    ``special``, for its own characters.
    """
    rules = {"allowed_special": "all" if special else set(), "disallowed_special": ()}
    try:
        return encoder.encode_to_numpy(text or "", **rules)
    except ValueError:
        parts = _LONG_SPACE.split(text)
        ids = [
            encoder._encode_single_piece(part) if i % 2 else encoder.encode(part, **rules)
            for i, part in enumerate(parts)
        ]
        return np.concatenate([np.array(own, np.uint32) for own in ids])
