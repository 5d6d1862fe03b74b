"""Byte-level BPE vocabularies stored as rank files."""

from __future__ import annotations

import base64
from functools import lru_cache

#: How texts are split before merging; merges never cross a split.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ids, from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def fast_encoder(content: bytes):
    """A compiled encoder for a rank file's content, kept for later tasks."""
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(content), special_tokens={})
