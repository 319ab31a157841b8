"""Byte-level pair-encoding vocabularies read from a tokenizer's JSON file."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np

#: How byte-level tokenizers of this kind cut a text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in such files: itself if printable, else the next free one from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def read_file(path: str) -> str:
    """The file's content, for shipping to the executors; their disks need not have the file."""
    with open(path, encoding="utf-8") as f:
        content = f.read()
    kind = json.loads(content)
    if kind["model"]["type"] != "BPE" or (kind.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
        raise ValueError(f"{path} does not hold a byte-level pair encoding")
    return content


def special_tokens(content: str) -> dict[str, int]:
    return {t["content"]: t["id"] for t in json.loads(content)["added_tokens"]}


@lru_cache(maxsize=2)
def encoder(content: str):
    """A compiled encoder for the vocabulary; kept per Python worker."""
    import tiktoken

    letters, special = byte_letters(), special_tokens(content)
    ranks = {bytes(letters[c] for c in t): i for t, i in json.loads(content)["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("vocabulary", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _library(content: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(content)


def token_ids(text: str, content: str) -> np.ndarray:
    """The tokens of a whole text; the string of a special token inside it is that token."""
    try:
        return encoder(content).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # the fast encoder's pattern engine gives up on very long runs of blanks
        return np.array(_library(content).encode(text, add_special_tokens=False).ids, np.uint32)
