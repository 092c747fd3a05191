"""Whole texts as token ids of a byte-level vocabulary."""

from __future__ import annotations

import json
from functools import cache

import tiktoken

# The split pattern that byte-level vocabularies use; no token crosses its pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the file: itself if it prints, else the next free one from 256."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def byte_encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary of a tokenizer file, encoded several times faster than the file's own library does.

    Gives the same ids, which needs tokens numbered in the order of their merges, the usual split
    pattern and no normalizer. Raises ValueError for a file that differs in any of these.
    """
    with open(path, encoding="utf-8") as f:
        file = json.load(f)
    model, split = file["model"], file["pre_tokenizer"] or {}
    byte = byte_characters()
    ranks = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items()}
    merged = [ranks[bytes(byte[c] for c in "".join(m if isinstance(m, list) else m.split(" ")))] for m in model["merges"]]
    usual = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    plain = not any(t[k] for t in file["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized"))
    if model["type"] != "BPE" or file["normalizer"] or not usual or not plain or merged != sorted(merged):
        raise ValueError(f"{path} is not a plain byte-level vocabulary")
    added = {t["content"]: t["id"] for t in file["added_tokens"]}
    return tiktoken.Encoding(path, pat_str=PIECES, mergeable_ranks=ranks, special_tokens=added)
