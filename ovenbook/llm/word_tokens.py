"""Words as token ids of a vocabulary that marks where words end."""

from __future__ import annotations

import json
import re
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from ovenbook.llm.byte_tokens import byte_characters
from ovenbook.llm.tokens import PieceEncoder, shared_encoder

END = "</w>"
USUAL = {
    "normalizer": {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ]},
}
ACCENTED = "À-ÖØ-öø-įı-ſ"  # letters of Western and Central Europe that are one character in either case
PLAIN = re.compile(f"[!-~{ACCENTED}]{{1,200}}")
PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[a-z{ACCENTED}]+|[0-9]|[^\\sa-z{ACCENTED}0-9]+")  # the usual split, for plain words in lower case
REMEMBERED = 500_000  # about 80 MB


def _ranks(file: dict) -> dict[bytes, int] | None:
    """The vocabulary by bytes, a space standing for the end of a word; None if it isn't of the usual kind."""
    model, byte = file["model"], byte_characters()
    if model["type"] != "BPE" or model.get("end_of_word_suffix") != END or any(file[k] != v for k, v in USUAL.items()):
        return None

    def spelled(token: str) -> bytes:
        return bytes(byte[c] for c in token.removesuffix(END)) + b" " * token.endswith(END)

    ranks = {spelled(token): i for token, i in model["vocab"].items()}
    merged = [ranks[spelled("".join(m if isinstance(m, list) else m.split(" ")))] for m in model["merges"]]
    ends = [ranks.get(bytes([b, 32]), len(ranks)) for b in range(256)]
    in_order = merged == sorted(merged) and max(ends) < min(merged, default=len(ranks))
    return ranks if in_order and len(ranks) == len(model["vocab"]) else None


class WordEncoder(PieceEncoder):
    """Encodes words, most of them many times faster than the tokenizer's own library does.

    These are ``PLAIN`` words: printable ASCII and accented letters. All others, and those that hold one of
    the file's added tokens, are left to the library. ``encode`` gives the same ids either way.
    """

    remembered = REMEMBERED

    def __init__(self, path: str, ranks: dict[bytes, int], added: list[str]):
        super().__init__(path)
        self.added = re.compile("|".join(map(re.escape, added))) if added else None
        self.separator_id = ranks[b"\n"]  # no printable word has it
        self.fast = tiktoken.Encoding(path, pat_str=r"[^ \n]+ |\n", mergeable_ranks=ranks, special_tokens={})

    def _learn(self, pieces: list[str], together: int) -> None:
        plain = [p for p in pieces if PLAIN.fullmatch(p) and not (self.added and self.added.search(p))]
        if plain:
            marked = PIECES.sub(r"\g<0> ", "\n".join(plain).lower())
            ids = np.array(self.fast.encode_ordinary(marked), "<u4")
            ends = np.flatnonzero(ids == self.separator_id)
            values = ids.tobytes()
            starts, stops = [0, *(4 * ends + 4).tolist()], [*(4 * ends).tolist(), len(values)]
            self.known.update((p, values[a:b]) for p, a, b in zip(plain, starts, stops, strict=True))
        super()._learn([p for p in pieces if p not in self.known], together)


@cache
def word_encoder(path: str) -> PieceEncoder:
    """This process's encoder of words for a tokenizer file; for an unusual file, the general one."""
    with open(path, encoding="utf-8") as f:
        file = json.load(f)
    ranks = _ranks(file)
    return WordEncoder(path, ranks, [t["content"] for t in file["added_tokens"]]) if ranks else shared_encoder(path)
