"""Encode texts with a byte-level BPE vocabulary file."""

from __future__ import annotations

import json
import os
from array import array

import tiktoken

#: The split pattern of byte-level BPE vocabularies of this kind.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_vocabulary() -> str:
    """Path of the vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_of_sign() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves, and the others as signs from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        byte, special = _byte_of_sign(), {t["content"]: t["id"] for t in content["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str, added: bool = True) -> bytes:
        """Ids of a text; the vocabulary's added tokens have their own ids, or are ordinary text."""
        found = self.encoding.encode(text, allowed_special="all") if added else self.encoding.encode_ordinary(text)
        return array("I", found).tobytes()
