"""Token ids of texts by a public tokenizer file."""

from __future__ import annotations

import json
import os
import re
from array import array

import tiktoken
from tokenizers import Tokenizer

# How byte-level tokenizers of this kind split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters that libraries class differently as white space; texts with them are encoded whole.
DISPUTED = re.compile(r"[\x1c-\x1f\x85\u180e]")


class Encoder:
    """Encodes texts to little-endian 32-bit ids.

    tiktoken encodes byte-level vocabularies several times faster than the
    tokenizers library and to the same ids when ids follow the order of merges.
    Other vocabularies, and texts that hold a special token or a disputed
    character, go through tokenizers.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self.tokenizer = Tokenizer.from_str(definition)
        config = json.loads(definition)
        split = config["pre_tokenizer"] or {}
        self.special = [token["content"] for token in config["added_tokens"]]
        self.fast = None
        if (
            split.get("type") == "ByteLevel"
            and not split.get("add_prefix_space")
            and split.get("use_regex", True)
            and not config["normalizer"]
            and (ranks := _byte_ranks(config["model"]))
        ):
            self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """The ids of ``text``."""
        if self.fast is None or DISPUTED.search(text) or any(s in text for s in self.special):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return self.fast.encode_to_numpy(text, disallowed_special=()).tobytes()


def _byte_ranks(model: dict) -> dict[bytes, int] | None:
    """The vocabulary as bytes: id, or None when the ids of merged tokens are not in the order of the merges."""
    if model.get("type") != "BPE":
        return None
    # Byte-level vocabularies write a printable byte as itself and the n-th other byte as character 256 + n.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    value = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    vocabulary = model["vocab"]
    merged = [vocabulary.get("".join(m.split(" ") if isinstance(m, str) else m)) for m in model["merges"]]
    if None in merged or merged != sorted(merged):
        return None
    ranks = {bytes(value[c] for c in token): i for token, i in vocabulary.items() if all(c in value for c in token)}
    return {token: i for token, i in ranks.items() if len(token) == 1 or i >= merged[0]}
