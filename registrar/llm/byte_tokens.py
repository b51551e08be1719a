"""Fast encoding of whole texts by byte-level vocabulary files."""

from __future__ import annotations

import json

import numpy as np

from registrar.llm.bpe_automaton import SPLIT, byte_letters


class ByteTokens:
    """Ids as the tokenizers library gives them for a file with ranked byte-level merges.

    ``tiktoken`` finds them several times faster. It gives up on runs of more than a million blanks;
    such texts go through tokenizers itself.
    """

    def __init__(self, tokenizer_file: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as f:
            described = json.load(f)
        letters = byte_letters()
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in described["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("ranked", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.plain = Tokenizer.from_file(tokenizer_file)
        self.plain.no_truncation()
        self.plain.no_padding()

    def ids(self, text: str) -> np.ndarray:
        try:
            found = self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            found = self.plain.encode(text, add_special_tokens=False).ids
        return np.asarray(found, "<u4")
