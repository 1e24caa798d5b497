"""Fast exact encoders for tokenizer files in the JSON format of the ``tokenizers`` library.

The library normalises and splits every text anew, which costs ten times as much as merging the
pieces does. Both encoders here merge with the file's own vocabulary and leave to the library
whatever lies outside the characters for which the two are known to split alike. An encoder is made
from the file's contents, so a job reads the file once and sends it to the executors.
"""

from __future__ import annotations

import json
import os
import re
from array import array

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

_END = b"\xff"  # stands for the end of a word; the byte never occurs in UTF-8
#: Printable ASCII, line feeds and the letters of European languages that have their own character.
_PLAIN = r"\n\x20-\x7e\xa1-\u017f"
_BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, the others for the characters from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _ranks(spec: dict) -> dict[bytes, int]:
    """Token ids by the bytes they stand for, without special tokens; ids follow merge order."""
    alphabet = _byte_alphabet()
    special = {token["content"] for token in spec["added_tokens"]}
    suffix = spec["model"].get("end_of_word_suffix") or None
    ranks = {}
    for token, at in spec["model"]["vocab"].items():
        if token not in special:
            ends = suffix is not None and token.endswith(suffix)
            stem = token.removesuffix(suffix) if ends else token
            ranks[bytes(alphabet[c] for c in stem) + _END * ends] = at
    return ranks


class ByteLevelEncoder:
    """Token ids of a byte-level BPE, special strings in a text taken as special tokens."""

    def __init__(self, contents: str):
        spec = json.loads(contents)
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        ranks = _ranks(spec)
        self._library = Tokenizer.from_str(contents)
        self._library.no_truncation()
        self._library.no_padding()
        self._fast = tiktoken.Encoding(
            "byte-level", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special
        )
        self._unusual = re.compile(f"[^{_PLAIN}]")
        #: Bytes of text per token id.
        self.lengths = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, at in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self.lengths[at] = len(token)

    def encode(self, text: str) -> list[int]:
        if self._unusual.search(text):
            return self._library.encode(text, add_special_tokens=False).ids
        return self._fast.encode(text, allowed_special="all")


class WordEncoder(dict):
    """Token ids of a lower-casing BPE that drops white space, as little-endian 32-bit integers.

    No token spans a space, so a text is cut at spaces and every distinct part is encoded once:
    the dictionary holds what earlier parts gave. It is emptied when it reaches ``most`` parts.
    """

    def __init__(self, contents: str, most: int = 600_000):
        super().__init__()
        self._most = most
        self._library = Tokenizer.from_str(contents)
        self._library.no_truncation()
        self._library.no_padding()
        self._merge = tiktoken.Encoding(
            "word-ends", pat_str=_WORD_SPLIT, mergeable_ranks=_ranks(json.loads(contents)), special_tokens={}
        )._core_bpe.encode_single_piece
        self._unusual = re.compile(r"[^\n\x20-\x7e\xa1-\xff]|<\|")
        self._split = regex.compile(_WORD_SPLIT)

    def __missing__(self, part: str) -> bytes:
        pieces = [part] if part.isalpha() else self._split.findall(part)
        if len(pieces) == 1:
            found = array("I", self._merge(pieces[0].encode() + _END)).tobytes()
        else:
            found = b"".join(map(self.__getitem__, pieces))
        if len(self) >= self._most:
            self.clear()
        self[part] = found
        return found

    def encode(self, text: str) -> bytes:
        if self._unusual.search(text):
            return np.array(self._library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.__getitem__, text.lower().replace("\n", " ").split(" ")))
