"""Exact token ids and counts of texts of any length.

Texts up to `CHUNK` characters are encoded at once.  Longer ones are encoded
in overlapping chunks that are spliced where both encodings must agree: where
the split pattern of a byte-level vocabulary always cuts, whatever stands
before.  That is after a letter or digit that isn't followed by another, and
between punctuation and a letter, digit or space, so texts of any script have
such places.  If an overlap holds none, it is widened, up to the whole chunk.
A run of letters alone has none at all; it grows by doubling, so the work stays
in proportion to its length.
"""

from __future__ import annotations

import json
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK = 50_000
OVERLAP = 200
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# An apostrophe may belong to the letters after it, as in 's.  (?r) searches from the end.
SEAM = regex.compile(r"(?r)(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})|(?<=[^\s\p{L}\p{N}'])(?=[ \n\p{L}\p{N}])")


class Vocabulary(NamedTuple):
    encoding: tiktoken.Encoding
    widths: np.ndarray  # bytes of text behind each token id


def _byte_letters() -> dict[str, int]:
    """The printable character by which a byte-level vocabulary file writes each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer file (.json) of the byte-level BPE kind.

    Its ids must follow the order of its merges, as then the rank of a merge
    is the id it makes; other files raise ValueError.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec.get("normalizer"):
        raise ValueError(f"{path}: not a plain byte-level vocabulary")
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    if any(ch.isspace() for text in special for ch in text):
        raise ValueError(f"{path}: special tokens with white space are not supported")
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    made = [model["vocab"][a + b] for a, b in pairs]
    if any(a >= b for a, b in zip(made, made[1:])):
        raise ValueError(f"{path}: ids do not follow the merges")
    letters = _byte_letters()
    ranks = {bytes(letters[ch] for ch in token): i for token, i in model["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
    widths = np.zeros(encoding.n_vocab, dtype=np.int64)
    for token, i in ranks.items():
        widths[i] = len(token)
    for text, i in special.items():
        widths[i] = len(text.encode())
    return Vocabulary(encoding, widths)


def _seam(text: str, low: int, high: int) -> int:
    """Last position in (low, high) where the split pattern always cuts, or -1."""
    found = SEAM.search(text, low + 1, high)
    return found.start() if found and low < found.start() < high else -1


def _tokens_before(ids: np.ndarray, widths: np.ndarray, n_bytes: int) -> int:
    """How many tokens cover exactly the first `n_bytes` bytes, or -1 if a token crosses that point."""
    ends = np.cumsum(widths[ids])
    k = int(np.searchsorted(ends, n_bytes))
    return 0 if n_bytes == 0 else k + 1 if k < len(ends) and ends[k] == n_bytes else -1


def encode(text: str, vocabulary: Vocabulary, chunk: int = CHUNK, overlap: int = OVERLAP) -> np.ndarray:
    """Token ids of the whole text; special strings in it become their special ids."""
    to_ids = lambda part: vocabulary.encoding.encode_to_numpy(part, allowed_special="all")
    # One of two chunks must hold a special string in full.
    overlap = max(overlap, *map(len, vocabulary.encoding.special_tokens_set), 1)
    start, end = 0, min(chunk, len(text))
    left, done = to_ids(text[:end]), []
    while end < len(text):
        further, width = min(end + max(chunk, end - start), len(text)), overlap
        while True:
            begin = max(start, end - width)
            right = to_ids(text[begin:further])
            seam = _seam(text, begin, end)
            if seam > 0:
                kept = _tokens_before(left, vocabulary.widths, len(text[start:seam].encode()))
                skipped = _tokens_before(right, vocabulary.widths, len(text[begin:seam].encode()))
                if kept >= 0 and skipped >= 0:
                    done.append(left[:kept])
                    left, start = right[skipped:], seam
                    break
            if begin == start:  # the new chunk holds all of the old one
                left = right
                break
            width *= 2
        end = further
    return np.concatenate([*done, left]) if done else left


def token_count(text: Column, tokenizer: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> Column:
    """Number of tokens of a text column; null and empty texts have 0.

    `tokenizer` is the path of a vocabulary file that every executor can open.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        vocabulary = load_vocabulary(tokenizer)
        return pd.Series([len(encode(t, vocabulary, chunk, overlap)) if t else 0 for t in texts], dtype="int64")

    return count(text)


def token_ids(text: Column, tokenizer: str, end_id: int | None = None) -> Column:
    """Token ids of a text column as little-endian unsigned 32-bit numbers in one binary value.

    `end_id`, if given, closes every text, also null and empty ones.
    """

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        vocabulary = load_vocabulary(tokenizer)
        tail = b"" if end_id is None else np.uint32(end_id).astype("<u4").tobytes()
        return pd.Series([(encode(t, vocabulary).astype("<u4").tobytes() if t else b"") + tail for t in texts])

    return ids(text)
