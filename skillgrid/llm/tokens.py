"""Token ids of whole texts by a public tokenizer file, fast enough for large corpora.

The tokenizer is a JSON file of the ``tokenizers`` library. Strings of special
tokens inside a text are ordinary text. Byte-level BPE files and lower-casing word-level
ones are run by the faster BPE engine of ``tiktoken`` on the same vocabulary, which gives
the same ids; texts with rare characters, and all other tokenizers, go through
``tokenizers`` itself.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from skillgrid.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

# Characters whose case, class and composition all libraries agree on: ASCII without control
# characters, Latin letters with marks, common punctuation.
RARE = re.compile("[^\t\n\r -~¡-±´-¸º»¿-ɏ‐-‧‰-⁞]")
WORD_END = "\0"
LETTERS = r"[^\W\d_]+"
# How byte-level BPE files split a text before merging bytes.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_letter() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies, reversed."""
    plain = [b for b in range(256) if chr(b).isprintable() and chr(b) != " " and b != 0xAD]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _word_bpe(spec: dict) -> tuple[tiktoken.Encoding, str] | None:
    """A BPE engine and word pattern for a lower-casing BPE with word ends; None for other kinds."""
    model, cleaning = spec["model"], spec.get("normalizer") or {}
    steps = [s.get("type") for s in cleaning.get("normalizers", [])]
    splits = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    if (
        model.get("type") != "BPE" or not model.get("end_of_word_suffix") or steps != ["NFC", "Replace", "Lowercase"]
        or [s.get("type") for s in splits] != ["Split", "ByteLevel"] or not splits[0].get("invert")
    ):
        return None
    suffix, special = model["end_of_word_suffix"], {t["content"] for t in spec["added_tokens"]}
    letters, ranks = _byte_of_letter(), {}
    for token, rank in model["vocab"].items():
        if token not in special:
            ends = token.endswith(suffix)
            own = bytes(letters[c] for c in (token.removesuffix(suffix) if ends else token))
            ranks[own + WORD_END.encode() * ends] = rank
    engine = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
    return engine, splits[0]["pattern"]["Regex"]


def token_bytes(definition: str) -> list[bytes]:
    """The bytes that each token id of a byte-level vocabulary stands for, given the JSON of its tokenizer."""
    spec, letters = json.loads(definition), _byte_of_letter()
    special = {t["content"] for t in spec["added_tokens"]}
    vocabulary = {i: token for token, i in spec["model"]["vocab"].items() if token not in special}
    return [bytes(letters[c] for c in vocabulary.get(i, "")) for i in range(max(vocabulary) + 1)]


def _byte_bpe(spec: dict, definition: str) -> tiktoken.Encoding | None:
    """A BPE engine for a byte-level BPE whose ids follow the order of its merges; None for other kinds."""
    model, splits = spec["model"], spec.get("pre_tokenizer") or {}
    if (
        model.get("type") != "BPE" or model.get("end_of_word_suffix") or model.get("ignore_merges") or spec.get("normalizer")
        or (splits.get("type"), splits.get("add_prefix_space"), splits.get("use_regex")) != ("ByteLevel", False, True)
    ):
        return None
    merged = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    ranks = {token: i for i, token in enumerate(token_bytes(definition)) if token}
    return tiktoken.Encoding("bytes", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})


def token_encoder(definition: str) -> Callable[[list[str]], list[np.ndarray]]:
    """A function from texts to their token ids (unsigned 32-bit), given the JSON of a tokenizer."""
    exact = Tokenizer.from_str(definition)
    exact.encode_special_tokens = True
    spec = json.loads(definition)
    words, plain = _word_bpe(spec), _byte_bpe(spec, definition)

    def exactly(text: str) -> np.ndarray:
        return np.array(exact.encode(text, add_special_tokens=False).ids, dtype="<u4")

    if plain:
        return lambda texts: [exactly(t) if RARE.search(t) else np.array(plain.encode_ordinary(t), dtype="<u4") for t in texts]
    if words is None:
        return lambda texts: [exactly(t) for t in texts]
    engine, pattern = words
    # For common characters the standard library's classes mean the same as the Unicode properties, and are faster.
    common = pattern.replace(r"[^\s\p{L}\p{N}]", r"(?:[^\s\w]|_)").replace(r"[\p{L}]", r"[^\W\d_]").replace(r"[\p{N}]", r"\d")
    plain_letters = LETTERS in common.split("|")
    find = re.compile(common).findall if r"\p" not in common else regex.compile(pattern).findall

    def encode(text: str) -> np.ndarray:
        if RARE.search(text):
            return exactly(text)
        cleaned = unicodedata.normalize("NFC", text).lower()
        if plain_letters:  # most words are letters only and need no pattern
            found = [word for part in cleaned.split() for word in ((part,) if part.isalpha() else find(part))]
        else:
            found = find(cleaned)
        ids = engine.encode_ordinary(WORD_END.join(found) + WORD_END) if found else []
        return np.array(ids, dtype="<u4")

    return lambda texts: [encode(t) for t in texts]
