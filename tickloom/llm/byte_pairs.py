"""Byte-level BPE by dynamic programming over prefixes (van Antwerpen and Neubeck, 2024).

A token sequence is a valid BPE encoding if and only if every adjacent pair is. Each prefix of a
text therefore has exactly one possible last token: the one that ends there and is compatible with
the last token of the preceding prefix. An Aho-Corasick automaton finds the tokens that end at each
byte. Backtracking through the last tokens yields the ids without applying any merges.
"""

from __future__ import annotations

import json
import math
import re
import struct
import unicodedata
from array import array

import ahocorasick
import pyarrow as pa
import regex
from tokenizers.pre_tokenizers import ByteLevel

# The byte-level pre-tokenization pattern. No token spans more than one match.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_MAX_CACHE_ENTRIES = 300_000
_MAX_CACHED_TEXT_BYTES = 32
# Sentinel merge rank for base tokens, which are not produced by any merge.
_SINGLE_BYTE = -1


class BytePairCodec:
    """BPE codec loaded from a `tokenizers` JSON file. The automaton stores bytes as Latin-1 text.

    Every task deserializes a copy, so token metadata is stored in flat arrays indexed by id, and a
    token pair is keyed by the single integer `left * stride + right`.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        _validate_byte_level_tokenizer(config)
        vocab = config["model"]["vocab"]
        byte_decoder = _byte_alphabet()
        id_to_text = {
            token_id: token.translate(byte_decoder) for token, token_id in vocab.items()
        }
        self._stride = max(id_to_text) + 1
        self._ranks: dict[int, int] = {}
        self._made_by, self._lefts, self._rights = (
            array("i", [_SINGLE_BYTE]) * self._stride for _ in range(3)
        )
        reachable_ids = {
            token_id for token_id, text in id_to_text.items() if len(text) == 1
        }
        for rank, merge in enumerate(config["model"]["merges"]):
            left_token, right_token = (
                merge.split(" ") if isinstance(merge, str) else merge
            )
            left = vocab[left_token]
            right = vocab[right_token]
            # A merge that is always preempted by earlier merges can never produce its token.
            if {left, right} <= reachable_ids and self._stay_apart(left, right):
                reachable_ids.add(merged := vocab[left_token + right_token])
                self._made_by[merged], self._lefts[merged], self._rights[merged] = (
                    rank,
                    left,
                    right,
                )
            self._ranks.setdefault(left * self._stride + right, rank)

        self._lengths = [
            len(id_to_text.get(token_id, "")) for token_id in range(self._stride)
        ]
        self._endings = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token_id in reachable_ids:
            self._endings.add_word(id_to_text[token_id], token_id)
        self._endings.make_automaton()

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_token = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        id_to_text |= {
            token_id: text.encode().decode("latin-1")
            for text, token_id in self._added.items()
        }
        texts = (
            id_to_text.get(token_id, "") for token_id in range(max(id_to_text) + 2)
        )
        self.spellings = pa.array([text.encode("latin-1") for text in texts])
        """Token bytes indexed by id, with a trailing empty entry for unknown ids."""
        self._known: dict[bytes, bytes] = {}
        self._pairs: dict[int, bool] = {}

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text as little-endian 32-bit token ids. Added tokens are recognised."""
        if (ids := self._known.get(text)) is None:
            pieces = self._cut(text.decode(errors="replace"))
            if len(pieces) == 1:
                ids = self._encode_piece(pieces[0])
            else:
                ids = b"".join([self.encode(piece.encode()) for piece in pieces])
            if len(text) <= _MAX_CACHED_TEXT_BYTES:
                _cache_put(self._known, text, ids)
        return ids

    def _cut(self, text: str) -> list[str]:
        if not self._added_token.search(text):
            return _pretokenize(text)
        parts = self._added_token.split(text)
        pieces = _pretokenize(parts[0])
        for i in range(1, len(parts), 2):
            pieces += [parts[i], *_pretokenize(parts[i + 1])]
        return pieces

    def _encode_piece(self, piece: str) -> bytes:
        if piece in self._added:
            return struct.pack("<I", self._added[piece])
        # Track the last token of each prefix. Its length is a backpointer to the previous prefix.
        last_tokens, resolved_pos = [], -1
        pair_cache = self._pairs
        lengths = self._lengths
        stride = self._stride
        for end_pos, token in self._endings.iter(piece.encode().decode("latin-1")):
            if end_pos == resolved_pos:
                continue
            if (length := lengths[token]) <= end_pos:
                prev_token = last_tokens[end_pos - length]
                if (
                    is_compatible := pair_cache.get(pair := prev_token * stride + token)
                ) is None:
                    _cache_put(
                        pair_cache,
                        pair,
                        is_compatible := self._stay_apart(prev_token, token),
                    )
                if not is_compatible:
                    continue
            last_tokens.append(token)
            resolved_pos = end_pos
        reversed_ids = []
        while resolved_pos >= 0:
            reversed_ids.append(token := last_tokens[resolved_pos])
            resolved_pos -= lengths[token]
        return struct.pack(f"<{len(reversed_ids)}I", *reversed(reversed_ids))

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE preserves the boundary between two tokens, by undoing their merges."""
        rank_limit = math.inf
        while self._ranks.get(left * self._stride + right, math.inf) >= rank_limit:
            left_rank = self._made_by[left]
            right_rank = self._made_by[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, self._rights[left]
            elif right_rank != _SINGLE_BYTE:
                # Equal-rank merges apply left to right, so a merge across the boundary wins ties.
                rank_limit = right_rank + 1
                right = self._lefts[right]
            else:
                return True
        return False


def _pretokenize(text: str) -> list[str]:
    if text.removeprefix(" ").isalpha():
        return [text]
    if text.isprintable() or "Cn" not in map(unicodedata.category, text):
        return _PRETOKENIZE_PATTERN.findall(text)
    # Libraries disagree on whether newer Unicode characters are letters, so defer to `tokenizers`.
    spans = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    return [text[start:end] for _, (start, end) in spans]


def _cache_put(cache: dict, key: object, value: object) -> None:
    if len(cache) >= _MAX_CACHE_ENTRIES:
        # Evict the newest entries, since the oldest tend to be the most frequently used.
        for _ in range(_MAX_CACHE_ENTRIES // 4):
            cache.popitem()
    cache[key] = value


def _byte_alphabet() -> dict[int, int]:
    """Map the vocabulary's placeholders (U+0100 onwards) back to space and non-printable bytes."""
    escaped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(escaped_bytes, start=256))


def _validate_byte_level_tokenizer(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [config.get("normalizer"), pre_tokenizer.get("add_prefix_space")]
    unsupported += map(model.get, options)
    for token in config["added_tokens"]:
        unsupported += [
            " " in token["content"],
            *map(token.get, ("single_word", "lstrip", "rstrip")),
        ]
    is_byte_level_bpe = (
        model.get("type") == "BPE" and pre_tokenizer.get("type") == "ByteLevel"
    )
    if not (is_byte_level_bpe and pre_tokenizer.get("use_regex", True)) or any(
        unsupported
    ):
        raise ValueError(
            "Only byte-level BPE without normalising or affixes is supported"
        )
    if not model["vocab"].keys() >= set(ByteLevel.alphabet()):
        raise ValueError("A byte-level vocabulary must have a token for every byte")
