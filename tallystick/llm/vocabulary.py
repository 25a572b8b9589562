"""Reading a byte-level BPE tokenizer from a ``tokenizers`` JSON file, and cutting text into its pre-tokens.

Two layouts are supported: lower-cased words whose white space is dropped, and text that is kept as it is.
Any other file is refused, because it would be encoded wrongly.
"""

import json
import os
import re
import unicodedata
from pathlib import Path

import numpy as np
from tokenizers import Regex, normalizers, pre_tokenizers

from tallystick.llm.hashing import lengths_to_offsets
from tallystick.llm.merge_tree import MergeRules

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

# How each layout cuts text, with places for the classes of letters, numbers and white space.
_WORD_PATTERN = "'s|'t|'re|'ve|'m|'ll|'d|[{L}]+|[{N}]|[^{S}{L}{N}]+"
_VERBATIM_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_UNICODE_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}

# Each layout's normalizer and pre-tokenizer, as a file states them.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_VERBATIM_CONFIG = (None, {**_BYTE_LEVEL, "use_regex": True})
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_WORD_SPLIT = {
    "pattern": {"Regex": _WORD_PATTERN.format(**_UNICODE_CLASSES)},
    "behavior": "Removed",
    "invert": True,
}
_WORD_CONFIG = (
    {
        "type": "Sequence",
        "normalizers": [{"type": "NFC"}, _COLLAPSE_WHITESPACE, {"type": "Lowercase"}],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {"type": "Split", **_WORD_SPLIT},
            {**_BYTE_LEVEL, "use_regex": False},
        ],
    },
)
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Latin, Cyrillic and common punctuation: code points that every version of Unicode treats alike and that
# normalization leaves alone. Python cuts a text of only these itself, ten times faster than the library.
_STABLE_RANGES = (
    (0x0000, 0x024F),
    (0x0400, 0x0482),
    (0x2010, 0x2027),
    (0x20AC, 0x20AC),
)
STABLE_CHARACTERS = "".join(
    chr(code) for first, last in _STABLE_RANGES for code in range(first, last + 1)
)
_STABLE_WITH_LOWERCASE = sorted({*STABLE_CHARACTERS, *STABLE_CHARACTERS.lower()})
_STABLE_CLASSES = {
    "S": "\t-\r \x85\xa0",
    **{
        kind: "".join(
            c
            for c in _STABLE_WITH_LOWERCASE
            if unicodedata.category(c).startswith(kind)
        )
        for kind in "LN"
    },
}
_STABLE_TEXT = re.compile(f"[{re.escape(STABLE_CHARACTERS)}]*+")


def _build_byte_alphabet() -> list[str]:
    """The character that stands for each byte: itself if it is visible, else the next one from U+0100."""
    stand_ins = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != 32 else next(stand_ins))
        for byte in range(256)
    ]


def read_tokenizer(path: str | None = None) -> str:
    """The text of a supported tokenizer file; by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    source = Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    ).read_text(encoding="utf-8")
    stated = json.loads(source)
    if (
        stated["model"]["type"] != "BPE"
        or (stated["normalizer"], stated["pre_tokenizer"])
        not in (_WORD_CONFIG, _VERBATIM_CONFIG)
        or (stated["decoder"] or _BYTE_LEVEL)["type"] != "ByteLevel"
        or any(stated["model"].get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
        or any(
            token[option]
            for token in stated["added_tokens"]
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        )
    ):
        raise ValueError(
            f"{path} is not a byte-level BPE tokenizer in one of the supported layouts"
        )
    return source


class Vocabulary:
    """What a task needs of a tokenizer, built from the text of its file."""

    def __init__(self, source: str):
        stated = json.loads(source)
        model = stated["model"]
        alphabet = _build_byte_alphabet()
        ids = model["vocab"]
        word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self._merges = MergeRules(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        )
        self._byte_ids = np.array([ids[character] for character in alphabet])
        self._last_byte_ids = np.array(
            [ids[character + word_end] for character in alphabet]
        )

        self._special_ids = {
            token["content"]: token["id"] for token in stated["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._lowers = stated["normalizer"] is not None
        pattern = _WORD_PATTERN if self._lowers else _VERBATIM_PATTERN
        self._stable_split = re.compile(pattern.format(**_STABLE_CLASSES))
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()] if self._lowers else []
        )
        self._split = pre_tokenizers.Split(
            Regex(pattern.format(**_UNICODE_CLASSES)), "removed", invert=True
        )

        # A file without a decoder is decoded by joining the tokens, as they are spelled in it, with spaces.
        self.separator = b"" if stated["decoder"] else b" "
        byte_of = {character: byte for byte, character in enumerate(alphabet)}
        self.spellings: list[bytes | None] = [None] * (
            max((ids | self._special_ids).values()) + 1
        )
        for token, token_id in (ids | self._special_ids).items():
            as_bytes = stated["decoder"] and byte_of.keys() >= set(token)
            self.spellings[token_id] = (
                bytes(map(byte_of.get, token)) if as_bytes else token.encode()
            )

    def pre_tokens(self, text: str) -> list[str]:
        """The pieces of a text that are encoded independently. A special token's string is one piece."""
        pieces = []
        for place, part in enumerate(self._special.split(text)):
            if place % 2:
                pieces.append(part)
            elif _STABLE_TEXT.fullmatch(part):
                pieces += self._stable_split.findall(
                    part.lower() if self._lowers else part
                )
            else:
                pieces += [
                    piece
                    for piece, _ in self._split.pre_tokenize_str(
                        self._normalizer.normalize_str(part)
                    )
                ]
        return pieces

    def encode(self, pre_tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pre-tokens end to end, and the number of ids of each."""
        special_ids = np.array(
            [self._special_ids.get(piece, -1) for piece in pre_tokens], np.int64
        )
        spelled = [
            b"?" if piece in self._special_ids else piece.encode()
            for piece in pre_tokens
        ]
        lengths = np.fromiter(map(len, spelled), np.int64)
        data = np.frombuffer(b"".join(spelled), np.uint8)
        lasts = lengths_to_offsets(lengths)[1:] - 1
        symbols = self._byte_ids[data]
        symbols[lasts] = np.where(
            special_ids < 0, self._last_byte_ids[data[lasts]], special_ids
        )
        return self._merges.apply(symbols, lengths)
