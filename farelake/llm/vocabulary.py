"""Byte-level BPE vocabulary and pre-tokenization, loaded from a `tokenizers` library JSON file."""

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from pathlib import Path

import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession

# Default split pattern of the byte-level pre-tokenizer, used unless the file specifies another.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Texts are processed in chunks of about this many characters, split where a space follows a printable ASCII character.
CHUNK_CHARACTERS = 2**16
_CHUNK_END = re.compile(r"(?<=[!-~]) ")

# Latin, Cyrillic, common punctuation, kana and basic Han characters have had the same classes, cases and compositions
# for many Unicode versions. Other characters fall back to the `tokenizers` library's tables, which is slower.
_STABLE_UNICODE_RANGES = (
    r"\u0000-\u012f\u0131-\u017f\u0400-\u0481\u2000-\u205f"
    r"\u3000-\u3029\u3041-\u3094\u30a1-\u30fe\u4e00-\u9fa5"
)
_NEEDS_LIBRARY_TABLES = re.compile(f"[^{_STABLE_UNICODE_RANGES}]")

# This normalisation step is a no-op when the pre-tokenizer discards all whitespace anyway.
_FOLD_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError("Name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Validate a local vocabulary file and broadcast its contents. The broadcast size is independent of the corpus."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    Vocabulary(tokenizer_json)
    return spark.sparkContext.broadcast(tokenizer_json)


def byte_alphabet() -> list[str]:
    """Return the character representing each byte in a token: itself if printable, else the next unused from U+0100."""
    code_points = iter(range(256, 512))
    return [
        chr(b) if chr(b).isprintable() and b != ord(" ") else chr(next(code_points))
        for b in range(256)
    ]


class Vocabulary:
    """A tokenizer's tokens, merges and pre-tokenization rules. Raises ValueError for unsupported settings."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        _require(model["type"] == "BPE", "a model other than BPE")
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
            _require(not model.get(option), option)
        for option in ("single_word", "lstrip", "rstrip", "normalized"):
            _require(
                not any(token[option] for token in added_tokens),
                f"an added token with {option}",
            )
        _require(
            (config["decoder"] or {"type": "ByteLevel"})["type"] == "ByteLevel",
            "this decoder",
        )

        self.special_ids: dict[str, int] = {
            token["content"]: token["id"] for token in added_tokens
        }
        self.ids: dict[str, int] = model["vocab"] | self.special_ids
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.decodes_bytes: bool = config["decoder"] is not None

        alphabet = byte_alphabet()
        _require(
            all(c in self.ids and c + self.word_end in self.ids for c in alphabet),
            "a byte without a token",
        )
        self.byte_ids = [self.ids[character] for character in alphabet]
        self.last_byte_ids = [
            self.ids[character + self.word_end] for character in alphabet
        ]
        self._byte_of = {character: byte for byte, character in enumerate(alphabet)}

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.merges = [
            (self.ids[left], self.ids[right], self.ids[left + right])
            for left, right in pairs
        ]

        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        pattern = _word_pattern(
            _flatten_steps(config["pre_tokenizer"], "pretokenizers")
        )
        steps = _flatten_steps(config["normalizer"], "normalizers")
        steps = [
            step
            for step in steps
            if step != _FOLD_SPACE or pattern == BYTE_LEVEL_PATTERN
        ]
        self._normalisers = list(map(_normaliser, steps))
        self._word = _compile_fast_pattern(pattern)
        self._front_settings = config | {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._library = None

    def token_bytes(self, token: str) -> bytes:
        """Decode a token from the byte alphabet, or return its UTF-8 encoding if it contains other characters."""
        is_byte_level = all(character in self._byte_of for character in token)
        return (
            bytes(map(self._byte_of.__getitem__, token))
            if is_byte_level
            else token.encode()
        )

    def split(self, text: str) -> Iterator[list[str] | int]:
        """Split the text into lists of normalised words, interleaved with the ids of any special tokens."""
        start = 0
        for special_match in self._special.finditer(text):
            yield from self._word_lists(text, start, special_match.start())
            yield self.special_ids[special_match[0]]
            start = special_match.end()
        yield from self._word_lists(text, start, len(text))

    def _word_lists(self, text: str, start: int, end: int) -> Iterator[list[str]]:
        while start < end:
            boundary = _CHUNK_END.search(text, start + CHUNK_CHARACTERS, end)
            chunk = text[start : boundary.start() if boundary else end]
            start = boundary.start() if boundary else end
            yield (
                self._library_words(chunk)
                if _NEEDS_LIBRARY_TABLES.search(chunk)
                else self._words(chunk)
            )

    def _words(self, chunk: str) -> list[str]:
        for normalise in self._normalisers:
            chunk = normalise(chunk)
        return self._word.findall(chunk)

    def _library_words(self, chunk: str) -> list[str]:
        if self._library is None:
            from tokenizers import Tokenizer

            self._library = Tokenizer.from_str(json.dumps(self._front_settings))
        if self._library.normalizer is not None:
            chunk = self._library.normalizer.normalize_str(chunk)
        return [
            self.token_bytes(word).decode()
            for word, _ in self._library.pre_tokenizer.pre_tokenize_str(chunk)
        ]


def _flatten_steps(config: dict | None, steps_key: str) -> list[dict]:
    if config is None:
        return []
    return config[steps_key] if config["type"] == "Sequence" else [config]


def _normaliser(step: dict) -> Callable[[str], str]:
    if step["type"] == "NFC":
        return lambda text: unicodedata.normalize("NFC", text)
    _require(step["type"] == "Lowercase", f"the normalizer {step['type']}")
    return str.lower


def _word_pattern(steps: list[dict]) -> str:
    step_types = [step["type"] for step in steps]
    _require(
        step_types in (["ByteLevel"], ["Split", "ByteLevel"]),
        f"the pre-tokenizer {step_types}",
    )
    _require(not steps[-1]["add_prefix_space"], "add_prefix_space")
    _require(
        steps[-1].get("use_regex", True) == (len(steps) == 1),
        "splitting words twice or never",
    )
    if len(steps) == 1:
        return BYTE_LEVEL_PATTERN
    split = steps[0]
    _require(
        split["behavior"] == "Removed"
        and split["invert"]
        and "Regex" in split["pattern"],
        "this kind of split",
    )
    _require(
        " " not in "".join(regex.findall(split["pattern"]["Regex"], " a  a . 1 ")),
        "words that hold a space",
    )
    return split["pattern"]["Regex"]


def _compile_fast_pattern(pattern: str) -> re.Pattern:
    """Expand the pattern's Unicode classes into explicit ranges and compile it with the much faster `re` engine."""
    stable_characters = _NEEDS_LIBRARY_TABLES.sub("", "".join(map(chr, range(0x10000))))

    def expand_class(character_class: re.Match) -> str:
        runs = regex.findall(f"{character_class[0]}+", stable_characters)
        return (
            "["
            + "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs)
            + "]"
        )

    return re.compile(re.sub(r"\[[^\]]*\]|\\p\{\w+\}|\\[sS]", expand_class, pattern))


def _require(condition: bool, feature: str) -> None:
    if not condition:
        raise ValueError(f"The tokenizer file uses {feature}, which is not supported")
