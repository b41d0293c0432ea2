"""Tokenizers exposed as two stages: pre-tokenization of text, and subword tokenization of each pre-token."""

import json
import re
from pathlib import Path

import regex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# The built-in split pattern of the ByteLevel pre-tokenizer, applied when use_regex is enabled.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NFC = {"type": "NFC"}
_LOWERCASE = {"type": "Lowercase"}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
# Text without these characters is in NFC, and regex engines and Unicode versions agree about its classes and cases.
_UNCOMMON_CHAR = re.compile(r"[^\t-\r -~\xa1-\u024f\u2010-\u2027]")
# SentencePiece encodes a space as ▁ and attaches it to the following word.
_MARKED_WORD = re.compile("▁+[^▁]*")


class ByteLevelPipeline:
    """Byte-level tokenizer loaded from a ``tokenizers`` JSON definition. Raises ``ValueError`` for other pipelines."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._definition = definition
        self._library = Tokenizer.from_str(definition)
        self._model = self._library.model
        self._to_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self._pattern = regex.compile(
            _split_pattern(
                _get_component_steps(config["pre_tokenizer"], "pretokenizers")
            )
        )

        normalizers = _get_component_steps(config["normalizer"], "normalizers")
        self._is_simple = all(
            step in (_NFC, _WHITESPACE_NORMALIZER, _LOWERCASE) for step in normalizers
        )
        self._lowers = _LOWERCASE in normalizers
        self._squeezes_spaces = (
            _WHITESPACE_NORMALIZER in normalizers
            and " " in "".join(self._pattern.findall(" a "))
        )

        added_tokens = config["added_tokens"]
        if any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        ) or (normalizers and any(token["normalized"] for token in added_tokens)):
            raise ValueError("added tokens must match the raw text literally")
        self._added = {token["content"] for token in added_tokens}
        added_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._around_added = re.compile(f"({added_pattern or '(?!)'})")

    def __reduce__(self) -> tuple:
        return type(self), (self._definition,)

    def split(self, text: str) -> list[str]:
        """Split text into normalised pre-tokens, in no particular order. Each added token is a single pre-token."""
        parts = self._around_added.split(text)
        pre_tokens = parts[1::2]
        for part in parts[::2]:
            pre_tokens += self._split_plain(part)
        return pre_tokens

    def count_pieces(self, pre_token: str) -> int:
        """Return the number of tokens the model produces for one pre-token."""
        if pre_token in self._added:
            return 1
        return sum(
            len(self._model.tokenize(piece))
            for piece, _ in self._to_bytes.pre_tokenize_str(pre_token)
        )

    def _split_plain(self, text: str) -> list[str]:
        """Pre-tokenize text. Latin text takes an equivalent fast path, several times faster than the library."""
        if self._is_simple and not _UNCOMMON_CHAR.search(text):
            text = re.sub(r"\s+", " ", text) if self._squeezes_spaces else text
            return self._pattern.findall(text.lower() if self._lowers else text)
        if self._library.normalizer is not None:
            text = self._library.normalizer.normalize_str(text)
        return [
            text[start:end]
            for _, (start, end) in self._library.pre_tokenizer.pre_tokenize_str(text)
        ]


class SentencePiecePipeline:
    """SentencePiece tokenizer. Raises ``ValueError`` if the model rewrites text or has pieces that span words."""

    def __init__(self, definition: bytes):
        self._definition = definition
        self._library = SentencePieceProcessor(model_proto=definition)
        if self._library.normalize("Ａﬁ  b ") != "▁Ａﬁ▁▁b▁":
            raise ValueError(
                "unsupported normalizer: it must put a space before the text and change nothing else"
            )
        if any(
            "▁" in piece.lstrip("▁")
            for piece in map(self._library.id_to_piece, range(len(self._library)))
        ):
            raise ValueError(
                "unsupported vocabulary: a piece crosses from one word to the next"
            )

    def __reduce__(self) -> tuple:
        return type(self), (self._definition,)

    def split(self, text: str) -> list[str]:
        """Split text into words, each with its leading spaces. Special tokens are treated as ordinary text."""
        return _MARKED_WORD.findall(self._library.normalize(text))

    def count_pieces(self, pre_token: str) -> int:
        """Count the tokens in one pre-token. The library re-adds the stripped leading space unless nothing follows."""
        return len(self._library.encode(pre_token[1:])) or 1


def read_tokenizer(path: str | Path) -> ByteLevelPipeline | SentencePiecePipeline:
    """Load a pipeline from a ``tokenizers`` ``.json`` file or a SentencePiece ``.model`` file."""
    match Path(path).suffix:
        case ".json":
            return ByteLevelPipeline(Path(path).read_text(encoding="utf-8"))
        case ".model":
            return SentencePiecePipeline(Path(path).read_bytes())
    raise ValueError(f"unsupported tokenizer file: {path}")


def _get_component_steps(component: dict | None, sequence_key: str) -> list[dict]:
    return component.get(sequence_key, [component]) if component else []


def _split_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False} as step] if step.get(
            "use_regex", True
        ):
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": {"Regex": pattern},
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")
