"""Load a tokenizer and encode texts, caching the token ids of repeated words."""

import json
import os
import re
import string
from collections.abc import Callable
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelflift.llm.texts import from_flat_bytes, to_flat_bytes

ID_TYPE = np.dtype("<u4")

_DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Pre-tokenizer pattern that separates letters, digits and punctuation and drops whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Normalizers and pre-tokenizers for which no token crosses a segment boundary.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_WORD_SPLIT_CONFIG = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
}
_WORD_PRE_TOKENIZER = [
    _WORD_SPLIT_CONFIG | {"invert": True},
    _BYTE_LEVEL_CONFIG | {"use_regex": False},
]
_LOCAL_PRE_TOKENIZERS = (
    [_BYTE_LEVEL_CONFIG | {"use_regex": True}],
    _WORD_PRE_TOKENIZER,
)

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_END_BYTES = [0x80, 0x81, 0x9A, 0xC2]

# Latin, Greek, Cyrillic, Japanese, Chinese and Korean letters that never compose with each other
# and have a single, context-independent lowercase form. This excludes İ and Σ.
PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ſΑ-ΡΤ-ώЀ-џぁ-ゖァ-ヺ一-龥가-힣"
_PLAIN_WORD_PATTERN = f"^[ \n]*[{PLAIN_LETTERS}]+$"

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to U+0100 onward.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
CHAR_TO_BYTE = {chr(b): b for b in _PRINTABLE_BYTES} | {
    chr(256 + n): b for n, b in enumerate(_NON_PRINTABLE_BYTES)
}
_BYTE_TO_WORD_CHAR = {
    b: char if b > ord(" ") else " " for char, b in CHAR_TO_BYTE.items()
}

_MAX_CACHE_BYTES = 96 << 20
_CACHE_ENTRY_BYTES = 150

# Returns each string's 32-bit token ids, packed as bytes.
EncodeFn = Callable[[list[str]], list[bytes]]


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a ``tokenizers`` file with truncation and padding disabled.

    The file is read only on the calling machine. ``path`` defaults to word_bpe_49k.json in
    ``TOKENIZER_DIR``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER)
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class SegmentEncoder:
    """Splits texts into word-sized segments and encodes only those that are not cached.

    Normalizing a word costs more than its BPE merges, so a segment that is one word of plain
    letters takes a fast path: it is passed to ``encode_words`` in the byte-level form the model
    expects. All other segments go to ``encode``. Segmentation and the fast path are each enabled
    only for tokenizers where they are known to be safe. Each task has its own copy of the encoder,
    with a size-bounded cache.
    """

    def __init__(
        self, tokenizer: Tokenizer, encode: EncodeFn, encode_words: EncodeFn
    ) -> None:
        config = json.loads(tokenizer.to_str())
        self._openers = _segment_start_mask(config)
        self._may_spell = _may_spell(config)
        self._encode = encode
        self._encode_words = encode_words
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = to_flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[self._word_ends(data)] = is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = from_flat_bytes(data, boundaries).dictionary_encode()
        distinct_ids = self._ids_of(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = to_flat_bytes(distinct_ids.take(segments.indices))
        return (
            ids.view(np.uint32),
            id_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def _word_ends(self, data: np.ndarray) -> np.ndarray:
        """Find where whitespace follows non-whitespace or punctuation follows an ASCII letter."""
        positions = np.flatnonzero(self._openers.take(data[2:])) + 2
        prev = data[positions - 1]
        after_visible = np.where(
            prev < 0x80,
            prev > ord(" "),
            ~np.isin(data[positions - 2], _MULTIBYTE_SPACE_END_BYTES),
        )
        after_letter = (prev | 0x20 >= ord("a")) & (prev | 0x20 <= ord("z"))
        return positions[
            np.where(data[positions] <= ord(" "), after_visible, after_letter)
        ]

    def _ids_of(self, segments: list[bytes]) -> pa.Array:
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        token_ids = list(map(self._known.get, segments))
        cache_misses = [index for index, ids in enumerate(token_ids) if ids is None]
        encoded = self._encode_new([segments[index] for index in cache_misses])
        for index, ids in zip(cache_misses, encoded, strict=True):
            token_ids[index] = self._known[segments[index]] = ids
            self._known_bytes += _CACHE_ENTRY_BYTES + len(segments[index]) + len(ids)
        return pa.array(token_ids, pa.large_binary())

    def _encode_new(self, segments: list[bytes]) -> list[bytes]:
        texts = pa.array(segments, pa.large_string())
        is_plain = (
            pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN).to_numpy(False)
            & self._may_spell
        )
        lowercased = (
            b" ".join(compress(segments, is_plain.tolist())).decode().lower().encode()
        )
        words = lowercased.decode("latin-1").translate(_BYTE_TO_WORD_CHAR).split()
        fast_path_ids = iter(self._encode_words(words))
        fallback_ids = iter(self._encode(texts.filter(~is_plain).to_pylist()))
        return [
            next(fast_path_ids if plain else fallback_ids)
            for plain in is_plain.tolist()
        ]


def _segment_start_mask(config: dict) -> np.ndarray:
    """Return a mask of the byte values that can start a segment under this tokenizer config."""
    added_token_chars = "".join(token["content"] for token in config["added_tokens"])
    start_chars = set(" \n" + string.punctuation) - set(added_token_chars)
    return np.array(
        [chr(byte) in start_chars for byte in range(256)]
    ) & _supports_segmentation(config)


def _supports_segmentation(config: dict) -> bool:
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in _component_steps(config["normalizer"], "normalizers")
        )
        and _component_steps(config["pre_tokenizer"], "pretokenizers")
        in _LOCAL_PRE_TOKENIZERS
        and all(map(is_plain_token, config["added_tokens"]))
    )


def _may_spell(config: dict) -> bool:
    """Return whether plain words reach the model as lowercase bytes with no leading space."""
    matches_plain_text = re.compile(f"[ \n{PLAIN_LETTERS}]*").fullmatch
    return (
        _supports_segmentation(config)
        and {"type": "Lowercase"}
        in _component_steps(config["normalizer"], "normalizers")
        and _component_steps(config["pre_tokenizer"], "pretokenizers")
        == _WORD_PRE_TOKENIZER
        and not any(
            matches_plain_text(token["content"]) for token in config["added_tokens"]
        )
    )


def _component_steps(component: dict | None, key: str) -> list[dict]:
    return component.get(key, [component]) if component else []


def is_plain_token(added_token: dict) -> bool:
    """Return whether an added token is matched literally, regardless of the surrounding text."""
    return not any(
        added_token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
    )
