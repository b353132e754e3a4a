"""BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Both run in a single pass without a shuffle. Each task encodes every distinct word once, using the
speculate-and-verify algorithm described in ``merges``.
"""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelflift.llm.merges import BpeModel
from shelflift.llm.texts import (
    sizes_to_offsets,
    from_flat_bytes,
    whole_text,
    with_kernel_columns,
)
from shelflift.llm.tokenizing import (
    CHAR_TO_BYTE,
    SegmentEncoder,
    is_plain_token,
    load_tokenizer,
)


def encode(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add a ``token_ids`` column encoding the full ``text``; empty for null or empty text.

    No special tokens are added, but those that appear literally in the text are mapped to their ids.
    """
    encoder = Encoder(load_tokenizer(tokenizer_path))
    schema = "token_ids array<int>"
    return with_kernel_columns(
        documents, whole_text(), lambda texts: [encoder(texts)], schema
    )


def decode(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add a ``decoded`` column with the text of ``token_ids``, ignoring nulls and unknown ids."""
    decoder = Decoder(load_tokenizer(tokenizer_path))
    ids = F.coalesce(F.col("token_ids"), F.array()).cast("array<long>")
    valid_ids = F.filter(ids, lambda token: token.between(0, len(decoder) - 1))
    return with_kernel_columns(
        encoded, valid_ids, lambda ids: [decoder(ids)], "decoded string"
    )


def round_trip(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and then decode in a single pass to show how a tokenizer transforms each text."""
    tokenizer = load_tokenizer(tokenizer_path)
    encoder = Encoder(tokenizer)
    decoder = Decoder(tokenizer)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = encoder(texts)
        return [ids, decoder(ids)]

    return with_kernel_columns(
        documents,
        whole_text(),
        encode_and_decode,
        "token_ids array<int>, decoded string",
    )


class Encoder:
    """Encode texts as token id lists. The tokenizer is only used to normalize and pre-tokenize."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported = "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
        if (
            model["type"] != "BPE"
            or any(map(model.get, unsupported))
            or not tokenizer.pre_tokenizer
        ):
            raise ValueError(
                f"need a pre-tokenizer and a BPE model without {', '.join(unsupported)}"
            )
        if not all(map(is_plain_token, added_tokens)):
            raise ValueError("added tokens must match their exact characters")
        self._merges = BpeModel(
            model["vocab"], model["merges"], model["end_of_word_suffix"] or ""
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._encode_texts = SegmentEncoder(
            tokenizer, self._encode_segments, self._encode_words
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = self._encode_texts(texts)
        return pa.ListArray.from_arrays(offsets, ids.view(np.int32))

    def _encode_words(self, words: list[str]) -> list[bytes]:
        ids, counts = self._merges.encode(words)
        return _ids_to_bytes(ids, sizes_to_offsets(counts))

    def _encode_segments(self, segments: list[str]) -> list[bytes]:
        words, special_tokens, segment_sizes = [], {}, []
        for segment in segments:
            segment_start = len(words)
            for index, text in enumerate(self._special.split(segment)):
                if index % 2:
                    special_tokens[len(words)] = self._special_ids[text]
                    words.append("")
                else:
                    text = (
                        self._normalizer.normalize_str(text)
                        if self._normalizer
                        else text
                    )
                    words += [
                        word for word, _ in self._pre_tokenizer.pre_tokenize_str(text)
                    ]
            segment_sizes.append(len(words) - segment_start)

        ids, counts = self._merges.encode(words)
        ids = np.insert(
            ids,
            sizes_to_offsets(counts)[list(special_tokens)],
            list(special_tokens.values()),
        )
        counts[list(special_tokens)] = 1
        return _ids_to_bytes(
            ids, sizes_to_offsets(counts)[sizes_to_offsets(segment_sizes)]
        )


class Decoder:
    """Decode token id lists into texts.

    Tokens are joined with spaces unless the tokenizer has a byte-level decoder, in which case their
    bytes are concatenated and invalid UTF-8 is replaced with U+FFFD.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        decoder_type = (json.loads(tokenizer.to_str())["decoder"] or {}).get("type")
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"cannot decode like a {decoder_type} decoder")
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._tokens = pa.array(
            map(_token_to_bytes if decoder_type else str.encode, tokens), pa.binary()
        )
        self._separator = b"" if decoder_type else b" "

    def __len__(self) -> int:
        return len(self._tokens)

    def __call__(self, ids: pa.ListArray) -> list[str]:
        offsets = ids.offsets.to_numpy()
        tokens = pa.ListArray.from_arrays(
            offsets - offsets[0], self._tokens.take(ids.flatten())
        )
        joined = pc.binary_join(tokens, self._separator).to_pylist()
        return [text.decode(errors="replace") for text in joined]


def _ids_to_bytes(ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return (
        from_flat_bytes(ids.astype(np.uint32), 4 * offsets)
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(CHAR_TO_BYTE.get, token))
        if set(token) <= CHAR_TO_BYTE.keys()
        else token.encode()
    )
