"""Flag low-quality documents using count-based heuristics and boilerplate detection.

A linear-chain conditional random field (CRF) labels each line as content or boilerplate, based on
its own features and its neighbours. A document is kept if it passes the rules and a large enough
share of its characters is in content lines.
"""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflift.llm.corpus import labelled_sample
from shelflift.llm.crf import ChainModel
from shelflift.llm.texts import (
    sizes_to_offsets,
    to_flat_bytes,
    hash_words,
    expand_runs,
    whole_text,
    window_hashes,
    with_kernel_columns,
)
from shelflift.sources.scratch import staged

_MIN_WORDS = 20
_MAX_REPEAT_PERCENT = 30
_REPEAT_WINDOW = 8
_SYMBOLS = "#*$%&|<>"
_HAS_WORD_PATTERN = r"[^\x20\x09-\x0D]"
_SENTENCE_END_PATTERN = r"""[.!?。！？]["'”’)]*\s*$"""

# Line features and their weights before training. Positive weights indicate boilerplate.
_PRIOR_WEIGHTS = {
    "any_line": -2.0,
    "under_4_words": 1.0,
    "under_8_words": 1.0,
    "under_16_words": 1.0,
    "over_32_words": -1.0,
    "ends_sentence": -1.5,
    "share_of_text": -2.0,
    "symbols_per_word": 9.0,
    "punctuation_per_word": 1.0,
    "capital_share": 6.0,
    "digit_share": 3.0,
    "repeated_share": 2.0,
    "stutter_share": 8.0,
    "has_duplicate": 2.0,
    "is_first": 0.3,
    "is_last": 0.3,
}
_PRIOR_TRANSITIONS = [[0.5, -0.5], [-0.5, 0.5]]
PRIOR_LINE_MODEL = ChainModel(
    np.array(list(_PRIOR_WEIGHTS.values())), np.array(_PRIOR_TRANSITIONS)
)

_SPACE, _SYMBOL, _PUNCTUATION, _CAPITAL, _DIGIT, _OTHER, _CONTINUATION = range(7)


def _byte_classes() -> np.ndarray:
    classes = np.full(256, _OTHER)
    classes[0x80:0xC0] = _CONTINUATION
    for byte_class, characters in (
        (_SPACE, string.whitespace),
        (_PUNCTUATION, string.punctuation),
        (_SYMBOL, _SYMBOLS),
        (_CAPITAL, string.ascii_uppercase),
        (_DIGIT, string.digits),
    ):
        classes[list(characters.encode())] = byte_class
    return classes


def apply_quality_rules(
    documents: DataFrame,
    model: ChainModel = PRIOR_LINE_MODEL,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Add quality metrics and flags for each full ``text``, splitting words on ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and of code points in them;
    - ``n_symbols``: the number of characters from ``#*$%&|<>``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by a repeated 8-gram;
    - ``base_failed``: there are under 20 words, or over 30% of them are in repeated 8-grams;
    - ``boilerplate_lines``: the zero-based numbers of the boilerplate lines;
    - ``content_share``: the fraction of ``word_chars`` outside boilerplate lines;
    - ``kept``: no rule failed, and ``content_share`` is at least ``min_content_share``.

    A null or blank text gets 0 for every count and is not kept.
    """

    def evaluate_batch(texts: pa.Array) -> list:
        lines = _LineStats(texts)
        is_boilerplate = model.viterbi(lines.features(), lines.per_text)
        per_line = (
            lines.words,
            lines.characters,
            lines.symbols,
            lines.is_repeat,
            lines.repeat_words,
        )
        n_words, word_chars, *_, n_repeat_words = counts = list(
            map(lines.total, per_line)
        )
        failed = (n_words < _MIN_WORDS) | (
            100 * n_repeat_words > _MAX_REPEAT_PERCENT * n_words
        )
        share = lines.total(lines.characters * ~is_boilerplate) / np.maximum(
            word_chars, 1
        )
        line_numbers = lines.number[is_boilerplate].astype(np.int32)
        boilerplate_lines = pa.ListArray.from_arrays(
            sizes_to_offsets(lines.total(is_boilerplate)), line_numbers
        )
        return [
            *counts,
            failed,
            ~failed & (share >= min_content_share),
            share,
            boilerplate_lines,
        ]

    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>"
    )
    return with_kernel_columns(documents, whole_text(), evaluate_batch, schema)


def fit_line_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 2000,
    sample_row_lines: int = 200,
    min_texts: int = 5,
    template_bytes: int = 160,
) -> ChainModel:
    """Train the CRF with weak supervision, without line-level annotations.

    A line is labelled boilerplate if its document has a ``quality`` of 0 in ``labels``, or if it is
    at most ``template_bytes`` long and occurs in at least ``min_texts`` distinct texts across the
    corpus. Training uses at most ``sample_rows`` labelled documents, excluding those with more than
    ``sample_row_lines`` lines. If none remain, the result is ``PRIOR_LINE_MODEL``.
    """
    lines = F.filter(
        F.split(whole_text(), "\n"), lambda line: line.rlike(_HAS_WORD_PATTERN)
    )
    line_keys = F.transform(
        lines,
        lambda line: F.when(F.octet_length(line) <= template_bytes, F.xxhash64(line)),
    )

    def extract_features(texts: pa.Array) -> list:
        lines = _LineStats(texts)
        offsets = sizes_to_offsets(lines.per_text) * len(_PRIOR_WEIGHTS)
        return [pa.ListArray.from_arrays(offsets, lines.features().ravel())]

    sample_df = labelled_sample(documents, labels, sample_rows).withColumn(
        "keys", line_keys
    )
    sample_df = sample_df.where(F.size("keys") <= sample_row_lines)
    features_df = with_kernel_columns(
        sample_df, whole_text(), extract_features, "features array<double>"
    )
    with staged(features_df.withColumn("text", F.xxhash64("text"))) as examples_df:
        sample_keys_df = examples_df.select(F.explode("keys").alias("key")).distinct()
        frequent_keys = (
            documents.select(F.xxhash64("text").alias("text"), line_keys.alias("keys"))
            .select("text", F.explode_outer("keys").alias("key"))
            .join(F.broadcast(sample_keys_df), "key", "semi")
            .groupBy("key")
            .agg(F.count_distinct("text").alias("texts"))
            .where(F.col("texts") >= min_texts)
            .toArrow()["key"]
        )
        table = examples_df.toArrow().sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        )

    lengths = pc.list_value_length(table["keys"]).to_numpy()
    features = (
        pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(_PRIOR_WEIGHTS))
    )
    is_frequent = pc.is_in(
        pc.list_flatten(table["keys"]), frequent_keys.combine_chunks()
    ).to_numpy()
    in_low_quality_doc = (table["quality"].to_numpy() < 0.5).repeat(lengths)
    return PRIOR_LINE_MODEL.refit(features, lengths, is_frequent | in_low_quality_doc)


class _LineStats:
    """Statistics for each non-blank line in a batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        split = pc.split_pattern(texts, "\n")
        text_idx, line_numbers = expand_runs(split.value_lengths().to_numpy())
        has_word = pc.match_substring_regex(
            split.flatten(), _HAS_WORD_PATTERN
        ).to_numpy(False)
        self._lines = split.flatten().filter(has_word)
        self._text = text_idx[has_word]
        self.number = line_numbers[has_word]
        self.per_text = np.bincount(self._text, minlength=len(texts))

        data, offsets = to_flat_bytes(self._lines)
        num_classes = _CONTINUATION + 1
        flat_idx = (
            np.arange(len(self._lines)).repeat(np.diff(offsets)) * num_classes
            + _byte_classes()[data]
        )
        self._bytes = np.bincount(
            flat_idx, minlength=len(self._lines) * num_classes
        ).reshape(-1, num_classes)
        self.characters = self._bytes[:, _SYMBOL:_CONTINUATION].sum(1)
        self.symbols = self._bytes[:, _SYMBOL]

        line_keys = pd.Index(
            self._text << 32 | self._lines.dictionary_encode().indices.to_numpy()
        )
        self.is_repeat = line_keys.duplicated()
        self._has_duplicate = line_keys.duplicated(False)

        word_hashes, self.words = hash_words(self._lines)
        line_idx, word_pos = expand_runs(self.words)
        in_repeated_ngram = _in_repeated_window(word_hashes, self._text[line_idx])
        self.repeat_words = np.bincount(
            line_idx[in_repeated_ngram], minlength=len(self._lines)
        )
        repeats_previous = (word_hashes == np.roll(word_hashes, 1)) & (word_pos > 0)
        self._stutters = np.bincount(
            line_idx[repeats_previous], minlength=len(self._lines)
        )

    def total(self, per_line: np.ndarray) -> np.ndarray:
        """Sum a count over the lines of each text."""
        return np.diff(sizes_to_offsets(per_line)[sizes_to_offsets(self.per_text)])

    def features(self) -> np.ndarray:
        """Return a feature matrix with one row per line and values in [0, 1]."""
        line_pos = expand_runs(self.per_text)[1]
        columns = {
            "any_line": np.ones(len(line_pos)),
            "under_4_words": self.words < 4,
            "under_8_words": self.words < 8,
            "under_16_words": self.words < 16,
            "over_32_words": self.words > 32,
            "ends_sentence": pc.match_substring_regex(
                self._lines, _SENTENCE_END_PATTERN
            ).to_numpy(False),
            "share_of_text": self.words / self.total(self.words)[self._text],
            "symbols_per_word": np.minimum(self.symbols / self.words, 1),
            "punctuation_per_word": np.minimum(
                self._bytes[:, _PUNCTUATION] / self.words, 1
            ),
            "capital_share": self._bytes[:, _CAPITAL] / self.characters,
            "digit_share": self._bytes[:, _DIGIT] / self.characters,
            "repeated_share": self.repeat_words / self.words,
            "stutter_share": self._stutters / self.words,
            "has_duplicate": self._has_duplicate,
            "is_first": line_pos == 0,
            "is_last": line_pos == self.per_text[self._text] - 1,
        }
        return np.column_stack([columns[name] for name in _PRIOR_WEIGHTS])


def _in_repeated_window(word_hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text."""
    ngrams = window_hashes(word_hashes, _REPEAT_WINDOW)
    starts = np.flatnonzero(text_idx[: len(ngrams)] == text_idx[_REPEAT_WINDOW - 1 :])
    starts = starts[
        pd.Index(ngrams[starts] + text_idx[starts].astype(np.uint64)).duplicated(False)
    ]
    covered = np.zeros(len(word_hashes), bool)
    for offset in range(_REPEAT_WINDOW):
        covered[starts + offset] = True
    return covered
