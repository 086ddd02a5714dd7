"""Counts over each document's full text, and the derived ratios used by quality rules."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelsync.llm.common import ragged
from keelsync.llm.common.frames import Columns, clean_text, with_computed_columns
from keelsync.llm.common.terms import DIGIT, SYMBOL, UPPER, Characters

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

COUNTS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of REPEAT_WINDOW words that the text has twice or more",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_doubled_words": "words equal to the word before",
    "n_capitals": "upper-case letters",
    "n_digits": "digits",
    "n_punctuation": "characters that are not letters, digits or white space",
}

_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
}


def with_counts(docs_df: DataFrame) -> DataFrame:
    """Add the `COUNTS` columns. All counts are 0 for null or empty text."""
    schema = ", ".join(f"{name} bigint" for name in COUNTS)
    return with_computed_columns(docs_df, _count, schema, clean_text())


def ratios() -> dict[str, Column]:
    """Return length-normalised ratios of the count columns. Division by zero yields 0."""
    return {
        name: F.zeroifnull(F.try_divide(*operands))
        for name, operands in _RATIOS.items()
    }


def _count(texts: pa.Array) -> Columns:
    encoded_texts = ragged.as_bytes(texts)
    lines_by_doc = [
        list(filter(bytes.strip, text.split(b"\n"))) for text in encoded_texts
    ]
    characters = Characters(texts)
    char_flags = {"n_capitals": UPPER, "n_digits": DIGIT, "n_punctuation": SYMBOL}
    return {
        **_count_words(texts),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in encoded_texts
        ],
        "n_lines": [len(lines) for lines in lines_by_doc],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_doc],
        **{
            name: ragged.segment_sums(
                characters.kinds & flag != 0, characters.text_starts
            )
            for name, flag in char_flags.items()
        },
    }


def _count_words(texts: pa.Array) -> Columns:
    tokens = pc.ascii_split_whitespace(texts)
    lengths = pc.utf8_length(tokens.flatten()).to_numpy()
    offsets = ragged.lengths_to_offsets(lengths > 0)[tokens.offsets.to_numpy()]
    vocab_ids = tokens.flatten().dictionary_encode().indices.to_numpy()[lengths > 0]
    # Include the document index in the key so identical words share an ID only within a document.
    word_ids, unique_keys = pd.factorize((ragged.owners(offsets) << 32) | vocab_ids)
    return {
        "n_words": np.diff(offsets),
        "word_chars": ragged.segment_sums(lengths[lengths > 0], offsets),
        "n_repeat_words": ragged.segment_sums(_in_repeated_window(word_ids), offsets),
        "n_distinct_words": np.bincount(unique_keys >> 32, minlength=len(texts)),
        "n_doubled_words": ragged.segment_sums(
            np.diff(word_ids, prepend=-1) == 0, offsets
        ),
    }


def _in_repeated_window(word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a repeated n-gram of `REPEAT_WINDOW` words.

    Prefix doubling derives each n-gram's ID from the IDs of its halves, so comparisons are exact.
    """
    ngram_ids, width = word_ids, 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        ngram_ids, _ = pd.factorize(
            ngram_ids[:-step] * len(word_ids) + ngram_ids[step:]
        )
        width += step
    repeat_starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    covered = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeat_starts + offset] = True
    return covered
