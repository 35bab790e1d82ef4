"""Text style features. They use no word lists, so they are language-agnostic."""

import math
import operator
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

FEATURE_NAMES = (
    "capitals",
    "digits",
    "sentence_marks",
    "symbols",
    "blanks",
    "words_without_a_letter_at_either_end",
    "words_repeating_the_last",
    "repeated_lines",
    "unfinished_lines",
    "monotony",
)

_LETTER, _CAPITAL, _DIGIT, _MARK, _SYMBOL, _BLANK = range(6)
# Common prose punctuation in Latin, Chinese, Arabic and Indic scripts.
_SENTENCE_MARKS = ".,;:?'\"()-’“”。，、？،؟।"
# Additive smoothing: pseudocounts of plain content that stabilise the ratios for short texts.
_MORE_CHARACTERS = 30
_MORE_WORDS = 5
_MORE_LINES = 3


def text_features(text: Column) -> Column:
    """Compute the ``FEATURE_NAMES`` values, each in [0, 1], over the full text. Null or blank text yields null."""
    char_classes = np.array(
        [_classify_character(chr(code_point)) for code_point in range(0x10000)],
        np.uint8,
    )

    @F.arrow_udf("array<float>")
    def compute_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = ((value.as_py() or b"").decode(errors="replace") for value in batch)
            yield pa.array(
                [_extract_features(text, char_classes) for text in texts],
                pa.list_(pa.float32()),
            )

    return compute_features(text.cast("binary"))


def _classify_character(character: str) -> int:
    if character.isspace():
        return _BLANK
    if character in _SENTENCE_MARKS:
        return _MARK
    if character.isupper():
        return _CAPITAL
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(
        unicodedata.category(character)[0], _SYMBOL
    )


def _extract_features(text: str, char_classes: np.ndarray) -> list[float] | None:
    words = text.split()
    if not words:
        return None
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    class_counts = np.bincount(
        char_classes.take(code_points, mode="clip"), minlength=_BLANK + 1
    )
    n_characters = len(text) + _MORE_CHARACTERS
    n_words = len(words) + _MORE_WORDS
    non_alpha_words = (
        word.strip(_SENTENCE_MARKS) for word in words if not word.isalpha()
    )
    return [
        *(class_counts[_CAPITAL:] / n_characters).tolist(),
        sum(
            not (word[:1].isalpha() and word[-1:].isalpha()) for word in non_alpha_words
        )
        / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / n_characters,
        sum(line[-1] not in _SENTENCE_MARKS for line in lines)
        / (len(lines) + _MORE_LINES),
        1 - math.log(len(set(words)) + _MORE_WORDS) / math.log(n_words),
    ]
