"""A byte-level BPE tokenizer optimised for encoding whole corpora in Spark tasks.

Token ids are stored as one binary value per text, packed as little-endian unsigned 32-bit integers. This
is the format that training data loaders memory-map: ``numpy.frombuffer(token_ids, "<u4")``.
"""

import codecs
import json
import os
import re
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.batches import split_at_offsets, flatten, concat_parts
from riskloom.llm.columns import TEXT, select_texts

TOKEN_IDS = "token_ids"
ID_TYPE = np.dtype("<u4")

_DEFAULT_FILE = "byte_bpe_50k.json"
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 48
# An optional space, then Latin and Cyrillic characters that every Unicode version classifies as letters.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ѿ]*")
# Byte-level vocabularies map visible Latin-1 bytes to themselves, and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


class ByteBpe:
    """Encodes and decodes exactly as the ``tokenizers`` library does, without adding special tokens.

    Merges never cross a word boundary, so each distinct word is encoded by the library once and its
    ids are cached on the worker. Special tokens that appear in the text are encoded as those tokens.

    Args:
        spark: The session whose executors will use the tokenizer.
        path: Path to a ``tokenizers`` file on the driver. Defaults to ``byte_bpe_50k.json`` in the
            directory set by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        config_json = Path(path or _default_path()).read_text(encoding="utf-8")
        _validate_tokenizer(json.loads(config_json))
        tokenizer = Tokenizer.from_str(config_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        token_bytes = _token_bytes_by_id(tokenizer)
        self.narrowest_id_type = np.min_scalar_type(len(token_bytes) - 1)
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._specials = [
            re.compile(re.escape(token.content.encode())) for token in added_tokens
        ]
        self._shared = spark.sparkContext.broadcast(
            {"tokenizer": tokenizer, "spellings": token_bytes, "known_words": {}}
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 text as token ids."""
        data, offsets = flatten(texts)
        boundaries = self.word_bounds(data, offsets)
        words = split_at_offsets(data, boundaries).dictionary_encode()
        ids_per_word = self._encode_distinct(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        return concat_parts(
            ids_per_word.take(words.indices), np.searchsorted(boundaries, offsets)
        )

    def spell(self, token_ids: pa.Array) -> pa.Array:
        """Decode each token id sequence to raw bytes."""
        data, offsets = flatten(token_ids)
        token_bytes = self._shared.value["spellings"].take(data.view(ID_TYPE))
        return concat_parts(token_bytes, offsets // ID_TYPE.itemsize)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each token id sequence to text, replacing invalid UTF-8 with U+FFFD."""
        texts = self.spell(token_ids)
        try:
            return texts.cast(pa.large_string())
        except pa.ArrowInvalid:
            sanitised = [text.decode(errors="replace") for text in texts.to_pylist()]
            return pa.array(sanitised, pa.large_string())

    def word_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return offsets at which the flattened texts can be split without changing their encoding."""
        is_boundary = _word_boundary_mask(data)
        for pattern in self._specials:
            for match in pattern.finditer(data.data):
                is_boundary[match.start() + 1 : match.end()] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def byte_sizes(self, ids: np.ndarray) -> np.ndarray:
        """Return the decoded length of each token in bytes."""
        return np.diff(flatten(self._shared.value["spellings"])[1]).take(ids)

    def _encode_distinct(self, words: list[bytes]) -> pa.Array:
        tokenizer = self._shared.value["tokenizer"]
        cache = self._shared.value["known_words"]
        encoded = list(map(cache.get, words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        if len(cache) + len(cache_misses) > _MAX_CACHED_WORDS:
            cache.clear()
        model = tokenizer.model
        for index in cache_misses:
            text = words[index].decode()
            if _PLAIN_WORD.fullmatch(text):
                # The pre-tokenizer would not split this word, so apply the BPE merges directly.
                byte_chars, _ = codecs.charmap_decode(
                    words[index], "strict", _BYTE_TO_UNICODE
                )
                ids = [token.id for token in model.tokenize(byte_chars)]
            else:
                ids = tokenizer.encode(text, add_special_tokens=False).ids
            encoded[index] = struct.pack(f"<{len(ids)}I", *ids)
            if len(words[index]) <= _MAX_CACHED_WORD_BYTES:
                cache[words[index]] = encoded[index]
        return pa.array(encoded, pa.large_binary())


def sanitise_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Apply ``select_texts`` and replace invalid UTF-8 with U+FFFD."""
    return select_texts(docs, id_col, text_col).withColumn(
        TEXT, F.make_valid_utf8(TEXT)
    )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets in UTF-8 text where the pre-tokenizer is guaranteed to split.

    It always splits between an ASCII letter and a following ASCII non-letter, and before a space or
    line feed that follows a non-whitespace character.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    space_offsets = np.flatnonzero(
        ((data == 0x20) | (data == 0x0A)) & ~is_boundary[:-1]
    )
    prev1, prev2, prev3 = (
        data.take(space_offsets - lag, mode="clip") for lag in (1, 2, 3)
    )
    # Non-ASCII whitespace is either two bytes starting with 0xC2, or three starting with 0xE1 to 0xE3.
    may_follow_space = (
        (prev1 <= 0x20) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    is_boundary[space_offsets[~may_follow_space]] = True
    return is_boundary


def _default_path() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a tokenizer file, or set TOKENIZER_DIR")
    return Path(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE)


def _validate_tokenizer(config: dict) -> None:
    """Reject tokenizers that break the assumptions of ``word_bounds``, to avoid producing incorrect ids."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    markers = model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    added_tokens = config.get("added_tokens", [])
    uses_context = any(
        token[option]
        for token in added_tokens
        for option in ("lstrip", "rstrip", "single_word")
    )
    requirements = {
        "a BPE model without dropout": model.get("type") == "BPE"
        and not model.get("dropout"),
        "no word markers": not markers,
        "no normalizer": not config.get("normalizer"),
        "the byte-level split pattern": splits_words,
        "no prefix space": not pre_tokenizer.get("add_prefix_space"),
        "only special tokens that ignore their surroundings": not uses_context,
        "no plain word as a special token": not any(
            _PLAIN_WORD.fullmatch(token["content"]) for token in added_tokens
        ),
    }
    if unmet := [name for name, met in requirements.items() if not met]:
        raise ValueError(f"The tokenizer must have {', '.join(unmet)}")


def _token_bytes_by_id(tokenizer: Tokenizer) -> pa.Array:
    """Return the raw bytes of every token, indexed by token id."""
    to_latin1 = {ord(char): byte for byte, char in enumerate(_BYTE_TO_UNICODE)}
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    token_bytes = {
        id_: token.translate(to_latin1).encode("latin-1")
        for token, id_ in vocabulary.items()
    }
    for id_, added_token in tokenizer.get_added_tokens_decoder().items():
        token_bytes[id_] = added_token.content.encode()
    return pa.array(
        [token_bytes.get(id_, b"") for id_ in range(max(token_bytes) + 1)],
        pa.large_binary(),
    )
