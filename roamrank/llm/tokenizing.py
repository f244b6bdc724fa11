"""Apply a pretrained tokenizer once per distinct pre-token.

A pre-token is a substring that the tokenizer never merges with its neighbours, typically a word
with its leading whitespace, or a punctuation mark. A text's token IDs are the concatenated IDs of
its pre-tokens. Texts are split only at guaranteed boundaries and encoded by the ``tokenizers``
library itself, so the IDs match the library's output exactly.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import string
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from roamrank.llm.ragged import RaggedArray

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
# Per-task token ID cache limits: maximum number of pre-tokens, and maximum bytes per pre-token.
REMEMBERED = 500_000
MAX_CACHED_LENGTH = 40
WORDS_PER_MERGE = 32
TEXTS_PER_CALL = 200

# Characters besides ASCII whitespace that some regex engines treat as whitespace.
EXTRA_WHITESPACE_CHARS = (
    "\x1c\x1d\x1e\x1f\x85\xa0\u1680\u180e\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u200b\u2028\u2029\u202f\u205f\u3000\ufeff"
)
_PLAIN_WORD_PATTERN = " ?[A-Za-zÀ-ÖØ-öø-ſА-я]+"
_SEPARATOR_BYTE = 0xFF
# Byte-level vocabularies map each printable byte to its Latin-1 character, and each non-printable
# byte to the next unused code point starting at 256.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def resolve_tokenizer_path(path: str = "") -> str:
    """Return ``path``, falling back to the default tokenizer file in ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)


@dataclass(frozen=True)
class PreTokens:
    """Dictionary-encoded pre-tokens. Each row of ``texts`` holds indices into ``distinct``."""

    distinct: pa.Array
    texts: RaggedArray


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and a lookup table of byte pairs that are safe to split."""

    definition: Broadcast
    cuts: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str = "") -> Vocabulary:
        """Load and broadcast a byte-level ``tokenizers`` file. Only the driver needs the file."""
        definition = Path(resolve_tokenizer_path(path)).read_text("utf-8")
        split_table = _build_safe_split_table(json.loads(definition))
        return cls(spark.sparkContext.broadcast(definition), split_table)

    def split(self, texts: pa.Array) -> PreTokens:
        text_bytes = RaggedArray.from_bytes(texts)
        data = text_bytes.values
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        # Do not split a whitespace run after non-ASCII whitespace, detected by its last two bytes.
        # False positives are harmless: other characters with the same suffix only skip a split.
        positions = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
        suffixes = [
            int.from_bytes(char.encode()[-2:], "big") for char in EXTRA_WHITESPACE_CHARS
        ]
        is_boundary[positions + 1] = ~np.isin(
            data[positions - 1].astype(np.uint16) << 8 | data[positions], suffixes
        )
        is_boundary[text_bytes.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = (
            RaggedArray(data, boundaries)
            .to_bytes()
            .view(pa.string())
            .dictionary_encode()
        )
        indices = RaggedArray(
            encoded.indices.to_numpy(), np.searchsorted(boundaries, text_bytes.offsets)
        )
        return PreTokens(encoded.dictionary, indices)

    def text_encoder(self) -> Callable[[pa.Array], RaggedArray]:
        """Return a function that encodes each text as uint32 token IDs. Create one per task.

        The function caches the first pre-tokens it sees, which tend to include the common ones.
        """
        encoder = SubwordEncoder(self.definition.value)
        cache = pa.table(
            {"text": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )

        def encode(texts: pa.Array) -> RaggedArray:
            nonlocal cache
            pre_tokens = self.split(texts)
            lookup_indices = pc.index_in(cache["text"], pre_tokens.distinct)
            hit_indices = lookup_indices.drop_null().to_numpy()
            miss_indices = np.delete(np.arange(len(pre_tokens.distinct)), hit_indices)
            uncached = pre_tokens.distinct.take(miss_indices)
            uncached = pa.table(
                {"text": uncached, "ids": encoder.encode(uncached).to_bytes()}
            )
            subword_ids = pa.concat_tables(
                [cache.filter(lookup_indices.is_valid()), uncached]
            )["ids"]
            cacheable = uncached.filter(
                pc.less_equal(pc.binary_length(uncached["text"]), MAX_CACHED_LENGTH)
            )
            cache = pa.concat_tables([cache, cacheable])[:REMEMBERED]

            rows = np.argsort(np.concatenate([hit_indices, miss_indices]))[
                pre_tokens.texts.values
            ]
            ids = RaggedArray.from_bytes(
                subword_ids.combine_chunks().take(rows), np.uint32
            )
            return RaggedArray(ids.values, ids.offsets[pre_tokens.texts.offsets])

        return encode


class SubwordEncoder:
    """A wrapper around the ``tokenizers`` library, instantiated inside a Spark task."""

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._merger = Tokenizer(self._tokenizer.model)
        self._divider = self._tokenizer.token_to_id(_BYTE_TO_UNICODE[_SEPARATOR_BYTE])

    def encode(self, pre_tokens: pa.Array) -> RaggedArray:
        """Encode each pre-token as uint32 token IDs."""
        is_plain = np.asarray(
            pc.match_substring_regex(pre_tokens, f"^{_PLAIN_WORD_PATTERN}$")
        )
        word_ids = self._encode_words(pre_tokens.filter(is_plain))
        other_ids = _encode_texts(
            self._tokenizer, pre_tokens.filter(~is_plain).to_pylist()
        )
        all_ids = pa.concat_arrays([other_ids.to_bytes(), word_ids.to_bytes()])
        inverse_indices = np.argsort(np.argsort(is_plain, kind="stable"))
        return RaggedArray.from_bytes(all_ids.take(inverse_indices), np.uint32)

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        """Encode plain words without pre-tokenization, which dominates the library's runtime.

        Words go directly to the BPE model in batches, separated by a byte that never occurs in UTF-8.
        """
        word_bytes = RaggedArray.from_bytes(words)
        delimited = np.insert(
            word_bytes.values, word_bytes.offsets[1:], _SEPARATOR_BYTE
        )
        mapped_text, _ = codecs.charmap_decode(delimited, None, _BYTE_TO_UNICODE)
        batch_starts = (word_bytes.starts + np.arange(len(word_bytes)))[
            ::WORDS_PER_MERGE
        ].tolist()
        ids = _encode_texts(
            self._merger, [mapped_text[a:b] for a, b in pairwise([*batch_starts, None])]
        ).values
        separator_indices = np.flatnonzero(ids == self._divider)
        return RaggedArray.of(
            np.delete(ids, separator_indices),
            np.diff(separator_indices, prepend=-1) - 1,
        )


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> RaggedArray:
    ids, lengths = array("I"), []
    for start in range(0, len(texts), TEXTS_PER_CALL):
        batch = texts[start : start + TEXTS_PER_CALL]
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
            ids.fromlist(encoding.ids)
            lengths.append(len(encoding))
    return RaggedArray.of(np.array(ids, np.uint32), np.array(lengths, np.int64))


def _build_safe_split_table(definition: dict) -> np.ndarray:
    """Build a lookup table marking the byte pairs that the byte-level regex always splits.

    Splits occur before whitespace, and between a letter or digit and an ASCII punctuation mark.
    """
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    model = definition["model"]
    if (
        definition.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(
            re.fullmatch(_PLAIN_WORD_PATTERN, token["content"] + "a")
            for token in added_tokens
        )
        or model.get("type") != "BPE"
        or any(
            map(
                model.get,
                ("ignore_merges", "end_of_word_suffix", "continuing_subword_prefix"),
            )
        )
        or _BYTE_TO_UNICODE[_SEPARATOR_BYTE] not in model["vocab"]
    ):
        raise ValueError(
            "only plain byte-level BPE that leaves the text unchanged is supported"
        )

    def to_ascii_mask(characters: str) -> np.ndarray:
        return np.isin(np.arange(256), [ord(c) for c in characters if c.isascii()])

    split_table = np.outer(
        ~to_ascii_mask(string.whitespace + EXTRA_WHITESPACE_CHARS),
        to_ascii_mask(string.whitespace),
    )
    split_table |= np.outer(
        to_ascii_mask(string.ascii_letters + string.digits),
        to_ascii_mask(string.punctuation),
    )
    for token in added_tokens:
        token_bytes = list(token["content"].encode())
        split_table[token_bytes[:-1], token_bytes[1:]] = False
    return split_table.ravel()
