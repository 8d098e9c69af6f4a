"""Encode texts as serialized token ids using a `tokenizers` definition."""

import json
import os
import re
import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from footfall.llm.tasks import kept_for_step
from footfall.llm.words import lengths_to_offsets

# Together these limits keep a worker's word cache under about 100 MB.
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 32

_SPACE_PREFIXED_WORD = re.compile(r" [^\s\u180e]+")
_RUN_WORDS = 64

_SPACE, _LINE_FEED = 0x20, 0x0A
# Lead bytes of UTF-8 characters that cannot be whitespace.
_NON_WHITESPACE = np.array(
    [byte > _SPACE and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_PUNCTUATION = np.array([chr(byte) in string.punctuation for byte in range(256)])
_ALPHANUMERIC = np.array(
    [chr(byte) in string.ascii_letters + string.digits for byte in range(256)]
)
# Every character with this lead byte is a Latin letter, except the multiplication and division signs.
_LATIN_LEAD, _LATIN_SIGNS = 0xC3, (0x97, 0xB7)


class Encoder:
    """Tokenizer wrapper that adds no special tokens and treats their strings in the input as ordinary text.

    A byte-level tokenizer never merges across word boundaries, so each distinct word is encoded once and
    cached. This produces the same ids several times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.id_limit = max(vocabulary.values()) + 1
        # A byte-level vocabulary represents each byte as one character.
        self.token_bytes = np.zeros(self.id_limit, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.id_type = np.dtype("<u2" if self.id_limit <= 2**16 else "<u4")
        self.by_word = _preserves_word_boundaries(json.loads(definition))
        self.remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids, serialized as little-endian integers of `id_type`."""
        if not self.by_word:
            return self._encode_each(texts.to_pylist())
        words, text_offsets = _pretokenize(texts)
        dict_array = words.dictionary_encode()
        ids = pa.array(
            self._recall(dict_array.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        _, offsets, data = ids.take(dict_array.indices).buffers()
        boundaries = np.frombuffer(offsets, np.int64, len(words) + 1)[
            text_offsets
        ].tolist()
        return [data[start:end].to_pybytes() for start, end in pairwise(boundaries)]

    def _recall(self, words: np.ndarray) -> list[bytes]:
        encoded = list(map(self.remembered.get, words))
        misses = [i for i, ids in enumerate(encoded) if ids is None]
        if len(self.remembered) + len(misses) > _MAX_CACHED_WORDS:
            self.remembered = {
                word: ids for word, ids in zip(words, encoded) if ids is not None
            }
        prefixed = [i for i in misses if _SPACE_PREFIXED_WORD.fullmatch(words[i])]
        for indices, encode in (
            (prefixed, self._encode_spaced),
            (sorted({*misses} - {*prefixed}), self._encode_each),
        ):
            uncached_words = words[indices].tolist()
            for i, word, ids in zip(indices, uncached_words, encode(uncached_words)):
                encoded[i] = ids
                if len(word) <= _MAX_CACHED_WORD_LENGTH:
                    self.remembered[word] = ids
        return encoded

    def _encode_spaced(self, words: list[str]) -> list[bytes]:
        """Encode space-prefixed words in concatenated runs, then split the ids per word by byte offset."""
        runs = [
            "".join(words[start : start + _RUN_WORDS])
            for start in range(0, len(words), _RUN_WORDS)
        ]
        ids = b"".join(self._encode_each(runs))
        byte_offsets = lengths_to_offsets(
            self.token_bytes[np.frombuffer(ids, self.id_type)]
        )
        boundaries = (
            np.searchsorted(
                byte_offsets, lengths_to_offsets([len(word.encode()) for word in words])
            )
            * self.id_type.itemsize
        )
        return [ids[start:end] for start, end in pairwise(boundaries.tolist())]

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        return [
            np.array(encoding.ids, self.id_type).tobytes()
            for start in range(0, len(texts), 1024)
            for encoding in self.tokenizer.encode_batch_fast(
                texts[start : start + 1024], add_special_tokens=False
            )
        ]


def get_shared_encoder(definition: str) -> Encoder:
    """Return the encoder a worker reuses across a step's tasks. It is freed when the worker starts other work."""
    return kept_for_step(Encoder, definition)


def _preserves_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and "merges" in model
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
        and all(token["special"] for token in definition.get("added_tokens", ()))
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts only where the byte-level regex would, and return the pieces and each text's offset into them.

    The regex always splits before the last whitespace character preceding a word. A space is attached to the word,
    while a line feed becomes its own piece. It also splits punctuation from a preceding letter or digit.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8
    )
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    whitespace_idx = np.flatnonzero((data[:-1] == _SPACE) | (data[:-1] == _LINE_FEED))
    whitespace_idx = whitespace_idx[
        _NON_WHITESPACE[data[whitespace_idx + 1]] & ~is_boundary[whitespace_idx + 1]
    ]
    is_boundary[whitespace_idx] = True
    is_boundary[whitespace_idx[data[whitespace_idx] == _LINE_FEED] + 1] = True
    punctuation_idx = np.flatnonzero(_PUNCTUATION[data[2:]]) + 2
    after_accent = (data[punctuation_idx - 2] == _LATIN_LEAD) & ~np.isin(
        data[punctuation_idx - 1], _LATIN_SIGNS
    )
    is_boundary[
        punctuation_idx[_ALPHANUMERIC[data[punctuation_idx - 1]] | after_accent]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)
