"""Encode texts as token IDs using the ``tokenizers`` library."""

from __future__ import annotations

import functools
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillgrid.errors import InvalidRunError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_MEMO_BYTES = 96 << 20
_BYTES_PER_CALL = 1 << 18


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Resolve ``name`` in ``directory``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise InvalidRunError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return Path(directory, name)


@dataclass(frozen=True)
class TokenizerConfig:
    """A tokenizer's JSON definition and its end-of-document token ID.

    Set ``by_word`` only if the tokenizer discards whitespace and encodes words independently. Each
    worker then encodes a word once and caches it, which gives the same IDs several times faster.
    """

    tokenizer_json: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, by_word: bool = False
    ) -> TokenizerConfig:
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)

    def id_type(self) -> str:
        """Return the little-endian dtype for token IDs: uint16 if all fit, otherwise uint32."""
        max_id = max(
            self.end_id, *Tokenizer.from_str(self.tokenizer_json).get_vocab().values()
        )
        return "<u2" if max_id < 1 << 16 else "<u4"

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 ``texts``, ending each with ``end_id``; return flat IDs and lengths."""
        ids, end_offsets = _get_cached_encoder(self.tokenizer_json).encode(
            texts, self.by_word
        )
        return (
            np.insert(ids, end_offsets, self.end_id),
            np.diff(end_offsets, prepend=0) + 1,
        )


class _Encoder:
    """A loaded tokenizer with a bounded word cache, reused across tasks."""

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()

    def encode(self, texts: pa.Array, by_word: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and each text's end offset."""
        if not by_word:
            ids = self._tokenize(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()[1:]
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.values.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[words.offsets.to_numpy()[1:]],
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token IDs of distinct words, tokenizing and caching any misses."""
        if self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._forget()
        # Hashing the few incoming words and probing with the cache is cheaper than the reverse.
        matches = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        ids = pa.concat_arrays([self._ids, self._tokenize(cache_misses)])
        self._words, self._ids = pa.concat_arrays([self._words, cache_misses]), ids
        return ids.take(cache_indices)

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        batch_size = max(len(texts) * _BYTES_PER_CALL // max(texts.nbytes, 1), 1)
        chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(texts), batch_size):
            batch = (
                texts.slice(start, batch_size).to_numpy(zero_copy_only=False).tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(chunks)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )


_get_cached_encoder = functools.lru_cache(maxsize=1)(_Encoder)
