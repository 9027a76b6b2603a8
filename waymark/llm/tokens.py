"""Tokenize documents and split them into chunks that fit a training sequence."""

import os
from collections.abc import Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer, models, pre_tokenizers

from waymark.llm.batches import (
    from_bytes,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
    to_bytes,
    use_small_batches,
)
from waymark.llm.text import text_or_empty

SEQUENCE_LENGTH = 2048
TOKEN_ID_DTYPE = np.dtype("<u4")
_MAX_REMEMBERED_BYTES = 12 << 20
_WORDS_PER_CALL = 256
# The UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_chunks(
    docs: DataFrame, vocabulary: str, max_length: int = SEQUENCE_LENGTH, eos_id: int = 0
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids`` (little-endian uint32).

    ``vocabulary`` is the path of a ``tokenizers`` file, needed only on the driver. ``eos_id`` is appended to each
    document, so a null or empty text yields only that id. Special token strings are encoded as ordinary text. For
    documents longer than ``max_length``, the first chunk holds the remainder and all later chunks are full.
    Duplicate rows each produce their own chunks. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    use_small_batches(docs.sparkSession)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(vocabulary).read_text(encoding="utf-8")
    )

    def tokenize(batches) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            ids, offsets = encoder.encode(batch["text"])
            yield _split_into_chunks(
                batch["doc_id"],
                np.insert(ids, offsets[1:], eos_id),
                np.diff(offsets) + 1,
                max_length,
            )

    texts_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts_df.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, token_ids binary"
    )


def _split_into_chunks(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    counts = -(-doc_lengths // max_length)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), counts)
    chunk_idx = concat_ranges(np.zeros_like(counts), counts)
    ends = doc_lengths[doc_idx] - (counts[doc_idx] - 1 - chunk_idx) * max_length
    chunk_lengths = np.minimum(ends, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": ends - chunk_lengths,
            "length": chunk_lengths,
            "token_ids": from_bytes(
                ids, lengths_to_offsets(chunk_lengths) * TOKEN_ID_DTYPE.itemsize
            ),
        }
    )


class Encoder:
    """Batch encoder with a word cache that makes byte-level tokenizers several times faster.

    A byte-level tokenizer never merges across a space that begins a word. Texts are therefore split at those spaces,
    each distinct word is tokenized once and cached, and each text's token ids are assembled from the cache.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        if self._by_word and isinstance(tokenizer.model, models.BPE):
            # Disable the BPE model's own cache: it never sees a word twice, and it would outlive the task.
            tokenizer.model._resize_cache(0)
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[[*vocabulary.values()]] = [*map(len, vocabulary)]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_word:
            encoded = [
                np.array(self._ids(text.as_py()), TOKEN_ID_DTYPE) for text in texts
            ]
            return np.concatenate(encoded), lengths_to_offsets(
                np.array([*map(len, encoded)])
            )
        data, text_offsets = to_bytes(texts)
        word_offsets = _word_offsets(data, text_offsets)
        words = from_bytes(data, word_offsets).dictionary_encode()
        cache_indices = self._look_up(words.dictionary)[words.indices.to_numpy()]
        token_counts = np.diff(self._id_offsets)[cache_indices]
        ids = self._known_ids[
            concat_ranges(self._id_offsets[cache_indices], token_counts)
        ]
        return (
            ids,
            lengths_to_offsets(token_counts)[
                np.searchsorted(word_offsets, text_offsets)
            ],
        )

    def _ids(self, text: str | tuple[str, ...]) -> list[int]:
        pretokenized = not isinstance(text, str)
        return self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=pretokenized, add_special_tokens=False
        )[0].ids

    def _forget(self) -> None:
        self._known = pa.array([], pa.binary())
        self._known_ids, self._id_offsets = np.empty(0, TOKEN_ID_DTYPE), np.zeros(
            1, np.int64
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, tokenizing and caching any misses."""
        if self._known.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        word_indices = pc.index_in(self._known, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._learn(words.take(misses))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        word_batches = batched(
            words.cast(pa.string()).to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        )
        ids = np.fromiter(
            chain.from_iterable(map(self._ids, word_batches)), TOKEN_ID_DTYPE
        )
        # Recover word boundaries by matching cumulative token byte lengths to each word's end offset.
        ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), to_bytes(words)[1][1:]
        )
        self._id_offsets = np.append(self._id_offsets, len(self._known_ids) + ends)
        self._known, self._known_ids = pa.concat_arrays(
            [self._known, words]
        ), np.append(self._known_ids, ids)


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces whose next byte cannot start a whitespace character."""
    is_word_start = np.arange(256) > ord(" ")
    is_word_start[[*_WHITESPACE_LEAD_BYTES]] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_word_start[data[1:]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
