"""Exact tokenization that caches the result for each distinct word.

Tokenizers that split on words never emit a token across certain boundaries, such as between a
letter and a following space or comma. Texts are split into *chunks* at these boundaries, and the
per-chunk results are concatenated. Most chunks are cache hits and cost a single lookup.
"""

import gc
import json
import os
import string
import sys
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from logloom.llm.text_blocks import (
    TextBlock,
    binary_array,
    sizes_to_bounds,
    flatten_bytes,
)

# The whole cache is scanned for every block, so use large blocks to amortize the cost.
CHUNKED_BLOCK_BYTES = 3 << 20

# Per-worker cache limit for chunks and results. Above it, the least frequently used half is evicted.
MEMORY_BYTES = 24 << 20

# The split pattern of lowercasing BPE tokenizers that mark word ends and drop whitespace.
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Punctuation that starts a new chunk when it follows an ASCII letter.
_PUNCTUATION = b".,;:!?#$%&*"

_CHUNKS_PER_CALL = 4096


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


class WorkerCache[T]:
    """An object built from a tokenizer file once per Python worker and reused across tasks.

    The file is only a few megabytes and is broadcast, so executors do not need a local copy.
    """

    def __init__(
        self, spark: SparkSession, tokenizer_path: str, build: Callable[[str], T]
    ):
        definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._shared = spark.sparkContext.broadcast({"definition": definition})
        self._build = build

    def get(self) -> T:
        cache = self._shared.value
        if "built" not in cache:
            # Free objects left by earlier jobs so they do not add to this job's memory usage.
            gc.collect()
            cache["built"] = self._build(cache["definition"])
        return cache["built"]


class ChunkCache:
    """Caches the output of ``compute`` per chunk and concatenates the results for each text."""

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], split_texts: bool = True
    ):
        self._compute, self._cut = compute, split_texts
        self._chunks = self._results = pa.array([], pa.binary())
        self._blocks_met = np.zeros(0, np.int32)
        self._space_tails = _space_tails()

    def __call__(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated result bytes of all texts and their per-text bounds."""
        chunk_bounds = (
            self._chunk_bounds(block) if self._cut else np.unique(block.bounds)
        )
        dict_encoded = binary_array(block.data, chunk_bounds).dictionary_encode()
        cache_indices = self._learn(dict_encoded.dictionary)
        data, bounds = flatten_bytes(
            self._results.take(cache_indices).take(dict_encoded.indices)
        )
        self._blocks_met[cache_indices] += 1
        self._forget()
        pa.default_memory_pool().release_unused()
        return data, bounds[np.searchsorted(chunk_bounds, block.bounds)]

    def _learn(self, distinct_chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each chunk, computing and caching any misses.

        The hash table is built from ``distinct_chunks`` only, not from the whole cache.
        """
        matches = pc.index_in(self._chunks, value_set=distinct_chunks)
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[matches.drop_null()] = pc.indices_nonzero(matches.is_valid())
        misses = distinct_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))

        texts = misses.view(pa.string())
        starts = range(0, len(misses), _CHUNKS_PER_CALL)
        computed = [
            self._compute(texts.slice(start, _CHUNKS_PER_CALL).to_pylist())
            for start in starts
        ]
        self._chunks = pa.concat_arrays([self._chunks, misses])
        self._results = pa.concat_arrays([self._results, *computed])
        self._blocks_met = np.pad(self._blocks_met, (0, len(misses)))
        return cache_indices

    def _forget(self) -> None:
        while self._chunks.nbytes + self._results.nbytes > MEMORY_BYTES:
            retained = np.argsort(-self._blocks_met, kind="stable")[
                : len(self._chunks) // 2
            ]
            self._chunks, self._results = self._chunks.take(
                retained
            ), self._results.take(retained)
            self._blocks_met = self._blocks_met[retained]

    def _chunk_bounds(self, block: TextBlock) -> np.ndarray:
        is_boundary = np.zeros(len(block.data) + 1, bool)
        is_boundary[1:-1] = (
            block.mask(string.ascii_letters.encode())[:-1]
            & block.mask(_PUNCTUATION)[1:]
        )
        space_indices = np.flatnonzero(block.mask(b" \n"))
        previous_two_bytes = np.ndarray(
            len(is_boundary), ">u2", b"  " + block.data, strides=(1,)
        )
        is_boundary[space_indices] = ~self._space_tails[
            previous_two_bytes[space_indices]
        ]
        is_boundary[block.bounds] = True
        return np.flatnonzero(is_boundary)


class Encoder:
    """Encodes texts as token ids using a ``tokenizers`` definition, without adding special tokens.

    Texts are encoded whole unless the tokenizer is known to split on word boundaries.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = ChunkCache(self._encode_chunks, splits_at_words(definition))
        self.vocabulary_size = self._tokenizer.get_vocab_size()

    def encode(self, block: TextBlock, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and bounds of all texts, with ``end_id`` appended to each text."""
        data, byte_bounds = self._memory(block)
        bounds = byte_bounds // 4
        return np.insert(data.view("<u4"), bounds[1:], end_id), bounds + np.arange(
            len(bounds)
        )

    def _encode_chunks(self, chunks: list[str]) -> pa.Array:
        encoded = self._tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(chunks)
        )
        return binary_array(np.array(encoded.ids, "<u4"), 4 * sizes_to_bounds(counts))


def splits_at_words(definition: str) -> bool:
    """Return whether a tokenizer is known to encode each chunk independently."""
    config = json.loads(definition)
    return _has_simple_added_tokens(config) and (
        _is_byte_level(config) or _has_end_of_word_suffix(config)
    )


def is_byte_level_bpe(definition: str) -> bool:
    """Return whether a tokenizer is plain BPE with standard byte-level splits and no normalizer."""
    config = json.loads(definition)
    options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    is_plain_bpe = config["model"].get("type") == "BPE" and not any(
        map(config["model"].get, options)
    )
    return is_plain_bpe and _has_simple_added_tokens(config) and _is_byte_level(config)


def _is_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )


def _has_end_of_word_suffix(config: dict) -> bool:
    match config["normalizer"], config["pre_tokenizer"]:
        case (
            {
                "normalizers": [
                    first,
                    {"pattern": {"Regex": r"\s+"}, "content": " "},
                    last,
                ]
            },
            {"pretokenizers": [{"behavior": "Removed", "invert": True} as split, _]},
        ):
            is_nfc_lowercase = (first["type"], last["type"]) == ("NFC", "Lowercase")
            return is_nfc_lowercase and split["pattern"] == {"Regex": WORD_END_PATTERN}
    return False


def _has_simple_added_tokens(config: dict) -> bool:
    """Return True if no added token can span a chunk boundary or depends on its context."""
    return not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"].encode()) & set(_PUNCTUATION + b" \n")
        for token in config["added_tokens"]
    )


def _space_tails() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a Unicode whitespace character."""
    is_space_suffix = np.zeros((256, 256), bool)
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    for space in characters[np.strings.isspace(characters)]:
        *leading_bytes, last_byte = space.encode()
        is_space_suffix[
            leading_bytes[-1] if leading_bytes else slice(None), last_byte
        ] = True
    return is_space_suffix.ravel()
