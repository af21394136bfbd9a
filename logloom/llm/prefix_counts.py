"""The exact token count of every prefix of a text, by dynamic programming.

Cutting a text changes how its end is tokenized, so a prefix's count cannot be read off the whole
text's tokens, and it may even fall as the prefix grows. BPE has a property that gives all counts
in one pass: tokens are the encoding of their text exactly if every two neighbours are the encoding
of theirs. So of the tokens that end at a position, just one can follow the last token of the prefix
before it, and the count there is that prefix's plus one.

The counts are stored as ``token_steps``: one signed byte per character, the change that it makes.
Budget and truncation questions are answered from those bytes, without text or tokenizer.
"""

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, pairwise
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logloom.llm.text_blocks import (
    TextBlock,
    binary_array,
    flatten_bytes,
    map_blocks,
    struct_array,
)
from logloom.llm.tokenizing import (
    CHUNKED_BLOCK_BYTES,
    ChunkCache,
    WorkerCache,
    is_byte_level_bpe,
)

_PAIR_CACHE_SIZE = 1 << 18


def with_prefix_counts(
    docs: DataFrame, tokenizer_path: str, budget: int, text: str = "text"
) -> DataFrame:
    """Adds ``token_steps``, and what they say of the text's ``n_tokens`` and ``chars_in_budget``.

    The tokenizer must be a byte-level BPE; a special token's string counts as that token.
    ``chars_in_budget`` is the length of the longest prefix of at most ``budget`` tokens. Each row
    is handled alone and without a shuffle. A null text is empty, texts of any length are counted
    whole, and the three columns replace any of the same names.
    """
    counter = WorkerCache(docs.sparkSession, tokenizer_path, PrefixCounter)

    def describe(block: TextBlock) -> pa.Array:
        steps = counter.get().steps(block)
        answers = [
            (counts[-1], _longest_prefix_within_budget(counts, budget))
            for counts in _decode_prefix_counts(steps)
        ]
        totals, lengths = np.transpose(answers)
        return struct_array(token_steps=steps, n_tokens=totals, chars_in_budget=lengths)

    fields = "token_steps BINARY, n_tokens BIGINT, chars_in_budget BIGINT"
    described = map_blocks(text, describe, fields, CHUNKED_BLOCK_BYTES)
    names = ("token_steps", "n_tokens", "chars_in_budget")
    return docs.withColumns({name: described[name] for name in names})


def tokens_in_prefix(steps: Column, n_chars: Column) -> Column:
    """The token count of a text's first characters, or of all if it has fewer. Null stays null."""
    return _query_prefix_counts(
        steps, n_chars, lambda counts, length: counts[min(length, len(counts) - 1)]
    )


def chars_in_budget(steps: Column, budget: Column) -> Column:
    """The length of the longest prefix of at most ``budget`` tokens. Null stays null."""
    return _query_prefix_counts(steps, budget, _longest_prefix_within_budget)


def truncate_to_budget(text: Column, steps: Column, budget: Column) -> Column:
    """The longest prefix of a text that encodes to at most ``budget`` tokens."""
    return F.left(text, chars_in_budget(steps, budget))


class PrefixCounter:
    """Computes ``token_steps`` inside a task."""

    def __init__(self, definition: str):
        if not is_byte_level_bpe(definition):
            raise ValueError(
                "prefix counts need a byte-level BPE tokenizer without a normalizer"
            )
        tokenizer = Tokenizer.from_str(definition)
        self._model = tokenizer.model
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._tokens = ahocorasick.Automaton()
        for token in tokenizer.get_vocab(with_added_tokens=False):
            self._tokens.add_word(token, token)
        self._tokens.make_automaton()
        specials = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = map(re.escape, sorted(specials, key=len, reverse=True))
        self._specials = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._follows = lru_cache(_PAIR_CACHE_SIZE)(self._stays_apart)
        self._memory = ChunkCache(
            lambda chunks: pa.array(map(self._chunk_steps, chunks))
        )

    def steps(self, block: TextBlock) -> pa.Array:
        return binary_array(*self._memory(block))

    def _chunk_steps(self, chunk: str) -> bytes:
        """A special string is ordinary text up to its last character, which makes it one token."""
        *parts, rest = self._specials.split(chunk)
        counts = [0]
        for before, special in zip(parts[::2], parts[1::2]):
            self._extend(counts, before + special[:-1])
            counts.append(counts[-len(special)] + 1)
        self._extend(counts, rest)
        return array("b", map(sub, counts[1:], counts)).tobytes()

    def _extend(self, counts: list[int], text: str) -> None:
        """Appends the count after each character of ordinary text."""
        origin, base = len(counts) - 1, counts[-1]
        previous, previous_base = 0, base
        for piece, (start, end) in self._split(text):
            by_byte = self._piece_counts(piece, base)
            if len(piece) == end - start:
                counts += by_byte[1:]
            else:
                sizes = (len(character.encode()) for character in text[start:end])
                counts += [by_byte[at] for at in accumulate(sizes)]

            # Cut here, white space joins that before it, and a contraction such as 're falls apart.
            if text[start] == "'" or text[previous:start].isspace():
                for cut in range(start + 1, min(start + 2, end) + 1):
                    tail = self._split(text[previous:cut])
                    in_tail = sum(self._piece_counts(part, 0)[-1] for part, _ in tail)
                    counts[origin + cut] = previous_base + in_tail
            previous = start
            previous_base = base
            base = by_byte[-1]

    def _piece_counts(self, piece: str, base: int) -> list[int]:
        """``base`` plus the count of each prefix of a piece, which has one character per byte."""
        last = [""]
        counts = [base]
        follows = self._follows
        for at, token in self._tokens.iter(piece):
            if len(last) == at + 1 and follows(last[-len(token)], token):
                counts.append(counts[-len(token)] + 1)
                last.append(token)
        return counts

    def _stays_apart(self, before: str, token: str) -> bool:
        encoded = [found.value for found in self._model.tokenize(before + token)]
        return encoded == ([before, token] if before else [token])


def _decode_prefix_counts(steps: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the count of every prefix from the empty one on."""
    data, bounds = flatten_bytes(steps)
    for start, end in pairwise(bounds.tolist()):
        yield np.cumulative_sum(
            data[start:end].view(np.int8), dtype=np.int64, include_initial=True
        )


def _longest_prefix_within_budget(counts: np.ndarray, budget: int) -> int:
    return np.flatnonzero(counts <= max(budget, 0))[-1]


def _query_prefix_counts(
    steps: Column, number: Column, answer: Callable[[np.ndarray, int], int]
) -> Column:
    def per_text(stored: pa.Array, numbers: pa.Array) -> pa.Array:
        return pa.array(
            map(answer, _decode_prefix_counts(stored), numbers.to_pylist()), pa.int64()
        )

    answers = F.arrow_udf(per_text, "BIGINT")(steps, F.greatest(number, F.lit(0)))
    return F.when(steps.isNotNull() & number.isNotNull(), answers)
