"""Token counting with vectorised BPE merges.

The uncached words in a batch of texts are concatenated into one symbol array. Each step applies every word's
lowest-ranked merge at all matching positions. A word is removed from the array once no merge applies, and its number
of remaining symbols is its token count. Token lists are never materialised.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import count, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from farelake.llm.batches import Batches, map_batches, run_starts, split_text_batches
from farelake.llm.bpe import required_lookahead
from farelake.llm.corpus import select_texts
from farelake.llm.vocabulary import Vocabulary, broadcast_vocabulary

# Per-word token counts are cached across batches until the cached words exceed this many bytes.
MAX_CACHED_BYTES = 3 * 2**20


class ArrayMerger:
    """Applies a merge list, given as (left, right, merged) in rank order, to many sequences at once."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        # Validate the list: merging all occurrences of a pair at once is only correct if it has a bounded lookahead.
        required_lookahead(merges)
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)
        self._no_merge = len(merges)

    def surviving_symbols(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's length after merging. The sequences must be concatenated and non-empty."""
        symbols, symbol_counts, active_sequences = (
            symbols.astype(np.int64),
            lengths.copy(),
            np.arange(len(lengths)),
        )
        is_last = np.zeros(len(symbols), bool)
        is_last[np.cumsum(lengths) - 1] = True
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, is_last)
        while len(active_sequences):
            lengths = symbol_counts[active_sequences]
            starts = np.cumsum(lengths) - lengths
            min_ranks = np.minimum.reduceat(ranks, starts)
            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks != self._no_merge
            positions = _drop_overlaps(
                np.flatnonzero((ranks == target_ranks) & keep_mask)
            )

            symbols[positions] = self._merged[ranks[positions]]
            is_last[positions], keep_mask[positions + 1] = is_last[positions + 1], False
            is_changed = np.zeros(len(symbols), bool)
            is_changed[positions] = True
            symbol_counts[active_sequences] -= np.add.reduceat(
                is_changed, starts, dtype=np.int64
            )
            active_sequences = active_sequences[min_ranks != self._no_merge]

            remaining = np.flatnonzero(keep_mask)
            symbols, is_last, ranks, is_changed = (
                array[remaining] for array in (symbols, is_last, ranks, is_changed)
            )
            is_changed[:-1] |= is_changed[1:]
            changed_positions = np.flatnonzero(is_changed)
            ranks[changed_positions] = self._ranks_at(
                changed_positions, symbols, is_last
            )
        return symbol_counts

    def _ranks_at(
        self, positions: np.ndarray, symbols: np.ndarray, is_last: np.ndarray
    ) -> np.ndarray:
        """Return the rank of merging the symbol at each position with the next symbol in its sequence."""
        ranks = self._pairs.get_indexer(
            symbols[positions] << 32 | symbols.take(positions + 1, mode="clip")
        )
        return np.where((ranks < 0) | is_last[positions], self._no_merge, ranks)


class TokenCounter:
    """Counts tokens in batches of texts."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._merger = ArrayMerger(vocabulary.merges)
        self._forget()

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Return the number of tokens in each text. A special token's string counts as one token."""
        if self._known_bytes > MAX_CACHED_BYTES:
            self._forget()
        word_to_id = self._numbers
        counts = np.zeros(len(texts), np.int64)
        word_lists = []
        for index, text in enumerate(texts):
            for part in self._vocabulary.split(text):
                if isinstance(part, int):
                    counts[index] += 1
                else:
                    word_lists.append(
                        (
                            index,
                            np.fromiter(
                                map(word_to_id.__getitem__, part), np.int32, len(part)
                            ),
                        )
                    )
        new_words = [
            word.encode()
            for word in islice(
                reversed(word_to_id), len(word_to_id) - len(self._tokens)
            )
        ][::-1]
        self._tokens = np.concatenate([self._tokens, self._tokens_per_word(new_words)])
        self._known_bytes += sum(map(len, new_words))
        for index, word_ids in word_lists:
            counts[index] += self._tokens[word_ids].sum()
        return counts

    def _forget(self) -> None:
        self._numbers: dict[str, int] = defaultdict(count().__next__)
        self._tokens, self._known_bytes = np.zeros(0, np.int64), 0

    def _tokens_per_word(self, words: list[bytes]) -> np.ndarray:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        last_positions = np.cumsum(lengths) - 1
        symbols = np.array(self._vocabulary.byte_ids)[data]
        symbols[last_positions] = np.array(self._vocabulary.last_byte_ids)[
            data[last_positions]
        ]
        return self._merger.surviving_symbols(symbols, lengths)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each row, using the local JSON file `tokenizer`.

    No BOS or EOS token is added. Null and empty texts have zero bytes and tokens, and long texts are not truncated.
    Rows are counted independently, regardless of id. Other columns are ignored, and empty input gives empty output.
    """
    vocabulary_broadcast = broadcast_vocabulary(docs.sparkSession, tokenizer)

    def count_batch_tokens(batches: Batches) -> Batches:
        counter = TokenCounter(Vocabulary(vocabulary_broadcast.value))
        for chunk in split_text_batches(batches):
            n_bytes = pc.binary_length(chunk["text"]).cast(pa.int64())
            n_tokens = counter.count(chunk["text"].to_pylist())
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    return map_batches(
        select_texts(docs),
        count_batch_tokens,
        "doc_id long, n_bytes long, n_tokens long",
    )


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Drop overlapping merges (as in "aaaa") by keeping every other position in each run, starting from the left."""
    indices = np.arange(len(positions))
    starts = run_starts(positions - indices)
    return positions[
        (indices - np.repeat(starts, np.diff(starts, append=len(positions)))) % 2 == 0
    ]
