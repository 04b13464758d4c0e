"""BPE encoding and decoding with streaming transducers.

Later input can only change a word's tokens within a lookahead distance determined by the merge list (Berglund and
van der Merwe, *Formalizing BPE Tokenization*, 2023). The encoder merges within a window of twice that lookahead and
emits the finalized tokens, so it runs in linear time with constant-size state regardless of word length.
"""

import codecs
from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.batches import Batches, map_batches, split_text_batches
from farelake.llm.corpus import select_texts
from farelake.llm.vocabulary import Vocabulary, broadcast_vocabulary

MAX_CACHED_WORDS = 340_000
_MAX_CACHED_WORD_LENGTH = 64
_IDS_PER_STEP = 2**16
_NO_IDS = np.zeros(0, np.intc)


def required_lookahead(merges: Sequence[tuple[int, int, int]]) -> int:
    """Return the number of symbols that must follow a token before it is final.

    Merges are (left, right, merged) tuples in rank order. New input can affect the last token. That change propagates
    to the preceding token only through a merge of the two, and further back only through merges of later rank. The
    lookahead is the longest such chain. Raises ValueError if a merge uses a token produced by a later merge, because
    merges then apply out of rank order and the lookahead may be unbounded.
    """
    last_rank_by_token = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
    lengths: dict[int, int] = {}
    lookaheads: dict[int, int] = {}
    for rank, (left, right, merged) in enumerate(merges):
        if (
            max(last_rank_by_token.get(left, -1), last_rank_by_token.get(right, -1))
            >= rank
        ):
            raise ValueError(f"Merge {rank} uses a token that a later merge makes")
        lengths[merged] = lengths.get(left, 1) + lengths.get(right, 1)
        lookaheads[left] = max(
            lookaheads.get(left, 0), lookaheads.get(right, 0) + lengths.get(left, 1)
        )
        lookaheads[merged] = max(lookaheads.get(merged, 0), lookaheads[left])
    return max(lookaheads.values(), default=0)


class MergeTransducer:
    """Converts the symbols of one word to tokens, buffering at most `window` symbols at a time."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self.lookahead = required_lookahead(merges)
        self._rank = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._merged = [merged for _, _, merged in merges]
        self._length: dict[int, int] = {}
        for left, right, merged in merges:
            self._length[merged] = self._length.get(left, 1) + self._length.get(
                right, 1
            )
        self.window = 2 * self.lookahead + max(self._length.values(), default=1)

    def run(self, symbols: Iterable[int]) -> Iterator[int]:
        """Yield each token as soon as no further symbol can change it."""
        symbols = iter(symbols)
        buffer = list(islice(symbols, self.window))
        while len(buffer) == self.window:
            consumed = 0
            for token in self._merge(buffer.copy()):
                if consumed + self._length.get(token, 1) > self.window - self.lookahead:
                    break
                consumed += self._length.get(token, 1)
                yield token
            buffer = buffer[consumed:] + list(islice(symbols, consumed))
        yield from self._merge(buffer)

    def _merge(self, tokens: list[int]) -> list[int]:
        """Apply the lowest-ranked merge, leftmost first, until none applies."""
        get_rank = self._rank.get
        no_merge = len(self._merged)
        ranks = [get_rank(pair, no_merge) for pair in zip(tokens, tokens[1:])]
        while ranks and (min_rank := min(ranks)) != no_merge:
            index = ranks.index(min_rank)
            tokens[index] = merged = self._merged[min_rank]
            del tokens[index + 1], ranks[index]
            if index:
                ranks[index - 1] = get_rank((tokens[index - 1], merged), no_merge)
            if index < len(ranks):
                ranks[index] = get_rank((merged, tokens[index + 1]), no_merge)
        return tokens


class Encoder:
    """Encodes text as a stream of token ids, with a bounded cache for short words."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._transducer = MergeTransducer(vocabulary.merges)
        self._remembered: dict[str, bytes] = {}

    def encode(self, text: str) -> Iterator[np.ndarray]:
        """Yield the token ids for each chunk of the text. Special token strings map to their own ids."""
        get_cached = self._remembered.get
        for part in self._vocabulary.split(text):
            if isinstance(part, int):
                yield np.array([part], np.intc)
            else:
                yield np.frombuffer(
                    b"".join(
                        [get_cached(word) or self._encode_word(word) for word in part]
                    ),
                    np.intc,
                )

    def _encode_word(self, word: str) -> bytes:
        data, vocabulary = word.encode(), self._vocabulary
        symbols = chain(
            map(vocabulary.byte_ids.__getitem__, data[:-1]),
            [vocabulary.last_byte_ids[data[-1]]],
        )
        packed_ids = array("i", self._transducer.run(symbols)).tobytes()
        if len(self._remembered) >= MAX_CACHED_WORDS:
            self._remembered.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._remembered[word] = packed_ids
        return packed_ids


class Decoder:
    """Decodes a stream of token ids to text, buffering only the bytes of an incomplete character.

    By default it follows the vocabulary file: it restores the original bytes if the file specifies a byte-level
    decoder, and otherwise joins the raw token strings with spaces. With `readable` it always restores the bytes and
    inserts a space between words that have an end-of-word suffix. Unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """

    def __init__(self, vocabulary: Vocabulary, readable: bool = False):
        size = max(vocabulary.ids.values()) + 1
        outputs = [b""] * size
        self._is_spaced = [False] * size
        for token, token_id in vocabulary.ids.items():
            if readable and vocabulary.word_end:
                data = vocabulary.token_bytes(token.removesuffix(vocabulary.word_end))
                add_space = (
                    token.endswith(vocabulary.word_end)
                    or token in vocabulary.special_ids
                )
            elif readable or vocabulary.decodes_bytes:
                data = vocabulary.token_bytes(token)
                add_space = False
            else:
                data, add_space = token.encode(), True
            outputs[token_id], self._is_spaced[token_id] = (
                data + b" " * add_space,
                add_space,
            )
        self._outputs = pa.array(outputs, pa.binary())
        self._is_known = np.array([False, *map(bool, outputs), False])

    def decode(self, ids: np.ndarray, step: int = _IDS_PER_STEP) -> Iterator[str]:
        """Yield the decoded text incrementally, `step` ids at a time."""
        utf8_decoder = codecs.getincrementaldecoder("utf-8")("replace")
        pending_space = b""
        for start in range(0, len(ids), step):
            chunk = ids[start : start + step]
            if len(chunk := chunk[self._is_known.take(chunk + 1, mode="clip")]):
                outputs = self._outputs.take(chunk)
                data = (
                    pending_space
                    + outputs.buffers()[2][: outputs.total_values_length].to_pybytes()
                )
                pending_space = b" " * self._is_spaced[chunk[-1]]
                yield utf8_decoder.decode(data.removesuffix(pending_space))
        yield utf8_decoder.decode(b"", final=True)


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id` and `token_ids` for each row, using the vocabulary in the local JSON file `tokenizer_path`.

    Null and empty texts produce no tokens, and there is no truncation or padding. Rows are encoded independently,
    regardless of their ids. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def encode_partition(batches: Batches) -> Batches:
        return _encode_batches(batches, Vocabulary(vocab_broadcast.value))

    return map_batches(
        select_texts(docs), encode_partition, "doc_id long, token_ids array<int>"
    )


def decode(
    encoded_df: DataFrame, tokenizer_path: str, readable: bool = False
) -> DataFrame:
    """Decode `token_ids` with `Decoder` and return `doc_id` and `decoded_text`. Null decodes to an empty string."""
    vocab_broadcast = broadcast_vocabulary(encoded_df.sparkSession, tokenizer_path)

    def decode_partition(batches: Batches) -> Batches:
        return (
            batch.drop_columns("token_ids")
            for batch in _decode_batches(
                batches, Vocabulary(vocab_broadcast.value), readable
            )
        )

    token_ids_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("token_ids").cast("array<int>")
    )
    return map_batches(
        token_ids_df, decode_partition, "doc_id long, decoded_text string"
    )


def round_trip(
    docs: DataFrame, tokenizer_path: str, readable: bool = False
) -> DataFrame:
    """Encode and decode in one pass, returning `doc_id`, `token_ids` and `decoded_text` for each row."""
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def round_trip_partition(batches: Batches) -> Batches:
        vocabulary = Vocabulary(vocab_broadcast.value)
        return _decode_batches(
            _encode_batches(batches, vocabulary), vocabulary, readable
        )

    return map_batches(
        select_texts(docs),
        round_trip_partition,
        "doc_id long, token_ids array<int>, decoded_text string",
    )


def _encode_batches(batches: Batches, vocabulary: Vocabulary) -> Batches:
    encoder = Encoder(vocabulary)
    for batch in split_text_batches(batches):
        ids = [
            np.concatenate([_NO_IDS, *encoder.encode(text)])
            for text in batch["text"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "token_ids": pa.array(ids, pa.list_(pa.int32())),
            }
        )


def _decode_batches(
    batches: Batches, vocabulary: Vocabulary, readable: bool
) -> Batches:
    decoder = Decoder(vocabulary, readable)
    for batch in batches:
        id_lists = (
            ids.values.fill_null(-1).to_numpy() if ids.is_valid else _NO_IDS
            for ids in batch["token_ids"]
        )
        texts = ["".join(decoder.decode(ids)) for ids in id_lists]
        yield batch.append_column("decoded_text", pa.array(texts, pa.string()))
