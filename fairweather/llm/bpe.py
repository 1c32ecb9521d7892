"""Linear-time byte-pair encoding (BPE) using dynamic programming over prefixes.

A token sequence is a valid encoding if and only if every token and every adjacent pair is the encoding of its own
text. Each prefix of a word therefore has exactly one possible last token: an automaton lists the tokens ending at that
position, and only one is compatible with the last token of the preceding prefix. Backtracking through these tokens
from the end of the word yields the same ids as applying the merges in order.
"""

import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache, partial
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col

from fairweather.llm.bpe_vocabulary import (
    Vocabulary,
    advance,
    byte_symbols,
    compatible,
    load_vocabulary,
    pre_tokenize,
)
from fairweather.llm.columns import text_or_empty
from fairweather.llm.frames import unique_column_name
from fairweather.llm.tasks import ArrayFunction, map_values

CACHE_SIZE = 2**16

# Words up to this length are encoded in a vectorized batch, one position at a time. Longer ones are too rare to benefit.
_SHORT_WORD_LENGTH = 64

# Second-to-last bytes in the UTF-8 encodings of non-ASCII whitespace characters.
_WHITESPACE_PENULTIMATE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return a tokenizer's path in ``directory`` (default: ``$TOKENIZER_DIR``). Only the driver needs access to it."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def encode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace ``token_ids`` with the encoding of ``text``, without truncating or adding special tokens.

    Special tokens that appear in the text are mapped to their ids. Null text is treated as empty and has no tokens.
    Rows are encoded independently and no other column is read. Empty input produces empty output.
    """
    return documents.withColumn(
        "token_ids",
        _apply_tokenizer(
            documents, tokenizer_path, text_or_empty(), _Encoder, "array<int>"
        ),
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace ``decoded_text``, keeping special tokens and skipping unknown or null ids.

    A null ``token_ids`` array decodes to an empty string.
    """
    token_ids = coalesce(col("token_ids").cast("array<int>"), array())
    return encoded_df.withColumn(
        "decoded_text",
        _apply_tokenizer(encoded_df, tokenizer_path, token_ids, _Decoder, "string"),
    )


def round_trip(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in one pass, keeping the ids in the Python worker between the two steps."""

    def build_round_trip(vocabulary: Vocabulary) -> ArrayFunction:
        encoder = _Encoder(vocabulary)
        decoder = _Decoder(vocabulary)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            token_ids = encoder(texts)
            return pa.StructArray.from_arrays(
                [token_ids, decoder(token_ids)], ["ids", "text"]
            )

        return encode_and_decode

    temp_col = unique_column_name(documents, "trip")
    result = _apply_tokenizer(
        documents,
        tokenizer_path,
        text_or_empty(),
        build_round_trip,
        "struct<ids: array<int>, text: string>",
    )
    output_columns = {
        "token_ids": col(temp_col)["ids"],
        "decoded_text": col(temp_col)["text"],
    }
    return (
        documents.withColumn(temp_col, result)
        .withColumns(output_columns)
        .drop(temp_col)
    )


def _apply_tokenizer(
    df: DataFrame,
    tokenizer_path: str,
    column: Column,
    factory: Callable[[Vocabulary], ArrayFunction],
    return_type: str,
) -> Column:
    """Apply the function built by ``factory`` to ``column``.

    The vocabulary is broadcast so that each worker loads it once. Its size depends only on the tokenizer file.
    """
    broadcast_vocabulary = df.sparkSession.sparkContext.broadcast(
        load_vocabulary(tokenizer_path)
    )
    return map_values(column, lambda: factory(broadcast_vocabulary.value), return_type)


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word boundaries, and return the chunks and the index of each text's first chunk.

    Splits occur where whitespace follows non-whitespace, and where a comma or period follows an ASCII letter.
    """
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    space_starts = np.flatnonzero(is_space[1:] > is_space[:-1]) + 1
    punctuation = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        space_starts[~np.isin(data[space_starts - 2], _WHITESPACE_PENULTIMATE_BYTES)]
    ] = True
    is_boundary[
        punctuation[np.isin(data[punctuation - 1], list(ascii_letters.encode()))]
    ] = True
    is_boundary[offsets - offsets[0]] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(boundaries, offsets - offsets[0])


def _encode_and_concat(
    pieces: pa.Array, offsets: Sequence[int], encode_batch: ArrayFunction
) -> pa.Array:
    """Encode each distinct piece once, then concatenate the ids of the pieces between consecutive offsets."""
    dict_encoded = pieces.dictionary_encode()
    ids = encode_batch(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(ids.offsets.to_numpy()[offsets], ids.values)


def _map_distinct_pairs(
    func: Callable[[int, int], int], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    pairs, inverse = np.unique(left.astype(np.int64) << 32 | right, return_inverse=True)
    results = map(func, (pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist())
    return np.fromiter(results, np.int32, len(pairs))[inverse]


class _Encoder:
    """Encodes an array of texts into an array of token id lists."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.advance = lru_cache(CACHE_SIZE)(partial(advance, vocabulary))
        self.compatible = lru_cache(CACHE_SIZE)(partial(compatible, vocabulary))
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self.around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        return _encode_and_concat(
            *_split_into_chunks(texts.cast(pa.string())), self._encode_chunks
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Pre-tokenize and encode chunks. Most are a single word of plain letters, and those are translated in bulk."""
        vocabulary = self.vocabulary
        is_plain = pc.match_substring_regex(chunks, self.vocabulary.plain_word)
        plain_chunks = chunks.filter(is_plain)
        lines = (
            pc.binary_join(
                pa.ListArray.from_arrays([0, len(plain_chunks)], plain_chunks), "\n"
            )[0].as_py()
            + "\n"
        )
        translated = pc.split_pattern(
            lines.translate(vocabulary.plain_spellings), "\n"
        ).values

        other_words = [
            self._words(chunk)
            for chunk in chunks.filter(pc.invert(is_plain)).to_pylist()
        ]
        plain_words = pa.ListArray.from_arrays(
            np.arange(len(plain_chunks) + 1), translated
        )
        original_order = np.argsort(
            np.argsort(is_plain.to_numpy(zero_copy_only=False), kind="stable")
        )
        words = pa.concat_arrays(
            [pa.array(other_words, plain_words.type), plain_words]
        ).take(original_order)
        return _encode_and_concat(
            words.values, words.offsets.to_numpy(), self._encode_words
        )

    def _words(self, chunk: str) -> list[str]:
        words = []
        special_symbols = self.vocabulary.special
        for part in self.around_special.split(chunk):
            words += (
                [special_symbols[part]]
                if part in special_symbols
                else pre_tokenize(self.vocabulary, part)
            )
        return words

    def _encode_words(self, words: pa.Array) -> pa.Array:
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[
            0
        ].as_py()
        symbols = np.frombuffer(joined.encode("utf-32-le"), np.int32)
        offsets = np.append(0, np.cumsum(pc.utf8_length(words)))
        starts, ends = offsets[:-1], offsets[1:]

        # Last token of the prefix ending at each symbol. Its length is the back-pointer to the preceding prefix.
        last_tokens = np.empty(len(symbols), np.int32)
        is_short = ends - starts <= _SHORT_WORD_LENGTH
        self._solve_together(symbols, starts[is_short], ends[is_short], last_tokens)
        for start, end in zip(starts[~is_short], ends[~is_short]):
            last_tokens[start:end] = self._solve_alone(symbols[start:end].tolist())

        is_emitted = np.zeros(len(symbols), bool)
        while len(ends):
            is_emitted[ends - 1] = True
            ends = ends - self.vocabulary.length[last_tokens[ends - 1]]
            starts, ends = starts[starts < ends], ends[starts < ends]
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(is_emitted))[offsets], last_tokens[is_emitted]
        )

    def _solve_alone(self, symbols: list[int]) -> list[int]:
        vocabulary = self.vocabulary
        state = 0
        last_tokens = []
        for symbol in symbols:
            state = self.advance(state, symbol)
            token = vocabulary.longest.item(state)
            while (length := vocabulary.length.item(token)) <= len(
                last_tokens
            ) and not self.compatible(last_tokens[-length], token):
                token = vocabulary.shorter.item(token)
            last_tokens.append(token)
        return last_tokens

    def _solve_together(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        last_tokens: np.ndarray,
    ) -> None:
        """Fill ``last_tokens`` in place with a vectorized ``_solve_alone``. Common prefixes are computed only once."""
        vocabulary = self.vocabulary
        positions = starts
        depth = 0
        prefix_ids = states = np.zeros(len(starts), np.int64)
        while len(positions):
            _, unique_idx, prefix_ids = np.unique(
                prefix_ids << 32 | symbols[positions],
                return_index=True,
                return_inverse=True,
            )
            states = _map_distinct_pairs(
                self.advance, states[unique_idx], symbols[positions[unique_idx]]
            )
            tokens = vocabulary.longest[states]
            pending = np.arange(len(unique_idx))
            while len(pending := pending[vocabulary.length[tokens[pending]] <= depth]):
                prev_tokens = last_tokens[
                    positions[unique_idx[pending]] - vocabulary.length[tokens[pending]]
                ]
                pending = pending[
                    _map_distinct_pairs(self.compatible, prev_tokens, tokens[pending])
                    == 0
                ]
                tokens[pending] = vocabulary.shorter[tokens[pending]]
            last_tokens[positions] = tokens[prefix_ids]
            has_next = positions + 1 < ends
            positions = positions[has_next] + 1
            ends = ends[has_next]
            prefix_ids = prefix_ids[has_next]
            depth = depth + 1
            states = states[prefix_ids]


class _Decoder:
    """Decodes an array of token id lists into texts. If the tokenizer has no decoder, tokens are joined with spaces."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.joins_bytes = vocabulary.joins_bytes
        self.pieces = pa.array(vocabulary.names, pa.string())
        if self.joins_bytes:
            byte_by_symbol = byte_symbols()

            def to_bytes(token: str) -> bytes:
                return (
                    bytes(map(byte_by_symbol.get, token))
                    if byte_by_symbol.keys() >= set(token)
                    else token.encode()
                )

            self.pieces = pa.array(
                [token and to_bytes(token) for token in vocabulary.names], pa.binary()
            )

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        pieces = self.pieces.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.pieces)))
        )
        offsets = id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
        if pieces.null_count:
            offsets = np.append(0, np.cumsum(pieces.is_valid()))[offsets]
            pieces = pieces.drop_null()
        pieces_per_text = pa.ListArray.from_arrays(offsets, pieces)
        if not self.joins_bytes:
            return pc.binary_join(pieces_per_text, " ")
        joined = pc.binary_join(pieces_per_text, b"").to_pylist()
        return pa.array([raw.decode(errors="replace") for raw in joined], pa.string())
