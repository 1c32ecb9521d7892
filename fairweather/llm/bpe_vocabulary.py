"""BPE vocabulary loading and lookup tables for prefix-based encoding.

The encoder needs an automaton that lists the tokens ending at each symbol of a word, and a check for whether two tokens
can be adjacent. Vocabularies are loaded from a ``tokenizers`` JSON file. That library also handles normalization and
pre-tokenization, because the file's rules depend on its Unicode tables. It is not used to apply merges.
"""

import json
import re
from collections.abc import Mapping
from pathlib import Path
from types import SimpleNamespace

import numpy as np
from tokenizers import Tokenizer

# A plain namespace, because executors without this package cannot deserialize its classes from a broadcast.
Vocabulary = SimpleNamespace

# Reserved symbols outside the byte alphabet: the end-of-word suffix, and the start of the special token range.
_WORD_END = "\0"
_FIRST_SPECIAL_SYMBOL = 0x200

_LATIN_GREEK_CYRILLIC = range(0x530)

# Bytes that a byte-level vocabulary maps to their own code point. The rest are mapped in order from U+0100.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def load_vocabulary(path: str) -> Vocabulary:
    """Load a byte-level BPE tokenizer file and build the encoding and decoding tables."""
    raw_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(raw_json)
    tokenizer = Tokenizer.from_str(raw_json)
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    names_by_id = {
        token_id: name
        for name, token_id in (config["model"]["vocab"] | special_ids).items()
    }
    vocabulary = Vocabulary(
        normalizer=tokenizer.normalizer,
        pre_tokenizer=tokenizer.pre_tokenizer,
        names=[names_by_id.get(token_id) for token_id in range(max(names_by_id) + 1)],
        word_end=_WORD_END if config["model"].get("end_of_word_suffix") else "",
        special={
            name: chr(symbol)
            for symbol, name in enumerate(special_ids, _FIRST_SPECIAL_SYMBOL)
        },
        joins_bytes=config["decoder"] is not None,
    )
    _validate_tokenizer_config(config, vocabulary)
    _add_plain_word_fast_path(vocabulary)
    token_texts = _add_merges(vocabulary, config["model"])
    _add_suffix_automaton(
        vocabulary,
        token_texts
        | {special_ids[name]: symbol for name, symbol in vocabulary.special.items()},
    )
    return vocabulary


def byte_symbols() -> dict[str, int]:
    non_printable = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    return {chr(byte): byte for byte in _VISIBLE_BYTES} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }


def pre_tokenize(vocabulary: Vocabulary, text: str) -> list[str]:
    """Normalize text that contains no special tokens and split it into words of byte-level symbols."""
    if vocabulary.normalizer is not None:
        text = vocabulary.normalizer.normalize_str(text)
    return [
        word + vocabulary.word_end
        for word, _ in vocabulary.pre_tokenizer.pre_tokenize_str(text)
    ]


def advance(vocabulary: Vocabulary, state: int, symbol: int) -> int:
    """Return the next automaton state, which represents the longest input suffix that is a prefix of some token."""
    return _longest_suffix(
        vocabulary.states, vocabulary.state_texts[state] + chr(symbol)
    )


def compatible(vocabulary: Vocabulary, left: int, right: int) -> bool:
    """Return whether the concatenated text of two tokens encodes back to the same two tokens.

    Their merges are undone from latest to earliest. At no step may the two pieces at the boundary have a merge that
    takes priority over the one just undone. Ties in rank go to the leftmost merge.
    """
    ranks = vocabulary.ranks
    origins = vocabulary.origins
    rank_limit = float("inf")
    while ranks.get((left, right), rank_limit) >= rank_limit:
        (left_rank, _, left_tail), (right_rank, right_head, _) = (
            origins[left],
            origins[right],
        )
        if left_rank > right_rank:
            rank_limit, left = left_rank, left_tail
        elif right_rank >= 0:
            rank_limit, right = right_rank + 1, right_head
        else:
            return True
    return False


def _validate_tokenizer_config(config: dict, vocabulary: Vocabulary) -> None:
    model = config["model"]
    sample_chunks = ["It's", "  ok", ",a", ".", "\n\n 12", " \t é!", " "]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
        or any(
            name.isalpha() or re.search(r"[\s,.]", name) for name in vocabulary.special
        )
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        or (vocabulary.joins_bytes and config["decoder"]["type"] != "ByteLevel")
        or pre_tokenize(vocabulary, "".join(sample_chunks))
        != [word for chunk in sample_chunks for word in pre_tokenize(vocabulary, chunk)]
    ):
        raise ValueError(
            "Only plain byte-level BPE whose words end before white space is supported."
        )


def _add_plain_word_fast_path(vocabulary: Vocabulary) -> None:
    """Add a regex for single words whose letters pre-tokenize independently, and a table to translate lines of them."""
    word_end = vocabulary.word_end
    translations = {
        " ": pre_tokenize(vocabulary, " a")[0].removesuffix(f"a{word_end}"),
        "\n": f"{word_end}\n",
    }
    for letter in filter(str.isalpha, map(chr, _LATIN_GREEK_CYRILLIC)):
        symbols = pre_tokenize(vocabulary, letter)[0].removesuffix(word_end)
        if pre_tokenize(vocabulary, f" a{letter}a") == [
            f"{translations[' ']}a{symbols}a{word_end}"
        ]:
            translations[letter] = symbols
    vocabulary.plain_word = f"^ ?[{''.join(filter(str.isalpha, translations))}]+$"
    vocabulary.plain_spellings = str.maketrans(translations)


def _add_merges(vocabulary: Vocabulary, model: dict) -> dict[int, str]:
    """Add the ``ranks`` of all reachable merges, and return the symbol string of each reachable token by id.

    Also adds ``origins``, which holds each token's merge rank and its two parts. Single bytes have rank -1.
    """
    ids = model["vocab"]
    suffix = model["end_of_word_suffix"] or ""
    token_texts = {ids[symbol]: symbol for symbol in byte_symbols()}
    token_texts |= {
        ids[symbol + suffix]: symbol + vocabulary.word_end for symbol in byte_symbols()
    }
    vocabulary.origins, vocabulary.ranks = [(-1, -1, -1)] * len(vocabulary.names), {}
    forward_refs = set()
    for rank, merge in enumerate(model["merges"]):
        first, second = merge.split(" ") if isinstance(merge, str) else merge
        left, right, token = ids[first], ids[second], ids[first + second]
        if left not in token_texts or right not in token_texts:
            forward_refs.update(
                part for part in (left, right) if part not in token_texts
            )
        elif compatible(vocabulary, left, right):
            if token in forward_refs:
                raise ValueError(
                    f"The merges use {first + second!r} before they make it."
                )
            vocabulary.ranks[left, right], vocabulary.origins[token] = rank, (
                rank,
                left,
                right,
            )
            token_texts[token] = token_texts[left] + token_texts[right]
    return token_texts


def _add_suffix_automaton(vocabulary: Vocabulary, token_texts: dict[int, str]) -> None:
    """Add the ``longest`` token ending at each state, and each token's ``length`` and next ``shorter`` suffix token."""
    ids_by_text = {text: token for token, text in token_texts.items()} | {"": -1}
    texts_by_id = [token_texts.get(token, "") for token in range(len(vocabulary.names))]
    vocabulary.state_texts = sorted(
        {text[:end] for text in ids_by_text for end in range(len(text) + 1)}
    )
    vocabulary.states = {
        text: state for state, text in enumerate(vocabulary.state_texts)
    }
    vocabulary.longest = np.array(
        [_longest_suffix(ids_by_text, text) for text in vocabulary.state_texts],
        np.int32,
    )
    vocabulary.shorter = np.array(
        [_longest_suffix(ids_by_text, text[1:]) for text in texts_by_id], np.int32
    )
    vocabulary.length = np.array([len(text) for text in texts_by_id], np.int32)


def _longest_suffix(lookup: Mapping[str, int], text: str) -> int:
    while text not in lookup:
        text = text[1:]
    return lookup[text]
