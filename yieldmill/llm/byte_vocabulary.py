"""A byte-level BPE vocabulary with the token-pair check and suffix matching needed for left-to-right encoding."""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from functools import cached_property

import numpy as np

from yieldmill.llm.arrays import RaggedArray

# Bytes that map to their own code point in a vocabulary file. The rest map, in order, to code points from 256 up.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_MAX_CACHE_SIZE = 1 << 19


class MemoCache(dict):
    """A memoization cache with the lookup speed of a plain dict. All entries are evicted when it is full."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key):
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        self[key] = result = self._function(key)
        return result


class ByteVocabulary:
    """Tokens and merge rules parsed from a `tokenizers` JSON file.

    `spellings` holds the bytes of each token id. `added` maps added tokens (strings that always encode as one token,
    such as an end-of-text marker) to their ids. Files with options that would change the ids are rejected.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        _validate_byte_level_config(config)
        non_printable = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
        byte_decoder = dict(enumerate(non_printable, 256))
        vocab = config["model"]["vocab"]
        id_to_bytes = {
            token_id: text.translate(byte_decoder).encode("latin-1")
            for text, token_id in vocab.items()
        }
        self.added = {
            entry["content"].encode(): entry["id"] for entry in config["added_tokens"]
        }

        # Index only the tokens the encoder can emit, each with the rank and token pair of the merge that produces it.
        self._ids = {
            text: token_id for token_id, text in id_to_bytes.items() if len(text) == 1
        }
        self._origins = dict.fromkeys(self._ids.values(), (-1, None, None))
        self._ranks: dict[tuple[int, int], int] = {}
        if len(self._ids) < 256:
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        defined_ids = set(self._origins)
        for rank, merge in enumerate(config["model"]["merges"]):
            pair = merge.split(" ") if isinstance(merge, str) else merge
            left, right, token_id = (vocab[text] for text in (*pair, "".join(pair)))
            if not {left, right} <= defined_ids:
                raise ValueError(
                    f"Merge {rank} comes before those that make its halves"
                )
            defined_ids.add(token_id)
            if (
                left in self._origins
                and right in self._origins
                and self.stay_apart(left, right)
            ):
                self._ranks[left, right], self._origins[token_id] = rank, (
                    rank,
                    left,
                    right,
                )
                self._ids[id_to_bytes[token_id]] = token_id

        id_to_bytes |= {token_id: text for text, token_id in self.added.items()}
        tokens = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]
        self.spellings = RaggedArray.of_lengths(
            np.frombuffer(b"".join(tokens), np.uint8), np.array(list(map(len, tokens)))
        )

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to the same two tokens.

        Undoes their merges in reverse order to check whether a merge across the token boundary would apply first.
        Rank ties go to the leftmost merge.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False

    def advance(self, state_and_byte: int) -> tuple[int, tuple[tuple[int, int], ...]]:
        """Consume one byte and return the next state and the `(id, length)` of each token ending there, longest first.

        A state represents the longest suffix of the input that is a prefix of some token. The initial state is 0, and
        states are multiples of 256 so that the next byte can be packed into the low bits.
        """
        prefixes, states = self._beginnings
        text = prefixes[state_and_byte >> 8] + bytes([state_and_byte & 255])
        while text not in states:
            text = text[1:]
        return self._arrivals[text]

    @cached_property
    def _beginnings(self) -> tuple[list[bytes], dict[bytes, int]]:
        prefixes = sorted(
            {text[:length] for text in self._ids for length in range(len(text) + 1)}
        )
        return prefixes, {prefix: index << 8 for index, prefix in enumerate(prefixes)}

    @cached_property
    def _arrivals(self) -> MemoCache:
        def get_state_and_matches(text: bytes) -> tuple:
            suffixes = (text[start:] for start in range(len(text)))
            return self._beginnings[1][text], tuple(
                (self._ids[suffix], len(suffix))
                for suffix in suffixes
                if suffix in self._ids
            )

        return MemoCache(get_state_and_matches)


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError("This is not a byte-level BPE vocabulary")
    unsupported_options = [
        (config, ["normalizer"]),
        (pre_tokenizer, ["add_prefix_space"]),
        (
            model,
            [
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ],
        ),
        *(
            (entry, ["single_word", "lstrip", "rstrip"])
            for entry in config["added_tokens"]
        ),
    ]
    if enabled := sorted(
        {
            name
            for settings, names in unsupported_options
            for name in names
            if settings.get(name)
        }
    ):
        raise ValueError(
            f"The vocabulary uses options that are not supported: {', '.join(enabled)}"
        )
