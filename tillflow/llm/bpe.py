"""Byte-pair encoding with end-of-word suffixes (Sennrich, Haddow and Birch, 2016), loaded from a tokenizer JSON file."""

import json
import re
import unicodedata
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

from tokenizers import Tokenizer

_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
WORD_PATTERN = _CONTRACTIONS + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# The preprocessing steps a supported tokenizer file must use, and the options that must be disabled.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Latin letters, common punctuation and the euro sign need no normalisation and are classified the same in all Unicode
# versions. Lines with other characters go through the tokenizers library, whose Unicode tables may differ from Python's.
STABLE_CHARACTERS = "".join(map(chr, [*range(0x180), *range(0x2010, 0x2028), 0x20AC]))


def _build_stable_char_class(category: str) -> str:
    return re.escape(
        "".join(
            char
            for char in STABLE_CHARACTERS
            if unicodedata.category(char).startswith(category)
        )
    )


_LETTER = _build_stable_char_class("L")
_NUMBER = _build_stable_char_class("N")
_SPACE = _build_stable_char_class("Z") + r"\x09-\x0D\x85"
_STABLE_WORD = re.compile(
    f"[{_LETTER}]+|{_CONTRACTIONS}|[{_NUMBER}]|[^{_SPACE}{_LETTER}{_NUMBER}]+"
)
_UNSTABLE = re.compile(f"[^{_build_stable_char_class('')}]")


class Vocabulary(NamedTuple):
    """A BPE vocabulary and its merge rules.

    ``merges`` maps a pair of token ids to (rank, merged id). ``byte_ids`` and ``last_byte_ids`` hold the initial
    token ids for the non-final and final bytes of a word.
    """

    tokens: list[str]
    merges: dict[tuple[int, int], tuple[int, int]]
    byte_ids: list[int]
    last_byte_ids: list[int]
    special_ids: dict[str, int]
    preparer: Tokenizer

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a ``tokenizers`` file for lower-case, byte-level BPE with end-of-word suffixes.

        Raises ValueError for any other kind of tokenizer.
        """
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        if not _is_supported(spec):
            raise ValueError(
                f"{path} is no lower-case, byte-level BPE tokenizer with word ends"
            )
        vocab = model["vocab"]
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_token = {
            token_id: token for token, token_id in (vocab | special_ids).items()
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        preprocessing_spec = spec | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        return cls(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            {
                (vocab[left], vocab[right]): (rank, vocab[left + right])
                for rank, (left, right) in enumerate(pairs)
            },
            [vocab[symbol] for symbol in build_byte_alphabet()],
            [
                vocab[symbol + model["end_of_word_suffix"]]
                for symbol in build_byte_alphabet()
            ],
            special_ids,
            Tokenizer.from_str(json.dumps(preprocessing_spec)),
        )

    def words(self, text: str) -> list[str]:
        """Normalise and pre-tokenize text into independently encoded words. Each special token is its own word."""
        special_tokens = sorted(
            (token for token in self.special_ids if token in text),
            key=len,
            reverse=True,
        )
        parts = (
            re.split(f"({'|'.join(map(re.escape, special_tokens))})", text)
            if special_tokens
            else [text]
        )
        words = []
        for part in parts:
            if part in self.special_ids:
                words.append(part)
            elif _UNSTABLE.search(part):
                words += chain.from_iterable(map(self._words_of_line, part.split("\n")))
            else:
                words += _STABLE_WORD.findall(part.lower())
        return words

    def _words_of_line(self, line: str) -> list[str]:
        if not _UNSTABLE.search(line):
            return _STABLE_WORD.findall(line.lower())
        normalized = self.preparer.normalizer.normalize_str(line)
        return [
            normalized[start:end]
            for _, (start, end) in self.preparer.pre_tokenizer.pre_tokenize_str(
                normalized
            )
        ]

    def merge(self, word: str) -> list[int]:
        """Encode a word from ``words`` as token ids by repeatedly merging the lowest-ranked pair, leftmost on ties.

        A heap and a linked list keep the running time near linear in the word length.
        """
        if word in self.special_ids:
            return [self.special_ids[word]]
        word_bytes = word.encode()
        get_rule = self.merges.get
        # The trailing None is a sentinel for both ends of the linked list.
        ids = [
            *map(self.byte_ids.__getitem__, word_bytes[:-1]),
            self.last_byte_ids[word_bytes[-1]],
            None,
        ]
        prev_index = list(range(-1, len(word_bytes)))
        next_index = list(range(1, len(ids) + 1))
        heap = [
            (rule, index)
            for index, rule in enumerate(map(get_rule, pairwise(ids)))
            if rule
        ]
        heapify(heap)
        while heap:
            rule, left = heappop(heap)
            right = next_index[left]
            if get_rule((ids[left], ids[right])) == rule:
                ids[left], ids[right] = rule[1], None
                next_index[left] = successor = next_index[right]
                prev_index[successor] = left
                if rule := get_rule((ids[prev_index[left]], ids[left])):
                    heappush(heap, (rule, prev_index[left]))
                if rule := get_rule((ids[left], ids[successor])):
                    heappush(heap, (rule, left))
        return [token_id for token_id in ids if token_id is not None]


def build_byte_alphabet() -> list[str]:
    """Build the byte-to-character table. Visible bytes map to themselves, others to code points from U+0100 upward."""
    fallback_chars = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(0x100))
    ]


def _is_supported(spec: dict) -> bool:
    model = spec["model"]
    return (
        model["type"] == "BPE"
        and bool(model.get("end_of_word_suffix"))
        and not any(model.get(option) for option in _MODEL_OPTIONS)
        and not any(
            token[option] for token in spec["added_tokens"] for option in _TOKEN_OPTIONS
        )
        and (spec["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (spec["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and spec["decoder"] is None
    )
