"""Encode texts with a ``tokenizers`` file, several times faster for byte-level BPE.

Byte-level BPE never merges across the space before a word, so each distinct word in a batch is
encoded once. Short words in common scripts use ``tiktoken`` with the file's vocabulary; all other
input, and every other tokenizer type, falls back to ``tokenizers``.
"""

import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from ridedesk.llm.arrays import to_list_array, counts_to_offsets
from ridedesk.llm.texts import Texts, encode_distinct, split_by_bytes

# The pre-tokenization regex that byte-level BPE applies before merging.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches a space followed by Latin, Greek or Cyrillic text with no trailing whitespace. Excludes
# "<" because special tokens begin with it.
_PLAIN_WORD_PATTERN = r"^ [\n -;=-~\x{A1}-\x{52F}]{0,60}[!-;=-~\x{A1}-\x{52F}]$"
# Lookup table for leading bytes of characters that can't be whitespace or begin a special token.
_IS_WORD_START = np.array(
    [
        chr(b).isalnum() if b < 0x80 else b > 0xC2 and not 0xE1 <= b <= 0xE3
        for b in range(256)
    ]
)
_FALLBACK_BATCH_BYTES = 2**18


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer definition, serialized with the tasks so that executors don't need the file."""

    definition: str
    ranks: dict[bytes, int] | None

    @classmethod
    def read(cls, path: str | Path) -> "TokenizerFile":
        """Read a local ``tokenizers`` JSON file."""
        definition = Path(path).read_text(encoding="utf-8")
        return cls(definition, _byte_level_ranks(json.loads(definition)))


class Encoder:
    """Encodes batches of texts within a task, without adding special tokens."""

    def __init__(self, file: TokenizerFile):
        self._general = Tokenizer.from_str(file.definition)
        self._general.no_truncation()
        self._general.no_padding()
        self._fast = None
        if file.ranks:
            self._fast = tiktoken.Encoding(
                "words",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=file.ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(file.ranks.values()) + 1, np.int64)
            self._token_bytes[list(file.ranks.values())] = list(map(len, file.ranks))

    def __call__(self, column: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null."""
        if not self._fast:
            return self._encode_generally(column.fill_null(""))
        texts = Texts.of(column)
        space_offsets = np.flatnonzero(texts.data[:-1] == 0x20)
        split_offsets = space_offsets[_IS_WORD_START[texts.data[1:][space_offsets]]]
        return encode_distinct(texts, split_offsets, self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_words = Texts.of(words.filter(is_plain))
        ids = self._fast.encode_to_numpy(
            plain_words.data.tobytes().decode(), disallowed_special=()
        )
        id_offsets = np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]), plain_words.offsets
        )
        fallback_ids = self._encode_generally(words.filter(~is_plain))
        all_ids = pa.concat_arrays(
            [to_list_array(ids.astype(np.int32), id_offsets), fallback_ids]
        )
        return all_ids.take(
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )

    def _encode_generally(self, column: pa.Array) -> pa.ListArray:
        chunks = []
        for batch_slice in split_by_bytes(column, _FALLBACK_BATCH_BYTES):
            texts = column[batch_slice].to_pylist()
            encodings = self._general.encode_batch_fast(texts, add_special_tokens=False)
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
            )
        return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()


def _byte_level_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else return None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or definition["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token["lstrip"]
            or token["rstrip"]
            or not re.fullmatch(r"<\S*", token["content"])
            for token in definition["added_tokens"]
        )
    ):
        return None
    # Printable bytes map to themselves; the rest map to code points starting at 256.
    printable = [b for b in range(256) if chr(b).isprintable() and b != 0x20]
    non_printable = [b for b in range(256) if b not in printable]
    char_to_byte = {chr(b): b for b in printable} | {
        chr(256 + n): b for n, b in enumerate(non_printable)
    }
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    if ids != sorted(set(ids)) or not char_to_byte.keys() <= model["vocab"].keys():
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }
