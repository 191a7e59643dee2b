"""Fast path for tokenizers, such as CLIP's, that lowercase text and encode each run of letters independently.

These tokenizers spend more time on normalisation and pre-tokenization than in the model. A run of ordinary
letters needs neither step, and has the same token ids regardless of case or trailing punctuation.
"""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lobbygraph.llm.arrays import lengths_to_offsets

NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
PRE_TOKENIZER = {
    "type": "Sequence",
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {
                "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
            },
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ],
}
# Latin, Greek and Cyrillic letters. Normalisation never composes them with each other or with trailing ASCII symbols.
LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]


def splits_into_letter_runs(tokenizer_json: str) -> bool:
    """Check that a tokenizer uses exactly this preprocessing and that no added token can involve the preceding run."""
    config = json.loads(tokenizer_json)
    return (config.get("normalizer"), config.get("pre_tokenizer")) == (
        NORMALIZER,
        PRE_TOKENIZER,
    ) and all(
        token["content"].startswith("<") and not token["single_word"]
        for token in config.get("added_tokens", [])
    )


class LetterRunTokenizer:
    """Extracts letter runs from words and encodes them directly with the tokenizer's model.

    The tokenizer must satisfy ``splits_into_letter_runs``.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._model = tokenizer.model
        self._spellings = {}
        letters = ""
        for letter, lower in zip(LETTERS, pc.utf8_lower(pa.array(LETTERS)).to_pylist()):
            normalised = tokenizer.normalizer.normalize_str(letter + lower)
            (byte_encoded, _), *extra_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(
                f"a{lower}a"
            )
            if normalised == 2 * lower and not extra_tokens:
                self._spellings[ord(lower)] = byte_encoded[1:-1]
                letters += letter
        self._word = rf"(?s)^(?P<run>[{letters}]+)(?P<rest>[!-@\[-`{{-~].*|)$"
        self._run = f"^[{''.join(map(chr, self._spellings))}]+$"

    def parted(self, words: pa.Array) -> list[pa.Array]:
        """Split each word into a lowercased leading run and a suffix. Unsplittable words go entirely in the suffix."""
        runs, suffixes = pc.extract_regex(words, self._word).flatten()
        return [pc.utf8_lower(runs).fill_null(""), pc.coalesce(suffixes, words)]

    def is_run(self, words: pa.Array) -> pa.Array:
        return pc.match_substring_regex(words, self._run)

    def ids_of(self, runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode lowercase runs, returning the concatenated token ids and each run's offsets into them."""
        byte_encoded_runs = (
            " ".join(runs.to_pylist()).translate(self._spellings).split()
        )
        ids = [
            [token.id for token in tokens]
            for tokens in map(self._model.tokenize, byte_encoded_runs)
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            list(map(len, ids))
        )
