"""Public tokenizer files, and encoding of many single words with them."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Encodings that one Python worker keeps between tasks, about 150 MB.
KEPT_WORDS = 700_000
# Words that are encoded by one call.
BATCH_WORDS = 10_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    """A tokenizer's JSON text; jobs send it to their tasks, so only the driver needs the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Encodes strings one by one and remembers about the first ``KEPT_WORDS`` of them."""

    def __init__(self, definition: str):
        # Spark runs one worker per core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and the number of ids of each word."""
        known, others = self.known, {}
        unknown = [word for word in words if word not in known]
        for first in range(0, len(unknown), BATCH_WORDS):
            batch = unknown[first : first + BATCH_WORDS]
            kept = known if len(known) < KEPT_WORDS else others
            for word, encoding in zip(batch, self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)):
                kept[word] = array("I", encoding.ids).tobytes()
        runs = [known[word] if word in known else others[word] for word in words]
        lengths = np.fromiter(map(len, runs), dtype=np.int64, count=len(runs)) // 4
        return np.frombuffer(b"".join(runs), dtype=np.uint32), lengths


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker and tokenizer."""
    return WordEncoder(definition)


def pieces_by_id(definition: str) -> list[str]:
    """The id-to-piece table: the text of every id, special tokens included."""
    vocabulary = Tokenizer.from_str(definition).get_vocab(with_added_tokens=True)
    pieces = [""] * (max(vocabulary.values()) + 1)
    for piece, number in vocabulary.items():
        pieces[number] = piece
    return pieces
