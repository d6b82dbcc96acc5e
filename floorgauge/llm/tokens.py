"""Tokenising texts with a published byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# How the vocabulary splits text before it merges bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_RUN_LENGTH = 4096


@dataclass(frozen=True)
class Tokenizer:
    """The content of a rank file. It travels with the tasks, so executors need not see the file.

    Every text ends with ``end_of_text``, the first id that the vocabulary leaves free. Merging
    takes quadratic time in an unbroken run, so runs of over 4,096 characters are cut first.
    """

    rank_file: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | Path | None = None) -> "Tokenizer":
        """Read a rank file, by default the multilingual one in the folder ``TOKENIZER_DIR``."""
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise ValueError(
                    "name a rank file, or set TOKENIZER_DIR to a folder of them"
                )
            path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        return cls(Path(path).read_bytes())

    @property
    def end_of_text(self) -> int:
        return len(self.rank_file.splitlines())

    def encoding(self) -> tiktoken.Encoding:
        entries = map(bytes.split, self.rank_file.splitlines())
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in entries}
        return tiktoken.Encoding(
            "corpus", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def count(self, text: Column) -> Column:
        """The number of tokens of a text, which must not be null."""
        return self._per_text(len, "long", pa.int64(), text)

    def ids(self, text: Column) -> Column:
        """The tokens of a text, which must not be null."""
        return self._per_text(np.int32, "array<int>", pa.list_(pa.int32()), text)

    def _per_text(
        self, result: Callable, kind: str, arrow: pa.DataType, text: Column
    ) -> Column:
        def tokenise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoding = self.encoding()
            end = np.array([self.end_of_text], np.uint32)

            def encode(text: str) -> np.ndarray:
                pieces = _split_long_runs(text)
                tokens = [
                    encoding.encode_to_numpy(p, disallowed_special=()) for p in pieces
                ]
                return np.concatenate([*tokens, end])

            for texts in batches:
                yield pa.array([result(encode(text.as_py())) for text in texts], arrow)

        return F.arrow_udf(tokenise, kind)(text)


def _split_long_runs(text: str) -> list[str]:
    ends = range(_MAX_RUN_LENGTH, len(text), _MAX_RUN_LENGTH)
    cuts = [
        end
        for end in ends
        if len(text[end - _MAX_RUN_LENGTH : end].split(maxsplit=1)) < 2
    ]
    return [text[start:end] for start, end in pairwise([0, *cuts, len(text)])]
