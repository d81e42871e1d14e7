"""Splitting UTF-8 texts into words inside a task, many texts at a time."""

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from dutyfree.llm.arrays import (
    GOLDEN_GAMMA,
    segment_offsets,
    sliding_uint64,
    mix64,
    segment_ids,
    batch_slices,
    spread,
    segment_sums,
)

SPACE = ord(" ")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Arrays made from this much text still fit the processor's cache.
SLICE_BYTES = 1 << 18
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str, lower_case: bool) -> bytes:
    spaced = bytes.maketrans(separators.encode(), b" " * len(separators))
    return spaced.lower() if lower_case else spaced


# Byte translations that turn whatever separates words into spaces.
PRESERVE_CASE = _build_translation_table(string.whitespace, lower_case=False)
LOWER_CASE = _build_translation_table(string.whitespace, lower_case=True)
LOWER_ALPHANUMERIC = _build_translation_table(
    "".join(sign for sign in map(chr, range(128)) if not sign.isalnum()),
    lower_case=True,
)


def text_string() -> Column:
    """The column `text`, empty for null."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """The UTF-8 bytes of the column `text`, none for null."""
    return text_string().cast("binary")


def text_slices(
    column: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[slice, list[bytes]]]:
    """The rows of a binary column in small groups of whole texts."""
    for rows in batch_slices(pc.binary_length(column).to_numpy() + 1, SLICE_BYTES):
        yield rows, column[rows].to_pylist()


def sliced_udf(
    function: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """An Arrow UDF that calls `function(texts, *other columns)` for each slice of a batch."""

    def apply(*columns: pa.Array) -> pa.Array:
        text, *others = columns
        return pa.concat_arrays(
            [
                function(texts, *(other[rows] for other in others))
                for rows, texts in text_slices(text)
            ]
        )

    return F.arrow_udf(apply, returns)


def remove_byte_ranges(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """The text without some ordered, disjoint byte ranges."""
    return b"".join(
        text[start:end]
        for start, end in zip([0, *ends.tolist()], [*starts.tolist(), len(text)])
    )


class TokenizedTexts:
    """The words of some texts, numbered in one sequence.

    `data` holds each word in the given spelling, followed by one space, and word i starts at
    `offsets[i]`. Text t has `counts[t]` words, the first of which is word `firsts[t]`.
    """

    def __init__(self, texts: list[bytes], spelling: bytes) -> None:
        joined = np.frombuffer(
            b" ".join([b"", *texts, b""]).translate(spelling), np.uint8
        )
        inside = joined != SPACE
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self._word_origins = edges[0::2]
        self._text_origins = segment_offsets([len(text) + 1 for text in texts])
        self.data = joined[1:][inside[1:] | inside[:-1]]
        self.offsets = segment_offsets(edges[1::2] - edges[0::2] + 1)
        self.firsts = np.searchsorted(self._word_origins, self._text_origins)
        self.counts = np.diff(self.firsts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all bytes of each word."""
        starts = self.offsets[:-1]
        lengths = np.diff(self.offsets)
        eights = sliding_uint64(self.data)
        hashes = mix64(eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long = np.flatnonzero(lengths > 8)
        further = (lengths[long] - 1) // 8
        word = long[segment_ids(further)]
        step = 8 * spread(1, further)
        pieces = (
            eights[starts[word] + step]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word] - step, 8)]
        )
        hashes[long] += segment_sums(
            mix64(mix64(pieces) + step.astype(np.uint64) * GOLDEN_GAMMA),
            segment_offsets(further),
        )
        return hashes

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The words [start, end) of each range, every one followed by a space."""
        data = self.data.tobytes()
        return [
            data[start:end]
            for start, end in zip(
                self.offsets[starts].tolist(), self.offsets[ends].tolist()
            )
        ]

    def respelled(self) -> list[bytes]:
        """Each text as the phrase of all its words."""
        return self.phrases(self.firsts[:-1], self.firsts[1:])

    def text_of(self, words: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.firsts, words, side="right") - 1

    def source_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of its original text that each range of words [start, end) spans."""
        origin = self._text_origins[self.text_of(starts)]
        last = ends - 1
        last_length = self.offsets[ends] - self.offsets[last] - 1
        return (
            self._word_origins[starts] - origin,
            self._word_origins[last] + last_length - origin,
        )
