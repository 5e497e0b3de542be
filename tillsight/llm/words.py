"""Vectorized tokenization of text batches into byte spans and 64-bit hashes, without a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillsight.llm.batches import ragged_indices, unpack_binary_column

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_A, _MIX_B = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_IS_WORD_BYTE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has words ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte chunks."""
        lengths = self.ends - self.starts
        windows = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=1,
        )
        hash_sums = mix64(
            windows[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        )

        long_words = np.flatnonzero(lengths > 8)
        long_word_idx, tail_idx = ragged_indices((lengths[long_words] - 1) >> 3)
        word_idx = long_words[long_word_idx]
        chunk_idx = tail_idx + 1
        chunks = windows[self.starts[word_idx] + 8 * chunk_idx] & _LOW_BYTE_MASKS.take(
            lengths[word_idx] - 8 * chunk_idx, mode="clip"
        )
        np.add.at(
            hash_sums, word_idx, mix64(chunks + chunk_idx.astype(np.uint64) * _GOLDEN)
        )
        return mix64(hash_sums + lengths.astype(np.uint64))


def tokenize_on_whitespace(data: np.ndarray, text_offsets: np.ndarray) -> Words:
    """Split texts into words on spaces, tabs and ASCII line breaks."""
    return _find_word_spans(
        data,
        text_offsets,
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)),
        text_offsets,
    )


def tokenize_normalized(texts: pa.Array) -> Words:
    """Split texts into lowercase words, dropping common punctuation. Each Chinese or Japanese character is one word."""
    data, text_offsets = unpack_binary_column(pc.utf8_lower(texts))
    in_word = np.frombuffer(bytearray(data).translate(_IS_WORD_BYTE), bool)
    lead_offsets = np.flatnonzero(data >= 0xC2)
    lead_byte = data[lead_offsets]
    next_byte = data[lead_offsets + 1]
    # Match by UTF-8 prefix: Latin-1 symbols, then general and CJK punctuation, then kana and ideographs.
    in_word[lead_offsets[lead_byte == 0xC2, None] + np.arange(2)] = False
    in_word[
        lead_offsets[
            ((lead_byte == 0xE2) | (lead_byte == 0xE3)) & (next_byte == 0x80), None
        ]
        + np.arange(3)
    ] = False
    cjk_offsets = lead_offsets[(lead_byte >= 0xE3) & (lead_byte <= 0xE9)]
    return _find_word_spans(
        data,
        text_offsets,
        in_word,
        np.concatenate([text_offsets, cjk_offsets, cjk_offsets + 3]),
    )


def rolling_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash the window of ``width`` word hashes starting at each position. Different seeds give unrelated hashes."""
    seeded = np.append(mix64(hashes + np.uint64(seed)), np.zeros(width, np.uint64))
    window_hashes = np.zeros(len(hashes), np.uint64)
    for offset in range(width):
        window_hashes *= _GOLDEN
        window_hashes += seeded[offset : offset + len(hashes)]
    return mix64(window_hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_A
    values ^= values >> 27
    values *= _MIX_B
    values ^= values >> 31
    return values


def _find_word_spans(
    data: np.ndarray,
    text_offsets: np.ndarray,
    in_word: np.ndarray,
    boundaries: np.ndarray,
) -> Words:
    """Find the maximal runs of word bytes that don't cross any of the ``boundaries``."""
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[boundaries] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, text_offsets))
