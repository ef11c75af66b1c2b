"""Vectorized extraction of binary hashed n-gram features from batches of full texts.

A *token* is a run of letters and digits, or a run of ASCII punctuation. Token-level properties are computed once
per distinct token in the batch. A *feature* is a 32-bit hash.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ludolens.llm import ragged

_LETTER, _SPACE, _PUNCTUATION = range(3)
_BYTE_CLASS_LOOKUP = np.select(
    [
        ragged.build_byte_mask(string.whitespace.encode()),
        ragged.build_byte_mask(string.punctuation.encode()),
    ],
    [_SPACE, _PUNCTUATION],
    _LETTER,
).astype(np.uint8)


@dataclass(frozen=True)
class FeatureSet:
    """Configuration of the binary features to extract from a text."""

    # Maximum n-gram length for lowercased tokens.
    word_grams: int = 1
    # Maximum n-gram length for token shapes: case, digits, punctuation, and whether the token repeats a recent one.
    shape_grams: int = 0
    # Word prefix lengths, which let a model learn a stem from some of its inflections. A prefix shared by several
    # words in a text emits a second feature, since a single match may be coincidental.
    stem_lengths: tuple[int, ...] = ()

    def indicators(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (text index, feature) pairs as two parallel arrays."""
        rows, token_ids, vocabulary = _tokenize(texts)
        lowercased = pc.utf8_lower(vocabulary)
        word_hashes = _hash_texts(lowercased)[token_ids]
        features = list(_hash_ngrams(rows, word_hashes, self.word_grams))
        if self.shape_grams:
            features += _hash_ngrams(
                rows,
                _hash_shapes(
                    rows, word_hashes, _classify_token_shapes(vocabulary)[token_ids]
                ),
                self.shape_grams,
            )
        if self.stem_lengths:
            features += _hash_stems(
                *ragged.count_pairs(rows, token_ids)[:2], lowercased, self.stem_lengths
            )
        rows, hashes = map(np.concatenate, zip(*features, strict=True))
        return ragged.count_pairs(rows, hashes.astype(np.uint32))[:2]


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each token's text index and vocabulary index, along with the vocabulary."""
    content, offsets = ragged.utf8_bytes(texts)
    classes = _BYTE_CLASS_LOOKUP[content]
    # Trailing whitespace stays attached to each token until after dictionary encoding.
    raw_tokens, token_offsets = ragged.split_texts(
        content, offsets, (classes[1:] != classes[:-1]) & (classes[1:] != _SPACE)
    )
    encoded = raw_tokens.dictionary_encode()
    vocabulary = pc.ascii_rtrim_whitespace(encoded.dictionary)
    token_ids = encoded.indices.to_numpy()
    is_token = (pc.binary_length(vocabulary).to_numpy() > 0)[token_ids]
    return ragged.owners(token_offsets)[is_token], token_ids[is_token], vocabulary


def _hash_ngrams(
    rows: np.ndarray, hashes: np.ndarray, max_n: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    yield rows, hashes
    ngram_hashes = hashes
    for offset in range(1, max_n):
        ngram_hashes = _splitmix64_finalize(ngram_hashes[:-1]) + hashes[offset:]
        same_text = rows[offset:] == rows[:-offset]
        yield rows[offset:][same_text], ngram_hashes[same_text]


def _hash_stems(
    rows: np.ndarray,
    token_ids: np.ndarray,
    vocabulary: pa.Array,
    stem_lengths: tuple[int, ...],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    word_lengths = pc.utf8_length(vocabulary).to_numpy()[token_ids]
    for length in stem_lengths:
        stems = _splitmix64_finalize(
            _hash_texts(pc.utf8_slice_codeunits(vocabulary, 0, length))
        )
        has_stem = word_lengths >= length
        stem_rows, features, counts = ragged.count_pairs(
            rows[has_stem], stems.astype(np.uint32)[token_ids[has_stem]]
        )
        yield stem_rows, features
        yield stem_rows[counts > 1], ~features[counts > 1]


def _classify_token_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Return a small integer shape id for each token, based on its case, digits and length."""
    predicates = (
        pc.utf8_is_lower,
        pc.utf8_is_title,
        pc.utf8_is_upper,
        pc.utf8_is_digit,
    )
    masks = [
        predicate(vocabulary).to_numpy(zero_copy_only=False) for predicate in predicates
    ]
    is_multibyte = pc.binary_length(vocabulary).to_numpy() > 1
    return np.select([*masks, is_multibyte], range(1, len(predicates) + 2)).astype(
        np.uint8
    )


def _hash_shapes(
    rows: np.ndarray, word_hashes: np.ndarray, shape_ids: np.ndarray
) -> np.ndarray:
    is_repeat = np.zeros(len(word_hashes), bool)
    for lag in (1, 2):
        is_repeat[lag:] |= (word_hashes[lag:] == word_hashes[:-lag]) & (
            rows[lag:] == rows[:-lag]
        )
    return _splitmix64_finalize(np.arange(1, 257, dtype=np.uint64) << 56)[
        2 * shape_ids + is_repeat
    ]


def _hash_texts(texts: pa.Array) -> np.ndarray:
    """Hash each text by summing the hashes of its (position, byte) pairs."""
    content, offsets = ragged.utf8_bytes(texts)
    prefix_sums = np.zeros(len(content) + 1, np.uint64)
    np.cumsum(
        _splitmix64_finalize(
            (ragged.local_indices(offsets) + 1 << 8 | content).view(np.uint64)
        ),
        out=prefix_sums[1:],
    )
    return np.diff(prefix_sums[offsets])


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to each value."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
