"""Cached tokenization of distinct text segments.

Pre-tokenizers never merge a word with the space or period that follows it. Texts can therefore be split at those
boundaries into *runs*, mostly single words, whose concatenated tokens exactly match those of the full text. Runs
repeat so often that a task passes only a small fraction of them to the underlying tokenizer.
"""

import functools
import os
import re
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ludolens.llm import ragged

RUN_CACHE_SIZE = 2**19

_PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_ASCII_LETTER = ragged.build_byte_mask(string.ascii_letters.encode())
_PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f" ?[{_PLAIN_LETTERS}]+")
_PROBE_TEXT = f"It's a  test,   isn't it... 12,345.67 e.g.\n\n  Élan, café. × \t\nEnd.\nx camelCase {_PLAIN_LETTERS} "


class RunTokenizer:
    """Tokenize runs with a Hugging Face ``tokenizers`` file, using its defaults without truncation or padding.

    Raises ``ValueError`` if tokens span run boundaries or the tokenizer adds a prefix to the start of a text.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if tokenizer.pre_tokenizer is None:
            raise ValueError(f"The tokenizer {path} has no pre-tokenizer.")
        self._normalize = (
            str if tokenizer.normalizer is None else tokenizer.normalizer.normalize_str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._pieces = tokenizer.model.tokenize
        self._added = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        added_token_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._around_added = re.compile(f"({added_token_pattern or '(?!)'})").split
        # Fast path: a plain word maps to one pre-token character by character, skipping the library's slowest step.
        char_map = {
            letter: "".join(self._library_pre_tokens(letter))
            for letter in _PLAIN_LETTERS
        }
        char_map[" "] = "".join(self._library_pre_tokens(" a")).removesuffix(
            char_map["a"]
        )
        self._spelling = str.maketrans(char_map)

        probe_text = _PROBE_TEXT + "".join(
            f"{token} a {token.upper()}  {token}b{token}." for token in self._added
        )
        ids_from_runs = [
            token_id
            for run in split_runs(pa.array([probe_text]))[0].to_pylist()
            for token_id in self.ids(run)
        ]
        if ids_from_runs != tokenizer.encode(probe_text, add_special_tokens=False).ids:
            raise ValueError(
                f"The tokenizer {path} does not treat words independently of their neighbours."
            )

    def marked(self, texts: pa.Array) -> pa.Array:
        """Return the texts unchanged, as no prefix is needed before splitting them into runs."""
        return texts

    def pre_tokens(self, run: str) -> list[str]:
        """Split a run into added tokens and the pre-tokens that the model tokenizes independently."""
        return (
            [run.translate(self._spelling)]
            if _PLAIN_WORD.fullmatch(run)
            else self._library_pre_tokens(run)
        )

    def piece_count(self, pre_token: str) -> int:
        """Return the number of tokens in a pre-token."""
        return 1 if pre_token in self._added else len(self._pieces(pre_token))

    def ids(self, run: str) -> list[int]:
        """Return the token ids of a run."""
        ids = []
        for pre_token in self.pre_tokens(run):
            ids += (
                [self._added[pre_token]]
                if pre_token in self._added
                else [piece.id for piece in self._pieces(pre_token)]
            )
        return ids

    def _library_pre_tokens(self, run: str) -> list[str]:
        pre_tokens = []
        for part in self._around_added(run):
            pre_tokens += (
                [part]
                if part in self._added
                else [pre_token for pre_token, _ in self._split(self._normalize(part))]
            )
        return pre_tokens


class PieceTokenizer:
    """Tokenize runs with a SentencePiece model. There is no pre-tokenizer, so each run is one pre-token.

    Raises ``ValueError`` if a piece spans a run boundary or the model normalizes whitespace.
    """

    def __init__(self, path: str):
        processor = SentencePieceProcessor(model_file=path)
        self._encode = processor.encode
        self._mark = (
            processor.normalize("a").removesuffix("a").replace(_PIECE_SPACE, " ")
        )
        # SentencePiece adds a dummy prefix to every input. A leading newline, which never merges, absorbs that prefix.
        self._lead_ids = len(processor.encode("\n"))

        pieces = [
            processor.id_to_piece(token_id).replace(_PIECE_SPACE, " ")
            for token_id in range(processor.vocab_size())
        ]
        spans_runs = len(split_runs(pa.array(pieces))[0]) > len(pieces)
        merges_newlines = any("\n" in piece and len(piece) > 1 for piece in pieces)
        runs = split_runs(self.marked(pa.array([_PROBE_TEXT])))[0].to_pylist()
        if (
            spans_runs
            or merges_newlines
            or [token_id for run in runs for token_id in self.ids(run)]
            != processor.encode(_PROBE_TEXT)
        ):
            raise ValueError(
                f"The tokenizer {path} does not treat words independently of their neighbours."
            )

    def marked(self, texts: pa.Array) -> pa.Array:
        """Prepend the model's dummy prefix to each non-empty text before it is split into runs."""
        return pc.if_else(
            pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, self._mark)
        )

    def pre_tokens(self, run: str) -> list[str]:
        """Return the run as a single pre-token."""
        return [run]

    def piece_count(self, pre_token: str) -> int:
        """Return the number of tokens in a pre-token."""
        return len(self.ids(pre_token))

    def ids(self, run: str) -> list[int]:
        """Return the token ids of a run."""
        return self._encode(f"\n{run}")[self._lead_ids :]


class RunCache:
    """Apply a list-returning function to each run of a text, with a cache that is cleared at ``capacity`` runs."""

    def __init__(
        self,
        func: Callable[[str], list],
        item: pa.DataType,
        capacity: int = RUN_CACHE_SIZE,
    ):
        self._function, self._capacity = func, capacity
        self._places: dict[str, int] = {}
        self._lists = pa.array([], pa.list_(item))

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the concatenated results for each text's runs as flat values and offsets."""
        runs, offsets = split_runs(texts)
        encoded = runs.dictionary_encode()
        cache_indices = self._remember(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        results = self._lists.take(cache_indices[encoded.indices.to_numpy()])
        return results.values, results.offsets.to_numpy()[offsets].astype(np.int64)

    def _remember(self, distinct_runs: np.ndarray) -> np.ndarray:
        if len(self._places) >= self._capacity:
            self._places, self._lists = {}, self._lists[:0]
        index_by_run = self._places
        cache_indices = np.array(
            [index_by_run.setdefault(run, len(index_by_run)) for run in distinct_runs],
            np.int64,
        )
        new_results = [
            self._function(run)
            for run in distinct_runs[cache_indices >= len(self._lists)]
        ]
        self._lists = pa.concat_arrays(
            [self._lists, pa.array(new_results, self._lists.type)]
        )
        return cache_indices


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file, resolving a bare filename against ``TOKENIZER_DIR``."""
    return (
        name
        if os.path.dirname(name)
        else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


@functools.lru_cache(maxsize=2)
def load_tokenizer(path: str) -> RunTokenizer | PieceTokenizer:
    """Load a ``.json`` or ``.model`` tokenizer, cached per process. The file must exist at this path on every node."""
    return PieceTokenizer(path) if path.endswith(".model") else RunTokenizer(path)


def split_runs(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into runs and return them with per-text offsets. Consecutive whitespace is never split."""
    data, offsets = ragged.utf8_bytes(texts)
    current_byte, next_byte = data[:-1], data[1:]
    previous_byte = np.concatenate([np.zeros(1, np.uint8), current_byte])[
        : len(current_byte)
    ]
    is_ascii_letter = _ASCII_LETTER[data]
    # U+00C0 to U+07FF take two bytes and include no whitespace. Up to U+00FF, all but U+00D7 and U+00F7 are letters.
    is_visible = ((current_byte > 0x20) & (current_byte < 0x7F)) | (
        (previous_byte >= 0xC3) & (previous_byte < 0xE0)
    )
    is_letter = is_ascii_letter[:-1] | (
        (previous_byte == 0xC3) & (current_byte != 0x97) & (current_byte != 0xB7)
    )
    is_word_end = (
        (next_byte == ord(",")) | (next_byte == ord(".")) | (next_byte == ord("\n"))
    )
    is_line_start = (
        (previous_byte == ord(".")) & (current_byte == ord("\n")) & is_ascii_letter[1:]
    )
    return ragged.split_texts(
        data,
        offsets,
        (is_visible & (next_byte == ord(" ")))
        | (is_letter & is_word_end)
        | is_line_start,
    )
