"""Turning batches of texts into token ids with a tokenizer of the `tokenizers` library."""

import os
import re
from collections.abc import Callable
from functools import cached_property
from itertools import chain, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quotemill.llm.arrays import release_memory, split_words, iter_text_slices

_ID_LIST = pa.list_(pa.uint32())
# Python's lists of ids take many times the memory of their text, so only this much is held as lists.
_ENCODE_BATCH_BYTES = 4 << 10
_SPACING_PROBE = "It's  a\ttest,\n\nof 12 \r\n spaced-out words. "

# Most words are Latin letters, perhaps followed by punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]*)([{_PUNCTUATION}]*)")


class TextEncoder:
    """Encodes whole texts, without special tokens, padding or truncation.

    `by_words` is for tokenizers that drop white space and let no token or rule reach across it. Each distinct
    word is then encoded once, and the ids of up to `cache_words` frequent ones are remembered from batch to batch.
    That gives the same ids many times faster. A tokenizer that visibly encodes white space is refused.
    """

    def __init__(
        self, definition: str, by_words: bool = False, cache_words: int = 1_000_000
    ):
        self._definition = definition
        self._by_words = by_words
        self._cache_words = cache_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LIST)
        self._uses = np.empty(0, np.int64)
        if by_words:
            encode = Tokenizer.from_str(definition).encode
            apart = [
                encode(word, add_special_tokens=False).ids
                for word in _SPACING_PROBE.split()
            ]
            if encode(_SPACING_PROBE, add_special_tokens=False).ids != list(
                chain.from_iterable(apart)
            ):
                raise ValueError(
                    "This tokenizer's ids depend on white space, so it cannot encode word by word"
                )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text closed by `end_id`, and their number per text. Null is empty."""
        if self._by_words:
            words, occurrences, word_counts = split_words(texts)
            encoded = self._word_ids(words).take(occurrences)
            ends = encoded.offsets.to_numpy()[np.cumsum(word_counts)]
        else:
            encoded = _encode_to_id_lists(self._text_ids, texts.fill_null(""))
            ends = encoded.offsets.to_numpy()[1:]
        release_memory()
        return (
            np.insert(encoded.values.to_numpy(), ends, end_id),
            np.diff(ends, prepend=0) + 1,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core. The library's own threads would spin, and each keep memory of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    @cached_property
    def _spelling(self) -> dict[int, str] | None:
        """What the steps ahead of the tokenizer's model make of each character of a plain word.

        None unless they treat the characters one by one, and split such a word just before its punctuation.
        """
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        added = self._tokenizer.get_added_tokens_decoder().values()
        if (
            normalizer is None
            or splitter is None
            or any(_PLAIN_WORD_PATTERN.fullmatch(token.content) for token in added)
        ):
            return None

        def pieces(text: str) -> list[str]:
            return [
                piece
                for piece, _ in splitter.pre_tokenize_str(
                    normalizer.normalize_str(text)
                )
            ]

        spelling = {
            ord(character): "".join(pieces(character))
            for character in _LETTERS + _PUNCTUATION
        }
        probes = [
            "".join(chain.from_iterable(product(kind, repeat=2)))
            for kind in (_LETTERS, _PUNCTUATION)
        ]
        return (
            spelling
            if pieces("".join(probes))
            == [probe.translate(spelling) for probe in probes]
            else None
        )

    def _new_word_ids(self, words: pa.Array) -> pa.ListArray:
        """Plain words go straight to the tokenizer's model, which is a quarter of the work of encoding them."""
        spelling = self._spelling
        tokenize = self._tokenizer.model.tokenize

        def ids_of(word: str) -> list[int]:
            if plain := spelling and _PLAIN_WORD_PATTERN.fullmatch(word):
                return [
                    token.id
                    for part in plain.groups()
                    if part
                    for token in tokenize(part.translate(spelling))
                ]
            return self._text_ids(word)

        return _encode_to_id_lists(ids_of, words)

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        """The ids of distinct words, from the cache where possible."""
        if len(self._words) > self._cache_words:
            kept = np.argsort(-self._uses)[: self._cache_words // 2]
            self._words, self._ids, self._uses = (
                self._words.take(kept),
                self._ids.take(kept),
                self._uses[kept] // 2,
            )
        asked_as = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(asked_as >= 0)
        entries = np.full(len(words), -1)
        entries[asked_as[hits]] = hits
        new = np.flatnonzero(entries < 0)
        entries[new] = len(self._words) + np.arange(len(new))
        self._ids = pa.concat_arrays([self._ids, self._new_word_ids(words.take(new))])
        self._words = pa.concat_arrays([self._words, words.take(new)])
        self._uses = np.concatenate([self._uses, np.zeros(len(new), np.int64)])
        self._uses[entries] += 1
        return self._ids.take(entries)


def _encode_to_id_lists(
    encode: Callable[[str], list[int]], texts: pa.Array
) -> pa.ListArray:
    slices = (
        texts[rows].to_numpy(zero_copy_only=False)
        for rows in iter_text_slices(texts, _ENCODE_BATCH_BYTES)
    )
    return pa.concat_arrays(
        [pa.array(list(map(encode, some)), _ID_LIST) for some in chain([[]], slices)]
    )
