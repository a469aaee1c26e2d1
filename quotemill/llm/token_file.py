"""Binary token file format: concatenated documents, split into shards that are each stored as a Re-Pair grammar.

    file   = MAGIC, shard..., footer, footer offset (8 bytes)
    shard  = alphabet, left, right, rule_lengths, sequence
    footer = [tokens per shard], shard offsets, document ids, document id validity mask, document lengths
    array  = bytes per value (1 byte), count (8 bytes), values

All integers are unsigned and little-endian. A document may span shard boundaries.
"""

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from quotemill.llm.grammar import Grammar, compress

MAGIC = b"REPAIR\x00\x01"
SHARD_TOKENS = 1 << 18
_ARRAY_HEADER_FORMAT = "<BQ"


class TokenFileWriter:
    """Writes compressed documents to a stream, buffering less than one shard of token ids between calls."""

    def __init__(self, stream: BinaryIO, shard_tokens: int = SHARD_TOKENS):
        self._stream = stream
        self._shard_tokens = shard_tokens
        self._pending = np.empty(0, np.uint32)
        self._shard_positions = []
        self._doc_ids = [pa.array([], pa.int64())]
        self._lengths = [np.empty(0, np.int64)]
        self.n_documents = self.n_tokens = 0
        stream.write(MAGIC)

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids and per-document lengths."""
        self._doc_ids.append(doc_ids)
        self._lengths.append(lengths)
        self.n_documents += len(lengths)
        self.n_tokens += len(token_ids)
        self._pending = np.concatenate([self._pending, token_ids])
        while len(self._pending) >= self._shard_tokens:
            self._write_shard()

    def finish(self) -> None:
        """Write the last shard and the footer."""
        if len(self._pending):
            self._write_shard()
        footer_offset = self._stream.tell()
        doc_ids = pa.concat_arrays(self._doc_ids)
        _write_array(self._stream, [self._shard_tokens])
        _write_array(self._stream, self._shard_positions)
        _write_array(self._stream, doc_ids.fill_null(0).to_numpy().view(np.uint64))
        _write_array(self._stream, doc_ids.is_valid().to_numpy(zero_copy_only=False))
        _write_array(self._stream, np.concatenate(self._lengths))
        self._stream.write(footer_offset.to_bytes(8, "little"))

    def _write_shard(self) -> None:
        shard, self._pending = np.split(self._pending, [self._shard_tokens])
        self._shard_positions.append(self._stream.tell())
        for array in compress(shard):
            _write_array(self._stream, array)


class TokenFileReader:
    """Reads a token file sequentially or by random access."""

    def __init__(self, file: BinaryIO):
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError("Not a token file")
        file.seek(-8, 2)
        file.seek(int.from_bytes(file.read(8), "little"))
        self._file = file
        self._shard_tokens = int(_read_array(file)[0])
        self._shard_positions = _read_array(file).tolist()
        doc_ids = _read_array(file)
        has_id = _read_array(file)
        self.doc_ids = pa.array(doc_ids.astype(np.int64), mask=has_id == 0)
        self.lengths = _read_array(file).astype(np.int64)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in [start, stop), expanding only the shards and rules that overlap the range."""
        size = self._shard_tokens
        shards = range(
            max(start, 0) // size, min(-(-stop // size), len(self._shard_positions))
        )
        parts = [
            self._grammar(shard).expand(
                max(start - shard * size, 0), stop - shard * size
            )
            for shard in shards
        ]
        return np.concatenate([np.empty(0, np.uint32), *parts])

    def documents(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (row slice, concatenated token ids) for batches of complete documents, about one shard at a time."""
        offsets = np.concatenate([[0], np.cumsum(self.lengths)])
        pending, start_row = [], 0
        for shard in range(len(self._shard_positions)):
            pending.append(self._grammar(shard).expand())
            end_row = (
                int(np.searchsorted(offsets, (shard + 1) * self._shard_tokens, "right"))
                - 1
            )
            if end_row > start_row:
                token_ids, *pending = np.split(
                    np.concatenate(pending), [offsets[end_row] - offsets[start_row]]
                )
                yield slice(start_row, end_row), token_ids
                start_row = end_row

    def _grammar(self, shard: int) -> Grammar:
        self._file.seek(self._shard_positions[shard])
        return Grammar(*(_read_array(self._file) for _ in Grammar._fields))


def _write_array(stream: BinaryIO, values) -> None:
    values = np.asarray(values)
    width = np.min_scalar_type(int(values.max(initial=0))).itemsize
    stream.write(
        struct.pack(_ARRAY_HEADER_FORMAT, width, len(values))
        + values.astype(f"<u{width}").tobytes()
    )


def _read_array(file: BinaryIO) -> np.ndarray:
    width, count = struct.unpack(
        _ARRAY_HEADER_FORMAT, file.read(struct.calcsize(_ARRAY_HEADER_FORMAT))
    )
    return np.frombuffer(file.read(width * count), f"<u{width}", count)
