"""Token ids of whole texts, with each distinct piece of text encoded once.

The tokenizers read here never join text across blanks, nor a letter with the sign after
it, so a text can be cut there.  Few of the pieces are new, and only those are encoded;
the ids of a text are then gathered from its pieces.
"""

from __future__ import annotations

import os
import re
import zlib
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.words import SPACE, text_bytes

#: White space outside ASCII: blanks after it can belong to one piece with it.
WIDE_BLANKS = "[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: Bytes of pieces, their ids and places that one worker remembers, and of its longest piece.
REMEMBERED_BYTES, LONG_PIECE = 24 << 20, 64
#: Occurrences in one step that count as meeting a piece again.
FREQUENT = 8
#: Text bytes encoded in one step: fewer, larger steps repeat fewer pieces.
ENCODE_BYTES = 1 << 22
#: Pieces given to the tokenizer at once; its results take a kilobyte each.
BATCH = 10_000


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """A tokenizer's definition, read once and sent along with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


WIDE = re.compile(b"|".join(re.escape(chr(c).encode()) for c in range(0x80, 0x3001) if re.match(WIDE_BLANKS, chr(c))))
LETTER = np.zeros(256, bool)
LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
#: Signs that end a word.  Not "|", which stands inside the names of special tokens.
SIGN = np.zeros(256, bool)
SIGN[[ord(c) for c in "!\"#$%&'()*+,-./:;<=>?@[]^_`{}~\\"]] = True


@dataclass
class Encoder:
    """Encodes text columns with the tokenizer that ``definition`` describes.  ``plain`` reads
    the names of special tokens inside texts as ordinary text."""

    definition: str
    plain: bool = False

    def __post_init__(self) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(self.definition)
        self.tokenizer.encode_special_tokens = self.plain
        self.known = pa.array([], pa.large_string())
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)
        self.met_again = np.zeros(0, bool)
        one, other = (self.tokenizer.encode(text, add_special_tokens=False).ids for text in ("a", " \na"))
        self.drops_blanks = one == other

    def _add(self, pieces: pa.Array) -> None:
        ids, sizes = [self.ids], []
        for i in range(0, len(pieces), BATCH):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(
                pieces.slice(i, BATCH).to_pylist(), add_special_tokens=False)]
            sizes += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        self.known = pa.concat_arrays([self.known, pieces])
        self.ids = np.concatenate(ids)
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.met_again = np.concatenate([self.met_again, np.zeros(len(pieces), bool)])

    def _forget(self, before: int) -> None:
        """Drop long pieces added since there were ``before``, and when the memory is full all
        that were rare in one step and not met in another."""
        long = pc.greater(pc.binary_length(self.known), LONG_PIECE).to_numpy(zero_copy_only=False)
        full = self.known.nbytes + self.ids.nbytes + self.starts.nbytes > REMEMBERED_BYTES
        if not full and not long[before:].any():
            return
        keep = ~long & (self.met_again if full else True)
        if full and self.known.filter(pa.array(keep)).nbytes > REMEMBERED_BYTES // 4:
            keep[:] = False
        size = np.diff(self.starts)
        self.known, self.ids = self.known.filter(pa.array(keep)), self.ids[np.repeat(keep, size)]
        self.starts = np.concatenate([[0], np.cumsum(size[keep])])
        self.met_again = np.zeros(len(self.known), bool) if full else self.met_again[keep]

    def _pieces(self, column: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The texts' pieces in order, and the number of pieces before each text and at the end."""
        data, offsets = text_bytes(column)
        blank = np.ones(len(data) + 1, bool)
        blank[:-1] = SPACE[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[:-1] = blank[:-1]
        cut[1:-1] &= ~blank[:-2]
        cut[1:-1] |= LETTER[data[:-1]] & SIGN[data[1:]]
        wide = pc.match_substring_regex(column.cast(pa.large_string()).fill_null(""), WIDE_BLANKS)
        for i in np.flatnonzero(wide.to_numpy(zero_copy_only=False)):
            for found in WIDE.finditer(data[offsets[i]:offsets[i + 1]].tobytes()):
                cut[offsets[i] + found.end()] = False
        cut[offsets] = True
        at = np.flatnonzero(cut)
        if not self.drops_blanks:
            pieces = pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)])
            return pieces.dictionary_encode(), np.searchsorted(at, offsets)
        # blanks before a piece are left out, so a word is one piece wherever it stands
        word = np.flatnonzero(~blank[:-1])
        begin = np.append(word, len(data))[np.searchsorted(word, at[:-1])]
        edges = np.empty(2 * len(at) - 1, np.int64)
        edges[0::2], edges[1::2] = at, np.minimum(begin, at[1:])
        every = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
        return every.take(pa.array(np.arange(1, len(every), 2))).dictionary_encode(), np.searchsorted(at, offsets)

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, each text closed by ``end_id``, and each text's offsets."""
        ids, first = self.ids_of(column)
        return np.insert(ids, first[1:], np.uint32(end_id)), first + np.arange(len(first))

    def ids_of(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and each text's offsets."""
        pieces, first = self._pieces(column)
        before = len(self.known)
        code = pc.index_in(pieces.dictionary, value_set=self.known)
        new = code.is_null()
        self.met_again[code.drop_null().to_numpy()] = True
        code = code.fill_null(0).to_numpy().astype(np.int64)
        if new.true_count:
            code[new.to_numpy(zero_copy_only=False)] = before + np.arange(new.true_count)
            self._add(pieces.dictionary.filter(new))
        place = pieces.indices.to_numpy()
        self.met_again[code[np.bincount(place, minlength=len(code)) >= FREQUENT]] = True
        code = code[place]
        size = self.starts[code + 1] - self.starts[code]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(self.starts[code] - ends[:-1], size) + np.arange(ends[-1])]
        self._forget(before)
        return ids, ends[first]


@lru_cache(maxsize=1)
def encoder(definition: str, plain: bool = False) -> Encoder:
    """The worker's encoder, which later tasks find with the pieces it remembers."""
    return Encoder(definition, plain)


def checksums(ids: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of each id list as little-endian unsigned 32-bit integers."""
    flat = ids.flatten().to_numpy().astype("<u4", copy=False)
    ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy()).tolist()
    return pa.array([zlib.crc32(flat[a:b]) for a, b in zip([0, *ends], ends, strict=False)], pa.int64())


ids_crc32 = F.arrow_udf(checksums, T.LongType())
