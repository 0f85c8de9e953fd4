"""Packing tokenised documents into fixed-length training sequences.

Best-fit decreasing: overlong documents are first cut into full windows; the
remainders, longest first, each go to the open window with the least room that
still fits, found in a tree over remaining capacities.

Each task packs the documents it reads in groups of bounded size, so nothing is
shuffled and memory does not grow with the input. A window that stays partly
empty can be padded to the next power of two instead of the full length.

Defined results for odd input: a null or empty text is the end token alone;
repeated rows are packed each on its own; an empty table gives an empty result.
Only the id and text columns are read.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Unicode white space, spelled out because Python's \s also has U+001C to U+001F.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Arrow splits words at these too, though they are no white space here.
CONTROLS = r"[\x1c-\x1f]"
#: What the vocabulary's last token of each word ends with.
WORD_END = "</w>"
#: Letters that normalisation leaves alone and that have one lower-case letter each.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿЁА-яё"
#: A word of such letters, then punctuation.
PLAIN = f"^(?P<stem>[{LETTERS}]+)(?P<tail>[.,;:!?]*)$"
#: Documents packed together.
GROUP = 8_192
#: Words remembered with their ids, and the bytes of the longest of them.
REMEMBERED = 400_000
LONGEST_REMEMBERED = 64
#: Bytes of text encoded together.
HANDED_ON = 4_000_000
#: Words given to the tokenizer at once; it takes over a hundred bytes a token until they are read.
ENCODED = 10_000


def binary_runs(data: bytes, ends: np.ndarray) -> pa.LargeBinaryArray:
    """``data`` cut at ``ends``, the last of which is its length."""
    offsets = np.concatenate(([0], ends)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


class WordEncoder:
    """Ids of texts for a tokenizer that drops white space, so each word's ids do not depend on its neighbours.

    Ids are unsigned 32-bit numbers, each word's in one binary value. Words and
    their ids stay in Arrow arrays throughout; only new words become Python strings.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self._ends = np.zeros(1 + max(vocabulary.values()), dtype=bool)
        self._ends[[number for token, number in vocabulary.items() if token.endswith(WORD_END)]] = True
        # Words met before and their ids, last used first.
        self._known, self._known_ids = pa.array([], pa.string()), pa.array([], pa.large_binary())

    def _encode_stems(self, stems: list[str]) -> pa.LargeBinaryArray:
        """Encode words of plain letters as one text, cut at word ends."""
        [encoding] = self._tokenizer.encode_batch_fast([" ".join(stems)], add_special_tokens=False)
        ids = np.array(encoding.ids, dtype=np.uint32)
        ends = np.flatnonzero(self._ends[ids]) + 1
        if len(ends) != len(stems):
            raise ValueError(f"the vocabulary does not end each word with {WORD_END}")
        return binary_runs(ids.tobytes(), 4 * ends)

    def _encode_others(self, words: list[str]) -> pa.LargeBinaryArray:
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return pa.array([array("I", encoding.ids).tobytes() for encoding in encodings], pa.large_binary())

    def _look_up(self, words: pa.StringArray) -> pa.LargeBinaryArray:
        """Ids of distinct words; only those not remembered are encoded."""
        place = pc.fill_null(pc.index_in(words, value_set=self._known), -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(place < 0)
        plain = pc.match_substring_regex(words.take(pa.array(new)), f"^[{LETTERS}]+$").to_numpy(zero_copy_only=False)
        ids, count = [self._known_ids], len(self._known)
        for rows, encode in ((new[plain], self._encode_stems), (new[~plain], self._encode_others)):
            for start in range(0, len(rows), ENCODED):
                block = rows[start : start + ENCODED]
                ids.append(encode(words.take(pa.array(block)).to_pylist()))
                place[block] = np.arange(count, count + len(block))
                count += len(block)
        found = pa.concat_arrays(ids).take(pa.array(place))
        self._remember(words, found, place)
        return found

    def _remember(self, words: pa.StringArray, ids: pa.LargeBinaryArray, place: np.ndarray) -> None:
        """Put these words first; those not used for longest are forgotten."""
        short = pc.less_equal(pc.binary_length(words), LONGEST_REMEMBERED)
        words, ids = words.filter(short), ids.filter(short)
        unused = np.ones(len(self._known), dtype=bool)
        unused[place[place < len(unused)]] = False
        older = pa.array(np.flatnonzero(unused)[: max(0, REMEMBERED - len(words))])
        self._known = pa.concat_arrays([words, self._known.take(older)])
        self._known_ids = pa.concat_arrays([ids, self._known_ids.take(older)])

    def _word_ids(self, words: pa.StringArray) -> pa.LargeBinaryArray:
        """Ids of each word. Plain ones are looked up without capitals, and their punctuation apart."""
        found = pc.extract_regex(words, PLAIN)
        stems = pc.coalesce(pc.utf8_lower(pc.struct_field(found, "stem")), words)
        tails = pc.fill_null(pc.struct_field(found, "tail"), "")
        parts = pa.concat_arrays([stems, tails]).dictionary_encode()
        ids = self._look_up(parts.dictionary).take(parts.indices)
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], pa.scalar(b"", pa.large_binary()))

    def encode(self, texts: pa.StringArray) -> list[np.ndarray]:
        texts = pc.fill_null(texts, "")
        # Texts with such controls are rare and encoded whole.
        odd = pc.match_substring_regex(texts, CONTROLS)
        split = pc.utf8_split_whitespace(pc.if_else(odd, "", texts))
        words = split.flatten().dictionary_encode()
        ids = self._word_ids(words.dictionary).take(words.indices)

        # The words' ids now stand in the order of the texts, without gaps.
        _, offsets, data = ids.buffers()
        ends = np.frombuffer(offsets, dtype=np.int64)[: len(ids) + 1] // 4 if len(ids) else np.zeros(1, dtype=np.int64)
        flat = np.frombuffer(data or b"", dtype=np.uint32)[: ends[-1]]
        bounds = ends[split.offsets.to_numpy() - split.offsets[0].as_py()]
        encoded = np.split(flat, bounds[1:-1]) if len(texts) else []
        for row in np.flatnonzero(odd.to_numpy(zero_copy_only=False)):
            encoded[row] = np.array(self._tokenizer.encode(texts[int(row)].as_py(), add_special_tokens=False).ids, dtype=np.uint32)
        return encoded


def small_parts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The rows in runs of about ``size`` bytes of text (second column), or one longer text."""
    for batch in batches:
        sizes = np.cumsum([len(text.as_buffer()) if text.is_valid else 0 for text in batch.column(1)])
        cuts = [0, *(np.flatnonzero(np.diff(sizes // size)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if start < end:
                yield batch.slice(start, end - start)


@lru_cache(maxsize=1)
def encoder_for(tokenizer_file: str) -> WordEncoder:
    """One encoder per worker process, so that its known words serve the next task too."""
    return WordEncoder(tokenizer_file)


class OpenWindows:
    """Open windows by remaining room, in a tree whose nodes count the windows below them."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = self._leaves + room
        while node:
            self._count[node] += change
            node >>= 1

    def put(self, window: int, room: int) -> None:
        self._windows[room].append(window)
        self._add(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (window, room) of the window with the least room of at least ``length``."""
        count, node = self._count, self._leaves + length
        if not count[node]:
            # Climb to the first ancestor with windows to the right, then go down leftmost.
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._add(room, -1)
        return self._windows[room].pop(), room


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """(window, offset) of each piece; longest pieces are placed first, equal ones in the given order."""
    windows, opened = OpenWindows(capacity), 0
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        window, room = windows.take_tightest(lengths[piece]) or (opened, capacity)
        opened = max(opened, window + 1)
        placed[piece] = (window, capacity - room)
        if left := room - lengths[piece]:
            windows.put(window, left)
    return placed


PIECE = pa.schema(
    [
        ("_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)


def pack_documents(
    documents: DataFrame, tokenizer_file: str, sequence_length: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of a document: its tokens (``ids``, little-endian unsigned 32-bit), where they start
    in the document, and the sequence and offset where they lie. Every document ends with ``end_id``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_file)
        sequence = TaskContext.get().partitionId() << 40
        rest: list[tuple] = []

        def place() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            spots = best_fit_decreasing([piece[2] for piece in rest], sequence_length)
            yield from rows([(*piece, sequence + window, offset) for piece, (window, offset) in zip(rest, spots, strict=True)])
            sequence += 1 + max((window for window, _ in spots), default=-1)
            rest.clear()

        for part in small_parts(batches, HANDED_ON):
            full = []
            for number, encoded in zip(part.column(0).to_pylist(), encoder.encode(part.column(1)), strict=True):
                ids = np.append(encoded, np.uint32(end_id)).astype("<u4")
                whole = len(ids) // sequence_length * sequence_length
                for start in range(0, whole, sequence_length):
                    full.append((number, start, sequence_length, ids[start : start + sequence_length].tobytes(), len(ids), sequence, 0))
                    sequence += 1
                if whole < len(ids):
                    rest.append((number, whole, len(ids) - whole, ids[whole:].tobytes(), len(ids)))
                if len(full) >= 1024:
                    yield from rows(full)
                    full = []
                if len(rest) == GROUP:
                    yield from place()
            yield from rows(full)
        yield from place()

    def rows(pieces: list[tuple]) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(pieces), 1024):
            columns = zip(*pieces[start : start + 1024], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECE, strict=True)], schema=PIECE)

    kind = "_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    packed = documents.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(pack, kind)
    return packed.withColumnRenamed("_id", id_col)
