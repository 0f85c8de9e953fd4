"""Byte-level BPE encoding and decoding with a published vocabulary.

Texts repeat their words, so a task encodes each distinct word once. All new
words of a block are merged together over a pair occurrence index: it maps each
mergeable pair to every position where it stands, the active merge ranks are
applied in ascending order, and each merge updates just the lists of the pairs
around it.

Defined results for odd input: a null or empty text has no tokens and decodes
to the empty text; repeated rows get equal results; an empty table gives an
empty result. Only the id and text columns are read.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.llm.packing import SPACE, small_parts

#: Distinct words merged over one index, and words remembered with their ids.
BLOCK = 250_000
REMEMBERED = 600_000
#: Bytes of text encoded before their results are handed on.
HANDED_ON = 8_000_000

#: A word with the space before it, or white space; what the finer pattern finds never crosses these.
CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: The split pattern that byte-level vocabularies of this family are published with.
WORD = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if it prints, else the next one from U+0100."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256))
    return [chr(b) if b in prints else chr(256 + next(others)) for b in range(256)]


class Codec:
    """Encoder and decoder for one tokenizer file."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            published = json.load(file)
        vocabulary = published["model"]["vocab"]
        letters = byte_letters()
        self._byte_ids = np.array([vocabulary[letter] for letter in letters])
        merges = published["model"]["merges"]
        self._left = np.array([vocabulary[left] for left, _ in merges], dtype=np.int64)
        self._right = np.array([vocabulary[right] for _, right in merges], dtype=np.int64)
        self._merged = np.array([vocabulary[left + right] for left, right in merges], dtype=np.int64)
        # Two numbers that are no tokens: the end of a word, and a place that was merged into the one before.
        self._end = max(vocabulary.values()) + 1
        self._gone = self._end + 1
        pairs = self._pair(self._left, self._right)
        self._rank_order = np.argsort(pairs)
        self._pairs = pairs[self._rank_order]
        as_byte = {letter: byte for byte, letter in enumerate(letters)}
        self._special = {t["content"]: t["id"] for t in published["added_tokens"]}
        self._bytes = [b""] * (max([*vocabulary.values(), *self._special.values()]) + 1)
        for token, number in vocabulary.items():
            if token not in self._special:
                self._bytes[number] = bytes(as_byte[letter] for letter in token)
        for token, number in self._special.items():
            self._bytes[number] = token.encode()
        self._special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) + ")")
        self._known: dict[str, bytes] = {}

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * (self._gone + 1) + right

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, or the number of merges if it has none."""
        pairs = self._pair(left, right)
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pairs, self._rank_order[at], len(self._pairs))

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word (unsigned 32-bit), all merged over one pair occurrence index."""
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ends = np.cumsum(sizes + 1)
        ids = np.full(1 + int(sizes.sum()) + len(words), self._end)  # an end before the first word and after each
        inside = np.ones(len(ids), dtype=bool)
        inside[0] = inside[ends] = False
        ids[inside] = self._byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)

        ranks = self._ranks(ids[:-1], ids[1:])
        positions = np.argsort(ranks, kind="stable")[: np.count_nonzero(ranks < len(self._pairs))]
        active, starts = np.unique(ranks[positions], return_index=True)
        occurrences = {rank: [found] for rank, found in zip(active.tolist(), np.split(positions, starts[1:]), strict=True)} if len(active) else {}
        active = active.tolist()  # sorted, so already a heap
        while active:
            rank = heapq.heappop(active)
            found = occurrences.pop(rank)
            at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            left, right, merged = self._left[rank], self._right[rank], self._merged[rank]
            follower = after[at]
            # Earlier merges may have taken one of the two.
            stands = (ids[at] == left) & (ids[follower] == right)
            at, follower = at[stands], follower[stands]
            if left == right and len(at) > 1:
                free, taken = [], -1
                for n, (first, second) in enumerate(zip(at.tolist(), follower.tolist(), strict=True)):
                    if first != taken:
                        free.append(n)
                        taken = second
                at, follower = at[free], follower[free]
            if not len(at):
                continue
            behind = after[follower]
            ids[at], ids[follower] = merged, self._gone
            after[at], before[behind] = behind, at
            previous = before[at]
            places = np.concatenate((previous, at))
            new = self._ranks(ids[places], ids[after[places]])
            if (known := new < len(self._pairs)).any():
                places, new = places[known], new[known]
                order = np.argsort(new, kind="stable")
                places, new = places[order], new[order]
                cuts = [0, *(np.flatnonzero(new[1:] != new[:-1]) + 1).tolist(), len(new)]
                for start, end in zip(cuts, cuts[1:], strict=False):
                    if (number := int(new[start])) in occurrences:
                        occurrences[number].append(places[start:end])
                    else:
                        occurrences[number] = [places[start:end]]
                        heapq.heappush(active, number)
        tokens = ids < self._end
        cuts = 4 * np.concatenate(([0], np.cumsum(tokens)[ends]))
        encoded = ids[tokens].astype(np.uint32).tobytes()
        return [encoded[start:end] for start, end in zip(cuts.tolist(), cuts[1:].tolist(), strict=False)]

    def _learn(self, chunks: list[str]) -> None:
        for start in range(0, len(chunks), BLOCK):
            block = chunks[start : start + BLOCK]
            split = [WORD.findall(chunk) for chunk in block]
            words = list(dict.fromkeys(word for parts in split for word in parts))
            merged = self.merge([word.encode("utf-8") for word in words])
            ids = dict(zip(words, merged, strict=True))
            for chunk, parts in zip(block, split, strict=True):
                self._known[chunk] = b"".join([ids[word] for word in parts])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; special tokens that a text spells out become their own ids."""
        # Odd places of the split hold special tokens.
        pieces = [self._special_pattern.split(text) if text else [] for text in texts]
        chunks = [[[part] if n % 2 else CHUNK.findall(part) for n, part in enumerate(parts)] for parts in pieces]
        if len(self._known) > REMEMBERED:
            self._known.clear()
        for token, number in self._special.items():
            self._known[token] = np.uint32(number).tobytes()
        known = self._known
        self._learn([c for c in set().union(*(part for parts in chunks for part in parts)) if c not in known])
        return [np.frombuffer(b"".join([known[c] for part in parts for c in part]), dtype=np.uint32) for parts in chunks]

    def decode(self, ids: np.ndarray) -> str:
        """Text of the tokens; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self._bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def codec_for(tokenizer_file: str) -> Codec:
    """One codec per worker process, so that its known words serve the next task too."""
    return Codec(tokenizer_file)


def encode_and_decode(documents: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, its token ``ids`` and the text ``decoded`` from them."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(tokenizer_file)
        for part in small_parts(batches, HANDED_ON):
            encoded = codec.encode(part.column(1).to_pylist())
            offsets = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(offsets, np.concatenate(encoded).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), ids, pa.array([codec.decode(found) for found in encoded], pa.string())], names=["_id", "ids", "decoded"]
            )

    texts = documents.select(F.col(id_col).cast("long"), F.col(text_col))
    return texts.mapInArrow(convert, "_id long, ids array<int>, decoded string").withColumnRenamed("_id", id_col)
