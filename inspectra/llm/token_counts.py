"""Token counts of texts, without their tokens.

A byte-level vocabulary never merges across the start of a word, so a text has
as many tokens as its pre-tokens together: each word with the space before it.
Their lengths come from two tiers. A compact hash table of the corpus' frequent
pre-tokens is broadcast; what it lacks is encoded once by each worker process,
which remembers it for later texts. Texts never leave their task: only short
lists of frequent pre-tokens do, to build the table.

Defined results for odd input: a null or empty text has no bytes and no tokens;
repeated rows get equal results; an empty table gives an empty result. Only the
id and text columns are read. A special token that a text spells out is one token.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from inspectra.llm.packing import small_parts

#: Unicode white space, as Arrow's patterns write it.
SPACE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: Stands before every pre-token in a marked text. Texts that hold it themselves are encoded whole.
MARK = "\x00"
#: A task reports pre-tokens that are at least this share of its own, so 4,096 at most.
FREQUENT_SHARE = 1 / 4096
#: Entries of the broadcast table; a few megabytes at most, as longer pre-tokens stay out.
TABLE_SIZE = 65_536
LONGEST_FREQUENT = 64
#: Pre-tokens that a worker process remembers beside the table.
REMEMBERED = 300_000
#: Bytes of text split together.
HANDED_ON = 4_000_000


def pre_tokens(texts: pa.StringArray) -> pa.ListArray:
    """Each text cut before every space that a word follows.

    Such a space always starts a pre-token. Other white space stays with what
    stands before it; the tokenizer splits that further.
    """
    # Where no space stands after other white space, a word's space is any space that starts a run.
    runs = pc.match_substring_regex(texts, f"[{SPACE}] ")
    plain = pc.replace_substring(pc.if_else(runs, "", texts), " ", MARK + " ")
    if pc.any(runs).as_py():
        marked = pc.replace_substring_regex(pc.if_else(runs, texts, ""), f" ([^{SPACE}])", MARK + r" \1")
        plain = pc.if_else(runs, marked, plain)
    return pc.split_pattern(plain, MARK)


@lru_cache(maxsize=1)
def tokenizer_for(tokenizer_file: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encoded_lengths(tokenizer: Tokenizer, texts: list[str]) -> list[int]:
    return [len(encoding) for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=1)
def remembered_lengths(tokenizer_file: str) -> dict[str, int]:
    """Lengths that this worker process has looked up before, for its later tasks too."""
    return {}


class TokenCounter:
    """Counts tokens by the table of frequent pre-tokens first, then by what the process remembers."""

    def __init__(self, tokenizer_file: str, words: pa.StringArray, lengths: np.ndarray):
        self._tokenizer = tokenizer_for(tokenizer_file)
        self._known = remembered_lengths(tokenizer_file)
        self._special = list(self._tokenizer.get_added_tokens_decoder().values())
        self._words, self._lengths = words, lengths

    def word_lengths(self, words: pa.StringArray) -> np.ndarray:
        """Number of tokens of each pre-token."""
        place = pc.index_in(words, value_set=self._words)
        missing = np.flatnonzero(place.is_null().to_numpy(zero_copy_only=False))
        lengths = np.zeros(len(words), dtype=np.int64)
        found = np.flatnonzero(place.is_valid().to_numpy(zero_copy_only=False))
        lengths[found] = self._lengths[place.drop_null().to_numpy()]
        rare = words.take(pa.array(missing)).to_pylist()
        if len(self._known) > REMEMBERED:
            self._known.clear()
        new = [word for word in rare if word not in self._known]
        self._known.update(zip(new, encoded_lengths(self._tokenizer, new), strict=True))
        lengths[missing] = [self._known[word] for word in rare]
        return lengths

    def count(self, texts: pa.StringArray) -> np.ndarray:
        """Number of tokens of each text."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring(texts, MARK)
        for token in self._special:
            whole = pc.or_(whole, pc.match_substring(texts, token.content))
        split = pre_tokens(pc.if_else(whole, "", texts))
        words = split.flatten().dictionary_encode()
        totals = np.concatenate(([0], np.cumsum(self.word_lengths(words.dictionary)[words.indices.to_numpy()])))
        bounds = totals[split.offsets.to_numpy() - split.offsets[0].as_py()]
        counts = np.diff(bounds)
        odd = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        counts[odd] = encoded_lengths(self._tokenizer, texts.take(pa.array(odd)).to_pylist())
        return counts


class FrequentWords:
    """Keeps count of a task's pre-tokens in bounded memory; what turns out rare may be forgotten."""

    def __init__(self) -> None:
        self._counts: dict[str, int] = {}
        self._seen = 0

    def add(self, texts: pa.StringArray) -> None:
        words = pre_tokens(pc.fill_null(texts, "")).flatten()
        self._seen += len(words)
        found = pc.value_counts(words)
        # Half the share within one part is the least that can still matter; the rest only costs memory.
        often = pc.greater_equal(found.field("counts"), len(words) * FREQUENT_SHARE / 2)
        short = pc.less_equal(pc.utf8_length(found.field("values")), LONGEST_FREQUENT)
        for entry in found.filter(pc.and_(often, short)).to_pylist():
            self._counts[entry["values"]] = self._counts.get(entry["values"], 0) + entry["counts"]

    def most(self) -> dict[str, int]:
        return {word: count for word, count in self._counts.items() if count >= self._seen * FREQUENT_SHARE}


def frequent_pre_tokens(documents: DataFrame, text_col: str = "text") -> list[str]:
    """The most frequent pre-tokens of the whole corpus, ``TABLE_SIZE`` at most.

    They decide only how fast later counts are found, never what they are.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = FrequentWords()
        for part in small_parts(batches, HANDED_ON):
            frequent.add(part.column(1))
        most = frequent.most()
        yield pa.RecordBatch.from_arrays([pa.array(most.keys(), pa.string()), pa.array(most.values(), pa.int64())], names=["word", "n"])

    texts = documents.select(F.lit(0), F.col(text_col))
    lists = texts.mapInArrow(report, "word string, n long")
    most = lists.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(TABLE_SIZE)
    return [row["word"] for row in most.collect()]


def count_tokens(documents: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, its bytes in UTF-8 (``n_bytes``) and its tokens (``n_tokens``)."""
    words = frequent_pre_tokens(documents, text_col)
    lengths = np.array(encoded_lengths(tokenizer_for(tokenizer_file), words), dtype=np.uint16)
    table = documents.sparkSession.sparkContext.broadcast((pa.array(words, pa.string()), lengths))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer_file, *table.value)
        for part in small_parts(batches, HANDED_ON):
            texts = part.column(1)
            n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([part.column(0), n_bytes, pa.array(counter.count(texts))], names=["_id", "n_bytes", "n_tokens"])

    texts = documents.select(F.col(id_col).cast("long"), F.col(text_col))
    return texts.mapInArrow(count, "_id long, n_bytes long, n_tokens long").withColumnRenamed("_id", id_col)
