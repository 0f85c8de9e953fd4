"""Quality measures, tokens and packing against plain statements of their rules."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from inspectra.llm import bpe, packing, quality

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def measures(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    windows = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_match_a_direct_count(documents, odd_texts):
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    found = {r.doc_id: tuple(r[n] for n in names) for r in quality.judge(documents).collect()}
    assert found == {n * 3: measures(text) for n, text in enumerate(odd_texts)}


def test_rules_outvote_single_mistakes_and_drop_junk(spark):
    pick = random.Random(3)
    # Invented prose, and junk made of the same words with symbols.
    words = ["river", "stone", "light", "walked", "over", "under", "green", "morning", "slowly", "house", "and", "the"]
    good = [". ".join(" ".join(pick.choices(words, k=9)).capitalize() for _ in range(12)) + "." for _ in range(60)]
    junk = [" ".join(f"{w}%%%" for w in pick.choices(words, k=90)) for _ in range(12)]
    rows = [(n, text) for n, text in enumerate(good + junk)]
    kept = {r.doc_id: r.kept for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {n: n < len(good) for n, _ in rows}


@pytest.fixture(scope="module")
def strange_texts():
    pick = random.Random(5)
    alphabet = " \t\n\x1c\x1f\x85\xa0　aAbΣσςéé'sS't12٣#-_.İßﬁ語🙂 the theaaaa"
    ends = ["", "<|endoftext|>", " <|startoftext|>x", "aaaaaaa", " "]
    return ["".join(pick.choices(alphabet, k=pick.randint(0, 50))) + pick.choice(ends) for _ in range(1500)]


def test_pair_index_gives_the_published_tokens_and_back(strange_texts):
    published, codec = Tokenizer.from_file(BYTE_BPE), bpe.Codec(BYTE_BPE)
    for text, ids in zip(strange_texts, codec.encode(strange_texts), strict=True):
        assert ids.tolist() == published.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text


def test_documents_survive_the_round_trip(documents, no_documents, odd_texts):
    rows = bpe.encode_and_decode(documents, BYTE_BPE).collect()
    assert {r.doc_id: r.decoded for r in rows} == {n * 3: text or "" for n, text in enumerate(odd_texts)}
    assert bpe.encode_and_decode(no_documents, BYTE_BPE).count() == 0


def test_word_cache_changes_no_token(strange_texts):
    published, encoder = Tokenizer.from_file(WORD_BPE), packing.WordEncoder(WORD_BPE)
    letters = [f"{chr(n)} a{chr(n)}B. {chr(n)}!?" for n in range(1, 0x500)]
    for texts in (strange_texts, letters, ["Hello, hello. HELLO!! <|ENDOFTEXT|>"], []):
        for text, ids in zip(texts, encoder.encode(pa.array(texts, pa.string())), strict=True):
            assert ids.tolist() == published.encode(text or "", add_special_tokens=False).ids


def test_words_in_use_are_encoded_once_however_many_others_pass(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 60)
    published, encoder = Tokenizer.from_file(WORD_BPE), packing.WordEncoder(WORD_BPE)
    handed = Counter()

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            handed.update(word for text in texts for word in text.split())
            return published.encode_batch_fast(texts, **options)

    encoder._tokenizer = Recorder()
    pick = random.Random(9)
    for _ in range(20):
        # Invented words, new in each text, around a few that every text has.
        text = " ".join(["River", "river,", "don't", *("".join(pick.choices("abcdefgh", k=12)) for _ in range(40)), "river"])
        [ids] = encoder.encode(pa.array([text]))
        assert ids.tolist() == published.encode(text, add_special_tokens=False).ids
    assert handed["river"] == handed["don't"] == 1


def test_best_fit_takes_the_tightest_window():
    pick = random.Random(1)
    lengths = [pick.randint(1, 64) for _ in range(500)]
    rooms, expected = [], {}
    for piece in sorted(range(500), key=lambda i: -lengths[i]):
        fits = [room for room in rooms if room >= lengths[piece]]
        room = min(fits, default=64)
        if fits:
            rooms.remove(room)
        rooms.append(room - lengths[piece])
        expected[piece] = 64 - room
    placed = packing.best_fit_decreasing(lengths, 64)
    assert {piece: offset for piece, (_, offset) in enumerate(placed)} == expected
    assert len({window for window, _ in placed}) == len(rooms)


def test_packing_places_every_token_once(documents, no_documents, odd_texts):
    published = Tokenizer.from_file(WORD_BPE)
    pieces = packing.pack_documents(documents, WORD_BPE, sequence_length=64).toPandas()
    for number, text in enumerate(odd_texts):
        own = pieces[pieces.doc_id == number * 3].sort_values("start")
        ids = [i for part in own.ids for i in np.frombuffer(part, "<u4").tolist()]
        assert ids == [*published.encode(text or "", add_special_tokens=False).ids, 1]
        assert set(own.doc_tokens) == {len(ids)}
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]]
        assert sequence.length.sum() <= 64
    assert packing.pack_documents(no_documents, WORD_BPE).count() == 0
