"""Languages of a document as a mixture, inferred from n-gram likelihoods.

Training counts hashed byte trigrams per language over all labelled texts. A
document is then modelled as n-grams drawn from a mixture of languages:
expectation-maximisation estimates the proportions, and the set of languages is
the one with the best likelihood after a penalty per language, so a few quoted
words do not add a language while a quoted page does.

Defined results for odd input: a null text or one without letters is ``und``
with score 0 and no languages; repeated rows get equal results; with nothing to
learn from every document is ``und``; an empty table gives an empty result.
Only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
#: Numbers such as ½ or Ⅷ are no letters.
LETTER = regex.compile(r"\p{L}")
#: Bytes turned into n-grams at once.
PIECE = 1 << 20

#: ASCII characters that are no letters separate words; bytes above 127 belong to letters.
_FOLD = np.array([b if chr(b).isalpha() or b > 127 else 32 for b in range(256)], dtype=np.uint32)


def trigram_counts(text: str) -> np.ndarray:
    """Counts of the text's byte trigrams by hash bucket, lower-cased, without those that are mostly space."""
    data = _FOLD[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), dtype=np.uint8)]
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for start in range(0, len(data) - 2, PIECE):
        part = data[start : start + PIECE + 2]
        a, b, c = part[:-2], part[1:-1], part[2:]
        grams = ((a << 16) | (b << 8) | c)[(b != 32) & ((a != 32) | (c != 32))]
        counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(16), minlength=BUCKETS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """Log-free n-gram probabilities: one row per bucket, one column per language."""

    languages: tuple[str, ...]
    likelihood: np.ndarray

    def mixture(self, text: str | None, penalty: float = 8.0, rounds: int = 30) -> list[tuple[str, float]]:
        """Languages of the text with their proportions, largest first; empty if it has no letter.

        ``penalty`` is the gain in log-likelihood, in units of the log of the
        number of n-grams, that a further language must bring.
        """
        if text is None or not self.languages or not LETTER.search(text):
            return []
        counts = trigram_counts(text)
        seen = np.flatnonzero(counts > 0)
        if not len(seen):
            return [(self.languages[0], 1 / len(self.languages))]
        weight, table = counts[seen].astype(float), self.likelihood[seen]
        total = weight.sum()
        price = penalty * np.log(total + 1)
        alone = weight @ np.log(table)
        best = int(np.argmax(alone))
        chosen, score, shares, current = [best], alone[best], np.ones(1), table[:, best]
        while len(chosen) < len(self.languages):
            # The likelihood is concave in the shares, so its slope towards a language bounds what that language can add.
            slope = (weight / current) @ table - total
            trials = []
            for extra in np.flatnonzero(slope > price):
                if extra not in chosen:
                    part = table[:, [*chosen, extra]]
                    mix = np.full(part.shape[1], 1 / part.shape[1])
                    for _ in range(rounds):
                        mix = mix * (part.T @ (weight / (part @ mix))) / total
                    trials.append((weight @ np.log(part @ mix), int(extra), mix))
            top = max(trials, key=lambda t: t[0], default=None)
            if top is None or top[0] - score <= price:
                break
            score, shares = top[0], top[2]
            chosen.append(top[1])
            current = table[:, chosen] @ shares
        order = np.argsort(-shares, kind="stable")
        return [(self.languages[chosen[i]], float(min(1.0, shares[i]))) for i in order]


def learn_languages(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Count every labelled text. What reaches the driver is bounded: 65,536 counts per language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1), strict=True):
                counts = trigram_counts(text.as_py())
                if (so_far := totals.get(name := lang.as_py())) is None:
                    totals[name] = counts
                else:
                    so_far += counts
        for name, counts in totals.items():
            seen = np.flatnonzero(counts > 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(counts[seen])], names=["lang", "bucket", "n"]
            )

    labelled = documents.select(F.col(text_col), F.col(lang_col)).where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    counts = labelled.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = counts.toArrow().to_pandas()
    languages = tuple(sorted(found["lang"].unique()))
    table = np.zeros((BUCKETS, len(languages)))
    for column, name in enumerate(languages):
        own = found[found["lang"] == name]
        table[own["bucket"].to_numpy(), column] = own["n"]
    return LanguageModel(languages, (table + smoothing) / (table + smoothing).sum(axis=0))


def identify_languages(documents: DataFrame, model: LanguageModel, text_col: str = "text") -> Column:
    """A column of structs: ``lang_pred`` (largest share, or ``und``), ``score`` (that share) and all ``languages``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # bounded: BUCKETS numbers per language

    @F.arrow_udf("struct<lang_pred: string, score: double, languages: array<struct<lang: string, share: double>>>")
    def identify(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            found = shared.value.mixture(text.as_py())
            rows.append(
                {
                    "lang_pred": found[0][0] if found else "und",
                    "score": found[0][1] if found else 0.0,
                    "languages": [{"lang": lang, "share": share} for lang, share in found],
                }
            )
        kind = pa.struct({"lang_pred": pa.string(), "score": pa.float64(), "languages": pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()}))})
        return pa.array(rows, kind)

    # Called non-deterministic, or a filter on the result would run it a second time.
    return identify.asNondeterministic()(F.col(text_col))
