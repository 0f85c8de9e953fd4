"""Document quality by weak supervision, in built-in column expressions only.

Simple rules look at measures of a text and each votes *good*, *bad* or
abstains. No rule decides alone: expectation-maximisation over the votes of the
whole corpus estimates how often each rule is right, and a document's posterior
probability of being good combines its votes by those accuracies.

Defined results for odd input: a null text counts as empty; an empty text has
zero for every measure and fails the base check; repeated rows are measured
each on its own; an empty table gives an empty result. Only the id and text
columns are read, so other columns can have any name.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectra.plans.warehouse import stored

SPACE = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]"

GOOD, ABSTAIN, BAD = 1, 0, -1


def measure(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the measures that the rules and the base check use.

    Words are runs of characters other than space and U+0009-U+000D.
    ``n_repeat_words`` counts the words lying in a three-word window that occurs
    at least twice in the text.
    """
    texts = documents.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    parts = texts.select(
        id_col,
        "_text",
        F.split("_text", r"[\x20\x09-\x0D]").alias("_parts"),
        F.filter(F.split("_text", "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "").alias("_lines"),
    )
    split = parts.withColumn("_words", F.array_remove("_parts", ""))
    ends = F.filter("_lines", lambda line: F.substring(F.rtrim(line), -3, 3).rlike(r"[^.!?][.!?][\"')]?$"))
    measured = split.select(
        id_col,
        F.size("_words").cast("long").alias("n_words"),
        (F.length("_text") - F.size("_parts") + 1).cast("long").alias("word_chars"),  # all but the white space
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        F.regexp_count("_text", F.lit("!!")).cast("long").alias("n_shouts"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(ends).cast("long").alias("n_sentence_lines"),
        once("_words", repeated_starts()).alias("_starts"),
    )
    covered = F.expr(
        "aggregate(_starts, struct(0L AS n, -3 AS last),"
        " (a, i) -> struct(a.n + least(3, i - a.last) AS n, i AS last), a -> a.n)"
    )
    return measured.withColumn("n_repeat_words", covered).drop("_starts")


def repeated_starts() -> str:
    """SQL lambda from the words of a text to the sorted starts of its repeated three-word windows.

    Windows are sorted by hash, so equal ones are neighbours; where two hashes are equal, the words decide.
    """
    hashed = "transform(sequence(0, size(w) - 3), i -> struct(xxhash64(w[i], w[i + 1], w[i + 2]) AS h, i AS i))"

    def same(other: str) -> str:
        return f"(x.h = {other}.h AND w[x.i] = w[{other}.i] AND w[x.i + 1] = w[{other}.i + 1] AND w[x.i + 2] = w[{other}.i + 2])"

    equal = f"(x, n) -> (n > 0 AND {same('s[n - 1]')}) OR (n < size(s) - 1 AND {same('s[n + 1]')})"
    starts = f"transform(array(sort_array({hashed})), s -> transform(filter(s, {equal}), x -> x.i))[0]"
    return f"w -> CASE WHEN size(w) < 3 THEN array() ELSE sort_array({starts}) END"


def once(value: str, function: str) -> Column:
    """Apply a one-argument lambda to an expression that is evaluated once per row.

    A column named inside a nested lambda is computed again for every element
    whenever the optimiser inlines its definition there (a filter pushed down
    does that); a lambda variable never is.
    """
    return F.expr(f"transform(array({value}), {function})[0]")


def base_failed() -> Column:
    """Too short to judge, or mostly repeated phrases."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def rule_votes() -> dict[str, Column]:
    """Each rule's vote on a measured document: 1 good, -1 bad, 0 no opinion."""
    words, lines = F.col("n_words"), F.col("n_lines")

    def bad(condition: Column) -> Column:
        return F.when(condition, BAD).otherwise(ABSTAIN)

    sentences = F.col("n_sentence_lines")
    return {
        "symbols": bad(10 * F.col("n_symbols") > words),
        "repeated_phrases": bad(10 * F.col("n_repeat_words") > 3 * words),
        "repeated_lines": bad((lines >= 4) & (10 * F.col("n_dup_lines") > 3 * lines)),
        "upper_case": bad(2 * F.col("n_upper") > F.col("word_chars")),
        "shouting": bad(10 * F.col("n_shouts") > words),
        "word_length": bad((F.col("word_chars") < 2 * words) | (F.col("word_chars") > 15 * words)),
        "prose": F.when((2 * sentences >= lines) & (50 * F.col("n_symbols") <= words), GOOD)
        .when((lines >= 4) & (10 * sentences < lines), BAD)
        .otherwise(ABSTAIN),
    }


@dataclass(frozen=True)
class RuleModel:
    """How often each rule is right when it votes, and the share of good documents assumed before any vote."""

    accuracy: dict[str, float]
    prior: float

    def probability(self) -> Column:
        """Posterior probability that a document with columns ``vote_<rule>`` is good."""
        logit: Column = F.lit(math.log(self.prior / (1 - self.prior)))
        for rule, right in self.accuracy.items():
            logit = logit + F.col(f"vote_{rule}") * math.log(right / (1 - right))
        return 1 / (1 + F.exp(-logit))


def estimate(votes: DataFrame, rules: list[str], prior: float = 0.5, rounds: int = 50) -> RuleModel:
    """Accuracies by expectation-maximisation over the votes of all rows that pass the base check.

    Votes are first counted by pattern, so what reaches the driver is bounded by
    2 * 3 ** len(rules) rows whatever the corpus size. Every rule starts at 0.8 and
    carries one hundredth of the corpus as pseudo-votes at that accuracy, which
    keeps rules that hardly ever vote from drifting.
    """
    counted = votes.groupBy("base_failed", *[f"vote_{r}" for r in rules]).count().collect()
    patterns = [p for p in counted if not p["base_failed"]]
    total = sum(p["count"] for p in patterns)
    accuracy = dict.fromkeys(rules, 0.8)
    pseudo = max(1.0, total / 100)
    for _ in range(rounds):
        right, cast = dict.fromkeys(rules, 0.8 * pseudo), dict.fromkeys(rules, pseudo)
        for p in patterns:
            logit = math.log(prior / (1 - prior)) + sum(p[f"vote_{r}"] * math.log(accuracy[r] / (1 - accuracy[r])) for r in rules)
            good = 1 / (1 + math.exp(-logit))
            for r in rules:
                if vote := p[f"vote_{r}"]:
                    cast[r] += p["count"]
                    right[r] += p["count"] * (good if vote == GOOD else 1 - good)
        accuracy = {r: min(0.999, max(0.501, right[r] / cast[r])) for r in rules}
    return RuleModel(accuracy, prior)


def judge(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Measures, ``base_failed``, every rule's vote, ``quality`` and the verdict ``kept`` for each document."""
    rules = rule_votes()
    # The measures are stored because both the estimate and the verdict need them.
    judged = stored(measure(documents, id_col, text_col)).withColumn("base_failed", base_failed())
    voted = judged.withColumns({f"vote_{name}": vote for name, vote in rules.items()})
    model = estimate(voted, list(rules))
    quality = voted.withColumn("quality", model.probability())
    return quality.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
