"""Credentials in texts, told from look-alikes by a random forest.

Candidates are all unbroken runs of 12 or more key characters, and whatever is
assigned to a credential word or stands in the user part of a URL.
Most are harmless (long words, checksums, card numbers, identifiers, paths), so a random
forest looks at each one's length, changes of character kind, coverage by
dictionary words, the path around it and the words beside it. It learns from
labelled findings.

Defined results for odd input: null and empty texts have no findings; repeated
rows each give theirs; an empty table gives an empty result. Only the id, text
and path columns are read.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{12,}={0,2}")
#: User or token, and password, in a URL.
URL_USER = re.compile(r"://([^\s/:@\"'<>]*)(?::([^\s/\"'<>]*))?@")
#: Names of credentials, at the end of the text before a sign of assignment. The second kind also names other things.
SURE_NAME = re.compile(r"(?i)(?:pass(?:word|wd|phrase)|pwd|secret|credential|token|(?:api|access|secret|private)[_-]?key)s?\d*[\"'`\])]*[ \t]*$")
NAME = re.compile(r"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?i:access|api|auth|authorization|bearer|key|login|pass|private)s?\d*[\"'`\])]*[ \t]*$")
ASSIGNMENT = re.compile(r"[:=]+>?")
#: In quotes, or up to the next white space.
VALUE = re.compile(r"""(?i)[ \t]*(?:(?:bearer|basic)[ \t]+)?(?:"((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'|["'`]?([^\s"'`]\S*))""")
ASSIGNED = re.compile(r"(?i)[=:]>?[ \t]*(?:(?:bearer|basic)[ \t]+)?[\"'`]?$")
#: How keys of well-known services begin.
KEY_PREFIX = re.compile(r"A[KS]IA[A-Z0-9]{16}(?![A-Za-z0-9])|gh[opsu]_|github_pat_|glpat-|sk[-_]|xox[abps]-|AIza")
#: Marks after an unquoted value that belong to the text around it.
CLOSING = "\"'`,;.)]}>"
#: Characters looked at on either side of a candidate.
AROUND = 48

#: Words that stand beside credentials.
CREDENTIAL_WORDS = frozenset("access api apikey auth authorization bearer credential credentials key login passphrase passwd password private pwd secret token".split())
#: Words that stand beside harmless look-alikes.
HARMLESS_WORDS = frozenset("account build call card checksum commit digest etag fax hash id invoice isbn issue md5 order phone revision sha sha1 sha256 ticket tracking uuid version".split())
#: Words that make up identifiers and placeholders.
DICTIONARY = (
    "access account admin api app auth back base beta build cache change client cloud code config data default demo dev digest "
    "document dummy error example file final fixture front image index input insert item key level list load local log main "
    "manager model module name network new node number output page password path placeholder prod project public release "
    "request report response sample secret server service session stage static string system table test text token type update "
    "user value version view web your"
).split()
WORDS = re.compile("|".join(sorted(DICTIONARY, key=len, reverse=True)))
SAMPLE_PATH = re.compile(r"(?i)test|example|sample|fixture|mock|doc")

FEATURES = ("length", "changes", "digits", "capitals", "distinct", "dictionary", "in_path", "sample_path", "credential_words", "harmless_words", "assigned", "quoted", "named", "url_user", "symbols", "blanks", "key_prefix")


def named(text: str, end: int) -> float:
    """2 if a sure name of a credential ends at ``end``, 1 if a possible one does."""
    start = max(0, end - AROUND)
    return 2.0 if SURE_NAME.search(text, start, end) else float(bool(NAME.search(text, start, end)))


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of every value that may be a credential; some lie in others."""
    found = {match.span() for match in RUN.finditer(text)}
    found |= {match.span(match.lastindex) for match in URL_USER.finditer(text)}
    for sign in ASSIGNMENT.finditer(text):
        if named(text, sign.start()) and (value := VALUE.match(text, sign.end())):
            start, end = value.span(value.lastindex)
            found.add((start, start + len(value[3].rstrip(CLOSING)) if value[3] else end))
    return sorted((start, end) for start, end in found if start < end)


def features(text: str, start: int, end: int, path: str | None) -> list[float]:
    """The numbers that the forest decides by, in the order of FEATURES."""
    value, before, after = text[start:end], text[max(0, start - AROUND) : start], text[end : end + AROUND]
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "o" for c in value]
    size = len(kinds)
    assignment = ASSIGNED.search(before)
    in_url = re.search(r"://[^\s/:@]*(:?)$", before) if after.startswith("@") else None
    beside = {*re.findall(r"[a-z0-9]+", before.lower())[-3:], *re.findall(r"[a-z0-9]+", after.lower())[:1]}
    return [
        float(len(value)),
        sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / size,
        kinds.count("d") / size,
        kinds.count("u") / size,
        len(set(value)) / min(size, 64),
        sum(map(len, WORDS.findall(value.lower()))) / size,
        float("/" in value or before.endswith(("/", "\\", ".")) or bool(re.match(r"[/\\.]\w", after))),
        float(bool(path and SAMPLE_PATH.search(path))),
        float(len(beside & CREDENTIAL_WORDS)),
        float(len(beside & HARMLESS_WORDS)),
        float(bool(assignment)),
        float(before.endswith(('"', "'"))),
        named(before, assignment.start()) if assignment else 0.0,
        1.0 + len(in_url[1]) if in_url else 0.0,
        sum(k == "o" and c not in "+/_-= " for k, c in zip(kinds, value, strict=False)) / size,
        value.count(" ") / size,
        float(bool(KEY_PREFIX.match(value))),
    ]


def candidates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """One row per candidate: the document's id, ``start`` and ``length`` in characters, its features, and ``_row``, which numbers the text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for number, text, path, row in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                if text := text.as_py():
                    for start, end in candidate_spans(text):
                        found.append((row, number, start, end - start, *features(text, start, end, path)))
            if found:
                names = ["_row", "_id", "start", "length_chars", *FEATURES]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if n < 4 else pa.float64()) for n, c in enumerate(zip(*found, strict=True))], names=names)

    kind = "_row long, _id long, start long, length_chars long, " + ", ".join(f"{f} double" for f in FEATURES)
    texts = documents.select(F.col(id_col).cast("long"), F.col(text_col), F.col(path_col).cast("string"), F.monotonically_increasing_id())
    return texts.mapInArrow(find, kind).withColumnRenamed("_id", id_col)


def labelled_findings(spark: SparkSession, count: int = 4000, seed: int = 7) -> DataFrame:
    """Findings with ``label`` 1 (credential) or 0 (look-alike): invented values in the surroundings such values have."""
    pick = random.Random(seed)

    def run(alphabet: str, least: int, most: int) -> str:
        return "".join(pick.choices(alphabet, k=pick.randint(least, most)))

    lower, upper, digit = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    mixed, hexadecimal = lower + upper + digit, digit + "abcdef"
    assign = ("=", " = ", ": ", '="', ' = "', ': "', " = '")

    def prose() -> str:
        return " ".join(run(lower, 2, 9) for _ in range(4))

    def word(words: frozenset[str]) -> str:
        return pick.choice(sorted(words))

    def identifier() -> str:
        return pick.choice("-_/").join([*pick.choices(DICTIONARY, k=pick.randint(2, 4)), run(digit, 1, 3)])

    letters, symbols = lower + upper, "!#$%&*+?@^~"
    sure = ("password", "passwd", "pwd", "secret", "token", "db_password", "apiKey", "client_secret", "PASSWORD", "passphrase")

    def password() -> str:
        kinds = [
            lambda: run(lower, 4, 9) + run(digit, 1, 4),
            lambda: run(upper, 1, 1) + run(lower, 3, 8) + run(digit + symbols, 1, 4),
            lambda: run(mixed, 3, 8) + run(symbols, 1, 2) + run(mixed + symbols, 3, 16),
            lambda: run(letters, 8, 40),
        ]
        return pick.choice(kinds)()

    def in_quotes(value: str) -> tuple[str, str]:
        return f"{prose()} {pick.choice(sure)}{pick.choice(assign[3:])}", value

    def plain() -> str:
        parts = pick.choices(DICTIONARY, k=pick.randint(2, 4))
        return pick.choice([lambda: pick.choice("-_/").join(parts), lambda: "".join(map(str.title, parts)), lambda: parts[0] + "".join(map(str.title, parts[1:]))])()

    def placeholder() -> str:
        word = pick.choice(DICTIONARY)
        return pick.choice([word, plain(), f"<{word}>", f"${{{word.upper()}}}", f"{{{{ {word} }}}}", "*" * pick.randint(3, 12), f"config.{word}", "None", "null", "true"])

    def credential() -> tuple[str, str]:
        value = pick.choice([lambda: run(hexadecimal, 16, 64), lambda: run(mixed, 14, 60), lambda: run(upper + digit, 16, 32)])()
        return f"{prose()} {word(CREDENTIAL_WORDS)}{pick.choice(assign)}", value

    makers = {
        1: [
            credential,
            credential,
            lambda: (f"{prose()} ", "AKIA" + run(pick.choice((upper, upper + digit)), 16, 16)), lambda: (f"{prose()} bearer ", run(mixed + "_-", 30, 90)),
            lambda: (f"{prose()} {pick.choice(sure)}{pick.choice(assign)}", password()),
            lambda: in_quotes(password()),
            lambda: in_quotes(pick.choice((" ", "-", "")).join(run(lower, 4, 8) for _ in range(pick.randint(1, 5)))),
            lambda: (f"{prose()} ", pick.choice(("ghp_", "gho_", "sk_live_", "xoxb-", "")) + run(pick.choice((letters, mixed)), 24, 40)),
            lambda: (f"{prose()} {run(lower, 4, 8)}://{run(lower, 3, 8)}:", pick.choice((password, lambda: run(lower, 4, 12)))(), f"@{run(lower, 2, 8)}/"),
            lambda: (f"{prose()} https://", run(mixed, 20, 40), f"@{run(lower, 4, 8)}.org/"),
        ],
        0: [
            lambda: (f"{prose()} {word(HARMLESS_WORDS)}{pick.choice((' ', ': ', ' = '))}", run(hexadecimal, 32, 64)),
            lambda: (f"{prose()} ", run(digit, 12, 19)),
            lambda: (f"{prose()} ", "-".join(run(hexadecimal, n, n) for n in (8, 4, 4, 4, 12))),
            lambda: (f"{prose()} {pick.choice(('', 'key = ', 'token: ', 'id='))}", identifier()),
            lambda: (f"{prose()} https://{run(lower, 4, 9)}.org/", identifier()),
            lambda: (f"{prose()} ", run(lower, 9, 24) + run(digit, 1, 2)),
            lambda: (f"{prose()} ", pick.choice((str, str.title, str.upper))(run(lower, 12, 24))),
            lambda: (f"{prose()} ", pick.choice("-/").join(run(lower, 3, 9) for _ in range(3))),
            lambda: (f"{prose()} ", plain()),
            lambda: (f"{prose()} {pick.choice(sure)}{pick.choice(assign)}", placeholder()),
            lambda: (f"{prose()} {pick.choice(('key', 'token', 'secret', 'password', 'access', 'login'))}: ", run(lower, 1, 9)),
            lambda: (f"{prose()} {pick.choice(('key', 'api', 'access', 'login', 'auth'))}{pick.choice(assign)}", pick.choice((run(lower, 1, 9), run(digit, 1, 5)))),
            lambda: (f"{prose()} ssh://", run(lower, 3, 8), f"@{run(lower, 4, 8)}.org/"),
        ],
    }
    rows = []
    while len(rows) < count:
        label = len(rows) % 2
        before, value, *behind = pick.choice(makers[label])()
        quote = before[-1] if before[-1] in "\"'" else ""
        after = f"{word(CREDENTIAL_WORDS)} = " if pick.random() < 0.2 else ""
        text = f"{before}{value}{quote}{''.join(behind)} {after}{prose()}"
        path = pick.choice(("src", "lib/main", "notes", "tests/unit" if not label else "deploy"))
        rows.append((label, *features(text, len(before), len(before) + len(value), path)))
    # From Arrow, as a list of rows would start a second set of Python workers.
    return spark.createDataFrame(pa.table(dict(zip(("label", *FEATURES), map(pa.array, zip(*rows, strict=True)), strict=True))))


def train_forest(labelled: DataFrame, trees: int = 30, depth: int = 8, seed: int = 7) -> PipelineModel:
    """A forest fitted to labelled findings (``label`` and the FEATURES)."""
    forest = RandomForestClassifier(featuresCol="_features", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="_features"), forest]).fit(labelled)


def scan_secrets(documents: DataFrame, forest: PipelineModel, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """One row per credential: the document's id, ``start`` and ``length`` in characters, and its ``probability``. None lies in another."""
    judged = forest.transform(candidates(documents, id_col, text_col, path_col))
    found = judged.select("_row", id_col, "start", F.col("length_chars").alias("length"), vector_to_array("probability")[1].alias("probability"))
    # The credentials of one text are bounded by its length.
    earlier = Window.partitionBy("_row").orderBy("start", F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    reached = found.where(F.col("probability") >= threshold).withColumn("_reached", F.max(F.col("start") + F.col("length")).over(earlier))
    return reached.where(F.col("_reached").isNull() | (F.col("start") + F.col("length") > F.col("_reached"))).drop("_row", "_reached")


def masked(text: Column, spans: Column, mask: str = "<SECRET>") -> Column:
    """The text with each (start, length) span replaced by ``mask``; unchanged where ``spans`` is null."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for whole, places in zip(texts.to_pylist(), found.to_pylist(), strict=True):
            at, parts = 0, []
            for place in sorted(places, key=lambda p: p["start"]):
                if place["start"] >= at:
                    parts += [whole[at : place["start"]], mask]
                at = max(at, place["start"] + place["length"])
            out.append("".join(parts) + whole[at:])
        return pa.array(out, pa.string())

    # Python sees every row, also those that keep their text.
    return F.when(spans.isNull(), text).otherwise(cut(F.coalesce(text, F.lit("")), F.coalesce(spans, F.array().cast("array<struct<start: long, length: long>>"))))
