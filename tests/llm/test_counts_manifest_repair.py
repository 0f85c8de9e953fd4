"""Token counts, the dataset manifest and conversation repair against plain statements of their rules."""

import os
import random
import re
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from inspectra.llm import conversation_repair, manifest, token_counts

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("frequent", [[], [" the", "a", " ", "\n"]])
def test_both_tiers_give_the_published_lengths(frequent):
    pick = random.Random(5)
    alphabet = " \t\n\x00\x1c\x85\xa0　aAbéé'sS't12٣#-_.语🙂 the theaaaa"
    texts = ["".join(pick.choices(alphabet, k=pick.randint(0, 40))) + pick.choice(["", "<|endoftext|>", "  ", " \n"]) for _ in range(3000)]
    published = Tokenizer.from_file(BYTE_BPE)
    lengths = token_counts.encoded_lengths(published, frequent)
    counter = token_counts.TokenCounter(BYTE_BPE, pa.array(frequent, pa.string()), token_counts.np.array(lengths, dtype="uint16"))
    assert counter.count(pa.array(texts)).tolist() == [len(published.encode(text, add_special_tokens=False)) for text in texts]


def test_every_document_is_counted(documents, no_documents, odd_texts):
    published = Tokenizer.from_file(BYTE_BPE)
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(documents, BYTE_BPE).collect()}
    texts = [text or "" for text in odd_texts]
    assert found == {n * 3: (len(t.encode()), len(published.encode(t, add_special_tokens=False))) for n, t in enumerate(texts)}
    assert token_counts.count_tokens(no_documents, BYTE_BPE).count() == 0


def test_frequent_words_come_from_the_whole_corpus(spark):
    rows = [("one two two",)] * 50 + [("rare",)]
    assert set(token_counts.frequent_pre_tokens(spark.createDataFrame(rows, "text string"))) >= {"one", " two"}


# ---------------------------------------------------------------- manifest

def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root and every leaf's siblings, built level by level."""
    proofs, under = [""] * len(nodes), [[n] for n in range(len(nodes))]
    while len(nodes) > 1:
        above, held = [], []
        for start in range(0, len(nodes), 8):
            run = nodes[start : start + 8]
            for slot in range(len(run)):
                for leaf in under[start + slot]:
                    proofs[leaf] += "".join(run[:slot] + run[slot + 1 :])
            above.append(digest(run))
            held.append([leaf for group in under[start : start + 8] for leaf in group])
        nodes, under = above, held
    return nodes[0], proofs


def expected_manifest(rows):
    """(id, leaf, subroot, root, proof) of rows (doc_id, source, lang, n_chars, text)."""
    def shown(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    parts = {}
    for row in rows:
        parts.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, digest(map(shown, row)), row[0]))
    names = sorted(parts, key=lambda name: (name is not None, (name or "").encode()))
    trees = [tree([leaf for _, _, leaf, _ in sorted(parts[name], key=lambda p: p[:3])]) for name in names]
    root, above = tree([subroot for subroot, _ in trees])
    return sorted(
        (number is not None, number or 0, leaf, subroot, root, proof + upper)
        for name, (subroot, proofs), upper in zip(names, trees, above, strict=True)
        for (_, _, leaf, number), proof in zip(sorted(parts[name], key=lambda p: p[:3]), proofs, strict=True)
    )


FIELDS = "doc_id long, source string, lang string, n_chars long, text string"


def many_rows():
    odd = [(None, None, None, None, None), (1, "", "", 0, ""), (2, "é", "ü", 3, "語 Text"), (2, "é", "ü", 3, "語 Text"), (3, "a", None, 1, "B")]
    # One part is larger than a task's block, one ends with a run of a single node.
    return odd + [(n * 7 % 4999, "s", "en", n, f"Text {n}") for n in range(4999)] + [(n, "s", "de", n, f"Wort {n}") for n in range(65)]


def test_manifest_matches_a_tree_built_level_by_level(spark):
    rows = many_rows()
    documents = spark.createDataFrame(rows, FIELDS).withColumn("digest", F.lit(1)).withColumn("tree", F.lit("x")).repartition(3)
    found = manifest.check_documents(documents).collect()
    plain = sorted((r.doc_id is not None, r.doc_id or 0, r.leaf, r.subroot, r.root, r.proof) for r in found)
    assert plain == expected_manifest(rows)
    assert all(r.folded_root == r.root for r in found)


def test_a_changed_copy_folds_to_the_root_of_the_changed_dataset(spark):
    rows = [(n, "s", "en" if n % 3 else "de", n, f"Text {n}") for n in range(90)]
    documents = spark.createDataFrame(rows, FIELDS)
    copy = F.when(F.col("doc_id") == 40, F.lower("text")).otherwise(F.col("text"))
    found = {r.doc_id: r for r in manifest.check_documents(documents, received=copy).collect()}
    changed = [(*row[:4], row[4].lower()) if row[0] == 40 else row for row in rows]
    assert found[40].folded_root == expected_manifest(changed)[0][4] != found[40].root
    assert all(r.folded_root == r.root for r in found.values() if r.doc_id != 40)


def test_small_manifests(spark, no_documents):
    assert manifest.check_documents(no_documents).count() == 0
    only = manifest.check_documents(spark.createDataFrame([(5, "s", "en", 1, "x")], FIELDS)).collect()
    assert [(r.leaf == r.subroot == r.root == r.folded_root, r.proof) for r in only] == [(True, "")]


# ---------------------------------------------------------------- conversation repair

def cheapest(initials, found):
    """(cost, edits) by trying every edit of every row with up to two inserted turns before each."""
    best = [(4 * len(initials), "D" * len(initials))]

    def search(n, cost, audit, text, inserted):
        if cost > best[0][0]:
            return
        if n == len(initials) and re.fullmatch("(s?(ua)+)?", text):
            best[0] = min(best[0], (cost, audit))
        if inserted < 2:
            for role in "ua":
                search(n, cost + 3, audit + "I", text + role, inserted + 1)
        if n < len(initials):
            search(n + 1, cost + 4, audit + "D", text, 0)
            if found[n] not in "bd":
                extra = 3 * (found[n] == "t")
                search(n + 1, cost + extra, audit + "K", text + initials[n], 0)
                for role in "ua":
                    search(n + 1, cost + extra + 3, audit + "R", text + role, 0)

    search(0, 0, "", "", 0)
    return best[0]


def test_agenda_finds_the_cheapest_edits():
    pick = random.Random(2)
    for _ in range(400):
        n = pick.randint(0, 5)
        initials, found = "".join(pick.choices("uuaas ", k=n)), "".join(pick.choices("    tbd", k=n))
        assert conversation_repair.lightest_repair(initials, found) == cheapest(initials, found), (initials, found)


def test_conversations_are_repaired_whole(spark):
    # Turns made up for the test.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 3, "assistant", "Hi."),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 1, "user", "cut of"), (2, 2, "assistant", "\t "), (2, 4, "assistant", "Yes! "),
        (None, None, None, None), (3, 5, "assistant", "Alone."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("_id", F.lit("x"))
    found = {r.conv_id: r for r in conversation_repair.repair_conversations(turns.repartition(3)).collect()}
    counts = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in found.items()}
    assert counts == {
        1: (1, 0, 0, 0, 0, 0, "KKK"),
        2: (1, 1, 1, 1, 3, 12, "KDDDK"),
        None: (0, 1, 0, 0, 0, 4, "D"),
        3: (0, 0, 0, 0, 0, 3, "IK"),
    }
    assert [(t.role, t.text) for t in found[2].repaired] == [("user", "One."), ("assistant", "Yes! ")]
    assert [(t.role, t.text) for t in found[3].repaired] == [("user", ""), ("assistant", "Alone.")]
    assert conversation_repair.repair_conversations(turns.limit(0)).count() == 0


def test_a_long_conversation_is_repaired(spark):
    turns = spark.range(3000).selectExpr("7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text")
    found = conversation_repair.repair_conversations(turns.where("turn != 1501")).collect()
    assert [(r.cost, len(r.repaired)) for r in found] == [(3, 3000)]
