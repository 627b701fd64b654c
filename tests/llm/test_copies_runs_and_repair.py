"""Exact copies, periodic runs and conversation repair against plain-Python versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from paylake.llm import repair
from paylake.llm.exact_copies import add_snapshot, copy_groups
from paylake.llm.fuse_filter import build_filter
from paylake.llm.repair import repair_conversations, repair_report
from paylake.llm.runs import fold_runs, run_report
from paylake.llm.suffix_tree import CommonPrefixes, SuffixTree

BLANKLESS = re.compile(r"[^\x20\x09-\x0D]+")


# Exact copies

@pytest.mark.parametrize("size", [0, 1, 2, 7, 500, 30_000])
def test_filters_miss_no_member_and_pass_few_others(size):
    chance = np.random.default_rng(size)
    keys, others = (chance.integers(-2**63, 2**63 - 1, n) for n in (size, 20_000))
    made = build_filter(np.concatenate([keys, keys[:5]]))
    assert made.may_contain(keys).all()
    assert made.may_contain(others).mean() < 0.01


@pytest.fixture(scope="module")
def copies(spark):
    """Copies that differ in white space, odd texts, repeated rows and ids, and columns with clashing names."""
    texts = ["a b", "a  b", "a\n\tb", "a b ", " a b", None, "", " ", "\t", "A b", "a b", "x" * 100_000, "x" * 100_000]
    rows = [(i * 7 % 40, t, "d", i) for i, t in enumerate(texts * 3)]
    rows += [rows[0], rows[0], (None, "a b", "d", 0), (None, "alone", "d", 0), (None, "alone", "d", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, copies long").repartition(3)


def test_copy_groups_equal_a_comparison_of_all_texts(copies, tmp_root):
    groups = defaultdict(list)
    for r in copies.collect():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")].append(r.doc_id)
    wanted = Counter()
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        kept = ids.index(keep)
        for n, i in enumerate(sorted(ids, key=lambda i: i != keep)):
            wanted[i, keep, len(ids), n == 0, hashlib.sha256(text.encode()).hexdigest()] += 1
        assert ids[kept] == keep
    for batches in (1, 3):
        assert Counter(map(tuple, copy_groups(copies, f"{tmp_root}/{batches}", batches).collect())) == wanted


def test_texts_that_pass_a_filter_by_chance_are_new(spark, copies, tmp_root, monkeypatch):
    """With a filter that lets everything pass, the stored texts alone decide."""
    monkeypatch.setattr("paylake.llm.exact_copies.screen", lambda digests, filters: digests.select("digest"))
    rows = copies.selectExpr("doc_id AS id", "text")
    first = add_snapshot(rows.where("text like 'x%'"), [], f"{tmp_root}/0")
    second = add_snapshot(rows, [f"{tmp_root}/0"], f"{tmp_root}/1")
    assert [r.home for r in first.collect()] == [0]
    assert Counter(r.home for r in second.collect()) == {0: 1, 1: second.count() - 1}


def test_an_empty_table_has_no_copies(spark, copies, tmp_root):
    assert copy_groups(copies.limit(0), tmp_root).count() == 0


# Periodic runs

def test_suffix_trees_give_order_and_common_prefixes():
    chance = random.Random(1)
    for _ in range(60):
        text = [chance.randint(0, 2) for _ in range(chance.randint(1, 30))] + [-1]
        size, tree = len(text), SuffixTree(text)
        suffixes, depths = tree.tour()
        assert suffixes.tolist() == sorted(range(size), key=lambda i: text[i:])
        assert tree.tour(descending=True)[0].tolist() == sorted(
            range(size), key=lambda i: [-s if s >= 0 else -9 for s in text[i:]])
        i, j = np.array([(i, j) for i in range(size) for j in range(size) if i != j]).T
        equal = [next(k for k in range(size) if text[a + k] != text[b + k]) for a, b in zip(i, j)]
        assert CommonPrefixes(suffixes, depths)(i, j).tolist() == equal


def all_runs(words, shortest=12):
    """Every run, by comparing each word with the one each possible period before."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                length = end - start
                part = words[start:end]
                if length >= max(shortest, 2 * period) and not any(part[k:] == part[:-k] for k in range(1, period)):
                    found.append((start, length, period))
                start = end - period + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def repeating(spark):
    """Texts over few words, texts that repeat in part, odd texts, repeated rows, and columns with clashing names."""
    chance = random.Random(4)
    texts = [None, "", " \n ", "one", "ha " * 12, "ha " * 11, "é\n" * 40, "a b " * 20]
    for i in range(150):
        words = chance.choices("ab" if i % 3 else "abcde", k=chance.randint(1, 60))
        a = chance.randrange(len(words))
        texts.append(chance.choice([" ", "\t\n"]).join(words[:a] + words[a:] * chance.randint(1, 4)))
    sentence = " ".join(f"w{i}" for i in range(40))
    texts += [f"{sentence} x {sentence} y {sentence}", f"{sentence} {sentence} {sentence[:30]}"]
    rows = [(i, t, 0, "x") for i, t in enumerate(texts)] + [(None, "b a " * 9, 0, "x"), (8, texts[8], 0, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, runs int, id string").coalesce(2)


def test_runs_equal_a_search_of_every_period(repeating):
    wanted = Counter()
    for r in repeating.collect():
        words = BLANKLESS.findall(r.text or "")
        runs = all_runs(words)
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        wanted[r.doc_id, len(words), tuple(runs), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    assert sum(len(key[2]) > 1 for key in wanted) > 20
    assert Counter((r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.text) for r in fold_runs(repeating).collect()) == wanted


def test_run_report_names_the_longest_run(spark):
    text = "a " * 12 + "x y z " + "b c " * 6 + "q"
    rows = [(1, text), (2, None)]
    found = run_report(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(found[0]) == (1, 2, 0, 12, 1, 12_000, digest("0,12,1\n15,12,2\n"), digest("a x y z b c q"))
    assert tuple(found[1]) == (2, 0, None, None, None, None, digest(""), digest(""))
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_very_long_text_is_folded_whole(spark):
    """Some 20 MB, of which 300,000 words repeat."""
    prose = " ".join(f"word{i}" for i in range(1_600_000))
    phrase = " ".join(f"p{i}" for i in range(100_000))
    found = fold_runs(spark.createDataFrame([(1, f"{prose} {phrase} {phrase} {phrase}")], "doc_id long, text string")).first()
    assert [tuple(r) for r in found.runs] == [(1_600_000, 300_000, 100_000)]
    assert found.text == f"{prose} {phrase}"


# Conversation repair

def cheapest_by_trying_all(initials, faults, insertions=4):
    """The cheapest edits that give a well-formed conversation, found by trying every combination."""
    best = (99, "")

    def go(at, roles, audit, cost, left):
        nonlocal best
        if cost > best[0]:
            return
        if at == len(initials) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, audit))
        if left:
            for role in "ua":
                go(at, roles + role, audit + "I", cost + 3, left - 1)
        if at < len(initials):
            go(at + 1, roles, audit + "D", cost + 4, left)
            if faults[at] not in "bd":
                extra = 3 * (faults[at] == "t")
                go(at + 1, roles + initials[at], audit + "K", cost + extra, left)
                for role in "ua":
                    go(at + 1, roles + role, audit + "R", cost + 3 + extra, left)

    go(0, "", "", 0, insertions)
    return best


def test_repairs_are_the_cheapest_and_first_of_all():
    chance = random.Random(5)
    for _ in range(400):
        size = chance.randint(0, 4)
        initials, faults = ("".join(chance.choices(x, k=size)) for x in ("suax", "kkktbd"))
        assert repair.cheapest_repair(initials, faults) == cheapest_by_trying_all(initials, faults)


def test_long_conversations_are_parsed_as_short_ones_are():
    for pairs in (8, 9, 500):
        assert repair.cheapest_repair("s" + "ua" * pairs + "a", "k" * (2 * pairs + 2)) == (3, "K" + "K" * 2 * pairs + "IK")


def test_conversations_are_repaired(spark):
    # Invented turns with faults of every kind.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 3, "assistant", "Hi, I am"),
            (2, 5, "assistant", " \n"), (2, None, "user", "Why?"), (3, 1, "tool", "Done."), (3, 2, None, None),
            (None, 1, "user", "Who?"), (None, 2, "assistant", "Me.")]
    turns = spark.createDataFrame([(*r, 0, "x") for r in rows], "conv_id long, turn int, role string, text string, row int, position string")
    found, messages = repair_conversations(turns)
    assert {r.conv_id: tuple(r)[1:] for r in found.collect()} == {
        1: (1, 0, 1, 1, 1, 7, "KKDK"), 2: (0, 1, 0, 0, 0, 7, "KDI"), 3: (0, 1, 0, 0, 1, 8, "DD"), None: (0, 0, 0, 0, 0, 0, "KK")}
    left = {(r.conv_id, r.position): f"{r.role}:{r.text}" for r in messages.collect()}
    assert left == {(1, 0): "system:Be brief.", (1, 1): "user:Hello?", (1, 2): "assistant:Hi, I am", (2, 0): "user:Why?",
                    (2, 1): "assistant:", (None, 0): "user:Who?", (None, 1): "assistant:Me."}
    asked = spark.createDataFrame([(1,), (1,), (9,), (None,)], "conv_id long")
    digests = {r.conv_id: (r.audit, r.repaired_sha256) for r in repair_report(turns, asked).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert digests == {1: ("KKDK", digest("system:Be brief.", "user:Hello?", "assistant:Hi, I am")), 9: ("", digest()),
                       None: ("KK", digest("user:Who?", "assistant:Me."))}
    assert repair_report(turns.limit(0), asked.limit(0)).count() == 0
