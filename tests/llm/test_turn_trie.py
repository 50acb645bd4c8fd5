"""The conversation trie against a plain dictionary of all openings."""

import hashlib
import random
from collections import defaultdict

import pytest

from versionline.llm.turn_trie import trie_report

TURNS = "conv_id long, turn long, role string, text string, node int, depth string, parent double"


def plain_trie(conversations):
    """Rows of the report for {conv_id: [(role, text), ...]}."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for opening in members:
        if opening:
            children[opening[:-1]].add(opening)
    leaves, saved = {}, {}
    for opening in sorted(members, key=len, reverse=True):
        own = len(opening[-1][1].encode()) if opening else 0
        leaves[opening] = sum(leaves[c] for c in children[opening]) or 1
        saved[opening] = sum(saved[c] for c in children[opening]) + (len(members[opening]) - 1) * own
    rows = set()
    for opening, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(opening))
        parent = min(members[opening[:-1]]) if opening else None
        counts = (len(convs), len(children[opening]), leaves[opening], saved[opening])
        rows.add((min(convs), len(opening), parent, *counts, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def _made_up(seed, count, hot):
    """Made-up conversations of few different turns; many are one and the same."""
    rnd = random.Random(seed)
    turns = [("user", "hé"), ("user", ""), ("bot", "hé"), ("", "x" * 5000), ("bot", "yes")]
    found = {c * 7: [rnd.choice(turns[:3]) for _ in range(rnd.randrange(6))] for c in range(count)}
    found |= {c * 7 + 1: [turns[3], turns[4], turns[4]] for c in range(hot)}
    return found | {5000: [turns[4]] * 300, 5001: [turns[4]] * 299 + [turns[0]]}


@pytest.mark.parametrize("turns_per_shard", [10, 200, 50_000])
def test_equals_plain_trie(spark, turns_per_shard):
    conversations = _made_up(turns_per_shard, 150, 1500)
    rows = [(c, n, role or None, text or None, 1, "x", 0.5) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = trie_report(spark.createDataFrame(rows, TURNS).repartition(5), ids, turns_per_shard).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_trie(conversations)


def test_missing_turn_numbers_repeats_and_missing_ids(spark):
    # Made-up turns: the one without a number comes first, a repeated row is a turn.
    rows = [(1, None, "user", "a"), (1, 0, "bot", "b"), (1, 0, "bot", "b"), (None, 0, "user", "a"), (2, 3, "user", "a")]
    found = trie_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {tuple(r) for r in found} == plain_trie({1: [("user", "a"), ("bot", "b"), ("bot", "b")], 2: [("user", "a")]})


def test_empty_table(spark):
    assert trie_report(spark.createDataFrame([], TURNS)).isEmpty()
