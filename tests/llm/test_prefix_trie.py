import hashlib
from collections import defaultdict

import numpy as np

from civicpanel.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, level string"


def plain_trie(conversations):
    """The same tree, walked through in memory; ``conversations`` maps ids to lists of (role, text)."""
    members = defaultdict(list)
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            members[tuple(conversations[conv_id][:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(",".join(str(c) for c in m if len(conversations[c]) == len(n)).encode()).hexdigest())
                  for n, m in members.items())


def result(trie):
    return sorted(tuple(-1 if v is None else v for v in row) for row in trie.collect())


def test_trie_matches_a_plain_walk(spark):
    rng = np.random.default_rng(4)
    conversations = {}
    for conv_id in range(3000, 3400):  # made-up turns; lengths around the block borders, a few long ones
        n = int(rng.choice([0, 1, 3, 7, 8, 9, 15, 16, 17, 33, 70]))
        base = conversations.get(3000 + int(rng.integers(0, 400)), [])
        shared = base[:int(rng.integers(0, len(base) + 1))]
        fresh = [(str(rng.choice(["user", "assistant", ""])), str(rng.choice(["", "a", "ü", "hello"]))) for _ in range(n)]
        conversations[conv_id] = (shared + fresh)[:80]
    conversations |= {c: [("user", "same"), ("assistant", "answer")] for c in range(9000, 12_000)}
    rows = [(c, t - 1 if t else None, role or None, text or None, "x")
            for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "lost", "x"))
    table = spark.createDataFrame(rows, SCHEMA)
    everyone = spark.createDataFrame([(c,) for c in [*conversations, 3000, None]], "conv_id long")
    trie = prefix_trie(table.orderBy("text"), everyone)
    assert trie.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                            "ends_sha256"]
    assert result(trie) == plain_trie(conversations)


def test_trie_of_few_and_no_conversations(spark):
    table = spark.createDataFrame([(5, 1, "user", "a", "x"), (5, 1, "user", "a", "x")], SCHEMA)
    assert result(prefix_trie(table)) == plain_trie({5: [("user", "a"), ("user", "a")]})
    nobody = spark.createDataFrame([(7,)], "conv_id long")
    assert result(prefix_trie(table.limit(0), nobody)) == plain_trie({7: []})
    assert prefix_trie(table.limit(0)).count() == 0
