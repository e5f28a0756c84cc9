"""The prefix trie against a plain trie in memory, on conversations made up for the test."""

import hashlib
import random
from collections import defaultdict

from lamina.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, part int"


def plain_trie(rebuilt: dict[int, list]) -> list[tuple]:
    members, parent = defaultdict(set), {}
    for c, turns in rebuilt.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        found = [node]
        for k in found:
            found.extend(children[k])
        return found

    out = []
    for node, convs in members.items():
        under = below(node)
        ends = sorted(c for c in convs if len(rebuilt[c]) == len(node))
        out.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), sum(not children[k] for k in under),
            sum((len(members[k]) - 1) * len(k[-1][1]) for k in under if k), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def test_made_up_conversations(spark):
    rng = random.Random(4)
    said = lambda: (rng.choice(["user", "assistant"]), rng.choice(["hello", "yes", "no", "", "ça va?"]))
    known = [[said() for _ in range(rng.randint(0, 5))] for _ in range(10)]
    chats = {c: (rng.choice(known) + [said() for _ in range(rng.randint(0, 3))]) for c in range(-3, 60)}
    # Copies whose ids lie in different blocks, and a conversation that holds most of all turns.
    chats |= {c << 15: known[0] for c in range(2, 9)}
    chats[5] = known[1] + [said() for _ in range(900)]
    chats[7] = chats[5][:500]
    rows = [(c, t, r or None, x or None, 1) for c, turns in chats.items() for t, (r, x) in enumerate(turns, -1)]
    rng.shuffle(rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
        found = [tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(found, key=str) == plain_trie(chats)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
