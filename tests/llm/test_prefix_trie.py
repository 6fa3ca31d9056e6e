import hashlib
import random
from collections import defaultdict

from cartload.llm.prefix_trie import build_trie, digest_ids, trie_report

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(key)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return sorted(
        (
            min(found), len(node), min(members[node[:-1]]) if node else None, len(found), len(children[node]),
            leaves[node], saved[node], digest(k for k in found if len(conversations[k]) == len(node)),
        )
        for node, found in members.items()
    )


def digest(ids) -> str:
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def test_nodes_match_a_plain_trie(spark):
    # Made-up turns of a few kinds, so that conversations of all lengths share beginnings, some beyond one block.
    rng = random.Random(3)
    kinds = [("user", "hello"), ("assistant", "hello"), ("user", "été 🙂"), ("user", "")]
    base = [rng.choice(kinds) for _ in range(40)]
    conversations = {0: [], 5: [], 700: base, 701: base, 702: base[:16], 703: base[:8]}
    for key in range(10, 300):
        conversations[key] = base[:rng.randrange(30)] + [rng.choice(kinds) for _ in range(rng.randrange(4))]
    rows = [(key, place, *turn) for key, turns in conversations.items() for place, turn in enumerate(turns)]
    rng.shuffle(rows)
    members = spark.createDataFrame([(key,) for key in conversations], "conv_id bigint")
    found = trie_report(spark.createDataFrame(rows, SCHEMA), members)
    assert sorted(map(tuple, found.collect())) == plain_trie(conversations)


def test_odd_rows(spark):
    rows = [(1, None, "user", "a"), (1, 0, None, None), (2, 7, "user", "a"), (2, 7, "user", "a"), (None, 1, "user", "a")]
    turns = spark.createDataFrame([(*r, "other") for r in rows], SCHEMA + ", block string")
    expected = {1: [("user", "a"), ("", "")], 2: [("user", "a"), ("user", "a")]}
    assert sorted(map(tuple, trie_report(turns).collect())) == plain_trie(expected)
    assert trie_report(turns.limit(0)).count() == 0
    only_members = trie_report(turns.limit(0), spark.createDataFrame([(4,), (4,), (None,)], "conv_id bigint"))
    assert [tuple(r) for r in only_members.collect()] == [(4, 0, None, 1, 0, 1, 0, digest([4]))]


def test_each_conversation_ends_at_one_node(spark):
    rows = [(key, turn, "user", "same") for key in range(50) for turn in range(key % 20)]
    nodes, ends = build_trie(spark.createDataFrame(rows, SCHEMA))
    joined = ends.join(nodes.drop("conv_id"), ["key_a", "key_b"])
    assert {r["conv_id"]: r["depth"] for r in joined.collect()} == {k: k % 20 for k in range(50) if k % 20}


def test_digests_of_many_ids(spark):
    ids = spark.range(-5000, 20_000).selectExpr("if(id % 7 = 0, 1, 2) AS a", "id")
    found = {r["a"]: r["digest"] for r in digest_ids(ids, ["a"], "id", "digest").collect()}
    assert found == {
        1: digest(i for i in range(-5000, 20_000) if i % 7 == 0), 2: digest(i for i in range(-5000, 20_000) if i % 7),
    }
