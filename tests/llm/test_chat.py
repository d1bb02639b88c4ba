"""Reply trees as conversations. All messages are made up for the tests."""

import random

from pyspark.sql import functions as F

from rechargeflow.llm import chat

MESSAGES = "tree long, message_id long, parent_id long, score double, role string, text string, rank string, formatted string"


def turns(spark, rows, branches=1):
    messages = spark.createDataFrame([(*r, "x", "y") for r in rows], MESSAGES)
    done = chat.format_branches(messages, branches)
    return {
        (r.tree, r.rank): [tuple(t) for t in r.turns]
        for r in done.select("tree", "rank", chat.read_turns(F.col("formatted")).alias("turns")).collect()
    }


def test_the_best_branches_of_random_trees(spark):
    rng = random.Random(5)
    rows = []
    for tree in range(8):
        for n in range(40):
            parent = tree * 100 + rng.randrange(max(0, n - 4), n) if n else None
            rows.append((tree, tree * 100 + n, parent, rng.choice([None, 1.0, 2.0, -1.0]), "user" if n % 2 else "assistant", f"text {n}"))
    by_id, parents, expected = {r[1]: r for r in rows}, {r[2] for r in rows}, {}
    for tree in range(8):
        found = []
        for end in (r for r in rows if r[0] == tree and r[1] not in parents):
            path = [end]
            while path[-1][2] is not None:
                path.append(by_id[path[-1][2]])
            found.append((-sum(r[3] or 0 for r in path[:-1]), -len(path), end[1], [r[4:] for r in reversed(path)]))
        for rank, path in enumerate(sorted(found)[:2], 1):
            expected[tree, rank] = path[3]
    assert turns(spark, rows, branches=2) == expected


def test_odd_trees(spark):
    rows = [
        (1, 10, 99, None, "user", "The parent is missing"),
        (2, 20, 21, None, "user", "A circle"), (2, 21, 20, None, "user", "A circle"), (2, 22, 21, None, "user", "Below a circle"),
        (3, 30, None, None, None, None),
        (4, 40, None, 1.0, "user", "b"), (4, 40, None, 1.0, "user", "a"), (4, 41, 40, 1.0, "assistant", "c"), (4, 41, 40, 1.0, "assistant", "c"),
        (None, 50, None, 1.0, "user", "No tree"),
    ]
    assert turns(spark, rows) == {
        (1, 1): [("user", "The parent is missing")], (3, 1): [("", "")],
        (4, 1): [("user", "a"), ("user", "b"), ("assistant", "c"), ("assistant", "c")], (None, 1): [("user", "No tree")],
    }
    assert turns(spark, []) == {}


def test_control_strings_come_back_and_never_act(spark):
    rng = random.Random(3)
    bits = ["<", "[", "\\", "/", "s>", "</s>", "<s>", "[INST]", "/INST]", "\n", "user", "é", " ", "\\\\", "unk>", "$1"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(12))) for _ in range(300)] + ["</s>" * 30_000]
    rows = [(n, m, ["user", "assistant", "tool\n<s>"][m % 3], t) for n in range(3) for m, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    done = chat.format_branches(chat.thread_turns(table))
    for r in done.select("tree", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_trained(F.col("segments")).alias("trained"), "segments").collect():
        assert [tuple(t) for t in r.turns] == [x[2:] for x in rows if x[0] == r.tree]
        assert r.trained == "".join(texts[1::3])
        assert r.formatted == "".join(s.text for s in r.segments)
        assert r.formatted.count("</s>") == r.formatted.count("<s>") == len(texts) and "[INST]" not in r.formatted


def test_turns_follow_each_other_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 1, "assistant", "b"), (None, None, None, None), (1, None, "system", "z")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    done = chat.format_branches(chat.thread_turns(table))
    assert {r.tree: r.formatted for r in done.collect()} == {
        1: "<s>system\nz</s><s>user\na</s><s>assistant\nb</s><s>assistant\nb</s><s>user\nc</s>", None: "<s>\n</s>",
    }
