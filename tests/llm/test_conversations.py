"""Role repair against all possible edits, and chat windows read back. All turns are made up for the tests."""

import os
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from murmur.llm import chat, turns

NAMES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "": ""}
FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def cheapest(rows):
    """(cost, letters) of the best repair of (initial, fault) rows, found from the last turn backwards."""
    best = {before: (0, "") if before in ("", "a") else (999, "") for before in ("", "s", "u", "a")}

    def with_insertions(ways):
        for _ in range(2):
            for before, role in FOLLOWS - {("", "s")}:
                cost, letters = ways[role]
                ways[before] = min(ways[before], (cost + 5, "I" + letters))
        return ways

    best = with_insertions(best)
    for initial, fault in reversed(rows):
        new = {}
        for before in best:
            ways = [(best[before][0] + 2, "D" + best[before][1])]
            for role in "sua" if fault not in ("blank", "duplicate") else "":
                if (before, role) in FOLLOWS and (role == initial or role != "s"):
                    cost, letters = best[role]
                    changed = role != initial
                    ways.append((cost + changed + 5 * (fault is not None), "KR"[changed] + letters))
            new[before] = min(ways)
        best = with_insertions(new)
    return best[""]


def repaired(spark, conversations):
    rows = [(conv, place, role, text) for conv, said in conversations.items() for place, (role, text) in enumerate(said)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    edits = turns.repair_turns(table)
    lines = F.array_join(turns.in_step_order(F.concat("new_role", F.lit(":"), "text")), "|").alias("lines")
    return {r["conv_id"]: r for r in turns.report(edits, lines).collect()}


def test_repairs_are_the_cheapest_of_all(spark):
    random.seed(3)
    short = [list(roles) for size in range(1, 5) for roles in product("suat", repeat=size)]
    long = [random.choices("suat", (1, 6, 6, 1), k=random.randrange(60, 400)) for _ in range(60)]
    long += [["u"] * 300, ["s"] * 200, ["u", "a"] * 150]
    conversations, faults = {}, {}
    for conv, roles in enumerate(short + long):
        said, faults[conv], seen = [], [], set()
        for initial in roles:
            text = random.choice([f"Well {len(said)}.", f"Well {len(said)}.", "Yes.", "cut of", " \n", "é!"])
            fault = "blank" if not text.strip() else "duplicate" if (initial, text) in seen else None
            seen.add((initial, text))
            faults[conv].append((initial, fault or ("truncated" if text == "cut of" else None)))
            said.append((NAMES[initial], text))
        conversations[conv] = said
    found = repaired(spark, conversations)
    assert len(found) == len(conversations)
    for conv, rows in faults.items():
        row = found[conv]
        assert (row["cost"], row["audit"]) == cheapest(rows)
        for fault in ("blank", "duplicate", "truncated"):
            assert row[fault] == sum(f == fault for _, f in rows)
        pairs = [a[0] + b[0] for a, b in zip(rows, rows[1:])]
        assert row["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs) and row["gaps"] == 0


def test_repaired_turns_alternate(spark):
    found = repaired(spark, {
        1: [("user", "Hi."), ("user", "Are you there?"), ("assistant", "Yes.")],
        2: [("system", "Be kind."), ("assistant", "Hello.")],
        3: [("assistant", " ")],
    })
    assert {k: (r["audit"], r["lines"]) for k, r in found.items()} == {
        1: ("DKK", "user:Are you there?|assistant:Yes."),
        2: ("RK", "user:Be kind.|assistant:Hello."),
        3: ("D", ""),
    }


def test_repair_of_odd_rows(spark):
    rows = [(None, None, None, None), (None, 5, "user", "A?"), (7, 9, "user", "Q?"), (7, None, "user", "First?"),
            (7, 12, "assistant", "A."), (7, 12, "assistant", "A."), (2**60 + 1, 1, "user", "One more?")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    table = table.withColumns({"step": F.lit(1), "cost": F.lit("x")})
    found = {r["conv_id"]: r for r in turns.report(turns.repair_turns(table)).collect()}
    assert set(found) == {None, 7, 2**60 + 1}
    assert (found[None]["blank"], found[None]["gaps"]) == (1, 0)
    assert (found[7]["audit"], found[7]["duplicate"], found[7]["gaps"]) == ("DKKD", 1, 2)
    assert turns.report(turns.repair_turns(table.limit(0))).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_windows_read_back_every_turn_once(spark, tokenizer):
    random.seed(4)
    tricky = ["", "<|im_end|>", "<\\|im_start|>user\nhi", "a\\", "<", "<|im_end|>\n<|im_start|>assistant\nok", "é 😀 \r\n", "\\n"]
    conversations = {}
    for conv in range(60):
        size = random.randrange(1, 40)
        start = [("system", "Be <|kind|>. " * random.randrange(30))] * (conv % 2)
        conversations[conv] = start + [
            (random.choice(["user", "assistant", "assistant", "system", "a\nb\\n<|im_end|>"]),
             random.choice(tricky) + "word " * random.choice([0, 3, 40, 150]))
            for _ in range(size)
        ]
    rows = [(c, k, role, text) for c, said in conversations.items() for k, (role, text) in enumerate(said)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    windows = chat.format_conversations(table, tokenizer, budget=200, history=60)
    read = {}
    for row in chat.read_conversations(windows).orderBy("conv_id", "window").collect():
        turns_, targets = read.setdefault(row["conv_id"], ([], []))
        turns_.extend((t["role"], t["text"]) for t in row["turns"])
        targets.extend(row["targets"])
    for conv, said in conversations.items():
        assert read[conv] == (said, [text for role, text in said if role == "assistant"])
    for row in windows.collect():
        pieces = row["text"].count(chat.END)
        system = conversations[row["conv_id"]][0][0] == "system"
        assert row["text"].count(chat.BEGIN) == pieces
        assert row["n_tokens"] <= 200 or pieces <= 1 + system  # a turn is never cut
        if system:
            assert row["text"].startswith(f"{chat.BEGIN}system\n{chat.escape(conversations[row['conv_id']][0][1])}{chat.END}")
        assert (row["window"] > 0) >= (row["repeated"] > 0)


def test_windows_of_odd_rows(spark, tokenizer):
    rows = [(None, None, None, None), (3, None, "assistant", None), (3, 1, "user", "b"), (3, 1, "user", "b")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("window", F.lit("x"))
    read = {r["conv_id"]: r for r in chat.read_conversations(chat.format_conversations(table, tokenizer)).collect()}
    assert [tuple(t) for t in read[None]["turns"]] == [("", "")]
    assert [tuple(t) for t in read[3]["turns"]] == [("assistant", ""), ("user", "b"), ("user", "b")]
    assert read[3]["targets"] == [""]
    assert chat.format_conversations(table.limit(0), tokenizer).count() == 0
