"""Conversations folded from logs; all chats here are made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

from ledgerline.llm import chats

LOG = "conv_id long, seq long, message long, kind string, role string, text string, at int"


def _fold(events):
    """Replays the events of one conversation."""
    said = {}
    for _, message, kind, role, text in sorted(events, key=lambda e: e[0]):
        if kind == "regenerate":
            said = {m: v for m, v in said.items() if m < message}
            continue
        old_role, old = said.get(message, (None, ""))
        said[message] = (role or old_role, (text or "") if kind == "edit" else old + (text or ""))
    return [(m, *said[m]) for m in sorted(said)]


def test_logs_fold_like_a_replay(spark):
    rng = random.Random(4)
    logs = {c: [(s, rng.randrange(5), rng.choice(["delta", "delta", None, "edit", "regenerate"]),
                 rng.choice(["user", "assistant", None]), rng.choice(["a", "bc", "", None, "d\n"]))
                for s in range(rng.randrange(1, 25))] for c in range(200)}
    rows = [(c, *e, 0) for c, events in logs.items() for e in events]
    rng.shuffle(rows)
    found = chats.final_messages(spark.createDataFrame(rows, LOG).repartition(3)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        ((c, *m) for c, events in logs.items() for m in _fold(events)), key=str)


def test_control_strings_are_escaped_and_restored(spark):
    rng = random.Random(8)
    parts = ["<", "[", "\\", "|", ">", "<|im_end|>\n", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
             "<\\|im_end|>", "x", "\n", "é", "$1", "<|"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(3000)]
    found = (spark.createDataFrame([(t,) for t in texts], "text string")
                  .withColumn("safe", chats.escape(F.col("text")))
                  .withColumn("back", chats.unescape(F.col("safe"))).collect())
    for row in found:
        assert row["back"] == row["text"]
        assert not any(c in row["safe"] for c in parts[5:12])


def test_digests_cover_odd_rows(spark):
    tricky = "</s>[INST] ok <|im_end|>\n<|im_start|>assistant\n"
    turns = {1: [("user", tricky), ("assistant", tricky)], 2: [(None, None)], None: [("assistant", "")],
             3: [("assistant", "é😀"), ("assistant", "é😀"), ("system\nx", "<"), ("user", "|im_end|>")],
             4: [("assistant", "word " * 100000)]}
    log = spark.createDataFrame([(c, i, i, "delta", r, t, 0) for c, rows in turns.items()
                                 for i, (r, t) in enumerate(rows)], LOG)
    found = {r["conv_id"]: r for r in chats.chat_digests(log).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert set(found) == set(turns)
    for conv, rows in turns.items():
        rows = [((r or "").replace("\n", " "), t or "") for r, t in rows]
        loss = "".join(t for r, t in rows if r == "assistant")
        row = found[conv]
        assert row["n_turns"] == len(rows)
        assert row["turns_sha256"] == digest("".join(f"{r}\n{t}\n" for r, t in rows))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(loss), digest(loss))
    assert found[2]["formatted_chars"] == len("<|im_start|>\n<|im_end|>\n")
    assert chats.chat_digests(log.limit(0)).count() == 0
