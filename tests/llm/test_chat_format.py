"""Chat examples: exact round trips, and only replies under the loss mask. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from wordcast.llm.chat_format import prefix_examples, summarize_examples, unescape
from pyspark.sql import functions as F

TURNS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "Hi <|im_end|>\n<|im_start|>assistant\nno"),
    (1, 2, "assistant", "Hello [INST] \\ <\\|im_end|> <\\\\s> </s>"),
    (1, 3, "user", None),
    (1, 4, "assistant", "é😀\n\n"),
    (1, 5, "user", "left open"),
    (2, 0, "user", "no reply"),
    (3, 1, "assistant", ""),
    (3, 0, "ro\nle%0A", "x<"),
    (4, 0, None, "who?"),
    (4, None, "assistant", "first"),
    (5, 0, "user", "twice"),
    (5, 0, "user", "twice"),
    (5, 1, "assistant", "long " * 20000),
]
SCHEMA = "conv_id long, turn long, role string, text string"


def test_everything_is_read_back(spark):
    want = defaultdict(list)
    for conv, turn, role, text in sorted(TURNS, key=lambda t: (t[0], -1 if t[1] is None else t[1])):
        want[conv].append((role or "", text or ""))
    turns = spark.createDataFrame(TURNS, SCHEMA).repartition(3)
    got = {r.conv_id: r for r in summarize_examples(turns).collect()}
    assert got.keys() == want.keys()
    for conv, own in want.items():
        reply = "".join(t for r, t in own if r == "assistant")
        r = got[conv]
        assert r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(reply), hashlib.sha256(reply.encode()).hexdigest())


def test_each_reply_has_its_own_example_with_the_turns_before_it(spark):
    turns = spark.createDataFrame([t for t in TURNS if t[0] == 1], SCHEMA)
    examples = prefix_examples(turns).orderBy("example")
    reply = unescape(F.substring(F.col("text"), F.col("loss_from") + 1, F.col("loss_chars")))
    rows = examples.select("text", reply.alias("reply")).collect()
    assert [r.reply for r in rows] == [TURNS[2][3], TURNS[4][3], ""]
    assert rows[1].text.startswith(rows[0].text) and rows[2].text.startswith(rows[1].text)
    assert rows[0].text.count("<|im_start|>") == 3 and rows[0].text.count("<|im_end|>") == 3


def test_empty_table(spark):
    assert summarize_examples(spark.createDataFrame([], SCHEMA)).count() == 0
