"""Chat turns read back from their formatted text; the conversations are made up for the test."""

import hashlib
import random
import re

from riskbook.llm.chat_format import conversation_digests, format_turns, parse, render, unescape

MARKS = ["[INST]", " [/INST]", "</s>", "[ROLE] ", " [TEXT] ", " [/ROLE]", "\\", "[\\INST]", "<\\/s>", " ", "a", "\n", ""]


def test_turns_full_of_control_strings_are_read_back():
    rng = random.Random(4)
    for _ in range(5000):
        turns = [(rng.choice(["user", "assistant", "system", "", "".join(rng.choices(MARKS, k=2))]),
                  "".join(rng.choices(MARKS, k=rng.randint(0, 6)))) for _ in range(3)]
        assert parse("".join(render(*t)[0] for t in turns)) == turns


def test_control_strings_of_a_text_never_stand_as_marks():
    controls = re.compile(r"\[/?INST\]|</s>|\[/?ROLE\]|\[TEXT\]")
    rng = random.Random(6)
    for role, marks in (("user", ["[INST]", "[/INST]"]), ("assistant", ["</s>"]),
                        ("system", ["[ROLE]", "[TEXT]", "[/ROLE]"])):
        for text in ["</s>", "a [/INST] b", *("".join(rng.choices(MARKS, k=5)) for _ in range(500))]:
            assert controls.findall(render(role, text)[0]) == marks


def test_only_assistant_texts_bear_loss():
    formatted, start, end = render("assistant", "</s>[INST] ok [/INST]")
    assert unescape(formatted[start:end]) == "</s>[INST] ok [/INST]"
    _, start, end = render("user", "hello")
    assert start == end


def test_digests_of_conversations(spark):
    rows = [(1, 1, "assistant", "é\U0001f600"), (1, 0, "user", "hi"), (2, None, None, None), (2, 0, "assistant", "x" * 200_000),
            (None, 0, "assistant", "a"), (3, 0, "assistant", "twice"), (3, 0, "assistant", "twice")]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn int, role string, text string, formatted int")
    found = {r.conv_id: r for r in conversation_digests(format_turns(turns)).collect()}
    assert {k: (r.n_turns, r.loss_chars) for k, r in found.items()} == {1: (2, 2), 2: (2, 200_000), None: (1, 1), 3: (2, 10)}
    assert found[1].turns_sha256 == hashlib.sha256("user\nhi\nassistant\né\U0001f600\n".encode()).hexdigest()
    assert found[3].loss_sha256 == hashlib.sha256(b"twicetwice").hexdigest()
    assert found[1].formatted_chars == len("[INST] hi [/INST]é\U0001f600</s>")
    assert conversation_digests(format_turns(turns.limit(0))).collect() == []
