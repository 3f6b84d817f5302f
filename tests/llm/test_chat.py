"""Chat formatting round trips on made-up records of every layout, with texts full of control strings."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from careflow.llm.chat import chat_turns, format_chats, learnt_text, read_turns


def test_layouts_and_round_trip(spark):
    rng = random.Random(3)
    bits = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "[ROLE]", "[/ROLE]", "[TEXT]", "\\", "<", "[", "s>", "/", "\n", "é🙂", "word ", "$1", "]", ">"]
    text = lambda: "".join(rng.choices(bits, k=rng.randint(0, 12)))
    records, want = [], []

    def add(layout, turns, record):
        want.append((layout, turns))
        records.append((len(records), record if record is None or isinstance(record, str) else json.dumps(record, ensure_ascii=False)))

    for _ in range(150):
        turns = [(rng.choice(["user", "assistant", "system", "tool", "", "a[TEXT]"]), text()) for _ in range(rng.randint(1, 6))]
        add("messages", turns, {"id": 5, "messages": [{"content": t, "role": r, "weight": 1} for r, t in turns]})
        ask, answer, more = text(), text(), text()
        add("exchange", [("user", ask), ("assistant", answer)], {"conversations": [{"from": "human", "value": ask}, {"from": "gpt", "value": answer}]})
        add("instruction", [("user", ask), ("user", more), ("assistant", answer)], {"input": more, "instruction": ask, "output": answer})
        add("instruction", [("user", ask), ("assistant", answer)], {"instruction": ask, "output": answer, "source": {"a": [1]}})
        add("prompt", [("system", more), ("user", ask), ("assistant", answer)], {"system": more, "prompt": ask, "response": answer})
    add("messages", [("", "x"), ("user", "")], {"messages": [{"role": None, "content": "x"}, {"role": "user", "content": None}]})
    add("prompt", [("user", "x"), ("assistant", "y")], '{"prompt": "x", "response": "y"} and more')
    for odd in (None, "", "{", "[1]", {"prompt": "x"}, {"messages": []}):
        add(None, None, odd)

    df = spark.createDataFrame([(*r, "x") for r in records], "conv_id long, record string, text string").repartition(3)
    done = format_chats(chat_turns(df)).withColumn("back", read_turns(F.col("formatted"))).withColumn("learnt", learnt_text(F.col("formatted"), F.col("loss")))
    got = {r.conv_id: r for r in done.collect()}
    assert len(got) == len(want)
    for i, (layout, turns) in enumerate(want):
        r = got[i]
        assert r.layout == layout, records[i]
        assert (r.turns and [tuple(t) for t in r.turns]) == turns, records[i]
        if turns:
            assert [tuple(t) for t in r.back] == turns, r.formatted
            assert r.learnt == "".join(t for role, t in turns if role == "assistant")
        else:
            assert r.formatted is None and r.loss is None
    assert chat_turns(df.limit(0)).count() == 0
