import hashlib
import random

from pyspark.sql import functions as F

from ledgerloom.llm.chat import canonical_turns, format_turns, formatted_conversations, read_turns, trained_text


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(rows):
    turns = {}
    for conv, turn, role, text in rows:
        turns.setdefault(conv, []).append((turn, role or "", text or ""))
    out = []
    for conv, own in turns.items():
        own.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        loss = "".join(t for _, r, t in own if r == "assistant")
        out.append((conv, len(own), digest("".join(f"{r}\n{t}\n" for _, r, t in own)), len(loss), digest(loss)))
    return sorted(out, key=repr)


def test_conversations_come_back_unchanged(spark, odd, sf001):
    for folder in (odd, sf001):
        frame = spark.read.parquet(f"{folder}/conversations.parquet")
        got = sorted((tuple(r)[:5] for r in formatted_conversations(frame).collect()), key=repr)
        assert got == expected([tuple(r) for r in frame.select("conv_id", "turn", "role", "text").collect()])


def test_control_strings_survive(spark):
    """Made-up turns full of control strings and backslashes."""
    draw = random.Random(1)
    bits = ["<|", "|>", "end", "start", "message", "\\", "\\\\", "<", "[", "</s>", "<s>", "[INST]", "[/INST]", "a", "\n", "|", "🙂", ""]
    rows = [(i // 5, i % 5, draw.choice(["user", "assistant", "<|end|>", None]), "".join(draw.choice(bits) for _ in range(draw.randrange(12)))) for i in range(2000)]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    assert sorted((tuple(r)[:5] for r in formatted_conversations(frame).collect()), key=repr) == expected(rows)
    assert formatted_conversations(frame.limit(0)).count() == 0


def test_layouts_become_the_same_turns(spark):
    """Made-up records in common layouts."""
    records = [
        '{"messages":[{"role":"user","content":"hi"},{"role":"assistant","content":"yo"}]}',
        '{"conversations":[{"value":"hi","from":"human"},{"from":"gpt","value":"yo"}]}',
        '{"prompt":"hi","response":"yo"}', '{"completion":"yo","prompt":"hi"}', '{"output":"yo","instruction":"hi"}', '{"output":"yo","instruction":"hi","input":""}']
    strange = ['{"question":"hi"}', "[]", "null", '{"prompt":"hi"}']
    frame = spark.createDataFrame([(i, r) for i, r in enumerate([*records, *strange])], "id int, json string").select("id", F.parse_json("json").alias("record"))
    done = format_turns(canonical_turns(frame)).withColumn("back", read_turns(F.col("formatted"))).withColumn("trained", trained_text(F.col("segments")))
    rows = done.drop("record").orderBy("id").collect()
    for r in rows[:len(records)]:
        assert [tuple(t) for t in r["back"]] == [("user", "hi"), ("assistant", "yo")] and r["trained"] == "yo"
    assert all(r["layout"] is None and r["turns"] is None for r in rows[len(records):])
