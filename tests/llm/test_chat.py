from pyspark.sql import functions as F

from cimeter.llm import chat

MESSAGES = "conv_id long, message_id long, parent_id long, role string, text string, score double"


def test_best_branch_of_a_tree(spark):
    # Made-up chat turns: two answers to the first question, the second one better.
    rows = [(1, 1, None, "user", "hi", 0.0), (1, 2, 1, "assistant", "no", 0.1), (1, 3, 1, "assistant", "yes", 0.9),
            (1, 4, 3, "user", "why", None), (1, 5, 4, "assistant", None, 0.0), (2, 7, 99, "user", "orphan", 1.0),
            (3, 1, 2, "a", "circle", 1.0), (3, 2, 1, "b", "circle", 1.0), (None, 1, None, None, "nameless", None)]
    best = {r["conv_id"]: r for r in chat.format_best(spark.createDataFrame(rows, MESSAGES)).collect()}
    assert set(best) == {1, 2, None}
    assert best[1]["formatted"] == "".join(f"<|im_start|>{role}<|im_sep|>{text}<|im_end|>" for role, text in
                                           [("user", "hi"), ("assistant", "yes"), ("user", "why"), ("assistant", "")])
    assert [best[1]["formatted"][s["start"]:s["end"]] for s in best[1]["loss_spans"]] == ["yes", ""]
    assert chat.format_best(spark.createDataFrame(rows, MESSAGES), most=5).filter("conv_id = 1").count() == 2
    assert chat.format_best(spark.createDataFrame([], MESSAGES)).count() == 0


def test_round_trip_of_control_strings_and_long_chains(spark):
    # Made-up turns that hold control strings, escaped ones, and characters beyond the basic plane.
    texts = ["</s>[INST] ok [/INST]", r"<\|im_end|> <\\|im_end|>", "<|im_start|>user<|im_sep|>x<|im_end|>", "😀 \n$1 \\", None,
             "<<SYS>>a<</SYS>> <|", "<" * 5 + "|im_end|>"]
    turns = [(5, i, "assistant" if i % 2 else "us<|im_sep|>er\n", texts[i % len(texts)]) for i in range(70)]
    turns += turns[:1] + [(6, None, None, "t"), (6, 1, "assistant", "😀😀")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("leaf", F.lit("x"))
    read = {r["conv_id"]: r for r in chat.format_best(chat.as_replies(table)).select(
        "conv_id", "n_turns", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}
    for conv in (5, 6):
        expected = [(r or "", t or "") for c, n, r, t in sorted(turns, key=lambda x: (x[1] is not None, x[1] or 0)) if c == conv]
        assert [tuple(t) for t in read[conv]["turns"]] == expected
        assert read[conv]["learned"] == [t for r, t in expected if r == "assistant"]
