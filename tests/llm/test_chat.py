from llm import chat


def rendered(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_only_conversations_that_none_continues_stay(spark):
    # made-up chat logs
    a, b, c, d = ("user", "Hi"), ("assistant", "Hello 100%"), ("user", "Bye\nnow"), ("user", "Why?")
    logs = {1: [a], 2: [a, b], 3: [a, b, c], 4: [a, b, d], 5: [a, b, c], 6: [b, a], 7: [b], 8: [("user", "Hi"), ("user", "Hi")], 9: [(None, None)]}
    rows = [(i, 10 * k, role, text, "x") for i, turns in logs.items() for k, (role, text) in enumerate(turns)]
    rows += [rows[3], (None, 0, "user", "lost", "x"), (10, None, "user", "first", "x"), (10, 0, "user", "second", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place string").repartition(4)
    found = {r.conv_id: (r.turns, r.text) for r in chat.render(turns).collect()}
    assert found == {i: (len(logs[i]), rendered(logs[i])) for i in (3, 4, 6, 8)} | {
        9: (1, rendered([("unknown", "")])),
        10: (2, rendered([("user", "first"), ("user", "second")])),
    }
    assert chat.render(turns.limit(0)).count() == 0


def test_equals_brute_force(spark, sf001):
    turns = spark.read.parquet(f"{sf001}/conversations.parquet")
    logs = {}
    for r in turns.orderBy("conv_id", "turn").collect():
        logs.setdefault(r.conv_id, []).append((r.role, r.text))
    first = {}
    for i, said in logs.items():
        first.setdefault(tuple(said), i)
    begun = {said[:k] for said in first for k in range(1, len(said))}
    expected = {i: rendered(said) for said, i in first.items() if said not in begun}
    assert {r.conv_id: r.text for r in chat.render(turns).collect()} == expected
