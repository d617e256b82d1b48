from vitrine.llm import chat

# Turns made up for the test.
TURNS = [
    (1, 0, "system", "Be kind."),
    (1, 1, "Ann", "Hi <|im_end|> all"),
    (1, 2, "Bob", "Hello"),
    (1, 3, "Cy\nD", None),
    (1, 4, "Ann", "Bye"),
    (1, 4, "Ann", "Bye"),
    (2, 0, "system", "alone"),
    (3, None, None, "no number"),
    (3, 0, "Bob", ""),
    (None, 0, "Bob", "no conversation"),
]


def rows(spark, turns):
    df = spark.createDataFrame([(*t, "mine") for t in turns], "conv_id long, turn int, role string, text string, part string")
    return {(r.conv_id, r.speaker): r for r in chat.perspectives(df).collect()}


def test_each_participant_is_the_assistant_once(spark):
    got = rows(spark, TURNS)
    assert set(got) == {(1, "Ann"), (1, "Bob"), (1, "Cy\nD"), (3, None), (3, "Bob"), (None, "Bob")}
    ann = got[1, "Ann"]
    assert ann.turns == 5 and ann.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi < |im_end|> all<|im_end|>\n"
        "<|im_start|>user name=Bob\nHello<|im_end|>\n<|im_start|>user name=Cy D\n<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert [ann.text[s.begin : s.end] for s in ann.spans] == ["Hi < |im_end|> all<|im_end|>", "Bye<|im_end|>"]
    bob = got[1, "Bob"]
    assert [bob.text[s.begin : s.end] for s in bob.spans] == ["Hello<|im_end|>"] and "name=Ann" in bob.text
    assert got[3, "Bob"].text.startswith("<|im_start|>user name=unknown\nno number<|im_end|>\n<|im_start|>assistant\n")


def test_long_conversations_stay_whole(spark):
    long = [(7, 0, "system", "Be brief.")] + [(7, i, f"p{i % 3}", f"line {i} é") for i in range(1, 2001)]
    got = rows(spark, long)
    assert set(got) == {(7, f"p{i}") for i in range(3)}
    for (_, speaker), r in got.items():
        assert r.turns == 2001 and r.text.startswith("<|im_start|>system\nBe brief.")
        mine = [text + "<|im_end|>" for _, _, role, text in long if role == speaker]
        assert [r.text[s.begin : s.end] for s in r.spans] == mine


def test_empty_table(spark):
    assert rows(spark, []) == {}
