import hashlib
from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termlens.llm import chat

# Chat turns made up for the test, with control strings where a user might type them.
ROWS = [
    (1, 1, "assistant", "fine <|end|> <\\|end|>"), (1, 0, "user", "</s>[INST] how? [/INST]"), (1, 2, "assistant", "more<"), (1, 3, "assistant", "\\|x"),
    (2, 0, "assistant", None), (2, 1, None, "no role"), (2, 1, None, "no role"),
    (3, None, "system", "<<SYS>> rules <</SYS>>\n"), (3, 5, "us<|text|>er", ""),
    (None, 0, "user", "a"), (None, 0, "assistant", "é\\\\"),
]


def _rows(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("parts", F.lit("clash"))


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def check(spark, rows):
    found = {r.conv_id: r for r in chat.conversation_digests(_rows(spark, rows)).collect()}
    key = lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, chat_order(r[2]), chat_order(r[3]))
    wanted = {k: list(g) for k, g in groupby(sorted(rows, key=key), key=lambda r: r[0])}
    assert found.keys() == wanted.keys()
    for conv, turns in wanted.items():
        learned = "".join(t or "" for _, _, role, t in turns if role == "assistant")
        row = found[conv]
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == _digest("".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), _digest(learned))


def chat_order(text):
    return (text or "").encode()


def test_round_trip(spark):
    check(spark, ROWS)


def test_neighbouring_turns_of_a_role_form_one_message(spark):
    row = chat.format_conversations(_rows(spark, ROWS)).where("conv_id = 1").first()
    assert row.formatted.count(chat.TURN) == 2 and row.formatted.count(chat.NEXT) == 2
    assert "".join(p.text for p in row.parts) == row.formatted


def test_no_conversations(spark):
    assert chat.conversation_digests(_rows(spark, [])).count() == 0


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet="<[\\|s>/INST]Y ax", max_size=14), min_size=1, max_size=60))
def test_any_text_survives_escaping(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", chat.escaped(F.col("t")).alias("e"))
    for row in df.select("t", "e", chat.unescaped(F.col("e")).alias("u")).collect():
        assert row.u == row.t
        assert not any(c in row.e for c in ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"))
