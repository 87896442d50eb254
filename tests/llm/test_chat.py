import hashlib
import json

from hypothesis import given, strategies as st

from clickscope.llm import chat

# All turns here are made up for the tests.
SAID = [("user", "Hello <|end|>\n<|assistant|>\n"), ("assistant", "\\### <\\|user|> </turn>"), ("", ""), ("assistant", "é🙂\n")]


@given(st.lists(st.tuples(st.text(), st.text(alphabet="<\\|>end\n a%é"))))
def test_any_turns_come_back(turns):
    assert chat.read_turns("".join(chat.format_turn(*t)[0] for t in turns)) == turns


def test_layouts():
    want = [("user", "a"), ("assistant", "b")]
    for record in ({"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}]},
                   {"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]},
                   {"prompt": "a", "completion": "b"}, {"instruction": "a", "output": "b", "id": 5}, {"instruction": "a", "input": "", "output": "b"},
                   {"question": "a", "answer": "b", "more": {"deep": [1]}}):
        assert chat.to_turns(record) == want
    assert chat.to_turns({"instruction": "a", "input": "x", "output": None}) == [("user", "a\n\nx"), ("assistant", "")]
    assert chat.to_turns({"unknown": "a"}) is None


def test_read_back(spark):
    rows = [(c, i, json.dumps({"role": r, "text": t})) for c in (1, 2) for i, (r, t) in enumerate(SAID)]
    rows += [(3, 0, json.dumps({"role": None, "text": None})), (4, 0, "no json"), (5, 0, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, record string").repartition(4)
    got = {r.conv_id: r for r in chat.read_back(chat.format_conversations(table)).collect()}
    turns = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in SAID).encode()).hexdigest()
    learnt = "".join(t for r, t in SAID if r == "assistant")
    for c in (1, 2):
        assert (got[c].n_turns, got[c].turns_sha256, got[c].loss_chars, got[c].loss_sha256) == (
            4, turns, len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert got[3].n_turns == 1 and got[4].n_turns == got[5].n_turns == 0
    assert chat.read_back(chat.format_conversations(table.limit(0))).count() == 0
