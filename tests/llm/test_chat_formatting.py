import random
from collections import defaultdict

from saldo.llm.chat_formatting import rotate_perspectives

SCHEMA = "conv_id long, turn long, role string, text string, speaker string"


def test_every_participant_is_the_assistant_once(spark):
    """Invented dialogues of up to five speakers."""
    rng, rows = random.Random(1), []
    for conv in range(40):
        rows += [(conv, t, rng.choice(["ann", "bo", "é", "system", "user"]), "héllo " * rng.randint(0, 5) + str(t), "x") for t in range(rng.randint(1, 130))]
    rng.shuffle(rows)
    want = defaultdict(list)
    for conv, turn, role, text, _ in sorted(rows):
        want[conv, turn // 64].append((role, text))
    got = rotate_perspectives(spark.createDataFrame(rows, SCHEMA)).collect()
    speakers = {(conv, role) for conv, _, role, _, _ in rows if role != "system"}
    assert sorted((r.conv_id, r.part, r.speaker) for r in got) == sorted((*key, role) for key in want for conv, role in speakers if conv == key[0])
    for r in got:
        before = [turn for part in range(r.part) for turn in want[r.conv_id, part] if turn[0] == "system"]
        assert r.n_turns == len(want[r.conv_id, r.part])
        turns = before + want[r.conv_id, r.part]
        assert [r.text[m.start : m.end] for m in r.mask] == [text + "<|end|>\n" for role, text in turns if role == r.speaker]
        heads = {"system": "<|system|>", r.speaker: "<|assistant|>"}
        assert r.text == "".join(f"{heads.get(role, f'<|user name={role}|>')}\n{text}<|end|>\n" for role, text in turns)


def test_odd_rows(spark):
    rows = [(1, 0, None, None, "x"), (1, 0, None, None, "x"), (1, None, "a|b", "<|end|>", "x"), (None, 1, "u", "t", "x"), (None, 2, "u", "t", "x"), (2, 0, "system", "s", "x")]
    got = sorted((r.conv_id or 0, r.speaker, r.n_turns, r.text) for r in rotate_perspectives(spark.createDataFrame(rows, SCHEMA)).collect())
    assert [g[:3] for g in got] == [(0, "u", 1), (0, "u", 1), (1, "a_b", 2), (1, "unknown", 2)]
    assert got[2][3] == "<|assistant|>\n< |end|><|end|>\n<|user name=unknown|>\n<|end|>\n"
    assert rotate_perspectives(spark.createDataFrame([], SCHEMA)).count() == 0


def test_silent_participants_get_every_part(spark):
    rows = [(1, 0, "system", "rules", "x"), (1, 1, "ann", "hi", "x"), (1, 70, "bo", "yes", "x"), (1, 130, "system", "end", "x")]
    got = {(r.part, r.speaker): r.text for r in rotate_perspectives(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sorted(got) == [(part, speaker) for part in range(3) for speaker in ("ann", "bo")]
    assert got[1, "ann"] == "<|system|>\nrules<|end|>\n<|user name=bo|>\nyes<|end|>\n"
    assert got[2, "bo"] == "<|system|>\nrules<|end|>\n<|system|>\nend<|end|>\n"
