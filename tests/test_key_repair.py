import itertools

from saldo.operators.key_repair import repair_keys


def one_error(a, b):
    edits = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + a[i : i + 2][::-1] + a[i + 2 :] for i in range(len(a) - 1)}
    edits |= {a[:i] + c + a[i + d :] for i in range(len(a) + 1) for c in set(b) for d in (0, 1)}
    return a != b and b in edits


def pad(key):
    return key.zfill(6) if key.isascii() and key.isdigit() and len(key) <= 6 else key


def test_candidates_equal_brute_force(spark):
    good = ["001017", "001071", "1018", "001018", "x", "ab", "12345678", "é1", "417505"]
    broken = ["1017", "1o17", "0001017", "010017", "b", "a", "ba", "abcd", "417550", "41750", "12345687", "é2", "1e", "x1", " "]
    rows = [(k, i, None) for i, k in enumerate([*broken, "", None])]
    unmatched = spark.createDataFrame(rows, "entity_id string, lines long, total decimal(18,2)")
    got = repair_keys(unmatched, spark.createDataFrame([(k,) for k in good], "entity_id string")).collect()
    want = {}
    for key in broken:
        same = sorted(g for g in good if pad(g) == pad(key))
        found = same or sorted(g for g in good if one_error(pad(key), pad(g)))
        want[key] = (found, found[0] if len(found) == 1 else None)
    assert {r.entity_id: (r.candidates, r.repaired_id) for r in got} == want
    assert any(len(c) > 1 for c, _ in want.values()) and any(one for _, one in want.values())
    assert all(one_error(a, b) == one_error(b, a) for a, b in itertools.product(good, repeat=2))
