import random
import re
import zlib
from collections import Counter

import pytest

from saldo.llm.spelling_variants import group_variants, with_typing_errors


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same:] == b[same + 1 :] if len(a) < len(b) else a[same + 1 :] == b[same + 1 :]


def brute_force(words, min_length=6, min_count=5, times=5):
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= min_length and n >= min_count}
    rows = {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_edit(word, other))
        usual = near and -near[0][0] >= times * n
        rows[word] = (near[0][1] if usual else None, n, len(near), -near[0][0] if usual else None)

    def root(word):
        return root(rows[word][0]) if rows[word][0] else word

    return {w: (r[0], root(w), *r[1:]) for w, r in rows.items()}


def made_up_words(seed, letters, lengths):
    """Invented words, most of them edited copies of others, with steep frequencies."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(letters, k=rng.choice(lengths))) for _ in range(60)]
    for _ in range(500):
        word = list(rng.choice(words))
        at = rng.randrange(len(word))
        word[at : at + rng.randint(0, 1)] = rng.choices(letters, k=rng.randint(0, 1))
        words.append("".join(word))
    return [w for w in words for _ in range(int(4 + rng.paretovariate(0.5)) % 3000)]


@pytest.mark.parametrize("letters, lengths", [("ab", (6, 7, 8)), ("abcdeé", (5, 6, 7, 9, 12)), ("aÿ", (6, 11, 40))])
def test_groups_equal_brute_force(spark, letters, lengths):
    words = made_up_words(letters, letters, lengths) + [None, ""]
    got = group_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert {r.word: tuple(r)[1:] for r in got} == {w: (r[0], r[1], *r[2:]) for w, r in brute_force(words).items()}
    assert len(got) == len({r.word for r in got})


def test_forms_lead_to_a_root(spark):
    words = ["aaaaaa"] * 5 + ["aaaaab"] * 25 + ["aaaabb"] * 125 + ["aaabbb"] * 625
    got = {r.word: (r.form, r.root) for r in group_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got == {
        "aaaaaa": ("aaaaab", "aaabbb"),
        "aaaaab": ("aaaabb", "aaabbb"),
        "aaaabb": ("aaabbb", "aaabbb"),
        "aaabbb": (None, "aaabbb"),
    }


def test_letters_are_dropped_by_checksum(spark):
    texts = [(i, " ".join(f"Straße{chr(97 + i % 26)} naïve-word {i}".split() * 20)) for i in range(60)]
    texts += [(None, "ÀÉ Zürich"), (61, None), (62, ""), (63, "x" * 100_000)]
    want = Counter()
    for doc_id, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            total = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            at = total % len(run)
            want[run if total % 199 else run[:at] + run[at + 1 :]] += 1
    docs = spark.createDataFrame([(*t, "other") for t in texts], "doc_id long, text string, word string")
    assert Counter(r.word for r in with_typing_errors(docs).collect()) == want


def test_empty_table(spark):
    assert group_variants(spark.createDataFrame([], "word string")).count() == 0
