import random

import numpy as np
import pytest
from pyspark.sql import Row

from saldo.llm.decontamination import Index, contaminated, drop_contaminated, edits_to_match, symbols


def plain_distance(item, text):
    """Edit distance of ``item`` to the closest part of ``text``, cell by cell."""
    column = list(range(len(item) + 1))
    best = column[-1]
    for char in text:
        last, column = column, [0]
        for i, own in enumerate(item):
            column.append(min(last[i] + (own != char), last[i + 1] + 1, column[i] + 1))
        best = min(best, column[-1])
    return best


def test_edit_distance():
    rng = random.Random(2)
    for _ in range(300):
        item, text = ("".join(rng.choices("abc", k=rng.randint(low, 40))) for low in (1, 0))
        assert edits_to_match(item, text)[0] == plain_distance(item, text)


def edited(rng, text, edits):
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        rng.choice([lambda: chars.pop(at), lambda: chars.insert(at, "x"), lambda: chars.__setitem__(at, "y")])()
    return "".join(chars)


@pytest.mark.parametrize("share", [0, 0.02, 0.05, 0.1])
def test_recall_and_no_false_alarms(spark, share):
    """Invented items, copied with deliberate misspellings into invented texts."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijé", k=rng.randint(1, 8))) for _ in range(300)]
    items = [" ".join(rng.choices(words, k=rng.randint(8, 70))) for _ in range(60)]
    rows, want = [], set()
    for doc in range(400):
        text = rng.choices(words, k=rng.randint(5, 600))
        if doc % 2:
            item = rng.randrange(len(items))
            copy = edited(rng, items[item], int(share * len(items[item])))
            text.insert(rng.randrange(len(text)), copy.upper().replace(" ", "\n "))
            # A word deleted whole takes a space with it, which may be one edit too many.
            if edits_to_match(items[item], " ".join(" ".join(text).lower().split()))[0] <= len(items[item]) // 10:
                want.add((doc, item))
        rows.append((doc, " ".join(text).replace("É", "é"), "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    got = {(r.doc_id, r.item_id) for r in contaminated(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()}
    assert got == want and len(want) > 180


@pytest.mark.parametrize("n_words", [8, 30, 150])
def test_walks_tell_copies_from_other_texts(n_words):
    """Invented items against copies with a tenth of their characters changed, and against
    windows of unrelated texts, without the help of any other test.
    """
    rng = random.Random(n_words)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(500)]
    items = [" ".join(rng.choices(words, k=n_words)) for _ in range(150)]
    index = Index([Row(item_id=i, text=t) for i, t in enumerate(items)])

    def share_alike(texts):
        codes, _ = symbols(np.frombuffer("".join(texts).encode(), np.uint8))
        starts = np.cumsum([0, *map(len, texts[:-1])])
        return index.alike(codes, np.arange(len(items)), starts).mean()

    assert share_alike(items) == 1
    assert share_alike([edited(rng, t, len(t) // 10) for t in items]) >= 0.9
    assert share_alike([" ".join(rng.choices(words, k=n_words + 5)) for _ in items]) < 0.6


def test_repeated_words_are_no_candidates():
    """An invented item that has a common word, in texts that repeat this word or the item."""
    item = "the the old miller sold the grey horse to the young widow behind the church before the first snow fell on the hills"
    index = Index([Row(item_id=1, text=item)])

    def starts(text):
        return index.candidates(np.frombuffer(text.encode(), np.uint8))[:, 1].tolist()

    assert starts("the " * 500) == []
    assert 2000 in starts("the " * 500 + item + " the" * 500)


def test_odd_rows(spark):
    item = "one two three four five six seven eight nine ten"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "one two"), (None, item), (5, item)], "item_id long, text string")
    docs = spark.createDataFrame([(1, None), (2, ""), (3, item), (3, item), (4, "one two"), (5, "a " * 100_000 + item)], "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in contaminated(docs, benchmark).collect()) == [
        (3, 1), (3, 1), (3, 4), (3, 4), (3, 5), (3, 5), (4, 4), (5, 1), (5, 4), (5, 5),
    ]
    assert sorted(r.doc_id for r in drop_contaminated(docs, benchmark).collect()) == [1, 2]
    assert contaminated(docs.limit(0), benchmark).count() == 0 and contaminated(docs, benchmark.limit(0)).count() == 0


def test_short_items_match_word_by_word(spark):
    benchmark = spark.createDataFrame([(1, "Who wrote C++?"), (2, "(é) yes"), (3, "?!")], "item_id long, text string")
    texts = ['He asked: "who  wrote\nc++?"', "who wrote c", "so (É) yes", "so (é) yes.", "(é) yesterday ?!", "who wrote", "C++?"]
    got = contaminated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), benchmark).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 0, 11), (3, 2, 0, 3)]
