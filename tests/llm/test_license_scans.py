import random
import re

from saldo.llm.license_scans import FULL_TEXTS, NOTICES, TEMPLATES, find_notices


def test_notices_are_found_in_prose(spark):
    rng = random.Random(1)
    words = [f"{a}{b}" for a in ("the", "under", "license", "of", "this", "zu", "ré") for b in ("", "s", "x", "ing")]
    rows, want = [], []
    for i in range(300):
        text, (name, notice) = rng.choices(words, k=rng.randint(0, 300)), rng.choice(NOTICES)
        if i % 2:
            text.insert(rng.randint(0, len(text)), f"\n# {notice.upper().replace(' ', '  ')}\n")
            want.append((i, name))
        rows.append((i, " ".join(text), "x"))
    got = [(r.doc_id, r.license) for r in find_notices(spark.createDataFrame(rows, "doc_id long, text string, license string")).collect()]
    assert len(set(got) & set(want)) >= 0.97 * len(want) and len(set(got) - set(want)) <= 3


def test_edited_notice_and_odd_rows(spark):
    long = TEMPLATES[2][1]
    rows = [(1, None), (2, ""), (3, "licensed"), (4, long.replace("free of charge", "at no cost")), (5, "MIT " * 100_000), (6, TEMPLATES[0][1]), (6, TEMPLATES[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.license, r.dice < 1) for r in find_notices(docs).collect())
    assert got == [(4, "MIT", True), (6, "MIT", False), (6, "MIT", False)]
    assert find_notices(docs.limit(0)).count() == 0


def test_neighbours_do_not_hide_a_notice(spark):
    apache, mit = TEMPLATES[4][1], TEMPLATES[2][1]
    texts = ["The parser lives in the old house. Released under the MIT License.", f"{apache} {mit}", "Released under the MIT License. " * 3]
    got = find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.first_word, r.license, r.dice) for r in got) == [
        (0, 7, "MIT", 1.0), (1, 0, "Apache-2.0", 1.0), (1, len(re.findall("[A-Za-z0-9]+", apache)), "MIT", 1.0), (2, 0, "MIT", 1.0), (2, 5, "MIT", 1.0), (2, 10, "MIT", 1.0),
    ]


def test_full_texts_and_file_headers(spark):
    header = "it under the terms of the GNU General Public License as published by the Free Software Foundation."
    texts = [*(f"Some words before. {text} And some after." for _, text in FULL_TEXTS), header]
    got = find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    best = {i: max((r.words, r.license) for r in got if r.doc_id == i)[1] for i in range(len(texts))}
    assert list(best.values()) == [*(name for name, _ in FULL_TEXTS), "GPL"]
