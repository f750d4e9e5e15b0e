"""Spelling variants against a comparison of all words with each other."""

import random
from collections import Counter

from murmur.llm import spelling
from murmur.session import new_run_dir


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    head = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[head:] == b[head + 1 :] or (len(a) == len(b) and a[head + 1 :] == b[head + 1 :]))


def test_forms_equal_those_of_all_comparisons(spark):
    random.seed(5)
    counts = {}
    for _ in range(60):
        word = "".join(random.choices("abcéz", k=random.randrange(2, 12)))
        for _ in range(12):
            counts[word] = random.choice([3, 3, 4, 7, 15, 40, 100])
            at = random.randrange(len(word))
            word = word[:at] + random.choice(["", "a", "é", "zz", word[at] + "b"]) + word[at + random.randrange(2) :] or "b"
    counts |= dict.fromkeys(["a" * size for size in range(1, 9)], 5) | {"aaaaaaaaa": 50}
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    best = {a: min(near[a], key=lambda b: (-counts[b], b), default=None) for a in counts}
    forms = {a: b if b and counts[b] >= 2 * counts[a] else None for a, b in best.items()}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = spelling.group_variants(table, new_run_dir(spark, "test-spelling")).collect()
    assert len(found) == len(counts) and any(forms.values())
    for row in found:
        root = row["word"]
        while forms[root]:
            root = forms[root]
        form = forms[row["word"]]
        expected = (form, root, counts[row["word"]], len(near[row["word"]]), counts.get(form))
        assert (row["form"], row["root"], row["n"], row["n_near"], row["form_n"]) == expected


def test_words_of_odd_texts(spark):
    long = "Größe-ÉTÉ " * 50_000
    rows = [(1, None, 0), (2, "", 0), (3, "12 !?", 0), (4, long, 0), (4, long, 0), (None, "Größe", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word int")
    counts = spelling.count_words(spelling.word_occurrences(docs), least_letters=1, least_count=1)
    assert Counter({r["word"]: r["n"] for r in counts.collect()}) == {"größe": 100_001, "ÉtÉ": 100_000}
    empty = spelling.group_variants(counts.limit(0), new_run_dir(spark, "test-spelling"))
    assert empty.columns == ["word", "form", "root", "n", "n_near", "form_n"] and empty.count() == 0
