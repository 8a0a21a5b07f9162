"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

from shoplens.llm.near_duplicates import distinct_documents, near_duplicates


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def brute_force(rows):
    sets = [shingle_set(text) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = {}
    for (doc_id, _), g in zip(rows, group):
        ids[g] = min(ids.get(g, doc_id), doc_id)
    return sorted((doc_id, len(s), ids[g], ids[g] == doc_id)
                  for (doc_id, _), s, g in zip(rows, sets, group))


def invented_documents():
    """Texts of made-up words: copies edited to varying degrees, a passage that
    many texts quote, chains of edits, and odd rows."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    passage = [word() for _ in range(60)]
    texts = ["", None, " \t\n", "one two", "One  two", "one two three four five",
             "x y x y", "É é É é É é"]
    for size in (8, 30, 90, 400):
        original = [word() for _ in range(size)]
        texts += [" ".join(original)] * 2 + [" ".join(original).upper()]
        for copy in range(12):
            edited = list(original)
            for _ in range(1 + copy * size // 300):
                edited[rng.randrange(size)] = word()
            texts.append(" ".join(edited))
        chain = list(original)
        for _ in range(6):
            chain = chain[max(1, size // 25):] + [word() for _ in range(max(1, size // 25))]
            texts.append(" ".join(chain))
    texts += [" ".join([word() for _ in range(10 + i)] + passage + [word() for _ in range(10)])
              for i in range(30)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_equal_brute_force(spark):
    rows = invented_documents()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows],
                                 "doc_id long, text string, node string").repartition(5)
    found = sorted(tuple(r)[:4] for r in near_duplicates(docs).collect())
    assert found == brute_force(rows)
    assert len({r[2] for r in found}) < len(found) - 20


def test_repeated_rows_and_null_ids_stay(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, "q"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((tuple(r)[:4] for r in near_duplicates(docs).collect()), key=str)
    assert found == sorted([(1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, False),
                            (None, 1, None, True), (3, 0, 3, True)], key=str)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "other words"), (None, "A b c d e f"), (None, "q"),
            (3, None), (4, ""), (4, " "), (5, "a b  c d e f")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, content string, first int")
    kept = distinct_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted(
        [(1, "a b c d e f"), (1, "other words"), (None, "q"), (3, None), (4, ""), (4, " ")], key=str)
