"""Benchmark leaks against a search for every window in every document."""

import random
import re

import pytest

from sessionlens.llm.decontamination import benchmark_leaks

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(docs, items, length):
    """(doc_id, n_words, n_hit, items) per document, by comparing all places."""
    split = [(i, WORD.findall((t or "").translate(LOWER))) for i, t in items]
    result = []
    for doc, text in docs:
        words = WORD.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for item, own in split:
            size = min(length, len(own))
            windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= {str(item)} - {"None"}
        result.append((doc, len(words), len(hit), sorted(found)))
    return sorted(result, key=repr)


def made_up_rows():
    """Invented words with few distinct ones, so that shingles meet often, and leaks of all kinds."""
    rng = random.Random(12)

    def prose(n, letters="abcdé"):
        return [rng.choice(letters) + rng.choice("xy") for _ in range(n)]

    long_items = [prose(30) for _ in range(12)]
    items = [(i, " ".join(w)) for i, w in enumerate(long_items)]
    items += [(20, "One-word"), (21, "solitary"), (22, "two 2WORDS"), (23, ""), (24, None), (25, " .!? "), (None, "nameless entry here"),
              (0, " ".join(long_items[0])), (26, " ".join(long_items[1]).upper())]
    docs = [(i, " ".join(prose(rng.randint(0, 80)))) for i in range(40)]
    for i in range(40, 70):
        words = rng.choice(long_items)
        at = rng.randint(0, 20)
        part = words[at:at + rng.randint(3, 12)]
        docs.append((i, ", ".join(prose(7) + part + prose(4) + part).upper()))
    docs += [(70, None), (71, ""), (72, "...\n"), (73, "Solitary! solitary"), (74, "a two, 2words one word"), (None, "the nameless entry HERE"),
             (40, docs[40][1]), (75, " ".join(long_items[2] * 300)), (76, "soli tary"), (77, "one word")]
    return docs, items


@pytest.mark.parametrize("length", [10, 4, 1])
def test_leaks_equal_a_search_for_every_window(spark, length):
    docs, items = made_up_rows()
    result = benchmark_leaks(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, words string").repartition(3),
                             spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, size int"), length)
    rows = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in result.collect()]
    assert sorted(rows, key=repr) == brute_force(docs, items, length)


def test_spans_name_the_words_of_a_leak(spark):
    docs = spark.createDataFrame([(1, "a b Leaked passage c")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "leaked PASSAGE")], "item_id string, text string")
    row = benchmark_leaks(docs, items).first()
    assert [(s.start, s.end) for s in row.spans] == [(2, 4)] and row["items"] == ["q"]


def test_tables_without_rows(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert benchmark_leaks(docs.limit(0), items).collect() == []
    assert [(r.n_words, r.n_hit, r["items"]) for r in benchmark_leaks(docs, items.limit(0)).collect()] == [(2, 0, [])]
