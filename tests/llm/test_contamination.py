import random

from surgeplane.llm.contamination import drop_contaminated, find_items, search_tables, split_words, with_benchmark_hits

ITEMS = "item_id string, text string"


def brute_force(text, items, window=10):
    words, hit, found = split_words(text), set(), set()
    for name, item in items:
        own = split_words(item)
        length = min(window, len(own))
        for i in range(len(own) - length + 1 if own else 0):
            for j in range(len(words) - length + 1):
                if words[j : j + length] == own[i : i + length]:
                    hit |= set(range(j, j + length))
                    found.add(name)
    return len(words), hit, sorted(found - {None})


def test_search_finds_what_comparing_everywhere_finds():
    draw = random.Random(5)
    for _ in range(300):
        text = lambda n: " ".join(draw.choices("abc", k=n))
        items = [(str(i), text(draw.randint(0, 14))) for i in range(4)]
        document = text(draw.randint(0, 60))
        found = find_items(document, search_tables(items, 5), [], [])
        words, hit, names = brute_force(document, items, 5)
        covered = {w for s in found["spans"] for w in range(s["first"], s["last"] + 1)}
        assert (found["n_words"], covered, found["items"]) == (words, hit, names)


def test_passes_merge_and_odd_rows(spark, documents, odd_rows):
    long_text = odd_rows[9][1]
    items = [("z", " ".join(long_text.split()[39_000:39_030])), ("a", "ONE."), ("a", "ONE."), (None, odd_rows[8][1]), ("e", None), ("f", "")]
    benchmark, docs = spark.createDataFrame(items, ITEMS), documents(odd_rows)
    for pass_bytes in (10_000, 150):
        out = with_benchmark_hits(docs, benchmark, pass_bytes=pass_bytes)
        assert out.columns == [*docs.columns, "benchmark_hits"] and out.count() == len(odd_rows)
        for r in out.collect():
            words, hit, names = brute_force(r.text, items) if len(r.text or "") < 9_000 else (40_000, set(range(39_000, 39_030)), ["z"])
            covered = {w for s in r.benchmark_hits.spans for w in range(s.first, s.last + 1)}
            assert (r.benchmark_hits.n_words, covered, r.benchmark_hits["items"]) == (words, hit, names)
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, 3, 5, 6, None, 10}


def test_empty_tables(spark, documents):
    nothing = spark.createDataFrame([], ITEMS)
    assert drop_contaminated(documents([]), nothing).isEmpty()
    assert drop_contaminated(documents([(1, "a b"), (2, None)]), nothing).count() == 2
