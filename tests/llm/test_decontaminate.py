"""Benchmark items hidden in made-up documents are found, and nothing else is."""

import random

from learnlake.llm import decontaminate

RNG = random.Random(11)
VOCABULARY = [f"w{i}" for i in range(800)] + ["the", "of", "and"] * 60


def passage(n):
    return RNG.choices(VOCABULARY, k=n)


def case():
    items = [(i, " ".join(passage(n))) for i, n in enumerate([5, 6, 9, 14, 15, 16, 23, 37, 58, 120, 400])]
    items += [(50, None), (51, ""), (52, "too short"), (53, items[5][1])]
    docs, leaks = [], set()
    for i, text in items[:11]:
        ws = text.split()
        for k in range(9):
            inside = [w.upper() + "," if k % 3 == 1 else w for w in ws]
            if k % 3 == 2 and len(ws) >= 100:
                inside[len(ws) // 2] = "changed"
            doc = len(docs)
            docs.append((doc, " ".join(passage(3 * k + i) + inside + passage(40 - 4 * k))))
            leaks |= {(doc, i), (doc, 53)} if i == 5 else {(doc, i)}
        half = len(ws) // 2
        docs.append((len(docs), " ".join(passage(30) + ws[:half] + passage(len(ws)) + ws[half:] + passage(30))))
    return items, docs + [(900, None), (901, ""), (902, " . ! "), (903, " ".join(passage(50_000)))], leaks


def test_all_leaks_and_only_leaks(spark, monkeypatch):
    items, docs, leaks = case()
    documents = spark.createDataFrame([(i, t, "own") for i, t in docs], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = {tuple(r) for r in decontaminate.find_benchmark_items(documents, benchmark).collect()}
    assert got == leaks
    monkeypatch.setattr(decontaminate, "ITEMS_AT_ONCE", 4)
    assert {tuple(r) for r in decontaminate.find_benchmark_items(documents, benchmark).collect()} == leaks
    clean = decontaminate.drop_contaminated(documents, benchmark)
    assert clean.columns == documents.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, _ in docs} - {d for d, _ in leaks}


def test_edited_copies():
    """Made-up items with a word changed, added or taken out are found if enough of their shingles stay."""
    items = [passage(n) for n in range(45, 75)]
    index = decontaminate.BenchmarkIndex([" ".join(ws) for ws in items])
    texts, expected = [], []
    for i, ws in enumerate(items):
        for at in range(0, len(ws), 4):
            for edited in (ws[:at] + ["new"] + ws[at + 1:], ws[:at] + ["new"] + ws[at:], ws[:at] + ws[at + 1:]):
                if index.similarity(i, decontaminate.plain_words(" ".join(edited))) >= decontaminate.SIMILARITY:
                    texts.append(" ".join(passage(at + 7) + edited + passage(20)))
                    expected.append({i})
    found = index.search(texts)
    assert len(texts) > 900
    assert sum(f == e for f, e in zip(found, expected)) >= 0.995 * len(texts)
    assert all(f <= e for f, e in zip(found, expected))


def test_copies_with_a_passage_put_in_or_taken_out():
    """Made-up items with a block of words added or missing are found if enough of their shingles stay."""
    items = [passage(n) for n in (45, 59, *range(100, 401, 20))]
    index = decontaminate.BenchmarkIndex([" ".join(ws) for ws in items])
    texts, expected = [], []
    for i, ws in enumerate(items):
        for part in (0.05, 0.1, 0.15, 0.2):
            block = int(part * len(ws))
            for at in range(len(ws) // 8, len(ws) - block, len(ws) // 8):
                for edited in (ws[:at] + passage(block) + ws[at:], ws[:at] + ws[at + block:]):
                    kept = decontaminate.plain_words(" ".join(edited))
                    if index.similarity(i, kept) >= decontaminate.SIMILARITY:
                        texts.append(" ".join(passage(at + 7) + edited + passage(20)))
                        expected.append({i})
    assert len(texts) > 500
    assert index.search(texts) == expected


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_benchmark_items(documents, benchmark).count() == 0
    assert decontaminate.drop_contaminated(documents, benchmark).count() == 1
    assert decontaminate.drop_contaminated(documents.where("doc_id > 1"), benchmark).count() == 0
