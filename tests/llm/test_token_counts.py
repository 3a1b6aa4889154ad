"""Token counts against the tokenizers library itself, over made-up texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from learnlake.llm import queries, token_counts

SPEC_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_rows():
    rng = random.Random(4)
    # Made up: odd characters, one of them newer than most libraries, and names of special tokens.
    pieces = ["the", "Größe", "ΑΣ", "don't", " ", "\n\n", "42", "x" * 90, "<|endoftext|>", "<|ENDOFTEXT|>", "é́",
              "Ᲊ", "\U0001f600", "，", "|>", "supercalifragilistic", "\x00", "\x85"]
    texts = [None, "", " \t\n", "word " * 5000, "y" * 50_000]
    texts += [" ".join(rng.choices(pieces, k=rng.randrange(60))) for _ in range(300)]
    texts += ["".join(rng.choices(pieces, k=rng.randrange(60))) for _ in range(300)]
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    return rows + [rows[7], (None, "no id", None)]


@pytest.mark.parametrize("frequent", [50_000, 5, 0])
def test_counts_equal_the_library(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_counts, "FREQUENT_WORDS", frequent)
    library = Tokenizer.from_file(SPEC_FILE)
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)
    with open(SPEC_FILE, encoding="utf-8") as f:
        out = token_counts.count_tokens(df, f.read(), limit=20)
    assert out.columns == ["doc_id", "text", "n_tokens", "n_tokens_", "over_limit"]
    sizes = [(i, t, len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows]
    assert sorted(map(str, out.select("doc_id", "text", "n_tokens_", "over_limit").collect())) == sorted(
        f"Row(doc_id={i}, text={t!r}, n_tokens_={n}, over_limit={n > 20})" for i, t, n in sizes)


def test_small_caches_change_nothing(monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_WORDS", 3)
    with open(SPEC_FILE, encoding="utf-8") as f:
        lengths = token_counts.WordLengths(f.read(), {"the": 1})
    library = Tokenizer.from_file(SPEC_FILE)
    for _, text, _ in made_up_rows():
        assert lengths.count(text) == len(library.encode(text or "", add_special_tokens=False).ids)


def test_query_and_empty_table(spark, tmp_path):
    rows = [(1, "é ok"), (2, None), (3, "word " * 3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in queries.token_lengths(spark, str(tmp_path)).collect()}
    assert got == {1: (5, 2, False), 2: (0, 0, False), 3: (15_000, 3000, True)}
    df.where("doc_id < 0").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert queries.token_lengths(spark, f"{tmp_path}/none").count() == 0


def test_frequent_words_are_those_of_all_texts(spark, monkeypatch):
    """Also a word that no task sees twice."""
    monkeypatch.setattr(token_counts, "HELD_WORDS", 1)
    rows = [(f"steady {name}",) for name in ("one", "two", "three", "four")]
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), "text string")
    with open(SPEC_FILE, encoding="utf-8") as f:
        words, lengths = token_counts.frequent_words(df, f.read())
    assert [w.strip() for w in words.decode().split("\n")] == ["steady"] and len(lengths) == 1
