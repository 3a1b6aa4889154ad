"""Each text query over small made-up tables with odd rows, against plain Python."""

import hashlib
import os
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from learnlake.llm import queries

WORDS = "the quick brown fox jumps over a lazy dog while Ünïcode wörds — and don't stop 42 times".split()


def made_up_documents():
    texts = [None, "", " \n\t", "one", "x" * 3000, "a b c d e f g h " * 40, "line one\nline one\n\n \nline one",
             "<|endoftext|> is text # * $", "tab\tand  two   spaces \n new", "ΑΣ ÉÉ \x1c \x85 end"]
    texts += [" ".join(WORDS[(i * k + k * k) % len(WORDS)] for k in range(20 + 7 * i)) for i in range(40)]
    rows = [(i - 3, t, "src", 7) for i, t in enumerate(texts)]
    return rows + [rows[12], rows[0], (90, texts[13], None, None), (None, "no id here at all", "src", 1)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(made_up_documents(), "doc_id long, text string, shard string, slot int").repartition(
        3).write.parquet(f"{root}/documents.parquet")
    return root


def rows_by(df, *keys):
    return sorted((r.asDict() for r in df.collect()), key=lambda r: [str(r[k]) for k in keys])


def expected(keys, values):
    made = [dict(doc_id=i, **values(t or "")) for i, t, _, _ in made_up_documents()]
    return sorted(made, key=lambda r: [str(r[k]) for k in keys])


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_shards_hold_every_row_once_and_evenly(spark, folder):
    got = queries.shuffled_shards(spark, folder).collect()
    want = Counter((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, _, _ in made_up_documents())
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == want
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[k]) for k in range(40)]
    assert max(sizes) - min(sizes) <= 1 and len(slots) == 40


def test_word_tokens_equal_the_library(spark, folder):
    library = tokenizer("word_bpe_49k.json")

    def values(text):
        ids = library.encode(text, add_special_tokens=False).ids
        return {"n_tokens": len(ids), "ids_sha256": sha(np.array(ids, "<u4").tobytes()),
                "decoded_sha256": sha(library.decode(ids, skip_special_tokens=False))}
    keys = ("doc_id", "ids_sha256")
    assert rows_by(queries.word_tokens(spark, folder), *keys) == expected(keys, values)


def test_stored_tokens_equal_the_library(spark, folder):
    library = tokenizer("byte_bpe_50k.json")

    def values(text):
        ids = library.encode(text, add_special_tokens=False).ids + [0]
        return {"n_tokens": len(ids), "ids_crc32": zlib.crc32(np.array(ids, "<u4").tobytes())}
    keys = ("doc_id", "ids_crc32")
    got = rows_by(queries.stored_tokens(spark, folder), *keys)
    in_order = sorted(got, key=lambda r: r["start"])
    assert [r["start"] for r in in_order] == [0, *np.cumsum([r["n_tokens"] for r in in_order])[:-1]]
    names = [r["doc_id"] for r in in_order]
    assert names[0] is None and names[1:] == sorted(names[1:])
    for r in got:
        del r["start"]
    assert got == expected(keys, values)


def test_repetition_counts_match_plain_loops(spark, folder):
    def values(text):
        ws = re.findall("[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(ws[i:i + 8]) for i in range(len(ws) - 7))
        inside = {i + k for i in range(len(ws) - 7) if windows[tuple(ws[i:i + 8])] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        failed = len(ws) < 20 or 100 * len(inside) > 30 * len(ws)
        return {"n_words": len(ws), "word_chars": sum(map(len, ws)), "n_symbols": len(re.findall("[#*$%&|<>]", text)),
                "n_dup_lines": sum(x in lines[:i] for i, x in enumerate(lines)), "n_repeat_words": len(inside),
                "base_failed": failed, "kept": not failed}
    keys = ("doc_id", "word_chars")
    got = rows_by(queries.repetition_quality(spark, folder), *keys)
    for r in got:
        del r["longest_repeat"]
    assert got == expected(keys, values)


def test_language_scores_prefer_text_in_order(spark, tmp_path):
    rng = np.random.default_rng(1)
    grammar = [["the", "a"], ["old", "red", "new"], ["cat", "dog", "tree"], ["sees", "has"], ["nothing", "it"]]
    texts = [" ".join(str(rng.choice(grammar[k % 5])) for k in range(60)) for _ in range(300)]
    held_out, mixed = texts[-50:], [" ".join(rng.permutation(t.split())) for t in texts[-50:]]
    rows = [(i, t) for i, t in enumerate(texts[:-50] + [None, ""])]
    train = spark.createDataFrame(rows, "doc_id long, text string")
    from learnlake.llm.lm_scoring import WindowModel, score_documents

    model = WindowModel.fit(train)
    better = model.score(held_out)[1] > model.score(mixed)[1]
    assert better.mean() > 0.95
    scored = {r.doc_id: r for r in score_documents(train).collect()}
    assert len(scored) == len(rows) and scored[250].n_words == 0 and scored[251].mean_log_likelihood is None
    assert score_documents(train.where("doc_id < 0")).count() == 0


def test_language_scores_of_a_tiny_table(spark):
    df = spark.createDataFrame([(1, "one two three four five"), (2, "one two three four six")], "doc_id long, text string")
    from learnlake.llm.lm_scoring import score_documents

    start = time.monotonic()
    assert [r.n_words for r in score_documents(df).collect()] == [5, 5]
    assert time.monotonic() - start < 60


def test_words_are_spelled_with_the_longest_known_tokens():
    """Whole words first, then parts of three characters, characters and bytes."""
    from learnlake.llm.lm_scoring import Vocabulary, as_part

    known = [b"the", "wörd".encode(), as_part("abc"), as_part("\0"), as_part("é"), as_part("a"), as_part("\U0001f600\0")]
    vocabulary, _ = Vocabulary.build({token: 9 for token in known})

    def plain(word):
        if word.encode() in known:
            return [word.encode()]
        found = []
        for part in (word[i:i + 3] for i in range(0, len(word), 3)):
            for piece in [part] if as_part(part) in known else part:
                found += [as_part(piece)] if as_part(piece) in known else [b"  " + bytes([b]) for b in piece.encode()]
        return found

    words = ["the", "abcabca", "a\0", "wörd", "wörds", "\0", "\U0001f600\0", "xé\u00a0", "the", "a" * 5000, "ab", "\U0010ffff"]
    for text in (" ".join(words), "the the", "xyz", "", None):
        row, at, _, _ = vocabulary.read([text])
        names = {n: token for token, n in vocabulary.numbers.items()}
        assert [names[n] for n in row[at]] == [t for w in (text or "").split(" ") if w for t in plain(w)]


def test_language_chances_equal_a_plain_softmax():
    """The chance of a token is that of its group times that within the group; all tokens' chances add up to one."""
    from learnlake.llm.lm_scoring import REACH, TokenNetwork

    rng = np.random.default_rng(3)
    counts = np.sort(rng.integers(1, 500, 40))[::-1].astype(float)
    network = TokenNetwork.start(counts)
    network.params = [p + rng.normal(0, 0.5, p.shape).astype(np.float32) for p in network.params]
    row = np.r_[[40] * REACH, rng.integers(0, 40, 30), [40] * REACH]
    table, weights, out, out_bias, member, member_bias = (p.astype(float) for p in network.params)
    for at in range(REACH, REACH + 30):
        places = [p for p in range(-REACH, REACH + 1) if p]
        hidden = np.tanh(sum(w * table[row[at + p]] for p, w in zip(places, weights)))
        group = np.exp(hidden @ out + out_bias)
        chances = np.concatenate([
            g / group.sum() * (e := np.exp(member[a:b] @ hidden + member_bias[a:b])) / e.sum()
            for g, a, b in zip(group, network.bounds, network.bounds[1:])])
        assert abs(chances.sum() - 1) < 1e-9
        assert abs(network.log_chances(row, np.array([at]))[0] - np.log(chances[row[at]])) < 1e-3


def test_language_scores_see_exchanged_content_words(spark):
    """Made-up texts on one subject each score higher than with their content words exchanged for equally frequent ones."""
    from learnlake.llm.lm_scoring import WindowModel

    rng = np.random.default_rng(2)
    subjects = rng.permutation([f"noun{i}" for i in range(600)]).reshape(10, 60)

    def text(subject):
        return [w for _ in range(40) for w in (str(rng.choice(["the", "a", "of"])), str(rng.choice(subjects[subject])))]

    texts = [text(k % 10) for k in range(1_000)]
    held_out = [text(k % 10) for k in range(50)]
    exchanged = [[str(rng.choice(subjects.ravel())) if w.startswith("noun") else w for w in ws] for ws in held_out]
    model = WindowModel.fit(spark.createDataFrame([(" ".join(ws),) for ws in texts], "text string"))
    real, other = (model.score([" ".join(ws) for ws in part])[1] for part in (held_out, exchanged))
    assert (real > other).mean() > 0.95


def test_new_characters_are_cut_as_the_library_does():
    from learnlake.llm import bpe

    spec = queries.tokenizer_spec("word_bpe_49k.json")
    library, encoder = tokenizer("word_bpe_49k.json"), bpe.load(spec)
    for code in (0x088F, 0x0C5C, 0x1C89, 0xA7CB, 0x105C0, 0x2FFFF):
        text = f"Ab{chr(code)}cd <|endoftext|> {chr(code)}7 é"
        assert encoder.encode(text) == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for query in (queries.shuffled_shards, queries.word_tokens, queries.stored_tokens, queries.repetition_quality):
        assert query(spark, str(tmp_path)).count() == 0


def test_networks_trained_by_several_tasks_are_averaged(spark, monkeypatch):
    from learnlake.llm import lm_scoring

    monkeypatch.setattr(lm_scoring, "TASK_WORDS", 8_000)
    rng = np.random.default_rng(7)
    texts = [" ".join(f"{a}{i}" for i in rng.integers(0, 9, 40) for a in "xyz") for _ in range(300)]
    held_out, mixed = texts[-40:], [" ".join(rng.permutation(t.split())) for t in texts[-40:]]
    model = lm_scoring.WindowModel.fit(spark.createDataFrame([(t,) for t in texts[:-40]], "text string"))
    assert (model.score(held_out)[1] > model.score(mixed)[1]).mean() > 0.95


def test_the_network_is_trained_on_all_documents(spark, monkeypatch):
    """Two of three words follow from their neighbours in these made-up texts; a hundredth of them would not teach it."""
    from learnlake.llm import lm_scoring

    monkeypatch.setattr(lm_scoring, "LEAST_WORDS", 1_000)
    rng = np.random.default_rng(9)
    texts = [" ".join(f"{a}{i}" for i in rng.integers(0, 9, 40) for a in "xyz") for _ in range(5_000)]
    model = lm_scoring.WindowModel.fit(spark.createDataFrame([(t,) for t in texts[:-40]], "text string"))
    sizes, sums = model.score(texts[-40:])
    assert (sums / sizes).mean() > -0.5


def test_benchmark_leaks_and_near_duplicates_as_queried(spark, tmp_path):
    """Made-up documents: one holds a benchmark item, two are near copies, one is blank."""
    rng = np.random.default_rng(8)
    item = " ".join(f"q{i}" for i in rng.integers(0, 500, 30))
    other = [" ".join(f"w{i}" for i in rng.integers(0, 500, 200)) for _ in range(3)]
    rows = [(1, f"{other[0]} {item} {other[1]}"), (2, other[2]), (3, other[2]), (4, None), (None, other[2])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(7, item), (8, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert [(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, str(tmp_path)).collect()] == [(1, 7)]
    groups = {(r.doc_id, r.component_id) for r in queries.near_duplicates(spark, str(tmp_path)).collect()}
    assert groups == {(1, 1), (2, 2), (3, 2), (4, 4), (None, 2)}
    prints = {r.doc_id: r.fingerprint for r in queries.near_duplicates(spark, str(tmp_path)).collect()}
    assert prints[4] == "0" * 16 and re.fullmatch("[0-9a-f]{16}", prints[1]) and prints[2] == prints[3]


def test_personal_data_as_queried(spark, tmp_path):
    # Made-up address and number.
    rows = [(1, "é a@b.co, +1 (918) 555-3922"), (2, None), (3, "nothing")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.asDict() for r in queries.personal_data(spark, str(tmp_path)).collect()}
    assert got[1] == {"doc_id": 1, "n_email": 1, "n_ip": 0, "n_card": 0, "n_phone": 1,
                      "base_sha256": sha("email:2:8,phone:10:27"), "spans": "email:2:8,phone:10:27"}
    assert got[2]["base_sha256"] == got[3]["base_sha256"] == sha("") and got[2]["spans"] == ""
