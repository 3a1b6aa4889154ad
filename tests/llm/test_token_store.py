"""Token files: coded sequences, random access and damage."""

import os

import numpy as np
import pyarrow as pa
import pytest

from learnlake.llm.queries import tokenizer_spec
from learnlake.llm.token_store import EliasFano, TokenFile, read_token_files, write_token_files


@pytest.mark.parametrize("count, largest", [(0, 0), (1, 0), (5, 3), (300, 10), (3000, 10**6), (700, 2**40)])
def test_coded_sequences_come_back(count, largest):
    values = np.sort(np.random.default_rng(count).integers(0, largest + 1, count))
    coded, rest = EliasFano.from_bytes(EliasFano.of(values).to_bytes() + b"rest")
    assert rest == b"rest" and coded.values().tolist() == values.tolist()
    assert [coded[i] for i in range(0, count, 7)] == values[::7].tolist()
    with pytest.raises(IndexError):
        coded[count]


def test_boundaries_take_a_fraction_of_plain_offsets():
    ends = np.cumsum(np.random.default_rng(0).integers(1, 2000, 100_000))
    assert len(EliasFano.of(ends).to_bytes()) < 0.2 * 8 * len(ends)


def test_single_documents_and_cut_off_files(spark, tmp_path):
    df = spark.createDataFrame([(i, f"text number {i} " * i) for i in range(-5, 60)], "doc_id long, text string")
    files = write_token_files(df, str(tmp_path / "tokens"), tokenizer_spec("byte_bpe_50k.json"))
    whole = {r.doc_id: bytes(r.ids) for r in read_token_files(spark, files).collect()}
    seen = 0
    for entry in files:
        with open(entry["path"], "rb") as f:
            data = f.read()
        file = TokenFile(pa.BufferReader(data))
        names = file.names.values() + file.first
        for k in range(file.count):
            assert file.document(k).tobytes() == whole[int(names[k])]
        seen += file.count
        with pytest.raises(ValueError):
            TokenFile(pa.BufferReader(data[:-1]))
    assert seen == len(whole) == 65
    assert not [n for n in os.listdir(tmp_path / "tokens") if n.endswith(".tmp")]
