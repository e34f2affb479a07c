"""Token files against the tokenizers library. All texts are made up for the tests."""

import glob
import os
import random
import zlib

import numpy as np
import pytest

from sparkclassify.llm.token_files import TextEncoder, read_token_files, write_token_files

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not glob.glob(TOKENIZER), reason="TOKENIZER_DIR names no folder with the tokenizer")


def texts():
    draw = random.Random(7)
    odd = [None, "", " ", "  two  spaces ", "\n\n a\tb", "end<|endoftext|>here <|endoftext|>", "é 日本 \U0001F600", "x" * 50_000, "word " * 50_000]
    return odd + ["".join(draw.choices("ab cd,.é\n ", k=draw.randint(1, 200))) for _ in range(300)]


def expected_ids(text):
    from tokenizers import Tokenizer

    ids = Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids if text else []
    return np.array([*ids, 2], "<u4").tobytes()


def test_ids_are_those_of_a_plain_encode():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(TOKENIZER)
    with open(TOKENIZER, encoding="utf-8") as f:
        encoder = TextEncoder(f.read(), 2)
    for text in texts():
        ids = whole.encode(text, add_special_tokens=False).ids if text else []
        assert encoder.encode(text) == np.array([*ids, 2], "<u4").tobytes(), text


def test_files_hold_every_document_in_order(spark, tmp_path):
    rows = [(i * 7 % 9, t, "x") for i, t in enumerate(texts()[:9])] + [(3, "again", "y"), (3, "again", "y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, start string")
    write_token_files(documents, str(tmp_path / "files"), TOKENIZER)
    got = sorted(((r["start"], r["doc_id"], zlib.crc32(r["ids"])) for r in read_token_files(spark, str(tmp_path / "files")).collect()))
    assert [g[1] for g in got] == sorted(r[0] for r in rows)
    assert sorted(g[1:] for g in got) == sorted((r[0], zlib.crc32(expected_ids(r[1]))) for r in rows)
    sizes = {(r[0], zlib.crc32(expected_ids(r[1]))): len(expected_ids(r[1])) // 4 for r in rows}
    assert [g[0] for g in got] == np.cumsum([0, *(sizes[g[1:]] for g in got[:-1])]).tolist()
    write_token_files(documents.limit(0), str(tmp_path / "none"), TOKENIZER)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
