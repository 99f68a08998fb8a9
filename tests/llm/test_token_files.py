"""Binary files of token ids: exact round trips through real files."""

from __future__ import annotations

import io
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerloom.llm import part_ids, token_files

TEXTS = [None, "", " \n\t ", "one", "It's ONE  two three", "a<|endoftext|> b", "é é 😀 日本", "word " * 3000, "x" * 5000, "one"]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("n", [0, 1, token_files.BLOCK_IDS, 3 * token_files.BLOCK_IDS + 5])
def test_any_range_can_be_read_by_itself(n):
    ids = np.random.default_rng(n).integers(0, 1 << 32, n, np.uint32)
    sizes = np.array([0, n // 3, 0, n - n // 3, 0])
    sink = io.BytesIO()
    writer = token_files.TokenWriter(sink)
    writer.add(pa.array([3, None, 4, 5, 6], pa.int64()), ids, sizes)
    writer.close()
    held = token_files.TokenFile(sink)
    assert held.n_ids == n and held.sizes.tolist() == sizes.tolist() and held.has_id.tolist() == [1, 0, 1, 1, 1]
    for start, stop in [(0, n), (n // 2, n // 2 + 7), (token_files.BLOCK_IDS - 1, token_files.BLOCK_IDS + 1), (n, n + 9)]:
        assert np.array_equal(held.ids(start, stop), ids[start:stop])
    cuts = np.cumsum([0, *sizes])
    assert held.checksums().tolist() == [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(cuts, cuts[1:], strict=False)]


def test_files_hold_every_document_in_order(spark, tokenizer_path, tmp_path):
    rows = [(len(TEXTS) - i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", None), (2, TEXTS[8], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    files = token_files.written(docs, tokenizer_path, f"file:{tmp_path}/ids", end_id=2, files=4)
    found = token_files.read_back(files).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    at, expected = 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert [tuple(r) for r in found] == expected
    assert sum(r.n_ids for r in files.collect()) == at


def test_no_documents_give_no_files(spark, tokenizer_path, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    files = token_files.written(docs, tokenizer_path, str(tmp_path), end_id=2)
    assert files.count() == 0 and token_files.read_back(files).count() == 0


def test_long_texts_pass_in_sections(tokenizer_path, monkeypatch):
    text = "It's  a long\n text , of <|endoftext|> words. " * 40
    assert "".join(part_ids.sections(text, 50)) == text and len(list(part_ids.sections(text, 50))) > 10
    monkeypatch.setattr(part_ids, "BLOCK_BYTES", 20)
    monkeypatch.setattr(part_ids.sections, "__defaults__", (20,))
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encoder = part_ids.PartEncoder(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
    ids, cuts = encoder.encode(pa.array(["one", text, None]))
    assert cuts.tolist() == [0, 1, len(ids), len(ids)] and ids[1:].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_new_parts_are_encoded_many_at_a_time(tokenizer_path):
    # The texts are made up for the test; the last one holds the mark itself.
    texts = ["".join(f" {w}{i}" for i in range(300) for w in ("Word,", "\nd'été", "x")), "start \n", None, " \t ", "(a) b\xa0 c  ", "", "it's <|endoftext|> …, \u0338x"]
    tokenizer, calls = Tokenizer.from_file(tokenizer_path), []

    def encode(strings):
        calls.append(len(strings))
        return [e.ids for e in tokenizer.encode_batch_fast(strings, add_special_tokens=False)]

    encoder = part_ids.PartEncoder(encode, mark="\x01")
    for given in (texts, [*texts, "new \x01 other \x01"]):
        ids, cuts = encoder.encode(pa.array(given))
        assert [ids[a:b].tolist() for a, b in zip(cuts[:-1], cuts[1:], strict=True)] == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in given]
    assert calls[1] < 40
