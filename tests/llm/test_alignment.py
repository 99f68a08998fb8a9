"""Token alignment against the two libraries and plain Python."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from ledgerloom.llm import alignment

TEXTS = [None, "", " ", "one", "One   two\n\nthree's <|endoftext|> end", "the cat and the cat", "the cat and the cat", "holds ▁ the sign", "é é 😀 日本  x",
         "  two spaces ", "tab\t<s>\r\n", "antidisestablishmentarianism 1234567"]


def _plain(texts, byte_level_path, piece_path):
    """Both encodings by the libraries, and all pairs of tokens that share a byte."""
    a, b = Tokenizer.from_file(byte_level_path), SentencePieceProcessor(model_file=piece_path)
    a.encode_special_tokens = True
    letters = alignment._byte_letters()
    found = []
    for text in texts:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        raw_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        raw_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or b"".join(raw_b) != (" " + text).encode() or b"".join(raw_a) != (" " + text).encode():
            found.append(([], [], ""))
            continue
        spans = []
        for raw in (raw_a, raw_b):
            ends = [sum(map(len, raw[:i + 1])) for i in range(len(raw))]
            spans.append(list(zip([0, *ends], ends, strict=False)))
        links = [(i, j) for i, x in zip(ids_a, spans[0], strict=True) for j, y in zip(ids_b, spans[1], strict=True) if x[0] < y[1] and y[0] < x[1]]
        groups, at = [], 0
        for end in sorted({e for _, e in spans[0]} & {e for _, e in spans[1]}):
            groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, own, strict=True) if at <= s and e <= end) for ids, own in zip((ids_a, ids_b), spans, strict=True)))
            at = end
        found.append((links, [len(ids_a), len(ids_b), len(groups)], hashlib.sha256(";".join(groups).encode()).hexdigest()))
    return found


@pytest.mark.parametrize("most_frequent", [0, 5, 1000])
def test_measures_equal_plain_python(spark, most_frequent):
    folder = os.environ["TOKENIZER_DIR"]
    paths = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)] + [(3, "one", "clash"), (None, "one", None)], "doc_id long, text string, copies string")
    found = sorted(map(tuple, alignment.aligned_documents(docs, *paths, most_frequent=most_frequent).collect()), key=lambda r: (r[0] is None, r[0] or 0))
    texts = [*TEXTS[:4], "one", *TEXTS[4:], "one"]
    plain = _plain(texts, *paths)
    counts = Counter(pair for links, _, _ in plain for pair in set(links))
    best = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    expected = [(*(sizes or [0, 0, 0]), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), digest) for links, sizes, digest in plain]
    assert [r[1:] for r in found] == expected
    assert [r[0] for r in found] == [0, 1, 2, 3, 3, *range(4, len(TEXTS)), None]
    assert expected[8] == (0, 0, 0, 0, 0, 0, "")  # a text with the sign that stands for a space


def test_bytes_are_written_with_the_usual_letters():
    assert decoders.ByteLevel().decode(["".join(alignment._byte_letters())[:94]]) == "".join(map(chr, range(33, 127)))
    assert sorted(alignment._byte_letters().values()) == list(range(256))


def test_an_empty_table(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.aligned_documents(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").count() == 0
