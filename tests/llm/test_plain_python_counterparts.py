"""Corpus operators against short programs that state the same results plainly.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from ledgerloom.llm import decontaminate, language_model, personal_data, pieces, quality_rules, token_counts
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts(seed: int, pieces_: list[str], n: int, most: int) -> list[str | None]:
    rng = random.Random(seed)
    return [None, "", " \n", *("".join(rng.choice(pieces_) for _ in range(rng.randint(1, most))) for _ in range(n))]


def _tiling(item: list[str], text: list[str], least: int = 5) -> tuple[int, int]:
    """Marks the longest run that both still have, the first in the text among equals, until none is left."""
    in_item, in_text, tiles = [False] * len(item), [False] * len(text), 0
    while True:
        best = (least - 1, 0, 0)
        for t in range(len(text)):
            for i in range(len(item)):
                n = 0
                while i + n < len(item) and t + n < len(text) and item[i + n] == text[t + n] and not in_item[i + n] and not in_text[t + n]:
                    n += 1
                if n > best[0]:
                    best = (n, t, i)
        n, t, i = best
        if n < least:
            return sum(in_item), tiles
        in_item[i:i + n], in_text[t:t + n], tiles = [True] * n, [True] * n, tiles + 1


@pytest.mark.parametrize("most_pairs", [0, 40, decontaminate.MOST_PAIRS])
def test_tiles_equal_a_search_for_the_longest_run(monkeypatch, most_pairs):
    """With all pairs listed, with each text on its own, and with some of both."""
    monkeypatch.setattr(decontaminate, "MOST_PAIRS", most_pairs)
    rng = random.Random(5)
    for _ in range(60):
        items = [[rng.choice("ab") for _ in range(rng.randint(5, 16))] for _ in range(3)]
        texts = [[rng.choice("abc"[:rng.randint(2, 3)]) for _ in range(rng.randint(0, 40))] for _ in range(4)]
        index = decontaminate.Items([0, 1, 2], [" ".join(i) for i in items])
        found = {(text, item): (t.covered, t.tiles) for text, item, _, t in index.leaks(pa.array([" ".join(t) for t in texts]), 0.01)}
        expected = {(t, i): _tiling(item, text) for t, text in enumerate(texts) for i, item in enumerate(items)}
        assert found == {k: v for k, v in expected.items() if v[1]}


def test_a_word_repeated_in_item_and_text_takes_little_memory():
    index = decontaminate.Items([1, 2], ["the " * 60, "the " * 40 + " ".join(f"w{i}" for i in range(60))])
    found = list(index.leaks(pa.array(["the " * 100_000, "the " * 9]), 0.3))
    assert found == [(0, 1, 60, (60, 1)), (0, 2, 100, (40, 1))]


def test_text_without_spaces_gives_the_libraries_pieces_and_counts():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    rng, folder = random.Random(7), os.environ["TOKENIZER_DIR"]
    letters = "".join(rng.choice("etaoinshrdlu") for _ in range(5000))
    texts = [letters, "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(3000)), "a" * 3001, " " * 2000 + "x", "ab" * 900 + "c",
             "x=" + "=" * 1500 + "abc" + "A" * 1501, "".join(rng.choice("ab▁é中😀=") for _ in range(2000)), "b" * 241, "c" * 321]
    with open(f"{folder}/piece_bpe_32k.model", "rb") as file:
        model = file.read()
    library, encoder = SentencePieceProcessor(model_proto=model), pieces.Encoder(pieces.PieceTable(model))
    ids, cuts = encoder.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(cuts[:-1], cuts[1:], strict=True)] == [library.encode(t) for t in texts]

    counter = token_counts.Counter(Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"))
    mixed = letters + " and then  some words\n" * 200 + letters[:900] + " end"
    assert counter.count_huge(mixed, chunk=300, overlap=16) == len(counter.tokenizer.encode(mixed, add_special_tokens=False).ids)


def test_document_measures(spark):
    texts = _texts(1, ["a", "b", "é😀", "#", "|x", " ", " ", " ", "\n", "\t", "a b a b a b "], 300, 60)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("source", F.lit("s"))
    for row in quality_rules.judged_documents(docs).collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words)) and not (row.base_failed and row.kept)


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data_with_fixed_patterns():
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub(r"\D", "", m)) <= 19 and _luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15),
    }
    parts = ["a", "b.c", "@", "@x.org", ".", "-", " ", "+", "+1 (20", "7", "10.0.0.1", "255.", "256.", "4111 1111 1111 1111", "4111-1111", "é😀", "3782822463100", "٣", "\n"]
    for text in _texts(2, parts, 4000, 14):
        found = [(m.start(), list(kinds).index(kind), f"{kind}:{m.start()}:{m.end()}")
                 for kind, (pattern, holds) in kinds.items() for m in re.finditer(pattern, text or "") if holds(m[0])]
        expected = ",".join(x[2] for x in sorted(found))
        assert personal_data.listed([s for s in personal_data.spans_of(text) if s.kind in personal_data.BASE_KINDS]) == expected, text


def test_base_scores_of_the_language_model(spark):
    texts = _texts(3, ["Aa ", "aA ", "b", "c ", "É ", "é ", "\n", "d\x0b"], 200, 30)
    docs = spark.createDataFrame([(i, t, i % 5 == 0) for i, t in enumerate(texts)], "doc_id long, text string, held boolean")

    def tokens(text: str | None) -> list[str]:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [*WORD.findall(lower), "\n"]

    counts = Counter(t for i, text in enumerate(texts) if i % 5 for t in tokens(text))
    total = sum(counts.values())
    for row in language_model.scored_texts(docs, F.col("held"), F.col("doc_id")).collect():
        own = tokens(texts[row.doc_id])
        score = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert row.base_score == pytest.approx(score, abs=1e-9)
