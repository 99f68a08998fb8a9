"""Corpus operators on small hand-made rows, against plain Python where it helps.

All texts, addresses, numbers and keys here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random

import pyarrow as pa
import pytest

import corpus_pipeline
from ledgerloom.llm import decontaminate, interleave, language_model, main_text, near_duplicates, personal_data, pieces, quality_model, quality_rules, token_counts
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, n_chars long, key string, shingles string"
ODD = [None, "", " \n\t ", "one", "a b c d", "é 😀 日本 ▁ x", "word " * 3000, "x" * 5000]


def _words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base = _words(1, 200)
    near, far = base.copy(), base.copy()
    near[50:53] = ["changed", "words", "here"]
    far[::8] = ["other"] * 25
    texts = [*ODD, " ".join(base), " ".join(near), " ".join(far), " ".join(base).upper(), "one"]
    rows = [(i, t, "en", "big" if i % 3 else None, len(t or ""), "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[8], (None, "no id " * 20, None, None, None, None, None)], DOCS)


def _by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_near_duplicate_groups_follow_the_full_sets(docs):
    rows = _by_id(near_duplicates.near_duplicate_groups(docs))
    assert [rows[i].component_id for i in range(13)] == [0, 1, 2, 3, 4, 5, 6, 7, 8, 8, 10, 8, 3]
    assert [rows[i].n_shingles for i in (0, 1, 2, 3, 4, 8)] == [0, 0, 0, 1, 1, 196]
    assert rows[None].component_id is None and rows[None].kept


def test_duplicate_groups_equal_brute_force(spark):
    """Variants of one text at every similarity around the limit, long sets included."""
    rng, base = random.Random(4), _words(2, 130)
    texts = [" ".join(rng.choice("xyz") + w if rng.random() < rng.choice([0.01, 0.03, 0.05]) else w for w in base) for _ in range(120)]
    long = _words(3, 1500)
    texts += [" ".join(long), " ".join([*long[:1400], *_words(7, 100)]), " ".join([*long[:1000], *_words(8, 500)])]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    least = list(range(len(texts)))
    for i, own in enumerate(sets):
        for j in range(i):
            if 100 * len(own & sets[j]) >= 75 * len(own | sets[j]) and least[i] != least[j]:
                low, high = sorted((least[i], least[j]))
                least = [low if x == high else x for x in least]
    rows = _by_id(near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [rows[i].component_id for i in range(len(texts))] == least and 2 < len(set(least)) < len(texts)


def test_similar_pairs_share_a_key():
    """The chance that a pair at the limit agrees in no chunk in all symbols but one."""
    alike, n = near_duplicates.PERCENT / 100, near_duplicates.CHUNK_SYMBOLS
    assert (1 - alike**n - n * alike**(n - 1) * (1 - alike)) ** near_duplicates.CHUNKS < 2e-7


def test_a_pair_that_one_shingle_decides_hides_no_other_link():
    sets = [range(20), [*range(18), 30, 31], [*range(19), 40]]  # the second may owe one common value to a collision
    n = len(sets)
    files = near_duplicates._Files(pa.table({
        "key": [0] * n, "doc_id": [1, 2, 3], "n_shingles": [20] * n, "group": [1, 2, 2], "side": [0] * n, "index": [bytes(4 * near_duplicates.INDEX_SYMBOLS)] * n,
        "more": [bytes(near_duplicates.FIRST_SYMBOLS + near_duplicates.LAST_SYMBOLS)] * n, "carried": [b"".join(x.to_bytes(4, "little") for x in own) for own in sets]}))
    assert sorted(near_duplicates._across(files)) == [(1, 2), (1, 3)]


def test_every_operator_takes_an_empty_table_and_odd_rows(spark, docs):
    tokens = os.environ["TOKENIZER_DIR"]
    model = quality_model.TextModel.fitted(quality_model.features(pa.array(["good text here", "### $$$"] * 5)), pa.array([1.0, 0.0] * 5).to_numpy())
    operators = [
        quality_rules.judged_documents, personal_data.found_spans, interleave.interleaved, near_duplicates.near_duplicate_groups,
        lambda d: pieces.encoded(d, f"{tokens}/piece_bpe_32k.model"), lambda d: token_counts.counted(d, f"{tokens}/byte_bpe_50k.json"),
        lambda d: quality_model.scored_documents(d, model), lambda d: language_model.scored_texts(d, F.col("doc_id") == 3, F.col("doc_id"), frequent_tokens=20),
    ]
    for operator in operators:
        assert operator(docs.limit(0)).count() == 0
        assert operator(docs).count() == docs.count()


def test_quality_rules_count_words_and_repeats(docs):
    rows = _by_id(quality_rules.judged_documents(docs))
    assert (rows[6].n_words, rows[6].word_chars, rows[6].n_repeat_words, rows[6].kept) == (3000, 12000, 3000, False)
    assert rows[5].word_chars == 6 and rows[0].base_failed and rows[8].kept


def test_bad_host_needs_half_of_each_limit(spark):
    clean, weak, bad = (" ".join(_words(i, 100)) for i in range(3))
    rows = [(i, bad + " #" * 30, "bad") for i in range(40)] + [(40, clean, "bad"), (41, weak + " #" * 8, "bad"), (42, weak + " #" * 8, "good")]
    rows += [(i, " ".join(_words(i, 60)), f"good{i % 5}") for i in range(50, 90)]
    kept = {r.doc_id: r.kept for r in quality_rules.judged_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert (kept[0], kept[40], kept[41], kept[42]) == (False, True, False, True)


def test_personal_data_spans():
    text = "é mail a.b@c.org_x@d.net, ip 10.0.0.256 1.2.3.4.5, card 4539 1488 0343 6467, call +1 (555) 010-9999, password=ab12cd34ef56gh"
    spans = [(s.kind, text[s.start:s.end]) for s in personal_data.spans_of(text)]
    assert spans == [("email", "a.b@c.org"), ("email", "_x@d.net"), ("ip", "1.2.3.4"), ("card", "4539 1488 0343 6467"), ("phone", "+1 (555) 010-9999"), ("secret", "ab12cd34ef56gh")]
    assert [s.kind for s in personal_data.spans_of("to GB82 WEST 1234 5698 7654 32 now")] == ["iban"]
    assert personal_data.spans_of("to GB83 WEST 1234 5698 7654 32 now") == []
    assert personal_data.redacted_text("write to a@b.org today") == "write to <email> today"


def test_secrets_of_any_length_and_of_letters_only():
    token = ".".join(["eyJhbGciOiJIUzI1NiJ9", "a1B2" * 60, "c3D4" * 11])  # made up, like a signed web token
    assert personal_data.redacted_text(f"token={token} end") == "token=<secret> end"
    assert personal_data.redacted_text("password: correcthorsebattery") == "password: <secret>"
    for text in ("note: correcthorsebattery", "password: ------------", "new password: https://example.org/help"):
        assert personal_data.spans_of(text) == []


def test_ordinary_words_after_a_colon_stay():
    for text in ("The secret: understanding people", "the secret of a good sauce: caramelization", "A token: Redistribution of wealth", "no password needed, result=Understanding"):
        assert personal_data.redacted_text(text) == text
    assert personal_data.redacted_text("secret=kQzWvTbNmRpLxY") == "secret=<secret>"  # made up


def test_account_numbers_end_before_the_words_after_them():
    account = "GB82 WEST 1234 5698 7654 32"  # the usual example, no real account
    for before, after in (("to ", " BIC ABCDGB2L"), ("", " 2024"), ("REF AB12 ", " EUR"), ("", ""), ("", " Now"), ("", f" {'A' * 40}")):
        assert personal_data.redacted_text(before + account + after) == f"{before}<iban>{after}"
    assert personal_data.redacted_text(f"{account} {account}") == "<iban> <iban>"
    assert personal_data.spans_of(account + "1") == []


def test_personal_data_digest_of_no_spans(docs):
    assert _by_id(personal_data.found_spans(docs))[0].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_shards_hold_the_mixture(spark):
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"), F.when(F.col("id") % 10 < 7, "hot").when(F.col("id") % 10 < 9, "b").alias("source"))
    placed = interleave.interleaved(rows, shards=7).collect()
    for shard in range(7):
        own = [r for r in placed if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own))) and len(own) in (142, 143)
        assert abs(sum(r.source == "hot" for r in own) - 100) <= 2 and abs(sum(r.source is None for r in own) - 100 / 7) <= 2


def test_small_sources_are_spread_over_all_shards(spark):
    rows = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"), F.when(F.col("id") < 1000, "large").otherwise(F.concat(F.lit("s"), "id")).alias("source"))
    small = interleave.interleaved(rows).filter("source <> 'large'").groupBy("shard").count().collect()
    # 62.5 expected in each shard, with a deviation of 7.7.
    assert len(small) == 16 and all(30 < r["count"] < 95 for r in small)


def test_benchmark_passages_are_found_in_any_order(spark):
    item, noise = _words(5, 40), _words(6, 300)
    moved = [*noise[:100], *item[20:], *noise[100:150], *item[:20], *noise[150:]]
    texts = [" ".join(moved), " ".join(noise), " ".join([*noise, *item[:10]]), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "a b")], "item_id long, text string")
    found = decontaminate.leaked_items(docs, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.covered_words, r.tiles) for r in found] == [(0, 7, 40, 2)]
    assert decontaminate.leaked_items(docs, benchmark.limit(0)).count() == 0
    assert sorted(r.doc_id for r in decontaminate.without_leaks(docs, benchmark).collect()) == [1, 2, 3, 4]
    assert decontaminate.without_leaks(docs, benchmark.limit(0)).count() == 5


def test_pieces_and_counts_equal_the_libraries():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    texts = [*ODD, "  two  spaces ", "a;\r\nb  \r x", "it's <|endoftext|>", "no\xa0break   space", " ".join(_words(9, 500))]
    with open(f"{folder}/piece_bpe_32k.model", "rb") as file:
        model = file.read()
    library, encoder = SentencePieceProcessor(model_proto=model), pieces.encoder_for(model)
    ids, cuts = encoder.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(cuts[:-1], cuts[1:], strict=True)] == [library.encode(t or "") for t in texts]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    expected = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    counter = token_counts.Counter(tokenizer)
    assert counter.count(pa.array(texts)).tolist() == expected
    assert [counter.count_huge(t, chunk=50, overlap=4) for t in texts if t] == [n for t, n in zip(texts, expected, strict=True) if t]


def test_language_model_beats_counts_on_unseen_texts(spark):
    rng = random.Random(3)
    groups = [_words(20 + g, 60) for g in range(2)]
    groups = [[w + "ka" * (g == 0) + "zu" * g for w in own] for g, own in enumerate(groups)]
    rows = [(i, " ".join(rng.choice(groups[i % 2]) for _ in range(60))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for frequent in (10, 1000):  # with and without tokens whose counts are joined
        scores = language_model.scored_texts(docs, F.col("doc_id") % 10 == 9, F.col("doc_id"), frequent_tokens=frequent).filter("held_out").collect()
        assert len(scores) == 40 and all(r.score > r.base_score and r.n_known == r.n_tokens == 61 for r in scores)


def test_quality_model_on_held_out_documents(spark):
    rows = [(i, " ".join(w + "###" * (i % 4 == 0) for w in _words(i, 40)), "h", "p") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = docs.filter("doc_id < 100").select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    scored = quality_model.scored_documents(docs, quality_model.fitted_text_model(docs, labels)).filter("doc_id >= 100").collect()
    assert all(r.kept == (r.doc_id % 4 != 0) for r in scored)


def test_main_text_leaves_out_everything_around_it():
    page = """<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div><div id=content><h2>Title &amp; more</h2>
      <p>First <b>para</b>graph\n here.</p><div class="ad">Buy now</div><p>Second.</p></div><section class="comments"><p>I agree with all of this</p></section><form>Name</form><footer>(c)</footer>"""
    scores = main_text.Scores.learned([])
    assert main_text.extracted(page, scores) == "Title & more\n\nFirst paragraph here.\n\nSecond."
    assert [main_text.extracted(p, scores) for p in (None, "", "<p", "<!-- x", "a < b")] == ["", "", "", "", "a < b"]


def test_main_text_beside_article_cards():
    story = "\n\n".join(" ".join(_words(i, 60)) for i in range(3))
    body = "<div class=story>" + "".join(f"<p>{p}</p>" for p in story.split("\n\n")) + "</div>"
    cards = "".join(f"<article><h3><a href=/{i}>Other news</a></h3><p>A few words on it</p></article>" for i in range(5))
    comments = f"<div class=comments><article><p>{' '.join(_words(9, 200))}</p></article></div>"
    for scores in (main_text.Scores(), main_text.Scores.learned([f"<article>{body}</article><p>Imprint</p>"] * 50)):
        for page in (body + cards, cards + body, body + comments, comments + body + cards, f"<article>{body}</article><p>Imprint</p>{comments}"):
            assert main_text.extracted(page, scores) == story


def test_main_text_keeps_what_only_looks_like_side_matter():
    paragraphs = [" ".join(_words(i, 60)) for i in range(4)]
    title, related, price, menu = "A title of some words", "Related work", "The share price rose", '<ul class="nav-menu"><li>Home</li></ul>'
    article = (f'<article><header class="entry-header"><h1>{title}</h1></header><p>{paragraphs[0]}</p><h2 id="related-work">{related}</h2><p>{paragraphs[1]}</p>'
               f'<h2 id="navigation">Navigation</h2><p class="share-price">{price}</p><p>{paragraphs[2]}</p></article>')
    expected = "\n\n".join([title, paragraphs[0], related, paragraphs[1], "Navigation", price, paragraphs[2]])
    for scores in (main_text.Scores(), main_text.Scores.learned([article] * 20)):
        assert main_text.extracted(menu + article, scores) == expected
        assert main_text.extracted(f"<form action=/ id=aspnetForm>{menu}{article}</form>", scores) == expected
        plain = f"<form>{menu}<div><p>{paragraphs[0]}</p><p>{paragraphs[1]}</p></div></form>"
        assert main_text.extracted(plain, scores) == f"{paragraphs[0]}\n\n{paragraphs[1]}"
        signup = article.replace("</article>", "<form><p>Your address for news</p></form></article>")
        assert main_text.extracted(signup, scores) == expected


def test_main_text_in_a_wrapper_named_after_its_sidebar():
    story, scores = " ".join(_words(1, 100)), main_text.Scores()
    for name in ("content has-sidebar", "no-sidebar", "page with_footer"):
        page = f'<p>Skip to text</p><div class="{name}"><div><p>{story}</p></div><div class="sidebar"><p>{" ".join(_words(2, 40))}</p></div></div>'
        assert main_text.extracted(page, scores) == story


def test_pipeline_stages_keep_clean_documents(spark, tmp_path):
    texts = [" ".join(_words(i, 80)) for i in range(6)]
    texts += [texts[0], "###", texts[1] + " a@b.org", " ".join(_words(99, 30)) + " " + " ".join(_words(50, 40))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, " ".join(_words(50, 40)))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in out) == [0, 1, 2, 3, 4, 5] and all(r.decodes_back for r in out)
