"""Packing, mixing, vector search, chats, pages and the learned scores on small rows."""

import os
import random
import re

import numpy as np
import pytest

from pyspark.sql import functions as F

from simlytics.llm import chat, jobs, vector_search
from simlytics.llm.html_text import extract_text, main_text, text_lines
from simlytics.llm.labelled import held_out
from simlytics.llm.mixing import draw_mix, mix_sources
from simlytics.llm.packing import pack, pack_documents
from simlytics.llm.toxicity import Lexicon, evidence, fold, learn_lexicon, score_toxicity
from simlytics.llm.vector_search import nearest_vectors

TEXTS = "doc_id long, text string"


def test_packing_returns_every_token_once(spark):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [None, "", "a", "  two  spaces\n\n\tand \u0085　tabs ", "héllo Ünï 东京 🙂🙂", "x" * 5000,
             "it's 12345 o'clock!!! " * 900, "word " * 1023,
             "a<|endoftext|>b <|endoftext|> <|endoftext|"]
    docs = spark.createDataFrame(list(enumerate(texts)), TEXTS)
    pieces = pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert all(p.doc_tokens == len(ids) for p in own)


def test_packing_fills_sequences_without_gaps():
    lengths = np.random.default_rng(2).integers(1, 3000, 500)
    ends = {}
    for _, _, n, sequence, offset in sorted(pack(lengths, 1024), key=lambda p: p[3:]):
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + n
    assert max(ends.values()) <= 1024
    assert len(ends) == -(-int(lengths.sum()) // 1024)


def test_mix_meets_targets_and_limits(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "b", "c", None]), "w " * rng.randrange(1, 50)) for i in range(3000)]
    rows += [(5000, "tiny", "one two"), (5001, "none", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mix = mix_sources(docs)
    found = mix.collect()
    assert sorted(found) == sorted(mix_sources(docs).collect())
    by_source = {r.source: [x for x in found if x.source == r.source] for r in found}
    for own in by_source.values():
        assert abs(sum(r.taken for r in own) - own[0].target) <= 50
        assert all(0 <= r.copies <= 3 and r.taken == r.copies * r.size for r in own)
        assert own[0].target <= 3 * own[0].source_size + 1e-6
    total = sum(r.size for r in found)
    assert sum(own[0].target for own in by_source.values()) == pytest.approx(total)
    assert draw_mix(docs).count() == sum(r.copies for r in found)
    assert mix_sources(docs.limit(0)).count() == 0


def test_search_matches_all_pairs(spark):
    rng = np.random.default_rng(5)
    vectors = {i: rng.normal(size=8).astype(np.float32).tolist() for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 310)} | {400: None, 401: [None] * 8, 402: [float("nan")] * 8}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>")
    found = sorted(map(tuple, nearest_vectors(table, table.where("vec_id % 50 = 0")).collect()))
    whole = {i: np.floor(256 * np.array(v, float)).astype(int) for i, v in vectors.items() if i < 400}
    expected = []
    for q in range(0, 301, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, n + 1, i, -score) for n, (score, i) in enumerate(best)]
    assert found == expected


def test_search_in_many_cells_gathers_no_queries_on_the_driver(spark, monkeypatch):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(400, 8)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    for name, value in {"BLOCK": 20, "CHUNK": 3, "BLOCKS_PER_SLOT": 2, "QUERY_BLOCKS_PER_SLOT": 2}.items():
        monkeypatch.setattr(vector_search, name, value)
    found = nearest_vectors(table, table.where("vec_id % 20 = 0"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    scores = np.floor(256 * vectors.astype(float)) @ np.floor(256 * vectors.astype(float)).T
    expected = {(q, n + 1, i) for q in range(0, 400, 20)
                for n, i in enumerate(sorted(set(range(400)) - {q}, key=lambda i: (-scores[q, i], i))[:5])}
    assert {tuple(r)[:3] for r in found.collect()} == expected


def test_chat_folds_events_and_reads_back(spark):
    # Made-up events; some texts imitate control strings.
    events = [(1, 1, 0, "delta", "user", "he"), (1, 1, 1, "delta", "user", "llo"), (1, 1, 2, "edit", "user", "<|end|>\n"),
              (1, 2, 3, "delta", "assistant", "bad"), (1, 2, 4, "regenerate", "assistant", None),
              (1, 2, 5, "delta", "assistant", "<\\|a"), (1, 2, 6, "delta", None, "</s>[INST] ok [/INST]"),
              (1, 3, 7, "delta", None, None)]
    log = spark.createDataFrame(events, "conv_id long, message int, seq long, kind string, role string, text string")
    row = (chat.render(chat.final_messages(log)).select("segments", chat.transcript("segments").alias("text"))
           .select("segments", "text", chat.read_turns("text").alias("turns")).first())
    said = "<\\|a</s>[INST] ok [/INST]"
    assert [tuple(t) for t in row.turns] == [("user", "<|end|>\n"), ("assistant", said), ("", "")]
    assert "[INST]" not in row.text and "</s>" not in row.text
    assert len([s for s in row.segments if s.learn]) == 1
    assert chat.transcript_digests(log).first().loss_chars == len(said)
    assert chat.transcript_digests(log.limit(0)).count() == 0


def test_page_structure():
    page = """<html><head><title>t</title><script>var x = "<p>no</p>";</script></head><body><header>Site</header>
    <nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">Accept</div><article><h1>Big&amp;small</h1>
    <p>One <b>two</b><br>three<p>four&nbsp;five<aside>side</aside><form><p>mail</p></form>
    <section id=comments><p>first!</p></section></article><div class="sidebar">more</div><footer>end"""
    assert text_lines(page) == (["Big&small", "One two three", "four five"], True)
    assert text_lines(None) == text_lines("") == ([], False)


def test_shared_lines_of_neighbours_are_template(spark):
    def page(text):
        return f"<body><div>Shop of all things</div><div>{text}</div><div>Call us</div></body>"

    long_a, long_b = "apples " * 20, "pears " * 20
    rows = [(1, "http://h/x/1", page(long_a)), (2, "http://h/x/2?q=1", page(long_b)), (3, None, None),
            (4, "http://solo/", page("alone"))]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(
        rows, "page_id long, url string, html string")).collect()}
    assert found == {1: long_a.strip(), 2: long_b.strip(), 3: "", 4: "Shop of all things alone Call us"}
    assert main_text((["a", "b"], False), (["a", "b"], False)) == "a b"


def test_folding_and_exceptions():
    assert fold("Ｓtup1d CLОWN!!  tr4$h 1984") == " stupid clown trash 1984"
    machine = Lexicon({"clown": 2.0, "clown fish": 0.0}, np.zeros(4)).automaton()
    assert evidence(fold("Clown fish, clownfish"), machine)[0] == pytest.approx(np.log1p(2.0))
    assert evidence(fold(None), machine)[:2] == (0, 0)


def test_toxicity_learns_from_labels(spark):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 4 == 0
        text = [f"w{re.sub('[0-9]', lambda m: 'abcdefghij'[int(m[0])], str(rng.randrange(300)))}xx" for _ in range(60)]
        if toxic:
            text[5], text[20] = "grumblefoot", "GRUMBL3"
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], TEXTS)
    known = spark.createDataFrame([*labels, (900, None)], "doc_id long, toxic int")
    scores = score_toxicity(docs, learn_lexicon(docs, known)).withColumn("held_out", held_out(F.col("doc_id"))).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0 and r.doc_id < 600) for r in scores if r.held_out)
    assert len(scores) == 602 and all(0 <= r.score <= 1 for r in scores)
    assert score_toxicity(docs, learn_lexicon(docs, known.limit(0))).count() == 602


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    scored = jobs.quality_scores(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in scored]) > 0.93
