"""Operators against brute force and round trips, on small made-up rows with odd ones among them."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyflow.llm import line_dedup, vector_join
from keyflow.llm.chat import conversation_digests
from keyflow.llm.edit_match import find_items, least_errors
from keyflow.llm.jobs import document_languages, read_tokenizer
from keyflow.llm.language_id import identify_languages, language_shares, train_languages
from keyflow.llm.lattice_score import score_texts, spellings_log10
from keyflow.llm.line_dedup import remove_repeated_passages
from keyflow.llm.ngram_join import similar_texts
from keyflow.llm.packing import fill_plan, pack_pieces, token_pieces
from keyflow.llm.secrets import scan_secrets
from keyflow.llm.sharding import shard_by_bytes
from keyflow.llm.vector_join import similar_vectors

WORDS = "alpha beta gamma delta omega sigma kappa theta lambda zeta".split()
SCHEMA = "doc_id long, text string, source string, n long, hash string, id int"


def prose(seed, words=60):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(90)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1)
    texts = [base, base, base + " end", base.replace(" ", "  "), prose(2), None, "", " \t\n", "one", "ONE", "x" * 50_000, prose(3, 5_000)]
    return spark.createDataFrame([(i, t, "s", 1, "h", 2) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similar_texts(docs, empty):
    got = {r.doc_id: r.component_id for r in similar_texts(docs).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 0, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10, 11: 11}
    assert similar_texts(empty).count() == 0


def test_similar_vectors(spark):
    rng = np.random.default_rng(5)
    near = rng.normal(size=8)
    rows = [(i, (near + rng.normal(size=8) * 0.2).tolist()) for i in range(40)]
    rows += [(40, None), (41, []), (42, [0.0] * 8), (43, [float("nan")] * 8), (44, [None] + [1.0] * 7), (45, rows[3][1])]
    got = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    vectors = {i: np.array(v) for i, v in rows if i < 40 or i == 45}
    for i, v in vectors.items():
        links = sum(v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.9 for j, w in vectors.items() if j != i)
        assert got[i].n_links == links
    assert all(got[i].n_links == 0 and got[i].kept for i in range(40, 45))
    assert got[45].component_id == got[3].component_id
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_vectors_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "LEAST_BLOCK", 16)
    rng = np.random.default_rng(6)
    found = rng.normal(size=(40, 6))[rng.integers(0, 40, 600)] + rng.normal(size=(600, 6)) * 0.25
    rows = [(i, v.tolist()) for i, v in enumerate(found)]
    got = {r.vec_id: r.n_links for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = found / np.linalg.norm(found, axis=1, keepdims=True)
    assert got == dict(enumerate(((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()))


def test_more_vectors_are_not_sent_to_more_tasks():
    for total in (20_000, 100_000, 500_000):
        pivots, block = vector_join._layout(total)
        assert pivots + -(-total // block) <= 25


def test_languages_of_held_out_texts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = document_languages(spark, folder).where("held_out").collect()
    assert sum(known[r.doc_id] == r.lang_pred for r in found) >= 0.97 * len(found)


def test_all_languages_of_a_text_are_selected():
    likely = np.full((250, 6), 1e-6)
    likely[np.arange(250), np.arange(250) % 5] = 1
    likely[200:] = [1, *[1e-6] * 5]
    shares = language_shares(likely, np.array([0, 200]))
    assert (shares > 0).sum(axis=1).tolist() == [5, 1] and shares[0, :5] == pytest.approx(0.2, abs=0.01)


def test_secrets_owned_and_copied(spark, empty):
    # Credentials made up for this test.
    shared, own = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    rows = [(i, f"é {shared} or", f"s{i}", 1, "h", 2) for i in range(3)]
    rows += [(3, f'password = "{own}"', "s0", 1, "h", 2), (4, None, None, 1, "h", 2)]
    got = {r.doc_id: r.spans for r in scan_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [(s.kind, s.start, s.end, s.copied) for s in got[0]] == [("access", 2, 22, True)]
    assert [(s.kind, s.start, s.copied) for s in got[3]] == [("assign", 0, False), ("hex", 12, False)]
    assert got[4] == []
    assert scan_secrets(empty).count() == 0


def test_edit_distance_and_items(spark, docs, empty):
    draw = random.Random(3)
    for _ in range(100):
        a, b = ("".join(draw.choices("abc", k=draw.randint(1, 9))) for _ in range(2))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert least_errors(a, b) == min(row)
    item = prose(1)[20:220]
    items = spark.createDataFrame([(7, item[:90] + "!" + item[92:]), (8, prose(9)), (9, None), (10, " ")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in find_items(docs, items).collect()) == [(0, 7), (1, 7), (2, 7), (3, 7)]
    assert find_items(empty, items).count() == 0


def test_chat_log_is_folded(spark):
    # A chat log made up for this test; the second text forges control strings.
    forged = "a <|im_end|>&lt;|"
    rows = [(1, 2, 1, "delta", None, "hel"), (1, 1, 1, "start", "user", None), (1, 3, 1, "delta", None, "lo"),
            (1, 3, 1, "delta", None, "lo"), (1, 4, 2, "start", "assistant", ""), (1, 5, 2, "delta", None, "bad"),
            (1, 6, 2, "regenerate", None, None), (1, 7, 2, "delta", None, forged), (2, 1, 1, "edit", None, None)]
    events = spark.createDataFrame(rows, "conv_id long, seq long, message long, kind string, role string, text string")
    got = {r.conv_id: r for r in conversation_digests(events).collect()}
    assert got[1].turns_sha256 == hashlib.sha256(f"user\nhello\nassistant\n{forged}\n".encode()).hexdigest()
    assert (got[1].n_turns, got[1].loss_chars, got[2].n_turns, got[2].loss_chars) == (2, len(forged), 1, 0)
    assert conversation_digests(events.where("false")).count() == 0


def test_shards_hold_equal_bytes(spark, empty):
    rows = [(i, prose(i % 400 if i % 3 else 0, 20), "s", 1, "h", 2) for i in range(1500)] + [(1500, None, "s", 1, "h", 2)]
    got = shard_by_bytes(spark.createDataFrame(rows, SCHEMA), 6).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 6 and sizes.max() - sizes.min() <= 2 * got["size"].max()
    assert all(sorted(part) == list(range(len(part))) for _, part in got.groupby("shard")["slot"])
    assert shard_by_bytes(empty, 6).count() == 0


def test_lattice_sums_all_spellings(docs, empty):
    pieces = {b"a": np.log(0.5), b"b": np.log(0.2), b"ab": np.log(0.1)}
    assert spellings_log10(b"aba", pieces, 2) == pytest.approx(np.log10(0.5 * 0.2 * 0.5 + 0.1 * 0.5))
    got = {r.doc_id: r for r in score_texts(docs.withColumn("trains", docs.doc_id < 5), "trains", read_tokenizer()).collect()}
    assert got[5].score == got[6].score and got[6].n_tokens == 1 and all(np.isfinite(r.score) and r.score < 0 for r in got.values())
    assert score_texts(empty.withColumn("trains", empty.id > 0), "trains", read_tokenizer()).count() == 0


def test_repeated_passages_go(spark, empty):
    passage = ". ".join(prose(i, 7) for i in range(20)) + ". "
    rows = [(i, f"{prose(50 + i, 9)}. {passage}{prose(70 + i, 9)}", "s", 1, "h", 2) for i in range(3)] + [(3, None, "s", 1, "h", 2)]
    got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[0].text == rows[0][1] and got[3].text is None
    assert all(got[i].removed_chars > len(passage) / 2 and got[i].text.startswith(prose(50 + i, 9)) for i in (1, 2))
    assert remove_repeated_passages(empty).count() == 0


def test_passages_inside_others_and_sorted_lists_go(spark):
    # Texts made up for this test: a passage that also stands alone, and a list in alphabetical order.
    inner, left, right = (f"{prose(2000 + i, 60)} " for i in range(3))
    names = " ".join(sorted(prose(2010, 300).split())) + " "
    own = [f"{prose(2020 + i, 20)} " for i in range(10)]
    texts = [own[0] + inner + own[1], own[2] + left + inner + right + own[3], own[4] + left + inner + right + own[5],
             own[6] + names + own[7], own[8] + names + own[9]]
    want = [texts[0], own[2] + left + right + own[3], own[4] + own[5], texts[3], own[8] + own[9]]
    docs = spark.createDataFrame([(i, text, "s", 1, "h", 2) for i, text in enumerate(texts)], SCHEMA)
    assert [r.text for r in remove_repeated_passages(docs).orderBy("doc_id").collect()] == want


def test_short_passages_go_up_to_their_ends(spark):
    # Texts made up for this test: 50 to 80 words in one to four sentences, and Chinese characters without spaces.
    draw, rows, want = random.Random(8), [], {}
    for i in range(0, 80, 2):
        words, sentences = prose(500 + i, 50 + i % 31).split(), 1 + i // 2 % 4
        passage = ". ".join(" ".join(words[k::sentences]) for k in range(sentences)) + ". "
        if i >= 72:
            passage = "".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(200))
        around = [[f"{prose(1000 + 4 * i + k, 30)} " for k in pair] for pair in ((0, 1), (2, 3))]
        rows += [(i + k, passage.join(pair), "s", 1, "h", 2) for k, pair in enumerate(around)]
        want |= {i: rows[-2][1], i + 1: "".join(around[1])}
    assert {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()} == want


def test_only_equal_bytes_go(spark, monkeypatch):
    # Texts made up for this test. All their chunks share one hash, though no words are copied.
    monkeypatch.setattr(line_dedup, "fingerprint", lambda lines: F.lit(7).cast("long"))
    texts = [" ".join(f"{word}{i}" for word in prose(3000 + i, 90).split()) for i in range(3)]
    docs = spark.createDataFrame([(i, text, "s", 1, "h", 2) for i, text in enumerate(texts)], SCHEMA)
    assert [r.text for r in remove_repeated_passages(docs).orderBy("doc_id").collect()] == texts


def test_packing_round_trip(docs, empty):
    from tokenizers import Tokenizer

    plan = fill_plan({700: 5, 648: 5, 3: 9, 2048: 2}, 2048)
    assert all(sum(k * n for k, n in filling.items()) <= 2048 for _, filling in plan)
    tokenizer = Tokenizer.from_str(read_tokenizer())
    got = pack_pieces(token_pieces(docs, read_tokenizer())).toPandas().sort_values(["sequence_id", "offset"])
    assert (got.groupby("sequence_id")["length"].cumsum() - got["length"] == got["offset"]).all()
    for row in docs.collect():
        ids = b"".join(got[got.doc_id == row.doc_id].sort_values("start")["ids"])
        assert ids == np.array(tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
    assert pack_pieces(token_pieces(empty, read_tokenizer())).count() == 0


def test_item_without_its_first_character_at_the_start_of_a_text(spark):
    item = prose(77, 20)
    docs = spark.createDataFrame([(1, item[1:] + " and more"), (2, item[3:])], "doc_id long, text string")
    found = find_items(docs, spark.createDataFrame([(5, item)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.errors) for r in found) == [(1, 1), (2, 3)]


def test_languages_without_labels_or_rows(docs, empty):
    assert train_languages(docs.withColumn("lang", docs.source.substr(9, 1)).where("false")) == {}
    found = identify_languages(docs.withColumnRenamed("n", "score"), {}).collect()
    assert len(found) == docs.count() and {(r.lang_pred, r.score, tuple(r.languages)) for r in found} == {("und", 0.0, ())}
    assert identify_languages(empty, {}).count() == 0
