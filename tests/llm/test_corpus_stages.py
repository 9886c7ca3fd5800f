"""Each stage of the corpus pipeline on its own, over texts made up for these tests."""

import random

import pytest

import corpus_pipeline as stages

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
WORDS = {"en": "the river and water of stone with green light from house that ship was over their bread",
         "de": "der fluss und wasser von stein mit licht aus haus das schiff war über ihr brot grün"}


def prose(seed, words=60, lang="en"):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[lang].split()) for _ in range(words))


def table(spark, texts, lang="en"):
    return spark.createDataFrame([(i, "s", lang, len(t) if t else None, t) for i, t in enumerate(texts)], SCHEMA)


def ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_language_drops_texts_without_letters(spark, empty):
    docs = table(spark, [prose(i) for i in range(20)] + [None, "", "12 34 !?", " \n"]).union(
        table(spark, [prose(i, lang="de") for i in range(20)], "de").selectExpr("doc_id + 100", "source", "lang", "n_chars", "text"))
    kept = stages.with_language(spark, docs, "")
    assert kept.columns == docs.columns and ids(kept) == [*range(20), *range(100, 120)]
    assert ids(stages.with_language(spark, empty, "")) == []


def test_repeated_passages_go_and_lengths_follow(spark, empty):
    shared, own = prose(50, 80) + " ", [prose(60 + i, 40) + " " for i in range(4)]
    docs = table(spark, [own[0] + shared + own[1], own[2] + shared + own[3], shared, None, ""]).selectExpr("*", "7 AS removed_chars")
    kept = {r.doc_id: r for r in stages.without_repeated_passages(spark, docs, "").collect()}
    assert sorted(kept) == [0, 1, 3, 4]  # the third text has nothing of its own
    assert kept[1].text == own[2] + own[3] and kept[1].n_chars == len(kept[1].text) and kept[1].removed_chars == 7
    assert ids(stages.without_repeated_passages(spark, empty, "")) == []


def test_one_of_each_group_of_near_copies_stays(spark, empty):
    base = prose(70, 100)
    docs = table(spark, [base, base + " once more", "so " + base, prose(71, 100), prose(71, 100), None, "", ""])
    kept = stages.without_near_copies(spark, docs, "")
    assert kept.columns == docs.columns and len(ids(kept)) == 5 and {5, 6, 7} < set(ids(kept))
    assert ids(stages.without_near_copies(spark, empty, "")) == []


def test_texts_with_benchmark_items_go(spark, scratch, empty):
    item = prose(80, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    edited = item[:50] + "#" + item[51:]
    docs = table(spark, [prose(81), f"{prose(82)} {item} {prose(83)}", edited, item[1:], None, "", prose(84, 5_000)])
    kept = stages.without_benchmark(spark, docs, scratch)
    assert kept.columns == docs.columns and ids(kept) == [0, 4, 5, 6]
    assert ids(stages.without_benchmark(spark, empty, scratch)) == []


def test_packed_pieces_cover_every_text(spark, empty):
    docs = table(spark, [prose(90 + i, 300 * i) for i in range(12)] + [None, ""])
    pieces = stages.packed(spark, docs, "").collect()
    assert {r.doc_id for r in pieces} == set(range(14))
    for doc in range(14):
        own = sorted((r.start, r.length, r.doc_tokens) for r in pieces if r.doc_id == doc)
        assert [start for start, _, _ in own] == [sum(n for _, n, _ in own[:k]) for k in range(len(own))]
        assert sum(n for _, n, _ in own) == own[0][2]
    for sequence in {r.sequence_id for r in pieces}:
        placed = sorted((r.offset, r.length) for r in pieces if r.sequence_id == sequence)
        assert [at for at, _ in placed] == [sum(n for _, n in placed[:k]) for k in range(len(placed))]
        assert sum(n for _, n in placed) <= 2048
    assert stages.packed(spark, empty, "").count() == 0
