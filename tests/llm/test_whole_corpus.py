"""License search, the hash-tree manifest and ranked search against plain versions, on rows made up for these tests."""

import math
import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from keyflow.llm import tree_layout
from keyflow.llm.licenses import NOTICES, find_licenses
from keyflow.llm.manifest import audit_rows, row_digest
from keyflow.llm.text_search import search_texts

WORDS = "alpha beta gamma delta omega sigma kappa theta lambda zeta license apache the under mit by cc".split()
SCHEMA = "doc_id long, text string, places string, grp string, queries int, id int"


def prose(seed, words):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(words))


def rows_of(texts):
    return [(i, text, "p", "g", 1, 2) for i, text in enumerate(texts)]


ODD = [None, "", " \t\n.,", "ÉTÉ été", "word " * 30_000, prose(1, 9_000)]


def terms(text):
    ascii_lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[0-9a-z\u0080-\U0010ffff]+", ascii_lower)


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


# --- licenses

def test_license_names_equal_a_plain_search(spark):
    texts = ODD + [prose(i, 300) for i in range(2, 40)] + ["MIT License", "mit-license Apache\nLicense; cc (by) cc by"] * 2
    got = {r.doc_id: r for r in find_licenses(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()}
    names = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    for i, text in enumerate(texts):
        words = terms(text)
        want = sorted((at, label) for name, label in names.items() for at in range(len(words)) if words[at:at + len(name.split())] == name.split())
        assert got[i].n_words == len(words)
        assert [(p.start, p.label) for p in got[i].places if p.name] == want


def test_notices_are_found_wherever_enough_words_stand_close(spark):
    notice = "permission is hereby granted to any person to use copy and sell this work"
    own, draw = terms(notice), random.Random(4)
    texts = []
    for i in range(120):
        words = list(own)
        for _ in range(i % 6):  # more and more words are replaced
            words[draw.randrange(len(words))] = "other"
        texts.append(" ".join([*terms(prose(i, i % 9)), *words, *terms(prose(i + 1, i % 11)), *(own if i % 10 == 0 else [])]))
    texts += [notice[:50], "", None]
    found = find_licenses(spark.createDataFrame(rows_of(texts), SCHEMA), notices=[("permit", notice)], phrases={}, share=0.8)
    got = {r.doc_id: r.places for r in found.collect()}
    needed = math.ceil(0.8 * len(set(own)))
    for i, text in enumerate(texts):
        words = terms(text)
        shared = [len(set(own) & set(words[at:at + len(own)])) for at in range(max(1, len(words) - len(own) + 1))]
        assert bool(got[i]) == (max(shared) >= needed)
        assert all(shared[p.start] >= needed and p.share == shared[p.start] / len(set(own)) for p in got[i])
        covered = {at for p in got[i] for at in range(p.start - len(own) + 1, p.start + len(own))}
        assert all(at in covered for at, n in enumerate(shared) if n >= needed)


def test_each_notice_finds_itself_and_no_prose(spark):
    texts = [text for _, text in NOTICES] + ["the the license of a mit and apache under it", prose(3, 40)]
    got = {r.doc_id: {p.label for p in r.places if not p.name} for r in find_licenses(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()}
    assert all(label in got[i] for i, (label, _) in enumerate(NOTICES))
    assert not got[len(NOTICES)] and not got[len(NOTICES) + 1]
    assert find_licenses(spark.createDataFrame([], SCHEMA)).count() == 0


# --- manifest

@pytest.mark.parametrize("height", range(5))
def test_tree_layout_uses_each_place_once(height):
    places = [p for depth in range(height + 1) for p in tree_layout.addresses(depth, height)]
    assert sorted(places) == list(range(len(places)))


def plain_levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def plain_path(levels, at):
    path = []
    for level in levels[:-1]:
        first = at // 8 * 8
        path.append((level[first:at], level[at + 1:first + 8]))
        at //= 8
    return path


def test_manifest_equals_a_plain_tree(spark):
    sizes = {None: 1, "": 9, "a": 8, "ab": 4_700, "é": 65}  # 4,700 rows need two layers of blocks
    rows = [(i, name) for i, name in enumerate(name for name, size in sizes.items() for _ in range(size))]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame([(key, name, 1, 2) for key, name in rows], "key long, grp string, size int, pos int")
    table = table.select("*", row_digest("key", "grp").alias("own"), F.when(F.col("key") % 5 == 0, row_digest("grp", "key")).alias("copy"))
    got = {r.key: r for r in audit_rows(table, "grp", "key", "own", "copy").collect()}
    assert len(got) == len(rows)

    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = {name: sorted(key for key, own in rows if own == name) for name in sizes}
    trees = {name: plain_levels([digest(field(key), field(name)) for key in keys]) for name, keys in groups.items()}
    top = plain_levels([trees[name][-1][0] for name in sizes])
    for number, (name, keys) in enumerate(groups.items()):
        for at, key in enumerate(keys):
            path = plain_path(trees[name], at) + plain_path(top, number)
            folded = digest(field(name), field(key)) if key % 5 == 0 else trees[name][0][at]
            for left, right in path:
                folded = digest(*left, folded, *right)
            row = got[key]
            assert (row.leaf, row.subroot, row.root) == (trees[name][0][at], trees[name][-1][0], top[-1][0])
            assert row.proof_sha256 == digest(*[d for left, right in path for d in left + right])
            assert row.folded_root == folded and row.verified == (folded == row.root) == (key % 5 != 0)


def test_manifest_of_repeated_single_and_no_rows(spark):
    schema = "key long, grp string, own string"
    one = [(1, None, digest("x"))]
    row = audit_rows(spark.createDataFrame(one, schema), "grp", "key", "own").first()
    assert row.root == row.leaf == row.folded_root == digest("x") and row.proof_sha256 == digest() and row.verified
    same = audit_rows(spark.createDataFrame(one * 20 + [(None, "b", digest("y"))], schema), "grp", "key", "own").collect()
    assert len(same) == 21 and all(r.verified for r in same) and len({r.root for r in same}) == 1
    assert audit_rows(spark.createDataFrame([], schema), "grp", "key", "own").count() == 0


# --- search

def plain_search(texts, queries, k):
    docs = [(i, Counter(terms(t))) for i, t in texts if terms(t)]
    total, count = sum(sum(c.values()) for _, c in docs), len(docs)
    held = Counter(t for _, c in docs for t in c)
    found = set()
    for name, query in queries:
        scores = []
        for i, c in docs:
            m = 75 + 25 * sum(c.values()) * count // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(query) if c[t])
            if score > 0:
                scores.append((-score, i))
        found |= {(name, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return found


def test_search_equals_scoring_every_text(spark, monkeypatch):
    monkeypatch.setattr("keyflow.llm.text_search.BLOCK_TERMS", 9)  # so that queries need several passes
    draw = random.Random(8)
    texts = ODD + [" ".join(f"w{int(draw.paretovariate(0.5)) % 400}" for _ in range(draw.randrange(1, 200))) for _ in range(600)] + ["w1 w2 w3"] * 30
    queries = [(1, "w1 w2 w3"), (2, "w5 W6 w7 w7 w150"), (3, None), (4, "not there"), (5, "word alpha"), (6, "été"), (6, "w9"), (7, "w1 w2 w3"), (7, "w1 w2 w3")]
    docs, asked = spark.createDataFrame(rows_of(texts), SCHEMA), spark.createDataFrame(queries, "item_id long, text string")
    got = [tuple(r) for r in search_texts(docs, asked, 7).collect()]
    assert sorted(got) == sorted(plain_search(list(enumerate(texts)), queries[:-1], 7))
    assert search_texts(docs.limit(0), asked).count() == search_texts(docs, asked.limit(0)).count() == 0
