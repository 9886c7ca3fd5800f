import pytest

from keyflow.functions.tokens import SPACE, WHITESPACE, split_tokens, word_counts

# (line, tokens on the single space, tokens on each whitespace character)
CASES = [
    ("a b", ["a", "b"], ["a", "b"]),
    ("a  b", ["a", "", "b"], ["a", "", "b"]),
    (" a", ["", "a"], ["", "a"]),
    ("a  ", ["a"], ["a"]),
    ("", [""], [""]),
    (" ", [], []),
    ("a\tb", ["a\tb"], ["a", "b"]),
    ("a\u00a0b", ["a\u00a0b"], ["a\u00a0b"]),
    ("a\u000bb", ["a\u000bb"], ["a", "b"]),
    ("a \n", ["a", "\n"], ["a"]),
    ("A a a.", ["A", "a", "a."], ["A", "a", "a."]),
    ("x\u3000y", ["x\u3000y"], ["x\u3000y"]),
    ("\t\r\n", ["\t\r\n"], []),
    ("a\r", ["a\r"], ["a"]),
    ("a\f\fb ", ["a\f\fb"], ["a", "", "b"]),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)] + [(len(CASES), None)],
                                 "id int, value string")


def _split(lines, sep):
    got = {r["id"]: r["t"] for r in lines.select("id", split_tokens("value", sep).alias("t")).collect()}
    return got


def test_split_on_space(lines):
    got = _split(lines, SPACE)
    for i, (_, want, _) in enumerate(CASES):
        assert got[i] == want, CASES[i][0]
    assert got[len(CASES)] is None


def test_split_on_whitespace(lines):
    got = _split(lines, WHITESPACE)
    for i, (_, _, want) in enumerate(CASES):
        assert got[i] == want, CASES[i][0]


def test_join_law(lines):
    """Joining a line's space tokens gives the line without trailing spaces."""
    for r in lines.select("value", split_tokens("value", SPACE).alias("t")).collect():
        if r["value"] is None or r["value"].strip(" ") == "" and r["value"] != "":
            continue
        assert " ".join(r["t"]) == r["value"].rstrip(" ")


def test_word_counts_sum_to_token_count(lines):
    counts = word_counts(lines, "value", SPACE)
    total = sum(len(c[1]) for c in CASES)
    assert counts.agg({"cnt": "sum"}).first()[0] == total
    by_word = {r["word"]: r["cnt"] for r in counts.collect()}
    assert by_word["a"] == 6 and by_word["A"] == 1 and by_word[""] == 3
