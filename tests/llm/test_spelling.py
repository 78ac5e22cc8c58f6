"""Spelling variants on small made-up word lists."""

from riskloom.llm import spelling
from riskloom.llm.storage import stored


def test_words_of_all_texts(spark):
    docs = spark.createDataFrame([(1, "Straße, STRAßE; élève1élève"), (2, None), (3, "")], "n long, text string")
    assert sorted(r["run"] for r in spelling.letter_runs(docs).collect()) == ["straße", "straße", "élève", "élève"]


def test_forms_and_roots(spark):
    words = {"banana": 1000, "banna": 100, "bananna": 10, "banane": 1000, "bana": 1, "ananab": 7, "aaaaaa": 50, "aaaaa": 5, "aaaaaaa": 11}
    found = spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    rows = {r["word"]: (r["n_near"], r["form"], r["form_n"], r["root"]) for r in found.collect()}
    assert rows == {
        "banana": (3, None, None, "banana"), "banane": (1, None, None, "banane"), "banna": (2, "banana", 1000, "banana"),
        "bananna": (1, "banana", 1000, "banana"), "bana": (1, "banna", 100, "banana"), "ananab": (0, None, None, "ananab"),
        "aaaaaa": (2, None, None, "aaaaaa"), "aaaaa": (1, "aaaaaa", 50, "aaaaaa"), "aaaaaaa": (1, None, None, "aaaaaaa"),
    }


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_are_not_sent_whole_through_the_driver(spark):
    words = stored(spark.createDataFrame([("banana", 1000), ("banna", 100)], "word string, n long"))
    for found in (spelling.near_words(words), spelling.spelling_variants(words)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
