"""Spelling variants: words of a corpus that differ by one letter, grouped under the most frequent form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.storage import stored

#: A run of Latin letters, accented ones included.
RUN = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(df: DataFrame, text: str = "text", out: str = "run") -> DataFrame:
    """One row for each maximal run of letters in a text, with A-Z in lower case; a null text has none."""
    found = df.withColumn(out, F.explode(F.regexp_extract_all(text, F.lit(f"({RUN})"), F.lit(1)))).drop(text)
    return found.withColumn(out, F.when(F.col(out).rlike("[A-Z]"), F.translate(out, CAPITALS, CAPITALS.lower())).otherwise(F.col(out)))


def frequent_words(runs: DataFrame, run: str = "run", letters: int = 6, least: int = 5) -> DataFrame:
    """(word, n): runs of at least ``letters`` characters that occur ``least`` times or more."""
    counts = runs.where(F.length(run) >= letters).groupBy(F.col(run).alias("word")).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= least)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all pairs of distinct words that differ by one inserted, deleted or replaced character.

    The words are paths in a trie read forwards and in one read backwards. A node's number is a hash of
    the path to it, so none has to be looked up. A word is filed under the pair (prefix node, suffix node)
    at every place between two characters, and again at every character, which is then skipped. Words that
    skip one under equal pairs differ by a replaced character, and a word that skips one lacks it where the
    other skips none. So the words under one pair are no more than the alphabet's letters and one more.
    """
    at = F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at")
    placed = words.select("word", "n", at).select(
        "word", "n", "at", F.expr("substring(word, at + 1, 1)").alias("letter"), F.expr("at > 0 AND substring(word, at, 1) = substring(word, at + 1, 1)").alias("again"),
        F.xxhash64(F.expr("left(word, at)")).alias("prefix"), F.xxhash64(F.expr("substring(word, at + 1)")).alias("suffix"),
        F.xxhash64(F.expr("substring(word, at + 2)")).alias("beyond"),
    )
    whole = placed.select("prefix", "suffix", F.col("word").alias("near"), F.col("n").alias("near_n"))
    skipped = placed.where("letter <> ''").select("prefix", F.col("beyond").alias("suffix"), "word", "n", "again")
    replaced = skipped.join(skipped.select("prefix", "suffix", F.col("word").alias("near"), F.col("n").alias("near_n")), ["prefix", "suffix"]).where("word <> near")
    # In a run of equal letters the same one is missing wherever it is skipped, so only the first counts.
    shorter = skipped.where("NOT again").join(whole, ["prefix", "suffix"])
    ends = [F.struct(F.col(a).alias("word"), F.col(f"{m}n").alias("n"), F.col(b).alias("near"), F.col(f"{o}n").alias("near_n")) for a, m, b, o in (("word", "", "near", "near_"), ("near", "near_", "word", ""))]
    both = shorter.where("length(word) = length(near) + 1").select(F.inline(F.array(*ends)))
    return replaced.select("word", "n", "near", "near_n").unionByName(both).where("levenshtein(word, near) = 1")


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Group words (word, n) under the spelling that they are probably a variant of.

    Returns word, n, n_near, form, form_n and root. ``form`` is the most frequent word that differs by one
    character, the first in code-point order among equals, if it is at least ``times`` as frequent; else null.
    ``root`` is where the forms lead from word to word, the word itself if it has none. Words must be unique.
    """
    words = stored(words)
    best = F.min(F.struct((-F.col("near_n")).alias("_less"), "near"))
    found = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("_best"))
    joined = words.join(found, "word", "left")
    leads = -F.col("_best._less") >= times * F.col("n")
    forms = stored(joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, F.col("_best.near")).alias("form"), F.when(leads, -F.col("_best._less")).alias("form_n"),
    ))
    # Every step leads to a word several times as frequent, and each round doubles the steps taken.
    roots = stored(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        step = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")))
        roots = step.drop("moved")
        if step.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
