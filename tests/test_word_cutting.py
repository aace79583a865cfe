"""Word cutting against every possible path."""

import math

import numpy as np

from strata.operators.segmentation import cut_words


def _best_path(run, words):
    """The likeliest cut of a run and its score, tried piece by piece."""
    everything, best = sum(words.values()), {0: (0.0, [])}
    for end in range(1, len(run) + 1):
        options = []
        for start in range(end):
            word = run[start:end]
            if word in words or len(word) == 1:
                score, path = best[start]
                options.append((score + math.log(words.get(word, 1) / everything), [*path, word]))
        best[end] = max(options, key=lambda option: option[0])
    return best[len(run)]


def test_likeliest_path_with_overlapping_words(spark):
    draw = np.random.default_rng(9)
    letters = "甲乙丙丁戊"
    words = {"".join(draw.choice(list(letters), n)): int(draw.integers(1, 500)) for n in (1, 2, 2, 2, 3, 3, 3, 4, 4, 6) for _ in range(6)}
    words["子丑寅卯"] = 1  # listed, but rare
    runs = ["".join(draw.choice(list(letters), n)) for n in draw.integers(1, 40, 60)] + ["子丑寅卯", "巳巳子丑寅卯巳", "巳", "甲乙" * 300]
    table = spark.createDataFrame([(run,) for run in [*runs, *runs[:5], None]], "text string").repartition(3)
    listed = spark.createDataFrame(list(words.items()), "word string, frequency long")
    found = {row["run"]: row["words"] for row in cut_words(table, "text", listed).collect()}
    everything = sum(words.values())
    for run in set(runs):
        score, path = _best_path(run, words)
        got = found.get(run, [])
        if got != [word for word in path if len(word) > 1]:  # another path that is as likely
            rest, total = run, 0.0
            for word in got:
                at = rest.index(word)
                total += sum(math.log(words.get(c, 1) / everything) for c in rest[:at]) + math.log(words[word] / everything)
                rest = rest[at + len(word):]
            total += sum(math.log(words.get(c, 1) / everything) for c in rest)
            assert math.isclose(total, score, rel_tol=1e-9), run
    assert found["巳巳子丑寅卯巳"] == ["子丑寅卯"] and "巳" not in found


def test_no_words_and_no_text(spark):
    none = spark.createDataFrame([], "word string, frequency long")
    text = spark.createDataFrame([("甲乙丙",)], "text string")
    assert cut_words(text, "text", none).count() == 0
    assert cut_words(text.limit(0), "text", spark.createDataFrame([("甲乙", 3)], "word string, frequency long")).count() == 0
