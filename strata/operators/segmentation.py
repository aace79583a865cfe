"""Cutting of Chinese text into words by the likeliest path through a word list.

The list is a table of any size. Every piece of text that could be a word is looked up by a join, so nothing of the list is
held by a task. Between most characters no listed word passes; there the text falls apart, and the likeliest words are found
by dynamic programming in each of the short stretches that remain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_OPTION = "struct<score:double,start:int,word:string>"


def likeliest_words(options: Column) -> Column:
    """The words of the likeliest path over a stretch, without those of one character.

    ``options`` has an element for each character: an array of the words that end there, as structs of score, start (places
    from 1) and word. The score of a path is the sum of its words' scores; ties go to the longer last word.
    """
    no_steps = F.array().cast(f"array<struct<total:double,start:int,word:string>>")

    def step(steps: Column, ending: Column) -> Column:
        reached = F.transform(ending, lambda o: F.struct(
            (o["score"] + F.when(o["start"] == 1, 0.0).otherwise(F.get(steps, o["start"] - 2)["total"])).alias("total"), (-o["start"]).alias("start"), o["word"].alias("word")))
        best = F.array_max(reached)
        return F.concat(steps, F.array(F.struct(best["total"].alias("total"), (-best["start"]).cast("int").alias("start"), best["word"].alias("word"))))

    steps = F.aggregate(options, no_steps, step)
    # Back from the end: each step on the path leads to the place before its word.
    start = F.struct(F.size(options).alias("at"), F.array().cast("array<string>").alias("words"))

    def back(path: Column, place: Column) -> Column:
        return F.when(place["at"] != path["at"], path).otherwise(F.struct(
            (place["start"] - 1).cast("int").alias("at"),
            F.when(F.length(place["word"]) > 1, F.concat(F.array(place["word"]), path["words"])).otherwise(path["words"]).alias("words")))

    placed = F.reverse(F.transform(steps, lambda s, k: F.struct((k + 1).alias("at"), s["start"].alias("start"), s["word"].alias("word"))))
    return F.aggregate(placed, start, back)["words"]


def cut_words(runs: DataFrame, run: str, words: DataFrame) -> DataFrame:
    """``(run, words)``: the words of two or more characters, in order, of every distinct run of Han characters that has any.

    ``words`` has the columns word and frequency. A path's likelihood is the product of its words' shares of all frequency; a
    character that is not listed counts as a word of frequency 1.
    """
    words = words.filter((F.length("word") > 0) & (F.col("frequency") > 0))
    totals = words.agg(F.sum("frequency").alias("all"), F.max(F.length("word")).alias("longest"))  # one row
    texts = runs.select(F.col(run).alias("run")).filter(F.length("run") > 1).distinct().select("run", F.md5("run").alias("id"))
    # Runs are known by a digest from here on, so that a long one isn't copied for each of its characters.
    ends = texts.crossJoin(F.broadcast(totals)).select("id", "run", "all", "longest", F.explode(F.sequence(F.lit(1), F.length("run"))).alias("end"))
    pieces = ends.select("id", "all", "end", F.substring("run", F.greatest(F.lit(1), F.col("end") - F.col("longest") + 1), F.least("end", "longest")).alias("tail")).select(
        "id", "all", "end", F.explode(F.transform(F.sequence(F.lit(1), F.length("tail")), lambda n: F.right(F.col("tail"), n))).alias("word"))
    scored = pieces.join(words, "word", "left").filter(F.col("frequency").isNotNull() | (F.length("word") == 1)).select(
        "id", "end", F.struct(F.log(F.coalesce("frequency", F.lit(1)) / F.col("all")).alias("score"), (F.col("end") - F.length("word") + 1).cast("int").alias("start"), "word").alias("option"))
    places = scored.groupBy("id", "end").agg(F.collect_list("option").alias("options"), F.min("option.start").alias("reach"))
    # A stretch ends where no later word reaches back across its end.
    later = Window.partitionBy("id").orderBy(F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("id").orderBy("end").rowsBetween(Window.unboundedPreceding, -1)
    cut = places.withColumn("last", F.coalesce(F.min("reach").over(later) > F.col("end"), F.lit(True)))
    stretches = cut.withColumn("stretch", F.coalesce(F.sum(F.col("last").cast("int")).over(upto), F.lit(0))).groupBy("id", "stretch").agg(
        F.sort_array(F.collect_list(F.struct("end", "options"))).alias("places")).filter(F.size("places") > 1)
    before = F.get("places", F.lit(0))["end"] - 1
    options = F.transform("places", lambda p: F.transform(p["options"], lambda o: F.struct(
        o["score"].alias("score"), (o["start"] - before).cast("int").alias("start"), o["word"].alias("word"))))
    found = stretches.select("id", "stretch", options.alias("options")).select("id", "stretch", likeliest_words(F.col("options")).alias("found"))
    joined = found.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("stretch", "found"))).alias("parts"))
    return texts.join(joined.select("id", F.flatten(F.transform("parts", lambda p: p["found"])).alias("words")), "id").filter(
        F.size("words") > 0).select("run", "words")
