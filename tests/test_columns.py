"""Edge cases of the column helpers on small invented rows."""

import math

from pyspark.sql import functions as F

from strata.functions.numeric import clip, compound_adjust, engagement_rate, quality_score, round_half_even, score_band
from strata.functions.rules import classify_direction, classify_intent, classify_seniority, map_values
from strata.functions.text import (clean_tokens, count_items, join_items, keyword_flags, last_segment,
                                   normalize_text, parse_list_literal, split_items, utrim)
from strata.plans.catalog import extract_magnitude


def one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr.alias("out")).collect()]


def test_clip_keeps_null(spark):
    assert one_col(spark, [-1.0, 4.0, 31.0, None], "x double", clip("x", 0, 30)) == [0.0, 4.0, 30.0, None]


def test_round_half_even_matches_numpy_style(spark):
    out = one_col(spark, [2.345, 2.5, 3.5, 0.125, None], "x double", round_half_even("x", 2))
    assert out == [2.35, 2.5, 3.5, 0.12, None]
    assert one_col(spark, [2.5, 3.5, -0.5], "x double", round_half_even("x", 0)) == [2.0, 4.0, -0.0]


def test_compound_adjust_back_projects(spark):
    df = spark.createDataFrame([(1000.0, 2022), (1000.0, 2023), (1000.0, 2024), (None, 2024)], "v double, y int")
    assert [r[0] for r in df.select(compound_adjust("v", "y")).collect()] == [1040.0, 1000.0, 962.0, None]


def test_engagement_rate_guards_zero_views(spark):
    df = spark.createDataFrame([(10, 0, 0, 100), (10, 0, 0, 1000), (1, 0, 0, 0), (1, None, 0, 10)],
                               "l long, d long, r long, v long")
    out = [r[0] for r in df.select(engagement_rate("l", "d", "r", "v")).collect()]
    assert out == [10.0, 1.0, None, None]


def test_quality_score(spark):
    df = spark.createDataFrame([("x" * 15, 0), ("y" * 60, 5000), (None, None), ("😂" * 30, 0)], "m string, l long")
    assert [r[0] for r in df.select(quality_score("m", "l")).collect()] == [0.25, 1.0, 0.0, 0.5]


def test_score_band(spark):
    assert one_col(spark, [0.4, 0.5, 0.6], "x double", score_band("x")) == ["负", "中", "正"]


def test_intent_rules_first_hit_wins(spark):
    out = one_col(spark, ["大佬怎么做的", "太强了", "不好看", "建议加个链接", "哈哈", None], "m string", classify_intent("m"))
    assert out == ["提问", "夸奖", "吐槽", "建议", "陈述", "陈述"]


def test_seniority_rules_on_lower_case_title(spark):
    titles = ["Senior Staff Engineer", "International Analyst", "Analyst II", "Analyst III", "Junior Analyst",
              "Data Scientist II Lead"]
    assert one_col(spark, titles, "t string", classify_seniority("t")) == ["10年以上", "应届", "1-3年", "3-5年", "应届",
                                                                          "3-5年"]


def test_direction_rules_are_case_sensitive(spark):
    out = one_col(spark, ["CV and NLP Engineer", "nlp engineer", "推荐算法", "AI产品经理"], "t string",
                  classify_direction("t"))
    assert out == ["NLP/大模型", "通用算法/机器学习", "推荐", "AI产品"]


def test_map_values_default(spark):
    out = one_col(spark, ["本科", "博士", "x", None], "e string", map_values("e", {"本科": 2, "博士": 4}, 0))
    assert out == [2, 4, 0, 0]


def test_extract_magnitude(spark):
    out = one_col(spark, ["x-7B", "x-350M", "350M x-1.5B", "x-7b", "a|12.5B|3M"], "tags string", extract_magnitude())
    assert out[0] == 70.0 and out[2] == 15.0 and out[3] is None and out[4] == 125.0
    assert math.isclose(out[1], 35.0)


def test_list_literal_parsing(spark):
    vals = ["['a', 'b c']", "[bad", None, '["git", "vLLM"]', "[]", "['a'] trailing", "[c++, sql]"]
    joined = one_col(spark, vals, "s string", join_items(parse_list_literal("s")))
    assert joined == ["a, b c", "", "", "git, vLLM", "", "", ""]
    assert one_col(spark, ["a, b c", "", None, "a, , a"], "s string", count_items("s")) == [2, 0, 0, 2]


def test_split_items_trims_unicode_space(spark):
    out = one_col(spark, ["a,　b\t, ,c"], "s string", split_items("s"))
    assert out == [["a", "b", "c"]]
    assert one_col(spark, ["  x 　"], "s string", utrim("s")) == ["x"]


def test_keyword_flags_literal(spark):
    out = one_col(spark, ["CUDA, pytorch"], "s string", keyword_flags("s", ["CUDA", "C++", "PyTorch"]))
    assert out == [{"CUDA": 1, "C++": 0, "PyTorch": 0}]


def test_last_segment(spark):
    assert one_col(spark, ["Paris, France", "Anywhere", "a, b, c "], "s string", last_segment("s")) == [
        "France", "Anywhere", "c"]


def test_normalize_keeps_length(spark):
    text = "增长12.5%，AI　data\t😂"
    out = one_col(spark, [text, None], "t string", normalize_text("t"))
    assert out[1] is None
    assert len(out[0]) == len(text) and out[0] == "增长12 5  AI data  "


def test_token_rules(spark):
    out = one_col(spark, ["x 12.5% 我们 data"], "t string", clean_tokens("t"))
    assert out == [["data"]]
    out = one_col(spark, ["全市人口 AI2024 中"], "t string", clean_tokens("t"))
    assert out == [["全市", "市人", "人口", "ai2024"]]


def test_list_literals_of_any_length_and_with_escapes(spark):
    long = "[" + ", ".join(f"'skill {k}'" for k in range(20_000)) + "]"
    vals = [(long,), ("['a', 'b',]",), (r'''['it\'s', "x"]''',), (long[:-5],), ("[]",), ("[,]",), (None,)]
    found = [r[0] for r in spark.createDataFrame(vals, "s string").select(parse_list_literal("s")).collect()]
    assert len(found[0]) == 20_000 and found[1:] == [["a", "b"], ["it's", "x"], [], [], [], []]
