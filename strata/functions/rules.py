"""Keyword rule classifiers: the first rule with any substring hit wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.numeric import col_of

Rule = tuple[str, Sequence[str]]

# Comment intent: question, praise, complaint, suggestion; otherwise statement.
INTENT_RULES: list[Rule] = [
    ("提问", ["?", "？", "怎么", "为什么", "求", "有没有", "哪里", "哪个", "一下", "如何"]),
    ("夸奖", ["太强", "大佬", "牛", "爱了", "宝藏", "棒", "硬核", "厉害"]),
    ("吐槽", ["不行", "差评", "烂", "失望", "标题党", "太过", "不好", "难看"]),
    ("建议", ["建议", "如果", "其实可以", "希望", "不妨", "可以改成", "应该", "加个"]),
]
INTENT_DEFAULT = "陈述"

# Experience band from the lower-cased job title; spaces are significant.
SENIORITY_RULES: list[Rule] = [
    ("10年以上", ["principal", "staff", "distinguished", "lead ", "head "]),
    ("5-10年", ["senior", "sr.", "sr "]),
    ("应届", ["junior", "jr.", "jr ", "entry", "intern"]),
    ("3-5年", ["ii ", " iii", " mid"]),
]
SENIORITY_DEFAULT = "1-3年"

# Job direction from the title, case-sensitive.
DIRECTION_RULES: list[Rule] = [
    ("NLP/大模型", ["NLP", "大模型", "LLM", "AIGC"]),
    ("CV/视觉", ["视觉", "CV", "图像"]),
    ("推荐", ["推荐"]),
    ("语音", ["语音"]),
    ("多模态", ["多模态"]),
    ("基础研究", ["研究"]),
    ("AI产品", ["产品"]),
]
DIRECTION_DEFAULT = "通用算法/机器学习"


def contains_any(c: Column | str, keywords: Sequence[str]) -> Column:
    c = col_of(c)
    cond = F.lit(False)
    for kw in keywords:
        cond = cond | c.contains(F.lit(kw))
    return cond


def first_match(c: Column | str, rules: Sequence[Rule], default: str) -> Column:
    """Label of the first rule whose keywords occur in ``c`` as substrings; NULL text matches nothing."""
    text = F.coalesce(col_of(c), F.lit(""))
    out = None
    for label, keywords in rules:
        cond = contains_any(text, keywords)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def classify_intent(message: Column | str) -> Column:
    return first_match(message, INTENT_RULES, INTENT_DEFAULT)


def classify_seniority(title: Column | str) -> Column:
    return first_match(F.lower(col_of(title)), SENIORITY_RULES, SENIORITY_DEFAULT)


def classify_direction(title: Column | str) -> Column:
    return first_match(title, DIRECTION_RULES, DIRECTION_DEFAULT)


def map_values(c: Column | str, mapping: dict, default=None) -> Column:
    """Recode through a literal map; unknown or NULL keys give ``default``."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    looked_up = F.try_element_at(F.create_map(*pairs), col_of(c))
    return looked_up if default is None else F.coalesce(looked_up, F.lit(default))
