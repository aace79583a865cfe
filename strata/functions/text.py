"""Text and list columns: normalisation, tokens, delimited items and list literals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.numeric import col_of

# Characters kept by text normalisation: CJK unified ideographs U+4E00–U+9FA5, ASCII letters, digits, space.
KEPT_CLASS = "\u4e00-\u9fa5A-Za-z0-9 "
HAN_RANGE = "\u4e00-\u9fa5"
# Stop words that survive the length rule.
STOP_WORDS = ["以及", "我们", "他们", "自己"]
NUMBER_PATTERN = r"^[0-9]+(\.[0-9]+)?%?$"


def utrim(c: Column | str) -> Column:
    """Trim Unicode white space (tabs, U+3000 and the like) from both ends."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def normalize_text(c: Column | str, kept_class: str = KEPT_CLASS) -> Column:
    """Replace every character outside ``kept_class`` with one space; length in code points is kept."""
    return F.regexp_replace(col_of(c), f"[^{kept_class}]", " ")


def raw_tokens(text: Column | str) -> Column:
    """Tokens of normalised text in order: each ASCII letter/digit run lower-cased, and each Han run's
    overlapping two-character bigrams (a one-character run yields none)."""
    runs = F.regexp_extract_all(normalize_text(F.coalesce(col_of(text), F.lit(""))),
                                F.lit(f"[A-Za-z0-9]+|[{HAN_RANGE}]+"), 0)

    def expand(run: Column) -> Column:
        is_han = run.rlike(f"^[{HAN_RANGE}]")
        bigrams = F.transform(F.sequence(F.lit(1), F.greatest(F.length(run) - 1, F.lit(1))),
                              lambda i: F.substring(run, i, 2))
        han = F.when(F.length(run) >= 2, bigrams).otherwise(F.array().cast("array<string>"))
        return F.when(is_han, han).otherwise(F.array(F.lower(run)))

    return F.flatten(F.transform(runs, expand))


def keep_token(t: Column, min_length: int = 2, drop_numbers: bool = True,
               stop_words: Sequence[str] | None = STOP_WORDS) -> Column:
    cond = F.length(t) >= F.lit(min_length)
    if drop_numbers:
        cond = cond & ~t.rlike(NUMBER_PATTERN)
    if stop_words:
        cond = cond & ~t.isin(*stop_words)
    return cond


def clean_tokens(text: Column | str, min_length: int = 2, drop_numbers: bool = True,
                 stop_words: Sequence[str] | None = STOP_WORDS) -> Column:
    """Token array after the length, number and stop-word rules."""
    return F.filter(raw_tokens(text), lambda t: keep_token(t, min_length, drop_numbers, stop_words))


def adjacent_pairs(tokens: Column) -> Column:
    """Array of (first, second) structs for consecutive elements of an array."""
    n = F.size(tokens)
    return F.when(n >= 2, F.transform(F.sequence(F.lit(1), n - 1),
                                      lambda i: F.struct(F.element_at(tokens, i).alias("first"),
                                                         F.element_at(tokens, i + 1).alias("second")))
                  ).otherwise(F.array().cast("array<struct<first:string,second:string>>"))


_QUOTED = r"""(?:'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+")"""
#: Possessive repeats keep the matcher from recursing once per item, so long lists don't exhaust its stack.
LIST_LITERAL = rf"^\s*+\[\s*+(?:{_QUOTED}\s*+(?:,\s*+{_QUOTED}\s*+)*+(?:,\s*+)?+)?+\]\s*+$"


def parse_list_literal(c: Column | str) -> Column:
    """Items of a bracketed list of quoted strings (single or double quotes); anything else gives an empty array.

    A trailing comma is allowed, and a backslash in an item stands before the character that it keeps.
    """
    c = col_of(c)
    items = F.transform(F.regexp_extract_all(c, F.lit(_QUOTED), F.lit(0)),
                        lambda q: F.regexp_replace(q.substr(F.lit(2), F.length(q) - 2), r"\\(.)", "$1"))
    return F.when(c.rlike(LIST_LITERAL), items).otherwise(F.array().cast("array<string>"))


def join_items(items: Column, sep: str = ", ") -> Column:
    """Array → delimited string; no items give ''."""
    return F.coalesce(F.concat_ws(sep, items), F.lit(""))


def split_items(c: Column | str, sep: str = ",", keep_blank: bool = False) -> Column:
    """Delimited string → trimmed items in order; blank items dropped unless ``keep_blank``."""
    items = F.transform(F.split(F.coalesce(col_of(c), F.lit("")), F.lit(sep)), utrim)
    if keep_blank:
        return items
    return F.filter(items, lambda x: F.length(x) > 0)


def count_items(c: Column | str, sep: str = ",") -> Column:
    """Number of non-blank delimited items, repeats included; NULL gives 0."""
    return F.size(F.filter(F.split(F.coalesce(col_of(c), F.lit("")), F.lit(sep)),
                           lambda x: F.length(utrim(x)) > 0)).cast("int")


def keyword_flags(c: Column | str, keywords: Sequence[str]) -> Column:
    """Map keyword → 1 when ``c`` contains it literally (case-sensitive), else 0; NULL text gives 0."""
    text = F.coalesce(col_of(c), F.lit(""))
    pairs = []
    for kw in keywords:
        pairs += [F.lit(kw), text.contains(F.lit(kw)).cast("int")]
    return F.create_map(*pairs)


def last_segment(c: Column | str, sep: str = ",") -> Column:
    """Text after the last ``sep``, trimmed; the whole string when there is none."""
    return utrim(F.substring_index(col_of(c), sep, -1))


def char_tokens(text: Column | str) -> Column:
    """Characters of the text other than white space, followed by the bigrams of adjacent non-space characters."""
    t = F.coalesce(col_of(text), F.lit(""))
    chars = F.regexp_extract_all(t, F.lit(r"(?U)\S"), 0)
    bigrams = F.regexp_extract_all(t, F.lit(r"(?U)(?=(\S\S))"), 1)
    return F.concat(chars, bigrams)


def clean_tokens_sql(text: str, min_length: int = 2, drop_numbers: bool = True,
                     stop_words: Sequence[str] | None = STOP_WORDS) -> str:
    """Reference SQL (DuckDB) list expression with the tokens of ``clean_tokens`` for the SQL text ``text``."""
    clean = f"regexp_replace({text}, '[^{KEPT_CLASS}]', ' ', 'g')"
    runs = f"regexp_extract_all({clean}, '[A-Za-z0-9]+|[{HAN_RANGE}]+')"
    expand = (f"CASE WHEN regexp_matches(r, '^[{HAN_RANGE}]') THEN "
              f"(CASE WHEN length(r) >= 2 THEN list_transform(range(1, length(r)), lambda i: substr(r, i, 2)) "
              f"ELSE CAST([] AS VARCHAR[]) END) ELSE [lower(r)] END")
    raw = f"flatten(list_transform({runs}, lambda r: {expand}))"
    cond = f"length(t) >= {min_length}"
    if drop_numbers:
        cond += f" AND NOT regexp_matches(t, '{NUMBER_PATTERN}')"
    if stop_words:
        cond += " AND t NOT IN (" + ", ".join(f"'{w}'" for w in stop_words) + ")"
    return f"list_filter({raw}, lambda t: {cond})"
