"""The operators for training text against brute force, on small made-up rows with odd cases."""

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import keep_known_languages
from strata.llm import near_dedup
from strata.llm.chat import conversation_digests, escape, format_conversations, parse, render, unescape
from strata.llm.components import connected_components
from strata.llm.cutting import cutting_patterns
from strata.llm.fingerprints import add_fingerprints, similar_groups
from strata.llm.language_id import identify_languages, training_samples
from strata.llm.licenses import evaluate, postfix, scan, scan_licenses
from strata.llm.line_dedup import drop_repeated_lines
from strata.llm.mixing import fill_targets, mixed_documents, mixture
from strata.llm.near_dedup import keep_one_of_each, near_duplicates
from strata.llm.packing import pack_documents
from strata.llm.token_counts import add_token_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, band string, rank int"
VOCABULARIES = os.environ["TOKENIZER_DIR"]


def _texts():
    draw = np.random.default_rng(3)
    words = [f"w{k}" for k in range(400)]
    base = " ".join(draw.choice(words, 60))
    texts = [None, "", " \n\t", "a", "A", "a b c d e", "All rights reserved.\nCC BY", "é ß 日本語 🎉 don't <|endoftext|>", "x" * 70_000, "lone " * 30_000]
    for k in range(12):  # copies with one to twelve changed words
        changed = base.split(" ")
        for place in draw.choice(60, k, replace=False):
            changed[place] = "changed"
        texts.append(" ".join(changed))
    texts += [base, base.upper()]
    return texts + [" ".join(draw.choice(words, 40)) + "\n Shared LINE \nown" for _ in range(12)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, ["en", "de", None][k % 3], ["b", "a", None, "é"][k % 4], 0, 1, "x", 2) for k, text in enumerate(_texts())]
    rows += [rows[12], (None, "no id at all here", None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _shingles(text):
    words = _words(text)
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(docs, empty):
    sets = {r.doc_id: _shingles(r.text) for r in docs.collect() if r.doc_id is not None}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        assert r.doc_id is None and r.kept or (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([k for k in sets if group[k] == k] + [None])
    assert near_duplicates(empty).count() == 0


def test_fingerprints(docs, empty):
    rows = add_fingerprints(docs.withColumn("same", docs.text), ("text", "same"), (("text", "same"),)).collect()
    assert all(r.text_fingerprint == r.same_fingerprint and r.near_same == 1 for r in rows)
    groups = {r.id: r.component for r in similar_groups(docs).collect()}
    expected = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert groups[22] == groups[23] == groups[11] == 10
    assert {doc: groups.get(doc, doc) for doc in expected} == expected
    assert similar_groups(empty).count() == 0


def test_likeness_estimates_the_jaccard_similarity(docs):
    last = F.lag("text").over(Window.orderBy("doc_id", "text"))
    pairs = docs.select("text", last.alias("last"), F.col("text").alias("a"), last.alias("b"))
    for r in add_fingerprints(pairs, ("text", "last"), (("text", "last"),)).collect():
        a, b = _shingles(r.a), _shingles(r.b)
        assert abs(r.near_last - (len(a & b) / len(a | b) if a | b else 1)) < 0.2


def test_quoted_texts_are_linked_with_each_other(spark):
    # Made-up texts: 1000 documents with smaller ids quote the last ones in full, beside words of their own.
    quoted = [f"w{k}" for k in range(74)]
    texts = [" ".join(quoted + [f"own{k}x{n}" for n in range(30)]) for k in range(1000)]
    texts += [" ".join(quoted), " ".join(quoted), " ".join([*quoted[:-1], "changed"])]
    sets = [_shingles(text) for text in texts[-4:]]
    assert len(sets[0] & sets[1]) == 0.7 * len(sets[0] | sets[1])
    groups = similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.id: r.component for r in groups} == {1001: 1000, 1002: 1000}


def test_token_counts_match_the_library(docs, empty):
    path = os.path.join(VOCABULARIES, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    expected = Counter((r.doc_id, len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect())
    assert Counter((r.doc_id, r.n_tokens) for r in add_token_counts(docs, path).collect()) == expected
    assert add_token_counts(empty, path).count() == 0


def test_packing_places_every_token_once(docs, empty):
    path = os.path.join(VOCABULARIES, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pieces = pack_documents(docs, path).collect()
    expected = Counter()
    for r in docs.collect():
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        expected.update((r.doc_id, k, zlib.crc32(ids[k:k + 2048].tobytes()), len(ids)) for k in range(0, len(ids), 2048))
    assert Counter((p.doc_id, p.start, p.ids_crc32, p.doc_tokens) for p in pieces) == expected
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1].tolist()] and ends[-1] <= 2048
    assert pack_documents(empty, path).count() == 0


def test_cutting_patterns_hold_every_item():
    draw = np.random.default_rng(5)
    demand, bins = Counter(), 0
    for _ in range(60):  # full bins cut at random places, so that the fewest bins are known
        cuts, times = np.sort(draw.choice(255, 3, replace=False) + 1), int(draw.integers(1, 5000))
        bins += times
        for width in np.diff([0, *cuts, 256]).tolist():
            demand[width] += times
    patterns = cutting_patterns(demand, 256)
    held = Counter()
    for counts, times in patterns:
        assert sum(w * n for w, n in counts.items()) <= 256
        held.update({w: n * times for w, n in counts.items()})
    assert held == demand
    assert sum(t for _, t in patterns) <= 1.002 * bins


def test_repeated_lines_go(docs, empty):
    keys = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r")) for line in (text or "").split("\n")]
    rows = docs.collect()
    counts = Counter(k for r in rows for k in set(keys(r.text)) if k)
    expected = Counter((r.doc_id, None if r.text is None else "\n".join(
        line for line, key in zip(r.text.split("\n"), keys(r.text), strict=True) if counts[key] < 10)) for r in rows)
    found = drop_repeated_lines(docs)
    assert found.columns == [*docs.columns, "n_lines", "dropped_lines"]
    assert Counter((r.doc_id, r.text) for r in found.collect()) == expected
    assert counts["shared line"] == 12
    assert drop_repeated_lines(empty).count() == 0


def test_mixture_meets_its_targets(docs, empty):
    assert fill_targets([10, 100, 100], [3, 1, 1], 150) == [20, 65, 65]
    rows = mixture(docs).collect()
    taken, targets = Counter(), {}
    for r in rows:
        assert r.size == len(_words(r.text)) and 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert all(abs(taken[s] - targets[s]) <= 2 for s in targets)
    assert sorted(map(str, rows)) == sorted(map(str, mixture(docs).collect()))
    words = Counter()
    for r in mixed_documents(docs).collect():
        words[r.source] += len(_words(r.text))
    assert words == taken
    assert mixture(empty).count() == mixed_documents(empty).count() == 0


def test_chat_round_trip(spark):
    # Made-up turns with text that looks like marks of the template.
    texts = ["\\### Assistant: </turn> ok", "<|end|>\n", "<|user|>", "<\\|", "||>>", None, "", "long " * 400]
    for text in texts:
        assert unescape(escape(text or "")) == (text or "") and parse(render([(text or "", text or "")])[0]) == [(text or "", text or "")]
    turns = [(c, k, ["system", "user", "assistant", None][k % 4 if k else 0], t) for c in (1, None) for k, t in enumerate(texts * 3)]
    rows = spark.createDataFrame(turns + turns[:1], "conv_id long, turn long, role string, text string")
    path = os.path.join(VOCABULARIES, "byte_bpe_50k.json")
    one = {r.conv_id: r for r in conversation_digests(format_conversations(rows, path, 10**9)).collect()}
    many = format_conversations(rows, path, 450, 100)
    assert many.count() > 6
    for r in conversation_digests(many).collect():
        assert r[:5] == one[r.conv_id][:5] and r.loss_chars == sum(len(t[3] or "") for t in turns if t[0] == r.conv_id and t[2] == "assistant")
    assert conversation_digests(format_conversations(rows.limit(0), path)).count() == 0


def test_licenses(docs, empty):
    assert postfix("(MIT OR GPL-2.0 WITH exception) AND Apache-2.0 text") == ["mit", "gpl-2.0", "exception", "with", "or", "apache-2.0", "and"]
    assert evaluate(postfix("MIT OR GPL-3.0")) == ({"mit", "gpl-3.0"}, 0.2) and evaluate(postfix("or (")) == (set(), 0.0)
    assert scan("CC-BY cc by; SPDX-License-Identifier: MIT AND GPL-3.0")[1:] == (2, 0, 2, "cc-by", "cc-by,gpl-3.0,mit", 0.6)
    found = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert (found[6].base_labels, found[6].n_base, found[6].first_word, found[6].last_word) == ("cc-by,reserved", 2, 0, 3)
    assert found[0][1:] == (0, 0, None, None, "", "", 0.0)
    assert scan_licenses(empty).count() == 0


def test_languages(spark, docs, empty):
    draw = np.random.default_rng(9)
    parts = {"xx": ["ba", "ko", "mi", "tu"], "yy": ["sch", "erz", "ung", "ein"]}
    text = lambda lang: " ".join("".join(draw.choice(parts[lang], 3)) for _ in range(30))
    rows = [(k, text(lang), lang) for k, lang in enumerate(["xx", "yy"] * 60)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = training_samples(labelled)
    assert all(r.lang == r.lang_pred for r in identify_languages(labelled, samples).collect())
    found = {r.doc_id: r for r in identify_languages(docs, samples).collect()}
    assert [found[k].lang_pred for k in (0, 1, 2)] == ["und"] * 3 and found[3].lang_pred in parts
    assert identify_languages(empty, training_samples(empty)).count() == 0
    assert {r.lang_pred for r in identify_languages(docs, ()).collect()} == {"und"}


def test_documents_stay_without_labelled_text(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    lettered = Counter(r.doc_id for r in docs.collect() if any(c.isalpha() for c in r.text or ""))
    found = keep_known_languages(spark, unlabelled, "").collect()
    assert Counter(r.doc_id for r in found) == lettered and {r.lang for r in found} == {None}
    assert Counter(r.doc_id for r in keep_known_languages(spark, docs, "").collect()) == lettered


def test_columns_with_clashing_names_come_back_unchanged(spark):
    names = ["kept_id", "copy_row", "row", "_line_doc", "_line_text", "_words", "words", "_place", "_epochs", "document"]
    text = "one  two\n\nthree four\tfive six seven"
    rows = spark.createDataFrame([(k, text.replace("one", f"w{k}"), "s", *range(len(names))) for k in range(12)],
                                 ", ".join(["doc_id long", "text string", "source string", *(f"`{n}` int" for n in names)]))
    others = lambda found: {tuple(r)[3:3 + len(names)] for r in found.collect()}
    assert others(keep_one_of_each(rows)) == others(drop_repeated_lines(rows)) == others(mixture(rows)) == {tuple(range(len(names)))}
    mixed = mixed_documents(rows.withColumn("size", F.lit("own")), share=0.45)
    assert mixed.columns[-1] == "size" and {r["size"] for r in mixed.collect()} == {"own"} and others(mixed) == {tuple(range(len(names)))}
    texts = {r.doc_id: r.text for r in rows.collect()}
    assert all(texts[r.doc_id].startswith(r.text) for r in mixed.collect()) and any(r.text != texts[r.doc_id] for r in mixed.collect())


def test_roles_that_look_like_marks_and_long_expressions():
    assert parse(render([(">x", "a"), ("|>", "b"), ("", "c")])[0]) == [(">x", "a"), ("|>", "b"), ("", "c")]
    names = [f"n{k}" for k in range(50_000)]
    assert len(postfix(" or ".join(names))) == 99_999 and postfix("mit and (" + "(" * 50_000) == ["mit"]


def test_languages_of_several_scripts(spark):
    """Held-out texts in made-up words of six languages, two of which share a script."""
    draw = np.random.default_rng(4)
    scripts = {"la": "abcdefgh", "lb": "efghijkl", "el": "αβγδεζηθ", "ru": "абвгдежз", "ar": "ابتثجحخد", "zh": "".join(map(chr, range(0x4E00, 0x4F00)))}
    parts = {lang: ["".join(draw.choice(list(letters), 3)) for _ in range(40)] for lang, letters in scripts.items()}
    rows = [(k, "0123 " * 30 + " ".join("".join(draw.choice(parts[lang], 2)) for _ in range(60)), lang) for k, lang in enumerate(list(scripts) * 60)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(labelled, training_samples(labelled)).where("crc32(cast(cast(doc_id as string) as binary)) % 3 = 1").collect()
    assert len(found) > 90 and sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)


def test_only_signatures_of_texts_that_share_a_band_are_stored_again(spark, monkeypatch):
    stored = []

    def seen(df):
        df = cut(df)
        if "bits" in df.columns:
            stored.append(sorted(r.doc_id for r in df.select("doc_id").collect()))
        return df

    cut = near_dedup.cut_lineage
    monkeypatch.setattr(near_dedup, "cut_lineage", seen)
    # Made-up texts: 2 to 29 have no word in common, 1 differs from 0 in its last word, 30 is a copy of 2.
    texts = [" ".join(f"w{k}x{n}" for n in range(200)) for k in range(30)]
    texts[1] = texts[0].rsplit(" ", 1)[0] + " other"
    docs = spark.createDataFrame(list(enumerate([*texts, texts[2]])), "doc_id long, text string")
    groups = similar_groups(docs)
    assert sorted(map(tuple, groups.collect())) == [(1, 0), (30, 2)]
    assert stored == [[0, 1]]


def test_few_links_stay_in_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    settings = {"spark.sql.shuffle.partitions": str(4 * cores), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        found = connected_components(spark.range(1, 300).selectExpr("id as a", "id - id % 3 as b"))
        assert found.rdd.getNumPartitions() <= cores
        assert {r.id: r.component for r in found.collect()} == {k: k - k % 3 for k in range(300) if k % 3}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
