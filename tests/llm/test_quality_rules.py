import random
from collections import Counter

from rivulet.llm.quality_rules import language_references, quality

SCHEMA = "doc_id long, text string, lang string, kept int"


def counts(text):
    """Counts of the rules, worked out word by word."""
    text = text or ""
    words = text.encode().split()
    grams = Counter(zip(words, words[1:], words[2:]))
    covered = {k + j for k in range(len(words) - 2) if grams[tuple(words[k : k + 3])] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if x.encode().split()]
    chars = sum(len(w.decode()) for w in words)
    return len(words), chars, sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_counts_and_verdicts(spark):
    """Made-up prose in two languages, and junk of the same words."""
    rng = random.Random(4)
    own = {"en": "the of and to in is that it was for".split(), "fr": "le la de et les des un une est dans".split()}
    rest = {k: [f"{v}{w}{k}" for v in "abcde" for w in ("ora", "uni", "tel", "émi")] for k in own}
    prose = lambda k, n: " ".join(rng.choice(own[k] if rng.random() < 0.5 else rest[k]) + rng.choice(["", "", ".", "\n"]) for _ in range(n))
    texts = [(prose(k, rng.randint(90, 300)), k) for k in own for _ in range(60)]
    good = len(texts)
    texts += [(" ### ".join(rest["en"] * 9).upper() + "$$$", "en"), (" | ".join(a + b for a in rest["fr"][:12] for b in rest["en"][:12]), "fr")]
    texts += [("same line here\n" * 40, "en"), ("short", "en"), (None, None), ("", "en"), (texts[0][0], None), (texts[1][0], "xx")]
    docs = spark.createDataFrame([(k, t, lang, 5) for k, (t, lang) in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.q for r in docs.select("doc_id", quality("text", "lang", language_references(docs)).alias("q")).collect()}
    for k, (text, _) in enumerate(texts):
        assert tuple(got[k])[:5] == counts(text)
    assert all(got[k].kept for k in range(good))
    assert [got[k].kept for k in range(good, len(texts))] == [False] * 6 + [True] * 2
    assert [got[k].base_failed for k in range(good, good + 6)] == [True, False] + [True] * 4


def test_languages_with_a_small_share(spark):
    """Made-up texts: Greek has under 0.1 % of the words, and Russian too few for a reference."""
    rng = random.Random(5)
    words = {"en": "the of and to in is that it was for", "el": "και το να του η της με που την από", "ru": "и в не на я что он с как это"}
    prose = lambda k, n: " ".join(rng.choice(words[k].split()) + rng.choice("abcdefgh") for _ in range(n))
    texts = [(prose("en", 200_000), "en")] * 40 + [(prose("el", 150), "el") for _ in range(45)] + [(prose("ru", 150), "ru")] * 2
    texts += [(prose("el", 150), None), ("A1 # " * 3 + " ".join(f"{k}#$%" for k in range(200)), "el")]
    docs = spark.createDataFrame([(k, *t, 0) for k, t in enumerate(texts)], SCHEMA)
    refs = language_references(docs)
    assert refs.languages == ["el", "en"]
    got = docs.where("doc_id >= 40").select("doc_id", quality("text", "lang", refs)["kept"].alias("kept"), "lang").collect()
    assert [r.doc_id for r in got if not r.kept] == [len(texts) - 1]


def test_word_shares_do_not_depend_on_chunks(spark):
    """Made-up texts: a common word is rare in one of two partitions."""
    words = " ".join(["the", "of", "to"] * 3000)
    rows = [(1, words + " and" * 5, "en", 0), (2, words + " and" * 500, "en", 0)]
    refs = language_references(spark.createDataFrame(rows, SCHEMA).repartitionByRange(2, "doc_id"))
    assert sorted(round(x * 18505) for x in refs.words) == [0, 505, 6000, 6000, 6000]


def test_empty_table_and_no_languages(spark):
    empty = spark.createDataFrame([], SCHEMA)
    refs = language_references(empty)
    assert refs.languages == [] and empty.select(quality("text", "lang", refs)).count() == 0
    text = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([(1, text, None, 0)], SCHEMA)
    assert docs.select(quality("text", "lang", language_references(docs))["kept"]).first()[0]
