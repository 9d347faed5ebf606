from rivulet.llm.language_id import fit, language
from rivulet.llm.tables import table


def test_accuracy_on_texts_not_seen(spark, tables_root):
    docs = table(spark, str(tables_root / "sf0.01"), "documents").where("length(text) > 100")
    model = fit(docs.where("doc_id % 3 != 1"))
    assert len(model.families) == 2 and len(model.pairs) == 2
    found = docs.where("doc_id % 3 = 1").select("lang", language("text", model).alias("l")).collect()
    assert sum(r.lang == r.l.lang for r in found) >= 0.98 * len(found)
    assert all(0 <= r.l.score <= 1 for r in found)


def test_odd_rows(spark):
    schema = "text string, lang string, score int"
    docs = spark.createDataFrame([("the cat", "en", 1), ("le chat", None, 1), (None, "fr", 1), ("12 !", "de", 1), ("² ½ ①", None, 1)], schema)
    model = fit(docs)
    assert [r.l.lang for r in docs.select(language("text", model).alias("l")).collect()] == ["en", "en", "und", "und", "und"]
    none = fit(spark.createDataFrame([], schema))
    assert {tuple(r.l) for r in docs.select(language("text", none).alias("l")).collect()} == {("und", 0.0)}


def test_copies_count_once(spark):
    """Made-up texts: most rows of a language are copies of one text."""
    rows = [("the same text", "en")] * 3000 + [(f"the text number {k}", "en") for k in range(30)] + [(f"le texte {k}", "fr") for k in range(30)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    once = docs.distinct()
    a, b = fit(docs, per_language=20), fit(once, per_language=20)
    assert a.members == b.members == {"germanic": ["en"], "romance": ["fr"]}
    assert (a.machines == b.machines).all()
