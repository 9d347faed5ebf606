import corpus_pipeline


def test_stages_on_odd_rows(spark):
    """Each stage alone, on rows with nulls, repeats, extra columns and no rows at all."""
    schema = "doc_id long, text string, lang string, source string, n_chars int, kept string, row int, id int, label string"
    text = " ".join(f"word{k}" for k in range(60))
    rows = [(1, text, "en"), (1, text, "en"), (2, text, None), (None, None, None), (3, "mail a@b.co now", "en")]
    for data in (rows, []):
        docs = spark.createDataFrame([(*r, None, 7, "k", 1, 2, "l") for r in data], schema)
        for name, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, docs, "")
            assert out.dtypes == docs.dtypes, name
            got = sorted((r.doc_id or 0, r.text) for r in out.collect())
            if data:
                assert got == {
                    "quality rules": [(1, text), (1, text), (2, text)],
                    "near duplicates": [(0, None), (1, text), (3, rows[-1][1])],
                    "repeated passages": [(0, None), (1, ""), (1, ""), (2, ""), (3, rows[-1][1])],
                    "personal data": [(0, None), (1, text), (1, text), (2, text), (3, "mail [EMAIL] now")],
                }[name]
            else:
                assert got == []


def test_repeated_rows_keep_their_text_once(spark):
    """Made-up rows: copies under one id or none stay once, and other texts under the same id stay."""
    a, b, c = (" ".join(f"{x}{k}" for k in range(60)) for x in "abc")
    rows = [(1, a), (1, a), (1, b), (None, c), (None, c), (None, a), (5, b + " end")]
    docs = spark.createDataFrame([(*r, "en", 0) for r in rows], "doc_id long, text string, lang string, n_chars int")
    kept = corpus_pipeline.cut_repeated_passages(spark, corpus_pipeline.keep_one_of_each(spark, docs, ""), "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, c), (1, a), (1, b)]


def test_whole_run(spark, tables_root):
    pieces = corpus_pipeline.run(spark, str(tables_root / "sf0.001"))
    assert pieces.count() > 50 and pieces.where("length > 4096").count() == 0
