from ledgerlift.llm.language_id import fit_language_model, identify_languages
from tests.llm.corpus import SCHEMA, documents


def test_unseen_texts(spark, docs):
    model = fit_language_model(docs.select("text", "lang"))
    assert model.languages == ["aa", "bb", "cc"]
    unseen = spark.createDataFrame(documents(seed=9), SCHEMA)
    for row in identify_languages(unseen, model).select("document.*", "lang_pred", "score").collect():
        if not any(c.isalpha() for c in row.text or ""):
            assert (row.lang_pred, row.score) == ("und", 0.0)
        elif row.lang and row.n_chars > 20:
            assert row.lang_pred == row.lang
        assert 0 <= row.score <= 1


def test_clashing_names_and_no_rows(docs, no_docs):
    model = fit_language_model(docs.select("text", "lang"))
    clashing = docs.withColumnRenamed("source", "score").withColumnRenamed("lang", "lang_pred")
    assert identify_languages(clashing, model).select("document.*").columns == clashing.columns
    assert identify_languages(no_docs, model).count() == 0
    untaught = identify_languages(docs, fit_language_model(no_docs.select("text", "lang")))
    assert {tuple(r) for r in untaught.select("lang_pred", "score").collect()} == {("und", 0.0)}
