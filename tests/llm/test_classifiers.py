"""Language and toxicity on labels that were held out from learning."""

import pytest
from pyspark.sql import functions as F

from starforge.llm.language_id import SuffixAutomaton, identify, keep_identified, language_query, learn_references
from starforge.llm.toxicity import IDENTITY_TERMS, SWAPS, fit, score_toxicity, toxicity_query


def test_automaton_knows_exactly_the_substrings():
    automaton = SuffixAutomaton("abcabd")
    assert [automaton.phrases(w) for w in ("abd", "cab", "abab", "zz", "azb", "")] == [1, 1, 2, 2, 3, 0]
    assert automaton.phrases("abcabdabca") == 2


def test_language_of_held_out_documents(spark, data_root):
    found = language_query(spark, f"{data_root}/sf0.01").alias("f")
    known = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang IS NOT NULL AND n_chars > 40").alias("d")
    right = found.where("held_out").join(known, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97


def test_documents_without_letters_go(spark):
    references = (("a", " the and of "), ("b", " der und das "))
    docs = spark.createDataFrame([(1, "und", "x"), (2, None, "x"), (3, "12 !?", "x"), (4, "", "x")], "doc_id long, text string, score string")
    assert [r.doc_id for r in keep_identified(docs, references).collect()] == [1]
    assert identify("das", references)[0] == "b" and identify(None, references) == ("und", 0.0)
    assert keep_identified(docs, ()).count() == 4
    # Signs that only look like letters do not give a text a language.
    assert identify("½ ²", references) == ("und", 0.0) and identify("½ das", references)[0] == "b"


def test_references_are_whole_texts(spark):
    rows = [(i, "a", f"text {chr(97 + i)} {'word ' * 3000}end") for i in range(9)] + [(20, "a", "short"), (21, "b", None), (22, None, "none")]
    references = dict(learn_references(spark.createDataFrame(rows, "doc_id long, lang string, text string"), sample=3))
    assert list(references) == ["a"] and references["a"].count(" end ") >= 2 and references["a"].count("word") == 3000 * references["a"].count(" end ")


def test_toxicity_of_held_out_documents(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("toxic IS NOT NULL")
    rows = toxicity_query(spark, f"{data_root}/sf0.1").where("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([r.predicted for r in rows if r.toxic == t] for t in (1, 0))
    assert sum(toxic) > 0.85 * len(toxic)
    assert sum(clean) < 0.03 * len(clean)


def test_group_names_do_not_change_the_score(spark):
    # Made up for the test: the toxic sentences mention one group far more often.
    texts = [f"{g} people are {w} number {i}" for i in range(40) for g, w in (("muslim", "idiots"), ("christian", "neighbours"))]
    model = fit(texts, [1, 0] * 40)
    assert abs(model.score("muslim people live here") - model.score("christian people live here")) < 0.05
    assert model.score("they are idiots") > 0.5 > model.score("they are neighbours")
    docs = spark.createDataFrame([(1, None), (2, ""), (2, "")], "doc_id long, text string")
    assert len({r.score for r in score_toxicity(docs, model).collect()}) == 1
    assert 0 <= fit([], []).score("text") <= 1


@pytest.mark.parametrize(("one", "other"), [("muslime", "christen"), ("musulmans", "chrétiens"), ("musulmanes", "cristianos")])
def test_group_names_of_other_languages_do_not_change_the_score(one, other):
    # Made up for the test: the toxic texts mention one group far more often.
    texts = [f"{g} {w} {i}" for i in range(40) for g, w in ((one, "idiot"), (other, "normal"))]
    model = fit(texts, [1, 0] * 40)
    assert abs(model.score(f"{one} 7") - model.score(f"{other} 7")) < 0.05


def test_every_group_name_has_one_swap():
    assert len(SWAPS) == sum(map(len, IDENTITY_TERMS))
