from storeline.llm.language import identify_languages
from tests.llm.texts import odd_texts

# Short texts made up for the test.
ENGLISH = "the weather in the north was cold and the people of the town stayed at home with their children"
GERMAN = "das wetter im norden war kalt und die leute der stadt blieben mit ihren kindern zu hause"


def test_languages_of_new_and_mixed_texts(spark):
    learned = spark.createDataFrame([(ENGLISH, "en"), (GERMAN, "de"), ("x", None), (None, "fr")], "text string, lang string")
    texts = ["The children of the town", "die kinder der stadt", f"{ENGLISH} {GERMAN} {ENGLISH} {GERMAN}"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts + odd_texts())], "doc_id int, text string, Score int")
    rows = identify_languages(docs, learned).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[:2]] == ["en", "de"]
    assert {s.lang for s in rows[2].lang_shares} == {"en", "de"} and 0.3 < rows[2].score < 0.7
    assert [r.lang_pred == "und" for r in rows[3:]] == [not any(map(str.isalpha, t or "")) for t in odd_texts()]
    assert all(0 <= r.score <= 1 for r in rows)


def test_nothing_learned(spark):
    docs = spark.createDataFrame([("some text",)], "text string")
    nothing = spark.createDataFrame([], "text string, lang string")
    assert identify_languages(docs, nothing).first().lang_pred == "und"
    assert identify_languages(docs.limit(0), docs.selectExpr("text", "'en' as lang")).count() == 0
