"""Texts without words, quotations and characters that only look like letters."""

import pyarrow as pa

from hourglass.llm import language, toxicity


def test_toxic_text_without_words_alone_in_its_partition(spark):
    # Made-up examples; "grumblefoo" stands for an abusive word.
    rows = [(f"w{i} grumblefoo x{i}", 1) for i in range(40)] + [(f"w{i} plain x{i}", 0) for i in range(40)]
    schema = "text string, toxic int"
    examples = spark.createDataFrame(rows, schema).union(spark.createDataFrame([("", 1)], schema).coalesce(1))
    model = toxicity.fit_toxicity(examples.union(spark.createDataFrame([(None, 1)], schema).coalesce(1)))
    assert "grumblefoo" in " ".join(model.terms)


def test_quotations():
    automaton = toxicity.LexiconAutomaton(["idiot"])
    quoted = ['"you idiot" she said', "“you idiot” she said", "so «you idiot»", '"hi"\nthen "you idiot"']
    plain = ['"hi" you idiot', "“hi” you idiot", 'one "\nyou idiot', "idiot"]
    features = toxicity.hit_features(automaton, pa.array(quoted + plain))
    assert features[:, 2].tolist() == [1] * 4 + [0] * 4
    assert features[:, 0].tolist() == [0] * 4 + [1] * 4


def test_letters():
    assert [language.has_letter(t) for t in (None, "", "½ ² Ⅷ ① 12_!", "1 é", "я")] == [False, False, False, True, True]
