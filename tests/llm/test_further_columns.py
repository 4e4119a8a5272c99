"""Further columns, named like those that the operators add or use, change no result."""

import pytest
from pyspark.sql import functions as F

from tessera.llm import decontamination, language_id, line_dedup, lm_scoring, quality_rules, repeated_passages, set_join, source_mixing

NAMES = ["row", "n", "words", "n_words", "n_lines", "score", "lang_pred", "token", "spot", "size", "target", "copies", "kept", "items"]
PROSE = " ".join(f"word{k}" for k in range(60))


def leaks(docs):
    items = docs.sparkSession.createDataFrame([(1, "word3 word4"), (2, None)], "item_id bigint, text string")
    return decontamination.contaminated_documents(docs, items)


@pytest.mark.parametrize("operator", [
    leaks, quality_rules.judged_documents, source_mixing.mix_sources, line_dedup.drop_repeated_lines,
    set_join.similar_documents, repeated_passages.repeated_passages,
    lambda docs: language_id.with_language(docs, language_id.train_filter(docs)),
    lambda docs: lm_scoring.scored_texts(docs, docs),
], ids=["leaks", "quality", "mix", "lines", "sets", "passages", "language", "scores"])
def test_same_result_with_clashing_names(spark, operator):
    rows = [(k, text, "en", "a", None) for k, text in enumerate([PROSE, PROSE + " end", None, "", "short text"])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    plain = operator(docs)
    wide = operator(docs.withColumns({c: F.lit("x") for c in NAMES}))
    assert sorted(map(str, wide.select(plain.columns).collect())) == sorted(map(str, plain.collect()))
