"""Test language identification: accuracy on held-out texts and rejection of unknown languages."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import EDGE_CASE_ROWS, to_row_counter, documents, generate_text
from txnsieve.llm.language import UNDETERMINED, drop_unidentified, fit_language_model
from txnsieve.llm.queries import predicted_languages
from txnsieve.llm.sampling import sample_per_label
from txnsieve.llm.tables import read_corpus

# Synthetic languages. The second uses two scripts, so a single centroid cannot represent it.
SYLLABLES = {
    "plain": "ba de fi go ku la me ni po ru sa te vi wo zu".split(),
    "latin": "sch ach ung ert ick orf alm ins".split(),
    "cyrillic": "жи ша бу до фе ля ты щу".split(),
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (
            "aa" if script == "plain" else "bb",
            generate_text((script, i), 3 + 2 * i, syllables),
        )
        for script, syllables in SYLLABLES.items()
        for i in range(60)
    ]
    return spark.createDataFrame(
        [*rows, (None, "no label"), ("cc", None), ("dd", "123")],
        "lang string, text string",
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_identifies_held_out_documents_without_label_leakage(
    spark, larger_dir, tmp_path
):
    docs = read_corpus(spark, larger_dir)
    true_labels = dict(docs.select("doc_id", "lang").collect())
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    mislabelled_df = docs.withColumn(
        "lang", when(col("doc_id").isin(held_out_ids), "xx").otherwise(col("lang"))
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))

    rows = predicted_languages(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in rows if row.held_out) == sorted(held_out_ids)
    assert {row.lang_pred for row in rows} == set(true_labels.values())
    assert all(0 < row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
    assert np.mean([row.rejected for row in rows]) < 0.01


def test_rejects_unknown_languages_and_accepts_short_known_texts(spark, model):
    known_texts = [
        generate_text(("new", count), count, syllables)
        for syllables in SYLLABLES.values()
        for count in (2, 10, 500)
    ]
    noise = generate_text("noise", 200, "qx jy hh yq xj cq".split())
    unknown_texts = ["ελληνικό κείμενο", "汉字文本" * 20, noise, "z" * 500]
    docs = documents(
        spark, enumerate([*known_texts, known_texts[1].upper(), *unknown_texts])
    )
    predictions = [row[0] for row in docs.select(model.identify("text")).collect()]
    assert [row.lang for row in predictions[:10]] == ["aa"] * 3 + ["bb"] * 6 + ["aa"]
    assert [row.rejected for row in predictions] == [False] * 10 + [True] * 4
    assert min(predictions[5].score, predictions[8].score) > 0.95


def test_identifies_and_filters_edge_case_rows(spark, model):
    assert model.languages == ["aa", "bb"]
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    predictions = docs.select("doc_id", model.identify("text")).collect()
    assert {
        doc_id
        for doc_id, result in predictions
        if tuple(result) == (UNDETERMINED, 0, True)
    } == {1, 2, 3, 4}
    identified_df = drop_unidentified(docs, model)
    assert identified_df.columns == docs.columns
    prose_ids = [7, 7, 8, 8, None, 9, -(2**62)]
    # A single short word of known letters is too little evidence to reject by default; a stricter threshold rejects it.
    assert Counter(row.doc_id for row in identified_df.collect()) == Counter(
        [5, *prose_ids]
    )
    assert Counter(
        row.doc_id for row in drop_unidentified(docs, model, 0.5).collect()
    ) == Counter(prose_ids)
    assert drop_unidentified(documents(spark, []), model).collect() == []


def test_fits_on_empty_or_single_document_training_set(spark, labelled):
    docs = documents(spark, [(1, "bade figo")])
    empty_model = fit_language_model(labelled.limit(0))
    assert tuple(docs.select(empty_model.identify("text")).first()[0]) == (
        UNDETERMINED,
        0,
        True,
    )
    single_doc_model = fit_language_model(docs.withColumn("lang", lit("aa")))
    assert tuple(docs.select(single_doc_model.identify("text")).first()[0]) == (
        "aa",
        pytest.approx(1),
        False,
    )


def test_training_sample_is_bounded_and_deterministic(spark, labelled):
    df = labelled.withColumnRenamed("lang", "label")
    sample = to_row_counter(sample_per_label(df, 20))
    assert Counter(label for label, _ in sample) == {"aa": 20, "bb": 20, "dd": 1}
    assert to_row_counter(sample_per_label(df.repartition(5), 20)) == sample
    with pytest.raises(ValueError, match="labels"):
        sample_per_label(spark.range(1000).selectExpr("id AS label", "'a' AS text"), 20)
