import random

import pytest
from pyspark.sql.functions import expr

from sparkmart.llm.jobs import identify_languages
from sparkmart.llm.language import fit_language_model, with_language
from tests.frames import collect_sorted_tuples
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    edge_case_rows,
    with_clashing_columns,
)

# Synthetic languages. Languages in the same family differ by a single syllable.
SYLLABLES = {
    "da": "en er sk ig og kø",
    "nb": "en er sk ig og kj",
    "sv": "en er sk ig og kä",
    "ru": "по на ть ов ст ый",
    "uk": "по на ть ов ст ії",
    "unlisted": "ka lo mi nu wa zu",
}


def generate_text(language: str, seed: int) -> str:
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3))
        for _ in range(rng.randint(20, 60))
    )


def make_labelled_documents(spark, seeds, languages=SYLLABLES):
    rows = [
        (seed, generate_text(language, seed), language)
        for language in languages
        for seed in seeds
    ]
    return documents(spark, rows, ", lang string")


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_labelled_documents(spark, range(200)), texts_per_language=40
    )


def test_distinguishes_languages_within_a_family(spark, model):
    assert model.among_families.candidates == ["germanic", "slavic", "other"]
    assert [
        len(classifier.machines) for classifier in model.within_family.values()
    ] == [3, 1, 0]
    predictions = with_language(
        make_labelled_documents(spark, range(200, 250)), model
    ).collect()
    assert sum(row.lang_pred == row.lang for row in predictions) >= 0.99 * len(
        predictions
    )
    assert all(0 < row.score <= 1 for row in predictions)


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    mostly_russian = " ".join(
        [generate_text("da", 0), *(generate_text("ru", seed) for seed in range(30))]
    ).encode()
    unbatched_predictions = (
        model.predict([mostly_russian]).to_pylist() + model.predict([b"og"]).to_pylist()
    )
    assert unbatched_predictions[0]["lang_pred"] == "ru"
    assert (
        model.predict([b"ka", mostly_russian, b"og", b"zu"]).to_pylist()[1:3]
        == unbatched_predictions
    )


def test_texts_without_letters_are_undetermined(spark, model):
    result_df = with_language(
        with_clashing_columns(documents(spark, [*edge_case_rows(), (1, "12 + 3 😀")])),
        model,
    )
    assert_passed_through(result_df, ["score"])
    rows = result_df.collect()
    assert len(rows) == len(edge_case_rows()) + 1
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in SYLLABLES
            if has_letter
            else (row.lang_pred, row.score, row.family) == ("und", 0, None)
        )
    assert with_language(documents(spark, []), model).isEmpty()


def test_fit_returns_none_without_usable_labels_and_constant_model_for_single_class(
    spark,
):
    unusable_df = documents(
        spark, [(1, "word", None), (2, None, "da"), (3, "42", "da")], ", lang string"
    )
    assert fit_language_model(unusable_df) is None
    assert (
        collect_sorted_tuples(with_language(unusable_df, None), "lang_pred")
        == [("und",)] * 3
    )
    danish_model = fit_language_model(make_labelled_documents(spark, [1, 1, 1], ["da"]))
    assert collect_sorted_tuples(
        with_language(unusable_df, danish_model), "lang_pred", "score"
    ) == [("da", 1), ("und", 0), ("und", 0)]


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    mislabelled_df = docs_df.withColumn(
        "lang", expr("if(crc32(string(doc_id)) % 3 = 1, 'wrong', lang)")
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    held_out = (
        identify_languages(spark, str(tmp_path))
        .filter("held_out")
        .join(docs_df, "doc_id")
        .collect()
    )
    assert (
        sum(row.lang_pred == row.lang for row in held_out) >= 0.97 * len(held_out) > 200
    )
    assert "wrong" not in {row.lang_pred for row in held_out}
