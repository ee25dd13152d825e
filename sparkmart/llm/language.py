"""Hierarchical language identification: predict the language family, then the language within that family.

Both stages use one-vs-one voting among linear support vector machines (SVMs). Related languages share most of their
n-grams, so a classifier trained on just two of them can focus its weights on the features that differ.
The features are hashed byte n-grams (n = 2 to 4) of the full lowercased text.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, broadcast, col, expr, when

from sparkmart.llm.rows import (
    MAX_CHUNK_BYTES,
    apply_text_udf,
    restored,
    alias_passthrough_columns,
    text_column,
    uniform_hash,
)
from sparkmart.scratch import materialize_to_parquet
from sparkmart.sources.tables import literal_table

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Unlisted labels fall into the "other" family.
FAMILIES = {
    "germanic": "af da de en is nb nl nn no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "cy ga gd",
    "indo-iranian": "bn fa gu hi mr ne pa ur",
    "uralic": "et fi hu",
    "turkic": "az kk tr uz",
    "semitic": "am ar he mt",
    "austronesian": "id jv ms tl",
    "dravidian": "kn ml ta te",
}

MAX_LANGUAGES = 500

# Every task receives all classifiers, which take 64 MB at this limit.
MAX_CLASSIFIERS = 4000

_FEATURE_BITS = 12
_NUM_FEATURES = 2**_FEATURE_BITS
_NGRAM_MASKS = np.array([[0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_NON_LETTERS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)

_SVM_C = 10.0
_MAX_EPOCHS = 50
_TOLERANCE = 0.05

# A text exactly on the SVM margin gets a confidence of 0.98.
_CONFIDENCE_SLOPE = 4.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM per pair of ``candidates``, in ``combinations`` order. A positive margin favours the first."""

    candidates: list[str]
    machines: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's top-voted class and its confidence. Ties go to the largest minimum margin."""
        n_classes = len(self.candidates)
        first, second = np.triu_indices(n_classes, 1)
        margins = np.full((len(features), n_classes, n_classes), np.inf)
        margins[:, first, second] = features @ self.machines.T
        margins[:, second, first] = -margins[:, first, second]
        confidence = (1 + np.tanh(_CONFIDENCE_SLOPE / 2 * margins.min(axis=2))) / 2
        predicted = np.argmax((margins > 0).sum(axis=2) + confidence / 2, axis=1)
        return (
            np.array(self.candidates, object)[predicted],
            confidence[np.arange(len(features)), predicted],
        )


@dataclass(frozen=True)
class LanguageModel:
    among_families: OneVsOneClassifier
    within_family: dict[str, OneVsOneClassifier]

    def predict(self, texts: list[bytes]) -> pa.StructArray:
        features = _extract_features(texts)
        families, scores = self.among_families.decide(features)
        languages = np.empty(len(texts), object)
        for family in set(families):
            in_family = families == family
            languages[in_family], confidence = self.within_family[family].decide(
                features[in_family]
            )
            scores[in_family] *= confidence
        return pa.StructArray.from_arrays(
            [languages, scores.round(6), families], ["lang_pred", "score", "family"]
        )


def fit_language_model(
    train_df: DataFrame,
    families: Mapping[str, str] = FAMILIES,
    texts_per_language: int = 1000,
) -> LanguageModel | None:
    """Train on ``text`` and ``lang``, hash-sampling at most ``texts_per_language`` distinct texts per language.

    Each pairwise SVM is trained independently on the executors. Rows with no label or no letters are ignored.
    Returns None if no rows remain.
    """
    spark = train_df.sparkSession
    sample = materialize_to_parquet(
        _sample_per_language(train_df, texts_per_language), "language-sample"
    )
    family_by_language = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    family_members: dict[str, list[str]] = {}
    for (language,) in sorted(sample.select("lang").distinct().collect()):
        family_members.setdefault(family_by_language.get(language, "other"), []).append(
            language
        )
    if not family_members:
        return None

    # The classes of each one-vs-one ensemble. A class is a list of languages that split its sample quota evenly.
    ensembles = [
        list(family_members.values()),
        *([[language] for language in family] for family in family_members.values()),
    ]
    if sum(math.comb(len(classes), 2) for classes in ensembles) > MAX_CLASSIFIERS:
        raise ValueError(
            f"over {MAX_CLASSIFIERS} pairs would need a machine; sort the labels into smaller families"
        )
    assignments = [
        (
            language,
            ensemble_id,
            svm_id,
            label,
            math.ceil(texts_per_language / len(class_languages)),
        )
        for ensemble_id, classes in enumerate(ensembles)
        for svm_id, pair in enumerate(combinations(classes, 2))
        for label, class_languages in zip((1, -1), pair, strict=True)
        for language in class_languages
    ]
    assignments = literal_table(
        spark, assignments, "lang string, vote int, machine int, side int, quota int"
    )
    examples = sample.join(broadcast(assignments), "lang").filter("rank <= quota")
    weights_df = examples.groupBy("vote", "machine").applyInArrow(
        _train_svm, "vote int, machine int, weights binary"
    )
    weight_rows = sorted(weights_df.collect())

    def build_classifier(ensemble_id: int, classes: list[str]) -> OneVsOneClassifier:
        weight_bytes = b"".join(
            row.weights for row in weight_rows if row.vote == ensemble_id
        )
        return OneVsOneClassifier(
            classes,
            np.frombuffer(weight_bytes, np.float32).reshape(-1, _NUM_FEATURES + 1),
        )

    within_family = {
        family: build_classifier(i, languages)
        for i, (family, languages) in enumerate(family_members.items(), 1)
    }
    return LanguageModel(build_classifier(0, list(family_members)), within_family)


def with_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``family`` columns, predicted from the full text alone.

    Texts that are null or contain no letters get ``und``, score 0 and a null family, as do all texts if ``model`` is
    None. Predictions are deterministic, and exact ties go to the first class. Other columns pass through unless an
    output column has the same name. Empty input returns no rows.
    """
    text = text_column()
    fallback = expr(
        f"named_struct('lang_pred', '{UNDETERMINED}', 'score', 0d, 'family', string(null))"
    )
    prediction = (
        apply_text_udf(
            model.predict, "lang_pred string, score double, family string", text
        )
        if model
        else fallback
    )
    df = alias_passthrough_columns(
        docs, found=when(_has_letter(text), prediction).otherwise(fallback)
    )
    return restored(
        df,
        docs,
        **{name: col("found")[name] for name in ("lang_pred", "score", "family")},
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_per_language(train_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample each language's lowest-hash texts, prefiltering on a count-based threshold to keep the shuffle small."""
    valid_df = train_df.select(col("lang").cast("string"), text_column()).toDF(
        "lang", "text"
    )
    valid_df = valid_df.filter(col("lang").isNotNull() & _has_letter(col("text")))
    hashed_df = valid_df.withColumn("draw", uniform_hash("lang", "text"))
    counts = (
        hashed_df.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"the column lang holds more than {MAX_LANGUAGES} labels")
    fractions = [(language, 2 * sample_size / count) for language, count in counts]
    thresholds = broadcast(
        literal_table(train_df.sparkSession, fractions, "lang string, cut_off double")
    )
    return (
        hashed_df.join(thresholds, "lang")
        .filter("draw <= cut_off")
        .distinct()
        .withColumn(
            "rank", expr("row_number() over (partition by lang order by draw, text)")
        )
        .filter(col("rank") <= sample_size)
        .select(
            "lang",
            "rank",
            apply_text_udf(_serialize_features, "binary", col("text")).alias(
                "features"
            ),
        )
    )


def _extract_features(texts: list[bytes]) -> np.ndarray:
    """Return the square roots of each text's relative n-gram frequencies (a unit vector), plus a constant bias term."""
    counts = np.stack([_count_byte_ngrams(text) for text in texts])
    return np.hstack(
        [
            np.sqrt(counts / counts.sum(axis=1, keepdims=True)),
            np.full((len(texts), 1), 0.1),
        ]
    )


def _count_byte_ngrams(text: bytes) -> np.ndarray:
    padded = b" %b   " % text.decode(errors="replace").lower().encode().translate(
        _NON_LETTERS_TO_SPACES
    )
    four_grams = np.ndarray(len(padded) - 3, "<u4", padded, strides=1)
    chunks = (
        four_grams[start : start + MAX_CHUNK_BYTES].copy()
        for start in range(0, len(four_grams), MAX_CHUNK_BYTES)
    )
    hashes = (
        (chunk & _NGRAM_MASKS) * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS
        for chunk in chunks
    )
    return sum(
        np.bincount(chunk_hashes.ravel(), minlength=_NUM_FEATURES)
        for chunk_hashes in hashes
    )


def _serialize_features(texts: list[bytes]) -> pa.Array:
    return pa.array(
        [row.tobytes() for row in _extract_features(texts).astype(np.float16)]
    )


def _train_svm(examples: pa.Table) -> pa.Table:
    """Minimize the hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    features = [
        np.frombuffer(row.as_buffer(), np.float16) for row in examples["features"]
    ]
    metadata = examples.select(["side", "lang", "rank"]).to_pylist()
    order = sorted(
        range(len(metadata)), key=lambda i: (metadata[i]["rank"], metadata[i]["lang"])
    )
    weights = np.zeros(_NUM_FEATURES + 1, np.float32)
    duals = np.zeros(len(metadata))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(order):
            signed_x = features[i].astype(np.float32) * metadata[i]["side"]
            step = min(
                max(float((1 - signed_x @ weights) / (signed_x @ signed_x)), -duals[i]),
                _SVM_C - duals[i],
            )
            if step:
                duals[i] += step
                weights += np.float32(step) * signed_x
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return examples.select(["vote", "machine"])[:1].append_column(
        "weights", pa.array([weights.tobytes()])
    )
