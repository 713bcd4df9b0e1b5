import numpy as np
import pytest

from tests.llm.samples import (
    documents,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.sample_tables import make_dataframe
from tillgrid.llm import toxicity
from tillgrid.llm.text_cnn import CnnSettings, TextCnn, encode_words

LABEL_SCHEMA = "doc_id bigint, toxic int"
FAST_CNN_SETTINGS = CnnSettings(table_power=16, steps=150)

# Nonsense words, made up for this test, that stand in for insults.
TOXIC_WORDS = ("grobnik", "snarfle", "wuzzock")


def make_document_text(doc_id: int) -> str:
    toxic_word = TOXIC_WORDS[doc_id % 3] if doc_id % 4 == 0 else ""
    return f"{generate_text(doc_id, 10 + doc_id % 30)} {toxic_word} {generate_text(-doc_id - 5000, 15)}"


def encode_texts(*texts: str) -> list[np.ndarray]:
    return encode_words([text.encode() for text in texts])


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, make_document_text(i), ["en", "de", None][i % 3]) for i in range(900)]
    return documents(
        spark, [*rows, *((*row, "xx") for row in make_edge_case_rows())], "lang"
    )


@pytest.fixture(scope="module")
def labels(spark):
    valid_labels = [(i, int(i % 4 == 0)) for i in range(600)]
    return make_dataframe(
        spark,
        LABEL_SCHEMA,
        [*valid_labels, *valid_labels[:5], (700, None), (None, 1), (123_456, 1)],
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return toxicity.train_classifier(docs, labels, settings=FAST_CNN_SETTINGS)


def test_classifies_held_out_and_edge_case_texts(docs, labels, model):
    report = toxicity.toxicity_report(docs, labels, model).collect()
    assert len(report) == docs.count() and all(0 <= row.score <= 1 for row in report)
    assert {row.doc_id for row in report if row.flagged} == set(range(0, 900, 4))


def test_detects_toxic_word_at_end_of_long_text(model):
    clean, toxic = encode_texts(
        generate_text(1, 40_000),
        f"{generate_text(1, 40_000)} {TOXIC_WORDS[0].upper()}!",
    )
    assert model.score(clean) < 0.7 < model.score(toxic)


def test_training_is_independent_of_partitioning(docs, labels, model):
    retrained_model = toxicity.train_classifier(
        docs.repartition(5), labels, settings=FAST_CNN_SETTINGS
    )
    assert retrained_model.score(*encode_texts(make_document_text(801))) == model.score(
        *encode_texts(make_document_text(801))
    )


def test_training_sample_respects_per_class_limits(docs, labels, monkeypatch):
    monkeypatch.setattr(
        TextCnn, "fit", lambda self, texts, labels: np.bincount(labels).tolist()
    )
    assert toxicity.train_classifier(docs, labels, texts_per_class=20) == [20, 20]
    assert max(toxicity.train_classifier(docs, labels, bytes_per_class=1000)) <= 5


def test_wide_filters_learn_word_order():
    def make_sample(i):
        bigram = "red fox" if i % 2 else "fox red"
        return encode_texts(
            f"{generate_text(i, 6)} {bigram} {generate_text(i + 9000, 6)}"
        )[0]

    settings = CnnSettings(table_power=16, steps=400, embedding_rate=0.1)
    network = TextCnn(settings).fit(
        [make_sample(i) for i in range(2000)], np.arange(2000) % 2
    )
    assert (
        np.mean(
            [(network.score(make_sample(i)) > 0.5) == i % 2 for i in range(2000, 2200)]
        )
        > 0.95
    )


def test_tunes_threshold_per_language(spark):
    scores_by_lang = {
        "low": (0.105, 0.305),
        None: (0.855, 0.955),
        "plain": (0.1, 0.9),
        "few": (0.1, 0.2),
    }
    rows = [
        (lang, class_scores[i % 2], i % 2)
        for lang, class_scores in scores_by_lang.items()
        for i in range(4 if lang == "few" else 20)
    ]
    schema = "doc_id bigint, lang string, score double, toxic int"
    scored_df = make_dataframe(spark, schema, [(i, *row) for i, row in enumerate(rows)])
    thresholds = toxicity.tune_language_thresholds(scored_df.drop("toxic"), scored_df)
    assert dict(thresholds.collect()) == {"low": 0.3, None: 0.86, "plain": 0.7}


def test_empty_labels_flag_nothing_and_empty_input_returns_no_rows(spark, labels):
    single_doc_df = documents(spark, [(1, TOXIC_WORDS[0], "en")], "lang")
    report = toxicity.toxicity_report(
        single_doc_df, make_dataframe(spark, LABEL_SCHEMA, [])
    )
    assert normalize_rows(report.select("threshold", "flagged")) == [(0.7, False)]
    assert toxicity.toxicity_report(documents(spark, [], "lang"), labels).count() == 0
