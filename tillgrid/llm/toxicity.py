"""Toxicity scores from a convolutional classifier, with a decision threshold for each language.

The network (see ``text_cnn``) is trained on a bounded sample of labelled texts. Every text is
scored in full without a shuffle, and the thresholds are tuned on the scores of all labelled rows.

``labels`` has ``doc_id`` and ``toxic``, which is 0 or 1. Rows in which either is null are ignored,
and an id with conflicting labels is treated as toxic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillgrid.llm import corpus
from tillgrid.llm.tasks import Columns, map_texts
from tillgrid.llm.text_cnn import CnnSettings, TextCnn, encode_words
from tillgrid.operators.joins import join_lookup
from tillgrid.workspace import checkpoint, materialize

DEFAULT_THRESHOLD = 0.7
TEXTS_PER_CLASS = 4000
BYTES_PER_CLASS = 16 << 20

_SCORE_STEPS = 100


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_class: int = TEXTS_PER_CLASS,
    bytes_per_class: int = BYTES_PER_CLASS,
    settings: CnnSettings = CnnSettings(),
) -> TextCnn:
    """Train on at most ``texts_per_class`` full texts and ``bytes_per_class`` bytes per class.

    Texts are deduplicated and sampled by hash, so duplicates count once and the sample is
    deterministic. If either class has no examples, the resulting model flags nothing as toxic.
    """
    text_hash = corpus.doc_key()["text_hash"].alias("text_hash")
    sizes = docs.select(
        corpus.doc_id(), text_hash, F.octet_length(corpus.text()).alias("bytes")
    )
    labelled = sizes.join(_aggregate_labels(labels), "doc_id").groupBy(
        "text_hash", "bytes"
    )
    labelled = checkpoint(labelled.agg(F.max("toxic").alias("toxic")))

    label_by_hash: dict[int, int] = {}
    for label in (0, 1):
        candidates = (
            labelled.filter(F.col("toxic") == label)
            .orderBy("text_hash")
            .limit(texts_per_class)
        )
        remaining_bytes = bytes_per_class
        for row in candidates.collect():
            if row.bytes <= remaining_bytes:
                label_by_hash[row.text_hash], remaining_bytes = (
                    label,
                    remaining_bytes - row.bytes,
                )

    sample_hashes = docs.sparkSession.createDataFrame(
        pa.table({"text_hash": pa.array(label_by_hash, pa.int64())})
    )
    sample = docs.select(text_hash, corpus.text_bytes()).join(
        F.broadcast(sample_hashes), "text_hash"
    )
    sample = sample.distinct().toArrow().sort_by("text_hash")
    texts = [encode_words([text.as_py()])[0] for text in sample["text"]]
    targets = np.array([label_by_hash[key] for key in sample["text_hash"].to_pylist()])
    return TextCnn(settings).fit(texts, targets)


def score_texts(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Return each row's ``doc_id``, ``lang`` and a ``score`` in [0, 1] based only on its text."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
        scores = [
            broadcast_model.value.score(codes)
            for codes in encode_words(chunk["text"].to_pylist())
        ]
        yield chunk["doc_id"], chunk["lang"], scores

    texts = docs.select(
        corpus.doc_id(), F.col("lang").cast("string"), corpus.text_bytes()
    )
    return map_texts(texts, score_chunk, "doc_id bigint, lang string, score double")


def tune_language_thresholds(
    scores: DataFrame, labels: DataFrame, min_examples: int = 10
) -> DataFrame:
    """Find the ``threshold`` per ``lang`` that maximizes F1 on its labelled rows, in steps of 0.01.

    Ties go to the threshold closest to the default. Languages with fewer than ``min_examples`` rows
    of either class are omitted. Null is treated as a separate language.
    """
    score_bin = F.floor(F.col("score") * _SCORE_STEPS).alias("step")
    histogram = (
        scores.join(_aggregate_labels(labels), "doc_id")
        .groupBy("lang", score_bin, "toxic")
        .count()
    )
    candidates = histogram.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(_SCORE_STEPS - 1)))
    )
    toxic = F.col("toxic")
    flagged = (F.col("step") >= F.col("cut")).cast("int")
    confusion_counts = candidates.groupBy(
        "lang", (F.col("cut") / _SCORE_STEPS).alias("threshold")
    ).agg(
        F.sum(toxic * F.col("count")).alias("toxic"),
        F.sum((1 - toxic) * F.col("count")).alias("clean"),
        F.sum(flagged * F.col("count")).alias("flagged"),
        F.sum(toxic * flagged * F.col("count")).alias("caught"),
    )
    f1 = 2 * F.col("caught") / (F.col("toxic") + F.col("flagged"))
    sort_keys = (f1.desc(), F.abs(F.col("threshold") - DEFAULT_THRESHOLD), "threshold")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*sort_keys))
    eligible = confusion_counts.filter(
        F.least("toxic", "clean") >= max(min_examples, 1)
    )
    return (
        eligible.withColumn("place", rank)
        .filter("place = 1")
        .select("lang", "threshold")
    )


def toxicity_report(
    docs: DataFrame, labels: DataFrame, model: TextCnn | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``score``, language ``threshold`` and ``flagged``.

    ``docs`` must include ``lang``. If ``model`` is omitted, one is trained on ``labels``. Languages
    without a tuned threshold use the default.

    Null and empty texts get the baseline score of a text with no toxicity signal. Identical texts
    get identical scores regardless of id. Other columns are ignored, and empty input produces empty
    output.
    """
    scores = materialize(
        score_texts(docs, model or train_classifier(docs, labels)), "scores"
    )
    join_key = F.struct("lang").alias("language")
    thresholds = checkpoint(
        tune_language_thresholds(scores, labels).select(join_key, "threshold")
    )
    joined = join_lookup(
        scores.select("*", join_key), thresholds, ["language"], row_id=["doc_id"]
    )
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    flagged = (F.col("score") >= threshold).alias("flagged")
    return joined.select(*scores.columns, threshold.alias("threshold"), flagged)


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select(corpus.doc_id(), F.col("toxic").cast("int")).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
