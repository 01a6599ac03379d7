"""Toxicity scoring and filtering with a subword classifier trained on labelled documents."""

from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taplake.llm.batches import (
    Batches,
    filter_texts,
    map_batches,
    to_strings,
    rebatch_by_text_size,
)
from taplake.llm.corpus import (
    field_ddl,
    select_id_and_text,
    materialize_and_clean_shuffles,
)
from taplake.llm.subword_model import SubwordModel, TrainingConfig, train


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 5_000,
    bytes_per_class: int = 10_000_000,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> SubwordModel:
    """Train a model on a sample of the documents labelled 0 or 1 in ``labels``, joined by id.

    Training runs on the driver, so the sample is capped at ``examples_per_class`` ids and ``bytes_per_class`` of
    untruncated text per label. Ids that would use more than a tenth of that byte budget are skipped. Ids are sampled
    by hash, so the same inputs always produce the same model.

    Null ids and other label values are ignored, rows are deduplicated, and an id with several labels gets the maximum.
    If there are no toxic examples, the model classifies nothing as toxic.
    """
    labelled = (
        labels.select(
            F.col(id_column).alias("doc_id"),
            F.col(label_column).try_cast("int").alias("label"),
        )
        .filter("doc_id is not null and label in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn("turn", F.xxhash64("doc_id"))
    )
    clean, toxic = (
        labelled.filter(F.col("label") == label)
        .orderBy("turn")
        .limit(examples_per_class)
        for label in (0, 1)
    )
    examples = select_id_and_text(docs, id_column, text_column).join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )
    examples = materialize_and_clean_shuffles(examples.distinct(), "examples")

    remaining_bytes = [bytes_per_class] * 2
    selected_keys = []
    for key, label, size in sorted(
        examples.groupBy("turn", "label")
        .agg(F.sum(F.octet_length("text") + 1))
        .collect()
    ):
        if size <= min(remaining_bytes[label], bytes_per_class / 10):
            remaining_bytes[label] -= size
            selected_keys.append(key)
    keys_df = docs.sparkSession.createDataFrame(
        pa.table({"turn": pa.array(selected_keys, pa.int64())})
    )
    sample = (
        examples.join(F.broadcast(keys_df), "turn")
        .toArrow()
        .sort_by([("turn", "ascending"), ("text", "ascending")])
    )
    return train(to_strings(sample["text"]), sample["label"].to_numpy(), config)


def score_toxicity(
    docs: DataFrame,
    model: SubwordModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the full text is toxic, for each input row.

    Null text is treated as empty, and a text with no words gets the model's prior. Identical texts get identical
    scores. Ids may be null or duplicated, other columns are ignored, and an empty input produces an empty result.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    bc_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_batches(
        texts, partial(_score_batches, bc_model), f"{field_ddl(texts)}, score double"
    )


def drop_toxic(
    docs: DataFrame,
    model: SubwordModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows that ``score_toxicity`` scores below ``threshold``. Preserves all columns and does not shuffle."""
    bc_model = docs.sparkSession.sparkContext.broadcast(model)
    return filter_texts(
        docs, text_column, lambda texts: bc_model.value.probabilities(texts) < threshold
    )


def _score_batches(model: Broadcast, batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": model.value.probabilities(to_strings(batch["text"])),
            }
        )
