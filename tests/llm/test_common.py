"""Tests for the helpers shared by the corpus operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from flatstar.llm.common.boosting import fit_trees
from flatstar.llm.common.frames import SkewSafeLookup, bounded_sample
from flatstar.llm.common.logistic import SparseMatrix, fit_logistic, sigmoid
from flatstar.llm.common.words import (
    BATCH_BYTES,
    WHITE_SPACE,
    map_batches,
    split_words,
    text_slices,
)


@settings(deadline=None, database=None)
@given(st.lists(st.text("aBé😀. \n\t\xa0　"), min_size=1))
def test_words_and_offsets_match_python_split(texts):
    result = split_words(pa.array(["before", *texts])[1:], WHITE_SPACE)
    decoded_words = result.vocabulary.take(result.codes).to_pylist()
    assert decoded_words == [word for text in texts for word in text.lower().split()]
    spans = zip(result.owners, result.starts, result.lengths)
    assert decoded_words == [
        texts[text_index][start : start + length].lower()
        for text_index, start, length in spans
    ]
    assert result.counts.tolist() == [len(text.split()) for text in texts]


def test_text_slices_never_split_a_text():
    slices = [
        chunk.to_pylist()
        for _, chunk in text_slices(pa.array(["ab", None, "c" * 9, "d", "e"]), 4)
    ]
    assert slices == [["ab", "", "c" * 9], ["d"], ["e"]]


def test_map_batches_limits_batch_bytes_for_long_texts(spark):
    texts_df = spark.range(400, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    sizes_df = map_batches(
        texts_df,
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n long",
    )
    assert max(sizes_df.collect()).n < 1.1 * BATCH_BYTES


def test_logistic_regression_recovers_weights_from_soft_labels():
    features = np.random.default_rng(0).normal(size=(500, 4))
    weights = np.array([2.0, -1.0, 0.0, 0.5])
    fitted_weights = fit_logistic(
        SparseMatrix.of(features), sigmoid(features @ weights), ridge=1e-6
    )
    assert np.allclose(fitted_weights, weights, atol=1e-2)


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).uniform(-1, 2, size=(4000, 5))
    labels = (features[:, 0] > 0) ^ (features[:, 3] > 1)
    model = fit_trees(features[:3000], labels[:3000].astype(float))
    assert np.mean((model.log_odds(features[3000:]) > 0) == labels[3000:]) > 0.96


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        set(bounded_sample(spark.range(0, 5000, 1, partitions), "id", 100).collect())
        for partitions in (1, 5)
    )
    assert first == second and len(first) == 100
    assert (
        bounded_sample(spark.range(5000).selectExpr("id % 2 AS id"), "id", 100).count()
        <= 100
    )


def test_non_broadcast_lookup_salts_skewed_key(spark, configure, without_broadcasts):
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    joined_df = SkewSafeLookup(
        spark.range(100).selectExpr("id AS key", "id + 1 AS value"), "key"
    ).onto(skewed_df, "id", "left")
    result = joined_df.selectExpr(
        "spark_partition_id() AS task", "key", "value"
    ).toPandas()
    assert len(result) == 30_000 and (result.value == result.key + 1).sum() == 15_050
    assert result.task.value_counts().max() < 10_000
