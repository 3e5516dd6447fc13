import math
import random

import pytest
from pyspark.sql.functions import col, lit

from fitwright.llm.cross_entropy import NgramSettings, cross_entropy_difference
from fitwright.sources.tables import small_table
from tests.helpers import rows
from tests.llm.plain import EDGE_CASE_TEXTS, documents, generate_words, reference_losses


@pytest.mark.parametrize(
    "settings",
    [
        NgramSettings(1),
        NgramSettings(),
        NgramSettings(3, 1, prior=2.0),
        NgramSettings(3, 20, prior=2.0),
    ],
)
def test_losses_match_reference_implementation(spark, as_if_large, settings):
    rng = random.Random(9)
    texts = [
        " ".join(generate_words(rng, rng.randrange(80), rng.choice([4, 30, 900])))
        for _ in range(60)
    ]
    texts += [*EDGE_CASE_TEXTS, texts[0].upper(), "w1 w2 " * 20_000]
    actual = rows(
        cross_entropy_difference(
            documents(spark, texts), col("doc_id") % 3 == 0, settings
        )
    )
    assert actual == [
        pytest.approx(row)
        for row in reference_losses(texts, lambda n: n % 3 == 0, settings)
    ]


def test_vocabulary_retains_millions_of_words_occurring_twice(spark):
    num_docs = 4400
    doc_length = 1000
    settings = NgramSettings(order=3)
    words_expr = (
        f"transform(sequence(1, {doc_length}), n -> hex(id div 2 * {doc_length} + n))"
    )
    docs = spark.range(num_docs).selectExpr(
        "id AS doc_id", f"array_join({words_expr}, ' ') AS text"
    )

    def token_loss(token_count, context_count):
        p = token_count / (
            num_docs * (doc_length + 1) - 1 + num_docs // 2 * doc_length + 2
        )
        for _ in range(settings.order - 1):
            p = (1 + settings.prior * p) / (context_count - 1 + settings.prior)
        return -math.log2(p)

    loss = (
        token_loss(2, num_docs)
        + (doc_length - 1) * token_loss(2, 2)
        + token_loss(num_docs, 2)
    ) / (doc_length + 1)
    actual = rows(cross_entropy_difference(docs, lit(True), settings))
    assert actual == [
        pytest.approx((n, doc_length + 1, loss, loss, 0), rel=1e-10)
        for n in range(num_docs)
    ]


def test_non_target_documents_with_target_word_order_score_lowest(spark):
    texts = ["a b c " * (20 + n) for n in range(30)] + [
        "c b a " * (20 + n) for n in range(30)
    ]
    scores = [
        row[-1]
        for row in rows(
            cross_entropy_difference(documents(spark, texts), col("doc_id") < 20)
        )
    ]
    assert max(scores[20:30]) < 0 < min(scores[30:])


def test_handles_nulls_duplicates_conflicting_columns_and_empty_target(spark):
    records = [
        (None, "a b", None, 1),
        (1, "a b", None, 2),
        (1, "a b", None, 2),
        (2, None, False, None),
    ]
    docs = small_table(
        spark, records, "doc_id bigint, text string, target boolean, score int"
    )
    actual = rows(cross_entropy_difference(docs, col("target")))
    assert [row[:3] for row in actual] == [
        (None, 3, 2.0),
        (1, 3, 2.0),
        (1, 3, 2.0),
        (2, 0, None),
    ]
    assert actual[0][1:] == actual[1][1:] == actual[2][1:]
    assert cross_entropy_difference(docs.limit(0), col("target")).collect() == []
