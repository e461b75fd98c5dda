import math

import pytest
from pyspark.sql import functions as F

from tessera.operators.encoder import encode_texts
from tessera.plans import text_jobs
from tessera.plans.common import documents, queries

PIECES = [("play", [1., 0., 0.]), ("##ing", [0., 1., 0.]), ("##in", [9., 9., 9.]), ("p", [5., 5., 5.]),
          ("über", [0., 0., 2.]), ("##g", [7., 7., 7.])]


@pytest.mark.parametrize("text,vector", [
    ("play", [1, 0, 0]),
    ("Playing, PLAY!", [2, 1, 0]),  # the longest pieces, not "##in" + "##g"
    ("ÜBER-play", [1, 0, 2]),
    ("play unknown playx", [1, 0, 0]),  # words that can't be made up are left out
    ("ing", None),  # only continues words
    ("", None), (" \n", None), (None, None),
    ("play " * 200_000, [1, 0, 0]),
])
def test_texts_are_sums_of_their_longest_pieces(spark, text, vector):
    pieces = spark.createDataFrame(PIECES, "piece string, vec array<float>")
    items = spark.createDataFrame([(1, text)], "id int, body string")
    found = encode_texts(items, pieces).first()["vec"]
    if vector is None:
        assert found is None
    else:
        length = math.hypot(*vector)
        assert found == pytest.approx([v / length for v in vector], abs=1e-6)


def test_an_encoder_needs_pieces(spark):
    with pytest.raises(ValueError):
        encode_texts(spark.createDataFrame([("a",)], "body string"),
                     spark.createDataFrame([], "piece string, vec array<float>"))


def test_every_document_and_query_is_encoded(spark, small_dir):
    found = text_jobs.dense_encode(spark, small_dir).cache()
    per_kind = dict(found.groupBy("item_kind").count().collect())
    assert per_kind == {"doc": documents(spark, small_dir).count(), "query": queries(spark, small_dir).count()}
    lengths = found.select(F.sqrt(F.aggregate("vec", F.lit(0.0), lambda a, x: a + x * x)).alias("n")).where("n is not null")
    assert lengths.where(F.abs(F.col("n") - 1) > 1e-5).count() == 0
    assert lengths.count() > 0.8 * found.count()
