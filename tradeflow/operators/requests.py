"""The scoring service as a batch operator: validate request bodies, score.

A body is valid when it is a JSON object whose ``price``, ``quantity`` and
``is_buy`` are each a finite JSON number, or text reading as a finite decimal
number. Valid requests are answered with status 200 and the model's class;
the rest keep their row with status 422 and no prediction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.functions import json_fields as jf
from tradeflow.operators.model import FEATURES, score

OK, INVALID = 200, 422


def _finite_value(doc: Column, key: str) -> Column:
    kind = jf.json_kind(doc, key)
    text = F.variant_get(doc, "$['" + key + "']", "string")
    number = (F.when(kind == "STRING", F.when(text.rlike(jf.DECIMAL_TEXT), text.try_cast("double")))
              .when(jf.is_number_kind(kind), F.variant_get(doc, "$['" + key + "']", "double")))
    return F.when(jf.is_finite(number), number)


def parse_requests(requests: DataFrame, body_col: str = "body") -> DataFrame:
    """Requests -> ``request_id, price, quantity, is_buy, valid``."""
    docs = requests.select("request_id", jf.parse_variant(F.col(body_col)).alias("_envelope"))
    docs = docs.select("request_id", jf.document_of(F.col("_envelope")).alias("_doc"))
    doc = F.when(jf.is_object(F.col("_doc")), F.col("_doc"))
    values = docs.select("request_id", *[_finite_value(doc, k).alias(k) for k in FEATURES])
    valid = F.lit(True)
    for k in FEATURES:
        valid = valid & F.col(k).isNotNull()
    return values.withColumn("valid", valid)


def serve_requests(requests: DataFrame, model) -> DataFrame:
    """``request_id, status, prediction`` for every request."""
    parsed = parse_requests(requests)
    scored = score(parsed, model)
    return scored.select(
        "request_id",
        F.when(F.col("valid"), F.lit(OK)).otherwise(F.lit(INVALID)).cast("int").alias("status"),
        F.when(F.col("valid"), F.col("prediction")).cast("int").alias("prediction"))
