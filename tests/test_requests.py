"""Scoring requests: validation matches an independent statement of the rule."""

from __future__ import annotations

from tests.oracle import duck
from tradeflow.plans import ingest

# The validity rule written out for DuckDB: a JSON object whose price,
# quantity and is_buy are finite numbers or text reading as one.
VALID_SQL = """
WITH d AS (
  SELECT request_id, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b
  FROM score_requests
), v AS (
  SELECT request_id,
    [CASE WHEN json_type(b, '$.' || k) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR (json_type(b, '$.' || k) = 'VARCHAR'
                AND regexp_full_match(json_extract_string(b, '$.' || k),
                                      '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
          THEN TRY_CAST(json_extract_string(b, '$.' || k) AS DOUBLE) END
     FOR k IN ['price', 'quantity', 'is_buy']] AS xs
  FROM d
)
SELECT request_id,
       CASE WHEN list_bool_and([x IS NOT NULL AND isfinite(x) FOR x IN xs]) THEN 200 ELSE 422 END AS status
FROM v
"""


def test_status_follows_the_validity_rule(spark, sf001):
    got = {r.request_id: (r.status, r.prediction) for r in ingest.serve_score_requests_job(spark, sf001).collect()}
    want = dict(duck(sf001).execute(VALID_SQL).fetchall())
    assert {k: v[0] for k, v in got.items()} == want
    assert all((p in (0, 1)) if s == 200 else p is None for s, p in got.values())
    assert 422 in want.values() and 200 in want.values()
