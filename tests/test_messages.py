"""Decoding message bodies and cutting the stream into landed batches."""

import datetime as dt
import json
from revlens.sources.jsonl import encode_jsonl

# made-up message bodies covering the accepted and rejected shapes
BODIES = [
    ('{"review_id": "a", "rating": 5}', True, {"review_id": "a", "rating": 5}),
    ('  {"review_id": "b", "rating": "5"}  ', True, {"review_id": "b", "rating": None}),
    ('{"review_id": "c", "rating": 4.0}', True, {"review_id": "c", "rating": None}),
    ('{"review_id": "d", "rating": NaN}', True, {"review_id": "d", "rating": None}),
    ('{"review_id": "e", "country": 34}', True, {"review_id": "e", "country": "34"}),
    ('{"review_id": "f", "country": ["ES"]}', True, {"review_id": "f", "country": None}),
    ('{"review_id": "g", "rating": 1, "rating": 2}', True, {"review_id": "g", "rating": 2}),
    ('{"review_id": "h"} trailing', False, "invalid_json"),
    ('[{"review_id": "i"}, {"review_id": "j"}]', False, "not_object"),
    ("null", False, "not_object"),
    ("", False, "invalid_json"),
    ("42", False, "not_object"),
    ("{broken", False, "invalid_json"),
    ('{"review_id": "k", "review_text": "Caf\\u00e9"}', True, {"review_id": "k", "review_text": "Café"}),
    ('{"review_id": "l", "review_text": "Café"}', True, {"review_id": "l", "review_text": "Café"}),
    ('{"review_id": "m", "product_id": true, "user_id": {"x": 1}}', True,
     {"review_id": "m", "product_id": "true", "user_id": None}),
    ('{"review_id": "n", "rating": 1e2, "product_id": 1.50}', True,
     {"review_id": "n", "rating": None, "product_id": "1.50"}),
    ('{"review_id": "o", "rating": 99999999999, "extra": 1}', True, {"review_id": "o", "rating": None}),
    ('{"review_id": "p", "rating": ' + "9" * 5000 + "}", True, {"review_id": "p", "rating": None}),
    ('{"review_id": "q", "rating": -2147483648, "review_text": "half \\ud83d, whole \\ud83d\\ude00"}', True,
     {"review_id": "q", "rating": -2147483648, "review_text": "half \ufffd, whole \U0001f600"}),
]


def test_records_keep_nulls(spark):
    # made-up row with nulls and non-ASCII text
    df = spark.createDataFrame([("r", None, "Sartén", None, None, 3, "¡bueno! 😀", None, None, "b")],
                               "review_id string, product_id string, product_name string, category string, "
                               "user_id string, rating int, review_text string, country string, timestamp string, "
                               "batch_file string")
    rec = json.loads(encode_jsonl(df).first().record)
    assert len(rec) == 9 and rec["product_id"] is None and rec["product_name"] == "Sartén"
