"""The fields that landed API records carry, to notice when the API changes."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.sources.pages import ANY_RECORD, _PAGES_SQL, parse_pages

JSON_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}
ANY_FIELD = (None, None)  # counts the records themselves


def record_fields(record: dict) -> set[tuple[str, str]]:
    """(path, JSON type) of every field, through nested objects of any depth."""
    found, objects = set(), [("", record)]
    while objects:
        prefix, fields = objects.pop()
        for key, value in fields.items():
            found.add((prefix + key, JSON_TYPES[type(value)]))
            if isinstance(value, dict):
                objects.append((f"{prefix}{key}.", value))
    return found


def _count_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of each batch by endpoint, field and type, with the first and last fetch."""
    for batch in batches:
        rows = []
        for (endpoint, fetched), records in batch.groupby(["endpoint", "fetched"], dropna=False)["record"]:
            parsed = [r for r in map(json.loads, records) if isinstance(r, dict)]
            counts = Counter(field for r in parsed for field in (ANY_FIELD, *record_fields(r)))
            rows += [(endpoint, *field, count, fetched) for field, count in counts.items()]
        yield pd.DataFrame(rows, columns=["endpoint", "path", "json_type", "count", "fetched"])


def landed_fields(pages: DataFrame) -> DataFrame:
    """One row per endpoint, field path and JSON type found in any record of a valid page.

    Elements of ``data`` that are no objects are ignored, arrays are not entered, and
    repeated pages count each time. Pages are split into records before Python sees them, so
    a long page needs no more memory there than a short one.
    """
    data = F.try_variant_get(F.try_parse_json("body"), "$.data", "array<variant>")
    records = parse_pages(pages, ANY_RECORD).filter("valid").select(
        F.substring_index("request", "?", 1).alias("endpoint"), F.unix_micros("fetched_at").alias("fetched"), F.explode(data).alias("record")
    )
    counted = records.withColumn("record", F.to_json("record")).mapInPandas(
        _count_fields, "endpoint string, path string, json_type string, count long, fetched long"
    )
    fields = counted.groupBy("endpoint", "path", "json_type").agg(
        F.sum("count").alias("record_count"),
        F.timestamp_micros(F.min("fetched")).alias("first_seen"),
        F.timestamp_micros(F.max("fetched")).alias("last_seen"),
    )
    all_records = F.max(F.when(F.col("path").isNull(), F.col("record_count"))).over(Window.partitionBy("endpoint"))
    return fields.withColumn("endpoint_records", all_records).filter("path IS NOT NULL").select(
        "endpoint", "path", "json_type", "record_count", "endpoint_records", "first_seen", "last_seen"
    )


LANDED_FIELDS_SQL = f"""
WITH RECURSIVE elements AS (
  SELECT split_part(request, '?', 1) AS endpoint, fetched_at, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS r
  FROM {_PAGES_SQL} WHERE valid),
records AS (SELECT row_number() OVER () AS n, * FROM elements WHERE json_type(r) = 'OBJECT'),
fields AS (
  SELECT n, endpoint, fetched_at, e.key AS path, e.value AS value, e.type AS type FROM records, json_each(r) e
  UNION ALL
  SELECT n, endpoint, fetched_at, f.path || '.' || e.key, e.value, e.type
  FROM (SELECT * FROM fields WHERE type = 'OBJECT') f, json_each(f.value) e),
totals AS (SELECT endpoint, count(*) AS endpoint_records FROM records GROUP BY 1)
SELECT endpoint, path,
       CASE type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                 WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(DISTINCT n) AS record_count, any_value(endpoint_records) AS endpoint_records,
       min(fetched_at)::TIMESTAMP AS first_seen, max(fetched_at)::TIMESTAMP AS last_seen
FROM fields JOIN totals USING (endpoint) GROUP BY 1, 2, 3
"""
