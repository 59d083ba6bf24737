"""Distributed HTTP fetches: one request per row, answered inside Spark tasks.

The request table is spread over partitions of about ``per_task`` requests and each task calls
the transport for its rows (``mapInPandas``, Arrow batches).  The raw answer
comes back as text with its status; parsing is left to Spark's ``from_json``
so the nested responses are flattened with built-in expressions.
"""

from __future__ import annotations

import urllib.parse
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FETCHED = "status int, body string"

OBSERVATION_RESPONSE = T.StructType([
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("properties", T.StructType([
            T.StructField("stationId", T.StringType()),
            T.StructField("parameterId", T.StringType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("observed", T.StringType()),
            T.StructField("created", T.StringType()),
        ])),
    ]))),
])


def _plain(frame: pd.DataFrame) -> pd.DataFrame:
    """Text columns as plain objects (Arrow-backed strings do not cross back to Spark)."""
    return frame.astype({c: object for c, t in frame.dtypes.items()
                         if pd.api.types.is_string_dtype(t) and t != object})


def split_request(request: str) -> tuple[str, dict[str, str]]:
    parts = urllib.parse.urlsplit(request)
    return parts.path, dict(urllib.parse.parse_qsl(parts.query))


def fetch(requests: DataFrame, transport, request_col: str = "request", per_task: int = 50) -> DataFrame:
    """Answer every row's request; adds ``status`` and ``body`` (null body on failure)."""
    out_schema = T.StructType(requests.schema.fields + [
        T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, bodies = [], []
            for request in batch[request_col]:
                path, params = split_request(request)
                try:
                    status, body = transport.get(path, params)
                except RuntimeError:
                    status, body = -1, b""
                statuses.append(status)
                bodies.append(body.decode("utf-8") if status == 200 else None)
            yield _plain(batch.assign(status=statuses, body=pd.Series(bodies, dtype=object)))

    return requests.repartition(max(1, -(-requests.count() // per_task))).mapInPandas(run, out_schema)


def observation_features(fetched: DataFrame) -> DataFrame:
    """Flatten answered observation requests into one row per returned feature."""
    ok = fetched.where(F.col("status") == 200)
    features = ok.select(F.explode(F.from_json("body", OBSERVATION_RESPONSE)["features"]).alias("f"))
    p = F.col("f.properties")
    return features.select(p["stationId"].alias("station_id"), p["parameterId"].alias("parameter_id"),
                           p["value"].alias("value"), p["observed"].alias("observed"),
                           p["created"].alias("created"))


def failed_requests(fetched: DataFrame) -> DataFrame:
    return fetched.where(F.col("status") != 200).drop("body")


MANIFEST_RESPONSE = T.StructType([
    T.StructField("numberReturned", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("bbox", T.ArrayType(T.DoubleType())),
        T.StructField("asset", T.StructType([T.StructField("data", T.StructType([
            T.StructField("href", T.StringType())]))])),
        T.StructField("properties", T.StructType([
            T.StructField("created", T.StringType()),
            T.StructField("datetime", T.StringType()),
            T.StructField("modelRun", T.StringType()),
        ])),
    ]))),
])


def manifest_listing(fetched: DataFrame) -> DataFrame:
    """Flatten answered catalogue requests into one row per listed file."""
    ok = fetched.where(F.col("status") == 200).withColumn("r", F.from_json("body", MANIFEST_RESPONSE))
    files = ok.select(F.col("r.numberReturned").alias("declared_count"),
                      F.explode("r.features").alias("f"))
    return files.select(F.col("f.id").alias("file_id"), F.col("f.asset.data.href").alias("url"),
                        F.col("f.bbox").alias("bbox"),
                        F.col("f.properties.modelRun").alias("model_run"),
                        F.col("f.properties.datetime").alias("valid_time"),
                        F.col("f.properties.created").alias("created"), "declared_count")
