"""Exact nearest-neighbour join by great-circle distance, without a cross join.

Each query point is matched against the targets in the 3 x 3 block of
latitude/longitude buckets around it (an equi-join on the bucket key).  From
the query's position inside that block follows a lower bound on the distance
of every target *outside* the block; when the best candidate is strictly
closer than the bound the answer is exact, ties included.  Queries that are
not settled move to the next level, where buckets are twice as wide.  At the
last level the block spans the whole globe, so every query is settled and no
candidate is ever dropped.  In practice almost every query settles at the
first level and each query meets only the targets of nine nearby buckets.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nordpulse.functions.geo import EARTH_RADIUS_KM, haversine_km
from nordpulse.operators.joins import broadcast_if_small

_OFFSETS = [(i, j) for i in (-1, 0, 1) for j in (-1, 0, 1)]


def _level_bound_km(lat, lon, bin_deg: float):
    """Lower bound (km) on the distance from (lat, lon) to any target outside its block."""
    b_lat = F.floor(lat / bin_deg)
    b_lon = F.floor(lon / bin_deg)
    m_lat = F.least(lat - (b_lat - 1) * bin_deg, (b_lat + 2) * bin_deg - lat)
    m_lon = F.least(lon - (b_lon - 1) * bin_deg, (b_lon + 2) * bin_deg - lon)
    lat_bound = F.radians(m_lat) * EARTH_RADIUS_KM
    lon_bound = EARTH_RADIUS_KM * F.asin(
        F.cos(F.radians(lat)) * F.sin(F.radians(F.least(m_lon, F.lit(90.0)))))
    return F.least(lat_bound, lon_bound)


def _bucket_size(targets: DataFrame) -> float:
    """Bucket edge (degrees) giving about two targets per bucket on average."""
    row = targets.agg((F.count(F.lit(1)) / F.approx_count_distinct("_same")).alias("n"),
                      (F.max("_tlat") - F.min("_tlat")).alias("h"),
                      (F.max("_tlon") - F.min("_tlon")).alias("w")).first()
    if not row or not row["n"]:
        return 1.0
    area = max(row["h"] or 0.0, 0.01) * max(row["w"] or 0.0, 0.01)
    return float(min(max(math.sqrt(2.0 * area / row["n"]), 0.001), 90.0))


def _keep(df: DataFrame, cached: list[DataFrame]) -> DataFrame:
    """Materialise one level's per-query result (dimension-sized)."""
    df = df.cache()
    cached.append(df)
    return df


def _materialise(out: DataFrame, cached: list[DataFrame]) -> DataFrame:
    """Cut the result's lineage and release the per-level caches.

    The result has one row per query (dimension-sized), so it is written once
    to the session's checkpoint folder; without one, the caches stay in place.
    """
    spark = out.sparkSession
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        return out
    out = out.checkpoint(eager=True)
    for df in cached:
        df.unpersist()
    return out


def nearest_targets(queries: DataFrame, query_key: str, targets: DataFrame, target_key: str,
                    query_lat: str = "lat", query_lon: str = "lon",
                    target_lat: str = "lat", target_lon: str = "lon",
                    base_bin_deg: float | None = None, same: str | None = None) -> DataFrame:
    """For every query row, the target nearest by haversine distance.

    Returns ``query_key, target_key, t_lat, t_lon, distance_km``.  With
    ``same``, a column of both sides (such as a day), only targets with the
    query's value count, a query is a key and value, and the column is returned.
    Ties go to the smallest ``target_key``.  Queries with a null position, or
    an empty target set, get no row.  ``queries`` is expected to be a
    dimension (stations, municipalities) and is broadcast behind a size check;
    ``targets`` may be large and is never broadcast.  ``base_bin_deg`` is the
    first level's bucket size; by default it is derived from the targets'
    extent and count (one aggregate row) so a 3 x 3 block holds a few targets.
    """
    group = (F.col(same) if same else F.lit(0)).alias("_same")
    q = (queries.select(group, F.col(query_key).alias("_qk"), F.col(query_lat).alias("_qlat"),
                        F.col(query_lon).alias("_qlon"))
         .where(F.col("_qlat").isNotNull() & F.col("_qlon").isNotNull())
         .dropDuplicates(["_same", "_qk"]))
    t = (targets.select(group, F.col(target_key).alias("_tk"), F.col(target_lat).alias("_tlat"),
                        F.col(target_lon).alias("_tlon"))
         .where(F.col("_tlat").isNotNull() & F.col("_tlon").isNotNull())
         .cache())
    if base_bin_deg is None:
        base_bin_deg = _bucket_size(t)
    offsets = F.array(*[F.struct(F.lit(a).alias("dlat"), F.lit(b).alias("dlon"))
                        for a, b in _OFFSETS])
    # Longitudes at which a target counts: beside the date line also beyond it.
    images = F.when(F.abs("_tlon") > 90, F.array(F.col("_tlon"), F.col("_tlon") - F.signum("_tlon") * 360)
                    ).otherwise(F.array("_tlon"))
    settled = []
    pending = q
    cached = [t]
    levels = max(1, math.ceil(math.log2(360.0 / base_bin_deg)) + 1)
    for level in range(levels):
        bin_deg = base_bin_deg * (2 ** level)
        last = bin_deg >= 360.0 or level == levels - 1
        probe = (pending
                 .withColumn("_o", F.explode(offsets))
                 .withColumn("_blat", F.floor(F.col("_qlat") / bin_deg) + F.col("_o.dlat"))
                 .withColumn("_blon", F.floor(F.col("_qlon") / bin_deg) + F.col("_o.dlon"))
                 .drop("_o"))
        cells = (t.withColumn("_slon", F.explode(images))
                 .withColumn("_blat", F.floor(F.col("_tlat") / bin_deg))
                 .withColumn("_blon", F.floor(F.col("_slon") / bin_deg)).drop("_slon"))
        if last:
            # One block spans the globe: every target is a candidate.
            probe = pending.withColumn("_blat", F.lit(0)).withColumn("_blon", F.lit(0))
            cells = t.withColumn("_blat", F.lit(0)).withColumn("_blon", F.lit(0))
        # A left join keeps queries without candidates (their ordering is null and
        # min_by skips it), so both the settled and the pending set derive from
        # one per-query aggregate and the lineage stays linear across levels.
        cand = (broadcast_if_small(probe).join(cells, ["_same", "_blat", "_blon"], "left")
                .withColumn("_d", haversine_km("_qlat", "_qlon", "_tlat", "_tlon")))
        order = F.when(F.col("_tk").isNotNull(), F.struct("_d", "_tk"))
        best = (cand.groupBy("_same", "_qk", "_qlat", "_qlon")
                .agg(F.min_by(F.struct("_tk", "_tlat", "_tlon", "_d"), order).alias("_b"))
                .select("_same", "_qk", "_qlat", "_qlon", "_b._tk", "_b._tlat", "_b._tlon", "_b._d"))
        if last:
            settled.append(best.where(F.col("_tk").isNotNull())
                           .select("_same", "_qk", "_tk", "_tlat", "_tlon", "_d"))
            break
        bound = _level_bound_km(F.col("_qlat"), F.col("_qlon"), bin_deg)
        best = _keep(best.withColumn("_ok", F.coalesce(F.col("_d") < bound, F.lit(False))), cached)
        settled.append(best.where("_ok").select("_same", "_qk", "_tk", "_tlat", "_tlon", "_d"))
        pending = best.where(~F.col("_ok")).select("_same", "_qk", "_qlat", "_qlon")
        if pending.isEmpty():
            break
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    out = _materialise(out, cached)
    kept = [F.col("_same").alias(same)] if same else []
    return out.select(*kept, F.col("_qk").alias(query_key), F.col("_tk").alias(target_key),
                      F.col("_tlat").alias("t_lat"), F.col("_tlon").alias("t_lon"),
                      F.col("_d").alias("distance_km"))
