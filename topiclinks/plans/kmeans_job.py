"""The k-means job: cluster topic vectors at several k, score each by silhouette, save everything.

Outputs under ``out_dir``: ``models/kmeans_k<k>`` (fitted models),
``labels/k=<k>/`` (CSV ``page_id,cluster``) and ``silhouettes/`` (CSV
``k,points,silhouette``).  The feature table is persisted once for all k.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclinks.operators import clustering
from topiclinks.sources.csv_tables import write_csv_table
from topiclinks.sources.models import save_model

log = logging.getLogger(__name__)


@dataclass
class KMeansSweep:
    labels: DataFrame          # k, page_id, cluster
    silhouettes: DataFrame     # k, points, silhouette


def run(features: DataFrame, out_dir: str, ks=(100, 50, 35), seed: int = 999) -> KMeansSweep:
    spark = features.sparkSession
    features = features.select("page_id", "features").persist()
    parts, scores = [], []
    try:
        for k in ks:
            model, labels = clustering.kmeans_clusters(features, k, seed)
            save_model(model, f"{out_dir}/models/kmeans_k{k}")
            labels = labels.persist()
            write_csv_table(labels, f"{out_dir}/labels/k={k}")
            score = clustering.silhouette(features.join(labels, "page_id"))
            points = labels.count()
            log.info("k-means k=%s: %s points, silhouette %s", k, points, score)
            scores.append((int(k), points, score))
            parts.append(labels.select(F.lit(int(k)).alias("k"), "page_id", "cluster"))
    finally:
        features.unpersist()
    sil = spark.createDataFrame(scores, "k int, points bigint, silhouette double")
    write_csv_table(sil, f"{out_dir}/silhouettes", parts=1)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return KMeansSweep(out, sil)
