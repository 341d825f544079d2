"""Product recommendations based on the purchases of buyers with similar preferences.

Implicit matrix factorization (Hu, Koren and Volinsky, 2008) learns a latent vector for every buyer
from all purchases, and k-means groups those vectors into taste clusters. The catalog is ranked once
per cluster, and each buyer gets the top-ranked products they have not purchased yet.

The cost therefore scales with purchases times clusters. There are no pairwise buyer or product
comparisons, and no individual buyer is scored against the whole catalog.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    sequence,
    struct,
)

from tillhouse.functions.times import utc_midnight
from tillhouse.models.smoothing import smoothed_mean
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import running_totals, top_n_per_group
from tillhouse.plans.orders import order_lines
from tillhouse.runtime import checkpoint, materialize

NUM_TASTE_CLUSTERS = 16

# Weight of the prior, in buyers, that shrinks each cluster's ranking toward overall popularity.
RANKING_PRIOR = 30

_ALS_PARAMS = {
    "implicitPrefs": True,
    "rank": 8,
    "alpha": 10.0,
    "regParam": 0.1,
    "maxIter": 8,
}
_SEED = 1


def recommend_products(
    order_items: DataFrame,
    orders: DataFrame,
    cutoff: date,
    top_n: int = 10,
    tastes: int = NUM_TASTE_CLUSTERS,
) -> DataFrame:
    """Return each buyer's ``top_n`` products among those that others have purchased and they have not.

    ``score`` estimates the fraction of buyers in their taste cluster who purchase the product.
    """
    lines = order_lines(
        order_items, orders.filter(col("order_ts") < utc_midnight(cutoff))
    )
    purchases = materialize(
        lines.select("customer_id", "product_id").dropna().distinct()
    )
    popularity = materialize(
        purchases.groupBy("product_id").agg(count("*").alias("buyers"))
    )
    buyers = materialize(_assign_taste_clusters(purchases, tastes))
    rankings = _rank_catalog(purchases, popularity, buyers)

    # A buyer with n purchased products needs only the first n + top_n ranks to get `top_n` new ones.
    pages = sequence(lit(0), floor((col("bought") + top_n - 1) / top_n))
    candidates = skew_join(
        buyers.withColumn("page", explode(pages)),
        rankings.withColumn("page", floor((col("place") - 1) / top_n)),
        ["taste", "page"],
    )
    unpurchased = candidates.join(purchases, ["customer_id", "product_id"], "left_anti")
    recommendations = top_n_per_group(
        unpurchased, ["customer_id"], [asc("place")], top_n, "rec_rank"
    )
    return recommendations.select("customer_id", "rec_rank", "product_id", "score")


def _assign_taste_clusters(purchases: DataFrame, tastes: int) -> DataFrame:
    """Return each buyer's cluster (``taste``) and number of purchased products (``bought``)."""
    buyers = purchases.groupBy("customer_id").agg(count("*").alias("bought"))
    if tastes < 2 or purchases.isEmpty():
        return buyers.withColumn("taste", lit(0))
    # ALS requires 32-bit ids. A hash collision only puts two buyers in the same cluster.
    user = F.hash("customer_id")
    item = F.hash("product_id")
    num_blocks = purchases.sparkSession.sparkContext.defaultParallelism
    ratings = checkpoint(
        purchases.select(
            user.alias("user"), item.alias("item"), lit(1.0).alias("rating")
        )
    )
    factors = (
        ALS(seed=_SEED, **_ALS_PARAMS).setNumBlocks(num_blocks).fit(ratings).userFactors
    )
    vectors = factors.select(
        col("id").alias("user"), array_to_vector("features").alias("factors")
    )
    # Normalize because direction captures preference, while magnitude reflects purchase volume.
    normalized = checkpoint(
        Normalizer(inputCol="factors", outputCol="features").transform(vectors)
    )
    clustered = (
        KMeans(k=tastes, seed=_SEED, predictionCol="taste")
        .fit(normalized)
        .transform(normalized)
    )
    return (
        buyers.withColumn("user", user)
        .join(clustered.select("user", "taste"), "user")
        .drop("user")
    )


def _rank_catalog(
    purchases: DataFrame, popularity: DataFrame, buyers: DataFrame
) -> DataFrame:
    """Compute the ``score`` and rank (``place``) of every purchased product for each taste cluster."""
    cluster_sizes = buyers.groupBy("taste").agg(count("*").alias("taste_size"))
    all_clusters = cluster_sizes.agg(
        collect_list(struct("taste", "taste_size"))
    ).scalar()
    total_buyers = buyers.agg(count("*")).scalar()
    buyer_counts = (
        skew_join(purchases, buyers, "customer_id")
        .groupBy("taste", "product_id")
        .agg(count("*").alias("taste_buyers"))
    )
    score = smoothed_mean(
        col("taste_buyers"),
        col("taste_size"),
        col("buyers") / total_buyers,
        RANKING_PRIOR,
    )
    scores = (
        popularity.withColumn("tastes", all_clusters)
        .select("product_id", "buyers", inline("tastes"))
        .join(buyer_counts, ["taste", "product_id"], "left")
        .select("taste", "product_id", score.alias("score"))
    )
    return running_totals(
        scores, ["taste"], [desc("score"), asc("product_id")], {"place": lit(1)}
    )
