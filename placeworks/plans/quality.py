"""Cross-stage analysis jobs: near-copy reviews, linked-place clusters, category learning,
publication readiness and sketch-based summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeworks.functions.urls import host_after_slashes
from placeworks.operators import captures as cap
from placeworks.operators import content as ct
from placeworks.operators import geo
from placeworks.operators import images as im
from placeworks.operators import profiles as pf
from placeworks.operators import reviews as rv
from placeworks.operators import similarity as sim
from placeworks.operators.graph import connected_components
from placeworks.session import work_root
from placeworks.sources.tables import Tables


def review_near_duplicates(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Pairs of different reviews whose texts are near copies (exact 3-shingle Jaccard >= threshold)."""
    work_root(spark)
    latest = rv.latest_by_review(Tables(spark, data_dir).review_feed, ["review_text"])
    docs = latest.select(F.col("review_id").alias("doc_id"), "review_text")
    pairs = sim.near_duplicate_pairs(sim.shingle_sets(docs), threshold)
    return pairs.select(F.col("doc_a").alias("review_id_a"), F.col("doc_b").alias("review_id_b"), "similarity")


def place_link_edges(captures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(node, token) edges: a place and its website host, and a place and each contact phone."""
    places = cap.place_state_extract(captures).filter(F.col("place_id").isNotNull())
    host = F.regexp_replace(F.lower(host_after_slashes(F.col("website"))), "^www\\.", "")
    hosts = places.select(F.col("place_id").alias("node"), F.concat(F.lit("host:"), host).alias("token")) \
        .filter(F.col("token").isNotNull())
    contacts = cap.contact_responses_classify(captures).filter(F.col("contact_status") == "ok")
    digits = F.regexp_replace(F.col("_phone"), "[^0-9]", "")
    phones = contacts.select(F.col("place_id").alias("node"), F.explode("phones").alias("_phone")) \
        .select("node", digits.alias("_d")).filter(F.length("_d") >= 7) \
        .select("node", F.concat(F.lit("phone:"), F.col("_d")).alias("token"))
    known = places.select(F.col("place_id").alias("node")).distinct()
    return hosts.unionByName(phones.join(known, "node", "left_semi")), known


def place_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of places linked, directly or through others, by a website host or contact phone."""
    edges, places = place_link_edges(Tables(spark, data_dir).page_captures)
    # Hosts and phones are nodes as well; U+FFFF puts them behind every place, so a root is a place.
    roots = connected_components(edges.select("node", F.concat(F.lit("\uffff"), "token").alias("token")))
    clusters = places.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
    sizes = clusters.groupBy("root").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clusters.join(sizes, "root").select(F.col("node").alias("place_id"), F.col("root").alias("cluster_id"),
                                               "cluster_size")


def holdout(code_col: str = "code", percent: int = 20) -> F.Column:
    """A fixed share of codes chosen from the code alone (stable across runs and partitionings)."""
    return F.pmod(F.xxhash64(F.col(code_col)), F.lit(100)) < percent


def review_category_classify(spark: SparkSession, data_dir: str, features: int = 1 << 14) -> DataFrame:
    """Predict each place's category from its grouped review text.

    A TF-IDF + multinomial logistic regression pipeline is trained on codes
    with an accepted overview category, holding out a fixed 20% of them.
    """
    t = Tables(spark, data_dir)
    grouped = rv.reviews_group(t.review_feed)
    labels = ct.accepted_overviews(t.completions, t.taxonomy).select("code", F.col("category").alias("label"))
    # Training and prediction both read the grouped texts: compute them once.
    data = grouped.join(labels, "code", "left").withColumn("_held", holdout()).persist()
    train = data.filter(F.col("label").isNotNull() & ~F.col("_held"))
    tokenizer = RegexTokenizer(inputCol="content", outputCol="_tokens", pattern="(?U)\\W+")
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=features)
    idf = IDF(inputCol="_tf", outputCol="_features")
    lr = LogisticRegression(featuresCol="_features", labelCol="_y", predictionCol="_pred", maxIter=15,
                            regParam=0.01, elasticNetParam=0.0, family="multinomial")
    if train.isEmpty():  # nothing to learn from, so nothing is predicted
        return data.select("code", F.lit(None).cast("string").alias("predicted_category"),
                           F.col("label").isNotNull().alias("labeled"))
    indexer = StringIndexer(inputCol="label", outputCol="_y", stringOrderType="alphabetAsc").fit(train)
    model = Pipeline(stages=[tokenizer, tf, idf, lr]).fit(indexer.transform(train))
    to_label = IndexToString(inputCol="_pred", outputCol="predicted_category", labels=indexer.labels)
    out = to_label.transform(model.transform(data))
    return out.select("code", "predicted_category", F.col("label").isNotNull().alias("labeled"))


def readiness(t: Tables) -> DataFrame:
    """Per profiled place, which publication stages it passed and whether it is ready.

    Each stage is judged by the count or check that decides it, not by building its table. The outcomes are
    stacked as (code, stage, passed) and folded into one row per code by a single aggregate.
    """
    checks = {
        "profile_ok": (pf.profile_gate(t.place_profiles), F.col("passed")),
        "gallery_ok": (im.general_photo_counts(t.photo_tiles), F.col("n_general") > im.MIN_GENERAL),
        "reviews_ok": (rv.review_counts(t.review_feed), F.col("n_reviews") >= rv.MIN_REVIEWS),
        "faq_ok": (t.faq_blocks, F.col("pos") > 0),
        "location_ok": (geo.geocode_pivot(t.geo_components), geo.has_admin_data()),
        "overview_ok": (ct.accepted_overviews(t.completions, t.taxonomy), F.lit(True)),
    }
    stacked = reduce(DataFrame.unionByName, [rows.select("code", F.lit(stage).alias("_stage"), ok.alias("_ok"))
                                             for stage, (rows, ok) in checks.items()])
    flags = {stage: F.coalesce(F.bool_or((F.col("_stage") == stage) & F.col("_ok")), F.lit(False)) for stage in checks}
    ready = flags["profile_ok"] & flags["gallery_ok"] & flags["location_ok"] & flags["overview_ok"]
    # Every profiled place has a row of the profile check.
    return stacked.groupBy("code").agg(
        F.bool_or(F.col("_stage") == "profile_ok").alias("_profiled"), *[v.alias(k) for k, v in flags.items()],
        ready.alias("ready")).filter("_profiled").drop("_profiled")


def place_publish_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    return readiness(Tables(spark, data_dir))
