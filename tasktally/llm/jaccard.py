"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

Documents with identical n-gram sets are collapsed into one node. ``fragments`` computes pairwise
overlaps and cluster memberships (the ``crowds`` column here). Two sets can then meet the threshold
in one of two ways: through their shared clusters alone, or only once their pairwise overlap is
added. The first case is found without enumerating pairs, using prefix filtering: sets that share
one of their smallest clusters are compared in blocks.
"""

from dataclasses import replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasktally.llm.batches import Ragged, apply_text_udf
from tasktally.llm.fragments import Shingler, aggregate_overlaps
from tasktally.llm.linking import group_linked_nodes, links_in_buckets, weighted_overlap
from tasktally.operators.joins import salted_join
from tasktally.session import materialize_as_parquet

_MAX_BROADCAST_ROWS = 200_000


def find_jaccard_groups(
    docs_df: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Texts are split on ASCII whitespace, with A to Z lowercased. Each becomes a set of shingles of
    ``words`` consecutive words; a shorter text is a single shingle. Two rows are linked if their
    Jaccard similarity is at least ``threshold``. ``component_id`` is the minimum id in the
    connected component, and ``n_links`` is the number of other rows linked directly.

    Null or blank texts have no shingles and no links. Texts are never truncated. Duplicate rows or
    ids count as separate documents. Rows with a null id are linked as usual, and ``component_id``
    is null only if every id in the component is null. Empty input produces empty output.
    """
    return _assign_groups(docs_df, words, threshold).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("leader.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs_df: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the lowest id in each ``find_jaccard_groups`` group, with all its columns.

    Exactly one row per group is kept, even if its id repeats. Null and blank texts are all kept.
    """
    is_leader = _row_key(F.col("doc_id"), F.col("digest")) == F.col("leader")
    duplicates_df = materialize_as_parquet(
        _assign_groups(docs_df, words, threshold)
        .filter(F.col("n_links") > 0)
        .groupBy("doc_id", "digest", is_leader.alias("leads"))
        .count()
        .filter(~F.col("leads") | (F.col("count") > 1))
    )
    num_duplicates, num_duplicate_leaders = duplicates_df.agg(
        F.count("*"), F.count_if("leads")
    ).first()
    duplicates_df = (
        F.broadcast(duplicates_df)
        if num_duplicates <= _MAX_BROADCAST_ROWS
        else duplicates_df
    )
    join_cond = docs_df["doc_id"].eqNullSafe(duplicates_df["doc_id"]) & (
        _text_digest(docs_df) == duplicates_df["digest"]
    )
    deduped_df = docs_df.join(duplicates_df, join_cond, "left_anti")
    if num_duplicate_leaders:
        leaders_df = docs_df.join(
            duplicates_df, join_cond & duplicates_df["leads"], "left_semi"
        )
        deduped_df = deduped_df.union(leaders_df.dropDuplicates(["doc_id", "text"]))
    return deduped_df


def _assign_groups(docs_df: DataFrame, words: int, threshold: float) -> DataFrame:
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word or more, and a threshold above 0 and at most 1"
        )
    shingler = Shingler(words, threshold)
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    members_df = materialize_as_parquet(_shingle_documents(docs_df, shingler))
    row_key = _row_key(F.col("doc_id"), F.col("digest"))
    sets_df = materialize_as_parquet(
        members_df.filter(F.col("size") > 0)
        .groupBy("node", "spare", "size")
        .agg(F.count("*").alias("copies"), F.min(row_key).alias("first"))
    )
    num_sets, num_ngrams, collisions = (
        sets_df.groupBy("node")
        .agg(
            F.sum("size").alias("size"),
            F.when(F.count("*") > 1, F.col("node")).alias("clash"),
        )
        .agg(F.count("*"), F.sum("size"), F.collect_list("clash"))
        .first()
    )
    unique_id = F.when(F.col("node").isin(collisions), F.col("spare")).otherwise(
        F.col("node")
    )
    members_df = members_df.withColumn("node", unique_id)
    sets_df = sets_df.withColumn("node", unique_id)

    overlaps_df = aggregate_overlaps(
        docs_df, replace(shingler, clashes=tuple(collisions)), num_sets, num_ngrams or 0
    )
    profiles_df = materialize_as_parquet(
        _build_set_profiles(sets_df, overlaps_df, min_jaccard)
    )
    links_df = _find_pair_links(profiles_df, overlaps_df, min_jaccard).union(
        _find_cluster_links(profiles_df, min_jaccard)
    )
    groups_df = sets_df.join(
        group_linked_nodes(sets_df, links_df), "node", "left"
    ).select(
        "node",
        F.coalesce("leader", "first").alias("leader"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return salted_join(
        members_df, groups_df, ["node"], ["doc_id"], nulls_match=True
    ).withColumns(
        {
            "leader": F.coalesce("leader", row_key),
            "n_links": F.coalesce("n_links", F.lit(0)),
        }
    )


def _text_digest(docs_df: DataFrame) -> Column:
    return F.xxhash64(docs_df["text"].cast("string"))


def _row_key(doc_id: Column, digest: Column) -> Column:
    """Build a sortable row key, with null ids last. A group's leader has the minimum key."""
    return F.struct(doc_id.isNull().alias("unnamed"), doc_id, digest)


def _shingle_documents(docs_df: DataFrame, shingler: Shingler) -> DataFrame:
    def summarize_sets(texts: pa.Array) -> pa.Array:
        ngram_sets = shingler.sets(texts)
        fields = [*shingler.names(ngram_sets), ngram_sets.counts]
        return pa.StructArray.from_arrays(fields, ["node", "spare", "size"])

    summary = apply_text_udf(
        docs_df.sparkSession, summarize_sets, "node bigint, spare bigint, size bigint"
    )
    shingled_df = docs_df.select(
        "doc_id", _text_digest(docs_df).alias("digest"), summary.alias("set")
    )
    return shingled_df.select("doc_id", "digest", "set.*")


def _meets_threshold(overlap, size, other_size, min_jaccard: Fraction):
    """Check the Jaccard threshold using integer arithmetic. Accepts columns or arrays."""
    return (
        overlap * min_jaccard.denominator
        >= (size + other_size - overlap) * min_jaccard.numerator
    )


def _build_set_profiles(
    sets_df: DataFrame, overlaps_df: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return each set's clusters (``crowds``), ``weights``, their sum (``crowded``) and ``prefix``.

    The prefix lists the buckets of the set's smallest clusters, until the remaining weight is too
    low to meet the threshold. Two sets linked by clusters alone always share a prefix bucket.
    """
    largest_first_window = Window.partitionBy("node").orderBy(F.desc("bucket"))
    sorted_clusters = F.sort_array(
        F.collect_list(F.struct("other", "weight", "bucket", "onward"))
    )
    clusters_df = (
        overlaps_df.filter(F.col("bucket").isNotNull())
        .withColumn("onward", F.sum("weight").over(largest_first_window))
        .groupBy("node")
        .agg(sorted_clusters.alias("all"), F.sum("weight").alias("crowded"))
    )
    scaled_min_overlap = F.col("size") * min_jaccard.numerator
    prefix = F.filter(
        "all",
        lambda cluster: cluster["onward"] * min_jaccard.denominator
        >= scaled_min_overlap,
    )
    return sets_df.join(clusters_df, "node", "left").select(
        "node",
        "size",
        "copies",
        F.col("all.other").alias("crowds"),
        F.col("all.weight").alias("weights"),
        F.coalesce("crowded", F.lit(0)).alias("crowded"),
        F.array_distinct(prefix["bucket"]).alias("prefix"),
    )


def _find_pair_links(
    profiles_df: DataFrame, overlaps_df: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Find links that depend on pairwise overlap. Each set has only a few such pairs per n-gram."""
    cluster_weights = F.map_from_arrays("crowds", "weights").alias("crowds")
    left_df = profiles_df.select("node", "size", "copies", "crowded", cluster_weights)
    right_df = left_df.toDF(
        "other", "other_size", "other_copies", "other_crowded", "other_crowds"
    )
    size = F.col("size")
    other_size = F.col("other_size")
    weight = F.col("weight")
    shared_weights = F.map_zip_with(
        "crowds",
        "other_crowds",
        lambda _, left, right: F.when(left == right, left).otherwise(0),
    )
    cluster_overlap = F.aggregate(
        F.map_values(shared_weights), F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    pairs_df = (
        overlaps_df.filter(F.col("bucket").isNull())
        .join(left_df, "node")
        .filter(
            (weight + F.col("crowded")) * min_jaccard.denominator
            >= size * min_jaccard.numerator
        )
        .join(right_df, "other")
        .filter(
            _meets_threshold(
                weight + F.least("crowded", "other_crowded"),
                size,
                other_size,
                min_jaccard,
            )
        )
        .filter(
            ~_meets_threshold(
                F.coalesce(cluster_overlap, F.lit(0)), size, other_size, min_jaccard
            )
        )
        .filter(
            _meets_threshold(
                F.coalesce(cluster_overlap, F.lit(0)) + weight,
                size,
                other_size,
                min_jaccard,
            )
        )
    )
    endpoint_rows = F.stack(
        F.lit(2), "node", "other", "other_copies", "other", "other", "copies"
    )
    return pairs_df.select(endpoint_rows.alias("node", "partner", "links"))


def _find_cluster_links(profiles_df: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Find links where shared clusters alone meet the threshold.

    Sets with the same size and clusters, such as copies of a template that differ in one field,
    share a signature and are compared through a single representative.
    """

    def is_similar(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
        clusters = (Ragged.of_lists(side["crowds"]) for side in (left, right))
        overlap = weighted_overlap(*clusters, Ragged.of_lists(left["weights"]).values)
        size, other_size = (side["size"].to_numpy() for side in (left, right))
        return _meets_threshold(overlap, size[:, None], other_size, min_jaccard)

    signature = F.struct(F.xxhash64("size", "crowds"), F.col("crowds")[0])
    candidates_df = profiles_df.filter(F.size("prefix") > 0).withColumn(
        "likeness", signature
    )
    profile_aggs = [
        F.first(name).alias(name) for name in ("size", "crowds", "weights", "prefix")
    ]
    representatives_df = materialize_as_parquet(
        candidates_df.groupBy("likeness").agg(
            F.min("node").alias("node"), F.sum("copies").alias("copies"), *profile_aggs
        )
    )
    memberships_df = representatives_df.select(
        "node",
        F.explode("prefix").alias("bucket"),
        (2 * F.size("crowds")).alias("load"),
    )
    features_df = representatives_df.select(
        "node", "copies", "size", "crowds", "weights"
    )
    links_df = materialize_as_parquet(
        links_in_buckets(
            features_df, materialize_as_parquet(memberships_df), is_similar
        )
    )

    link_counts_df = links_df.groupBy("node").agg(F.sum("links").alias("outward"))
    signature_stats_df = representatives_df.join(link_counts_df, "node", "left").select(
        "likeness",
        F.col("node").alias("partner"),
        F.col("copies").alias("twins"),
        "outward",
    )
    is_internally_linked = _meets_threshold(
        F.col("crowded"), F.col("size"), F.col("size"), min_jaccard
    )
    internal_links = F.when(
        is_internally_linked, F.col("twins") - F.col("copies")
    ).otherwise(0)
    return (
        salted_join(
            candidates_df, signature_stats_df, ["likeness"], ["node"], nulls_match=True
        )
        .select(
            "node",
            "partner",
            (internal_links + F.coalesce("outward", F.lit(0))).alias("links"),
        )
        .filter(F.col("links") > 0)
        .union(links_df.withColumn("links", F.lit(0)))
    )
