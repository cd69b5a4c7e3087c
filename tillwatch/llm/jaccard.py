"""An exact Jaccard join of word n-grams by vertical partitioning (Rong et al., ICDE 2017).

N-grams are range-partitioned into fragments by their 64-bit hashes. The overlap of two texts is
counted per fragment and summed per pair, so full sets are never joined to each other.

Candidate pairs are pruned by filters that produce no false negatives:

1. Texts with too many unshared n-grams are excluded (:mod:`tillwatch.llm.gram_sets`).
2. Similar texts share one of their rarest n-grams (prefix filtering). Each text is first compared
   with one hub text per such n-gram, which connects a near-duplicate cluster with linear work.
3. Only texts left outside the hub's component are compared with the n-gram's other texts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillwatch.llm.clusters import cluster_edges
from tillwatch.llm.frames import alias_columns, steps, unwrap, wrap
from tillwatch.llm.gram_sets import SKETCH_WORDS, build_gram_sets
from tillwatch.llm.text import WORD_PATTERN, null_to_empty, text_fingerprint
from tillwatch.operators.joins import lookup_join
from tillwatch.sources.workspace import Materializer, materialize

# Target number of texts per block when salting the join on a frequent n-gram.
BLOCK_TEXTS = 1000

_EDGE_COLUMNS = ("node", "neighbour")


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold, in ``percent``, over sets of ``width``-word n-grams.

    ASCII letters are lowercased. A text shorter than ``width`` words is treated as one n-gram.
    """

    width: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive and percent between 1 and 100")

    def is_met(self, overlap: Column, sizes: Column) -> Column:
        """Test whether ``overlap`` meets the threshold for sets whose sizes sum to ``sizes``."""
        return 100 * overlap >= self.percent * (sizes - overlap)


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum integer id in the connected component.

    A null or blank text has no n-grams, matches nothing and keeps its own id. Identical texts and
    duplicate rows are processed once, and every row gets the result. A null id is used only if the
    component has no other id. Texts are compared in full, regardless of length.
    """
    clusters_df = _cluster_texts(documents, similarity, text, doc_id)
    keyed_df = wrap(documents, key=text_fingerprint(text), id=col(doc_id).cast("long"))
    return unwrap(
        lookup_join(keyed_df, clusters_df, ["key"], "left"),
        n_shingles=coalesce("size", lit(0)),
        component_id=coalesce("first.id", "id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Keep the row with the minimum id in each component of :func:`cluster_near_duplicates`.

    Null and blank documents are retained. Rows with the same id and text are deduplicated.
    """
    representatives_df = (
        _cluster_texts(documents, similarity, text, doc_id)
        .filter(col("key") == col("first.key"))
        .select(
            *alias_columns(identity=xxhash64("first.id", "key"), is_first=lit(True))
        )
    )
    keyed_df = wrap(
        documents,
        identity=xxhash64(col(doc_id).cast("long"), text_fingerprint(text)),
        has_words=null_to_empty(text).rlike(WORD_PATTERN),
    )
    retained_df = keyed_df.join(representatives_df, "identity", "left").filter(
        col("is_first") | ~col("has_words")
    )
    return unwrap(retained_df.dropDuplicates(["identity"]))


def similar_pairs(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return all pairs of distinct texts that meet the similarity threshold.

    The columns are ``doc_id`` < ``other_id``, ``overlap`` and ``jaccard``. Identical texts are
    represented by their minimum id. A near-duplicate cluster can produce quadratically many
    pairs, so use :func:`cluster_near_duplicates` for deduplication.
    """
    keyed_df = _keyed_texts(documents, text, doc_id)
    with steps(documents.sparkSession) as checkpoint:
        texts_df, sets_df = build_gram_sets(
            keyed_df, similarity.width, similarity.percent, checkpoint
        )
        postings_df = checkpoint(_prefix_postings_with_hubs(sets_df, similarity))
        hubs_df = postings_df.select(
            "gram", "blocks", col("hub").alias("text")
        ).distinct()
        all_postings_df = postings_df.drop("hub").unionByName(hubs_df)
        candidates_df = _join_on_gram(
            all_postings_df, all_postings_df.withColumnRenamed("text", "other")
        ).filter(
            (col("text.key") > col("other.key"))
            & _passes_overlap_bounds("text", "other", similarity)
        )
        edges_df = _links(
            candidates_df.select(*_pair("text", "other")), sets_df, similarity
        )
        for endpoint in _EDGE_COLUMNS:
            edges_df = lookup_join(
                edges_df,
                texts_df.select("key", "id").toDF(endpoint, f"{endpoint}_id"),
                [endpoint],
            )
        ids = sort_array(array("node_id", "neighbour_id"))
        jaccard = col("overlap") / (col("sizes") - col("overlap"))
        columns = alias_columns(
            doc_id=ids[0], other_id=ids[1], overlap=col("overlap"), jaccard=jaccard
        )
        return materialize(edges_df.select(columns), "similar-pairs")


def _cluster_texts(
    documents: DataFrame, similarity: Similarity, text: str, doc_id: str
) -> DataFrame:
    """Return ``key``, ``size`` and ``first`` for each distinct non-blank text.

    ``first`` holds the id and key of the component's representative.
    """
    keyed_df = _keyed_texts(documents, text, doc_id)
    with steps(documents.sparkSession) as checkpoint:
        texts_df, sets_df = build_gram_sets(
            keyed_df, similarity.width, similarity.percent, checkpoint
        )
        joined_df = texts_df.join(
            _find_components(sets_df, similarity, checkpoint), "key", "left"
        )
        members_df = joined_df.withColumn("component", coalesce("component", "key"))
        sort_key = struct(col("id").isNull().alias("unnamed"), "id", "key")
        representatives_df = members_df.groupBy("component").agg(
            F.min(sort_key).alias("first")
        )
        clusters_df = lookup_join(members_df, representatives_df, ["component"]).select(
            "key", "size", "first"
        )
        return materialize(clusters_df, "near-duplicates")


def _keyed_texts(documents: DataFrame, text: str, doc_id: str) -> DataFrame:
    columns = alias_columns(
        key=text_fingerprint(text),
        id=col(doc_id).cast("long"),
        text=null_to_empty(text),
    )
    return documents.select(columns)


def _find_components(
    sets: DataFrame, similarity: Similarity, checkpoint: Materializer
) -> DataFrame:
    """Return the connected ``component`` of every ``key`` with at least one match."""
    postings_df = checkpoint(_prefix_postings_with_hubs(sets, similarity))
    hub_pairs_df = postings_df.filter(
        _passes_overlap_bounds("text", "hub", similarity)
    ).select(*_pair("text", "hub"))
    hub_edges_df = checkpoint(
        _links(hub_pairs_df, sets, similarity).select(*_EDGE_COLUMNS)
    )
    components_df = cluster_edges(hub_edges_df).withColumnRenamed("node", "key")

    hub_components_df = components_df.toDF("hub_key", "hub_component")
    labelled_df = postings_df.select(
        "gram", "blocks", "text", "text.key", col("hub.key").alias("hub_key")
    )
    labelled_df = lookup_join(
        labelled_df.join(components_df, "key", "left"),
        hub_components_df,
        ["hub_key"],
        "left",
    )
    component = coalesce("component", "key")
    unmatched_df = labelled_df.filter(
        component != coalesce("hub_component", "hub_key")
    ).select(
        "gram", "blocks", *alias_columns(other=col("text"), other_component=component)
    )
    candidates_df = checkpoint(
        _join_on_gram(labelled_df, unmatched_df)
        .filter(
            (component != col("other_component"))
            & _passes_overlap_bounds("text", "other", similarity)
        )
        .select(*_pair("text", "other"))
    )
    if candidates_df.isEmpty():
        return components_df
    extra_edges_df = checkpoint(
        _links(candidates_df, sets, similarity).select(*_EDGE_COLUMNS)
    )
    if extra_edges_df.isEmpty():
        return components_df
    merged_df = cluster_edges(
        components_df.toDF("node", "neighbour").unionByName(extra_edges_df)
    )
    return merged_df.withColumnRenamed("node", "key")


def _prefix_postings_with_hubs(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return a row for each prefix ``gram`` of a ``text``, along with that n-gram's ``hub``.

    The hub is the text in which the n-gram ranks earliest relative to set size. ``onwards`` counts
    a text's n-grams from this one on, in rarest-first order. It is an upper bound on the overlap
    of two texts whose rarest common n-gram is this one.
    """
    suffix_size = col("size") - col("unshared") - col("place")
    text_struct = struct(
        "key", "size", "unshared", "sketch", suffix_size.alias("onwards")
    ).alias("text")
    postings_df = sets.select("*", posexplode("rarest").alias("place", "gram")).select(
        "gram", text_struct
    )
    hub_score = struct((col("text.onwards") / col("text.size")).alias("share"), "text")
    hubs_df = (
        postings_df.groupBy("gram")
        .agg(
            *alias_columns(
                hub=F.max(hub_score)["text"],
                smallest=F.min("text.size"),
                texts=count("*"),
            )
        )
        .filter(col("texts") > 1)
    )
    can_match = similarity.is_met(
        col("text.onwards"), col("text.size") + col("smallest")
    )
    return (
        lookup_join(postings_df, hubs_df, ["gram"])
        .filter(can_match & (col("text.key") != col("hub.key")))
        .select("gram", ceil(col("texts") / BLOCK_TEXTS).alias("blocks"), "text", "hub")
    )


def _join_on_gram(texts: DataFrame, other_texts: DataFrame) -> DataFrame:
    """Join on ``gram``, salting frequent n-grams into ``blocks`` to spread them across tasks."""
    salted_df = texts.withColumn("block", pmod("text.key", "blocks"))
    replicated_df = other_texts.withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    return salted_df.join(replicated_df.drop("blocks"), ["gram", "block"])


def _passes_overlap_bounds(text: str, other: str, similarity: Similarity) -> Column:
    """Test whether the upper bounds on a pair's overlap meet the similarity threshold.

    The Hamming distance between sketches never exceeds the size of the sets' symmetric difference.
    """
    a, b = col(text), col(other)
    hamming_distances = (
        bit_count(a["sketch"][i].bitwiseXOR(b["sketch"][i]))
        for i in range(SKETCH_WORDS)
    )
    min_difference = sum(hamming_distances, a["unshared"] + b["unshared"])
    sizes = a["size"] + b["size"]
    return similarity.is_met(
        least(a["onwards"], b["onwards"], (sizes - min_difference) / 2), sizes
    )


def _pair(text: str, other: str) -> list[Column]:
    a, b = col(text), col(other)
    keys = a["key"], b["key"]
    return alias_columns(
        node=greatest(*keys), neighbour=least(*keys), sizes=a["size"] + b["size"]
    )


def _links(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Sum each candidate pair's overlap across fragments and keep pairs that meet the threshold."""
    segments_df = sets.select("key", posexplode("segments")).filter(size("col") > 0)
    left_df = lookup_join(
        pairs.distinct(), segments_df.toDF("node", "fragment", "ours"), ["node"]
    )
    right_df = segments_df.toDF("neighbour", "fragment", "theirs")
    return (
        lookup_join(left_df, right_df, ["neighbour", "fragment"])
        .groupBy("node", "neighbour", "sizes")
        .agg(F.sum(size(array_intersect("ours", "theirs"))).alias("overlap"))
        .filter(similarity.is_met(col("overlap"), col("sizes")))
    )
