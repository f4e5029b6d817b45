"""Document fingerprints based on Theobald, Siddharth and Paepcke, "SpotSigs" (SIGIR 2008).

Stop words are frequent in prose and rare in menus, lists and advertisements. A *signature* is a
stop word, the anchor, plus a chain of the content words that follow it. A text's fingerprint is
its set of signatures, and fingerprints are compared by Jaccard similarity.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from girolake.functions import columns, let, literal, one_of
from girolake.lake.scratch import checkpoint_to_parquet, working_space
from girolake.llm.documents import with_struct_fields
from girolake.operators.components import connected_components
from girolake.operators.joins import lookup_join

# Articles, auxiliaries, conjunctions and prepositions of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a and are as at be by for from has have in is it of on that the this to was were will with
    als auf das dem den der des die ein eine für im ist mit nicht sich sind und von wird zu
    au avec dans de du en est et la le les par pas pour que qui sont sur un une
    al con del el es las lo los no para por se son su una y
    """.split())


@dataclass(frozen=True)
class SpotSigsConfig:
    """Signature settings: one of ``anchors``, then ``length`` content words ``distance`` apart."""

    anchors: frozenset[str] = STOP_WORDS
    length: int = 3
    distance: int = 2


DEFAULT_SPOTSIGS_CONFIG = SpotSigsConfig()


def signatures(text_expr: str, config: SpotSigsConfig = DEFAULT_SPOTSIGS_CONFIG) -> str:
    """Build SQL for a full text's fingerprint: its sorted, distinct 64-bit signature hashes.

    Words are lowercased runs of letters and digits, and chains are truncated at the end of the
    text. If no anchor is followed by a content word, every word is treated as both, so that such
    texts remain distinguishable. Null text and text with no words produce an empty set.
    """
    is_anchor = one_of("word", sorted(config.anchors))
    offsets = range(0, config.length * config.distance, config.distance)

    # The anchor at index `place` follows `earlier` anchors, and so `place - earlier` content words.
    chain = ", ".join(f"get(content, place - earlier + {offset})" for offset in offsets)
    anchored_hashes = (
        f"transform(spots, (place, earlier) -> xxhash64(words[place], {chain}))"
    )
    fallback_chain = ", ".join(
        f"get(words, place + {offset + 1})" for offset in offsets
    )
    fallback_hashes = (
        f"transform(words, (word, place) -> xxhash64(word, {fallback_chain}))"
    )

    anchor_positions = f"array_remove(transform(words, (word, place) -> if({is_anchor}, place, -1)), -1)"
    separator_pattern = literal(r"[^a-z\p{L}\p{M}\p{N}]+")
    return let(
        f"sort_array(array_distinct(if(size(spots) > 0, {anchored_hashes}, {fallback_hashes})))",
        words=f"array_remove(split(lower(coalesce({text_expr}, '')), {separator_pattern}), '')",
        content=f"filter(words, word -> NOT {is_anchor})",
        spots=f"filter({anchor_positions}, (place, earlier) -> place - earlier < size(content))",
    )


def add_signatures(
    docs: DataFrame, config: SpotSigsConfig = DEFAULT_SPOTSIGS_CONFIG
) -> DataFrame:
    """Add a ``signatures`` column. Identical texts get identical signatures."""
    return with_struct_fields(
        docs, F.expr(f"struct({signatures('text', config)} AS signatures)")
    )


def fingerprint_to_hex(fingerprint: str) -> str:
    """Build SQL that encodes a fingerprint as one string, with 16 hex digits per signature."""
    return f"array_join(transform({fingerprint}, hash -> lpad(hex(hash), 16, '0')), '')"


def jaccard_similarity(left: str, right: str, threshold: float = 0.0) -> str:
    """Build SQL for the Jaccard similarity of two fingerprints. Two empty sets score 1.

    Short-circuits to 0 when the set sizes alone rule out reaching ``threshold``.
    """
    sizes = f"size({left}), size({right})"
    jaccard = let(
        f"common / (size({left}) + size({right}) - common)",
        common=f"size(array_intersect({left}, {right}))",
    )
    return (
        f"CASE WHEN greatest({sizes}) = 0 THEN 1D"
        f" WHEN least({sizes}) / greatest({sizes}) < {threshold}D THEN 0D ELSE {jaccard} END"
    )


def group_by_similarity(
    docs: DataFrame,
    threshold: float = 0.8,
    config: SpotSigsConfig = DEFAULT_SPOTSIGS_CONFIG,
    panel_entries: int = 512,
) -> DataFrame:
    """Group near-duplicates and return each row's ``doc_id`` and ``group_id``.

    ``group_id`` is the lowest id in the row's connected component of the similarity graph.

    Fingerprints are deduplicated and indexed into posting lists, one per rare signature and set
    size bucket. Each is first compared with the heads of its lists, which resolves a group of
    near-duplicates in linear time. Only those left outside a list's largest group are then compared
    with the rest of the list, so no match is missed. For that join, each list is split into panels
    (blocks) of about ``panel_entries`` entries; the panel size does not affect the result.

    Texts with no words form singleton groups, and duplicate rows get the same group. If every id
    in a group is null, its ``group_id`` is null.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    node_id = "if(size(signatures) = 0, NULL, xxhash64(signatures))"
    with working_space(docs.sparkSession):
        doc_signatures = add_signatures(docs.select("doc_id", "text"), config)
        doc_nodes = checkpoint_to_parquet(
            doc_signatures.select(*columns("doc_id", "signatures", node=node_id))
        )
        fingerprints = checkpoint_to_parquet(
            doc_nodes.drop("doc_id").dropna().dropDuplicates(["node"])
        )
        postings = checkpoint_to_parquet(_build_inverted_index(fingerprints, threshold))

        head_edges = _verify_candidate_pairs(
            postings.select(*columns(a="head", b="node")), fingerprints, threshold
        )
        candidates = _find_candidate_pairs(
            postings, connected_components(head_edges), threshold, panel_entries
        )
        edges = head_edges.union(
            _verify_candidate_pairs(candidates, fingerprints, threshold)
        )

        grouped = checkpoint_to_parquet(
            _with_group(doc_nodes.drop("signatures"), connected_components(edges))
        )
        min_doc_ids = grouped.groupBy("node_group").agg(*columns(first="min(doc_id)"))
        joined = lookup_join(
            grouped, min_doc_ids, key="node_group", row_id="xxhash64(doc_id)"
        )
        return checkpoint_to_parquet(
            joined.selectExpr("doc_id", "nvl(first, doc_id) group_id"), lasting=True
        )


def _build_inverted_index(fingerprints: DataFrame, threshold: float) -> DataFrame:
    """Return the inverted index postings, each with the ``head`` (lowest node) of its ``list``.

    Uses prefix filtering: a set is indexed under its rarest signatures for as long as the
    ``remaining`` ones could reach the threshold, in every size bucket that could hold a smaller match.
    """
    exploded = fingerprints.selectExpr(
        "node", "size(signatures) AS size", "explode(signatures) AS signature"
    )
    signature_counts = exploded.groupBy("signature").agg(*columns(holders="count(*)"))
    remaining = "row_number() OVER (PARTITION BY node ORDER BY holders DESC, signature)"
    size_buckets = (
        f"sequence(int(log2(greatest(floor(size * {threshold}D), 1))), int(log2(size)))"
    )
    postings = checkpoint_to_parquet(
        lookup_join(exploded, signature_counts, key="signature", row_id="node")
        .filter("holders > 1")
        .selectExpr("*", f"{remaining} AS remaining")
        .filter(f"remaining / size >= {threshold}D")
        .selectExpr("*", f"explode({size_buckets}) AS part")
        .select(*columns("node", "size", "remaining", list="xxhash64(signature, part)"))
    )
    list_heads = postings.groupBy("list").agg(*columns(head="min(node)"))
    return lookup_join(postings, list_heads, key="list", row_id="node")


def _find_candidate_pairs(
    postings: DataFrame, components: DataFrame, threshold: float, panel_entries: int
) -> DataFrame:
    """Return pairs that share a posting list, are not yet grouped and could reach the threshold.

    List heads are skipped because they have already been compared with their whole list. The join
    key includes a panel index for each side, which spreads a long list across many tasks.
    """
    grouped = checkpoint_to_parquet(
        _with_group(postings.filter("node != head"), components)
    )
    panel_grids = (
        grouped.groupBy("list", "node_group")
        .agg(*columns(members="count(*)"))
        .groupBy("list")
        .agg(
            *columns(
                main="max(struct(members, node_group)).node_group",
                height=f"ceil((sum(members) - max(members)) / {panel_entries})",
                width=f"ceil(sum(members) / {panel_entries})",
            )
        )
    )
    unresolved = checkpoint_to_parquet(
        grouped.join(checkpoint_to_parquet(panel_grids.filter("height > 0")), "list")
    )
    minority_postings = unresolved.filter("node_group != main").selectExpr(
        "*", "pmod(node, height) AS down", "explode(sequence(0, width - 1)) AS across"
    )
    all_postings = unresolved.selectExpr(
        "*", "explode(sequence(0, height - 1)) AS down", "pmod(node, width) AS across"
    )
    max_overlap = "least(one.remaining, other.remaining)"
    return (
        minority_postings.alias("one")
        .join(all_postings.alias("other"), ["list", "down", "across"])
        .filter("one.node_group != other.node_group")
        .filter(
            f"{max_overlap} / (one.size + other.size - {max_overlap}) >= {threshold}D"
        )
        .select(
            *columns(
                a="least(one.node, other.node)", b="greatest(one.node, other.node)"
            )
        )
    )


def _verify_candidate_pairs(
    pairs: DataFrame, fingerprints: DataFrame, threshold: float
) -> DataFrame:
    pairs = pairs.filter("a != b").distinct()
    for side in "ab":
        pairs = pairs.join(
            fingerprints.selectExpr(f"node AS {side}", f"signatures AS of_{side}"), side
        )
    similar_pairs = pairs.filter(
        f"{jaccard_similarity('of_a', 'of_b', threshold)} >= {threshold}D"
    )
    return checkpoint_to_parquet(similar_pairs.select("a", "b"))


def _with_group(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("node_group", F.coalesce("component", "node")).drop(
        "component"
    )
