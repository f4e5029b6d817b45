"""An exact similarity self-join on word shingles, as a blocked sparse matrix product.

Let A have a row per distinct shingle set and a column per shingle. A times its transpose holds all
overlaps, but only those that reach a bound derived from the two set sizes matter. So the product
is computed only within blocks of candidate rows:

1. Prefix filtering: with all columns in one global order, rarest first, two similar rows must share
   several of their leading columns, their prefixes. Only prefixes are shuffled.
2. Blocking: each shared prefix column defines a block, keyed by its lowest row. The columns of a
   near-duplicate group mostly yield the same key, so a row is in few blocks and most are in none.
3. Each block is split into panels of bounded size, and one task multiplies two panels. It emits a
   spanning forest of the links and a link count per row, never the pairs themselves.
4. Each panel is first compared only with itself and its block's first panel, which connects a large
   near-duplicate group in linear time. Only rows outside that group are compared with all others.

Identical sets collapse into one row, so exact duplicates add no comparisons. Shingles and sets are
identified by 64-bit hashes; nothing else is approximate. Aggregates are materialized before joins,
because only then can adaptive query execution split a skewed column, block or group.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from girolake.functions import columns
from girolake.lake.scratch import checkpoint_to_parquet, working_space
from girolake.llm.documents import (
    DOC_KEY,
    join_on_doc_key,
    select_keyed_texts,
    split_by_key_bitmap,
    make_temp_column_prefix,
    with_struct_fields,
)
from girolake.llm.incidence import label_components, count_pairwise_overlaps
from girolake.llm.shingles import (
    count_shingles,
    get_rarest_shingles,
    hash_shingle_set,
    iter_shingle_sets,
)
from girolake.operators.components import connected_components

_ROW_TYPE = pa.struct(
    {"node": pa.int64(), "size": pa.int64(), "prefix": pa.list_(pa.int64())}
)
_ALL_PANELS = "sequence(0, panels - 1)"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings. Only ``shingle_words`` and ``threshold`` affect the result.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text is a single shingle.
        threshold: Minimum Jaccard similarity for two sets to be linked.
        slack: Extra prefix length, as a fraction (below 1) of the set size. Higher values shuffle
            more data but prune more rows with coincidental overlap from the blocks.
        sketch_bits: Log2 of the number of counters in the sketch that orders columns, at least 8.
            A larger corpus needs more counters to distinguish rare shingles from frequent ones.
        panel_rows: Upper bound on the average number of rows per panel.
        panel_entries: Upper bound on the average number of shingles per panel.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    slack: float = 0.04
    sketch_bits: int = 21
    panel_rows: int = 512
    panel_entries: int = 250_000

    def __post_init__(self) -> None:
        if not (
            self.shingle_words > 0 and 0 < self.threshold <= 1 and 0 <= self.slack < 1
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as numerator and denominator, to avoid rounding errors in comparisons."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def find_similarity_groups(
    docs: DataFrame,
    config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG,
    count_links: bool = False,
) -> DataFrame:
    """Return one row per document with its connected component in the similarity graph.

    The output has ``doc_id``, ``n_shingles`` (the shingle set size), ``component_id`` (the lowest
    id in the group) and ``is_first`` (whether the document is first in its group). ``count_links``
    adds ``n_links``, the number of directly linked documents. That requires the full product of
    every block, which is quadratic in the number of distinct sets in a group.

    Words are split on ASCII whitespace, and A-Z are lowercased. Null texts and texts without words
    have no links. Duplicate rows count once. Documents with a null id are linked like any other;
    a group in which all ids are null has a null ``component_id``.
    """
    texts = select_keyed_texts(docs)
    with working_space(docs.sparkSession):
        signatures = checkpoint_to_parquet(_rows(texts, config))
        documents = signatures.drop("prefix").distinct()
        distinct_sets = checkpoint_to_parquet(
            documents.filter("size > 0")
            .groupBy("node")
            .agg(
                *columns(first="min(struct(doc, text_hash, doc_id))", copies="count(*)")
            )
        )
        candidates = _collect_candidate_blocks(
            _assign_blocks(signatures, config), config
        ).join(distinct_sets, "node")
        members = candidates.selectExpr(
            "node", "blocks", "copies", "first.doc", "first.text_hash"
        )
        panel_members = _assign_panels(
            checkpoint_to_parquet(_with_text(checkpoint_to_parquet(members), texts))
        )

        paired_panels = (
            _ALL_PANELS
            if count_links
            else f"if(panel = 0, {_ALL_PANELS}, array(0, panel))"
        )
        links = _links(
            panel_members.withColumn("opposite", F.expr(paired_panels)), config
        )
        components = connected_components(links.select(*columns(a="node", b="root")))
        if not count_links:
            components = _merge_cross_panel_components(
                components, panel_members, config
            )

        groups = _assign_document_groups(documents, distinct_sets, links, components)
        return checkpoint_to_parquet(
            groups if count_links else groups.drop("n_links"), lasting=True
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep one unchanged row per :func:`find_similarity_groups` group, the one with the lowest id."""
    keep_col = make_temp_column_prefix(docs)
    keep_flags = find_similarity_groups(docs, config).selectExpr(
        *DOC_KEY, f"is_first AS {keep_col}"
    )
    return (
        join_on_doc_key(docs, keep_flags, drop_repeats=True)
        .filter(keep_col)
        .drop(keep_col)
    )


def _rows(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each text's signature: its shingle set's hash (``node``), ``size`` and ``prefix``."""
    shingle_words, (numerator, denominator) = config.shingle_words, config.ratio
    sketch = count_shingles(texts, shingle_words, config.sketch_bits)

    def compute_signature(shingles: np.ndarray) -> tuple[int | None, int, np.ndarray]:
        size = len(shingles)
        max_unmatched = size * (denominator - numerator) // denominator
        prefix = get_rarest_shingles(
            shingles, max_unmatched + 1 + math.floor(config.slack * size), sketch
        )
        return hash_shingle_set(shingles) if size else None, size, prefix.view(np.int64)

    @F.arrow_udf("node long, size long, prefix array<long>")
    def compute_batch_signatures(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                compute_signature(shingles)
                for shingles in iter_shingle_sets(batch, shingle_words)
            ],
            _ROW_TYPE,
        )

    return with_struct_fields(texts, compute_batch_signatures("text")).drop("text")


def _assign_blocks(signatures: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign rows to blocks so that any two linked rows share a ``block``.

    A matching set has at least ``min_overlap`` shingles, so the slack guarantees that the two
    prefixes share at least ``min_prefix_overlap`` columns. The rarest of those is enough to block
    on, so each row can skip its ``min_prefix_overlap - 1`` most frequent columns. Blocks are also
    split into power-of-two size bands, and a row is added to the bands of its smaller candidates.
    """
    numerator, denominator = config.ratio
    min_overlap = f"((size * {numerator} + {denominator - 1}) DIV {denominator})"
    min_prefix_overlap = f"1 + floor({config.slack}D * {min_overlap})"

    prefix_entries = signatures.selectExpr("node", "size", "explode(prefix) AS shingle")
    shingle_stats = prefix_entries.groupBy("shingle").agg(
        *columns(lowest="min(node)", highest="max(node)", holders="count(*)")
    )
    shared_shingles = checkpoint_to_parquet(
        shingle_stats.filter("lowest < highest").drop("highest")
    )

    frequency_rank = (
        "row_number() OVER (PARTITION BY node ORDER BY holders DESC, shingle)"
    )
    size_bands = f"sequence(int(log2({min_overlap})), int(log2(size)))"
    return checkpoint_to_parquet(
        prefix_entries.join(shared_shingles, "shingle")
        .distinct()
        .selectExpr("*", f"{frequency_rank} AS place")
        .filter(f"place >= {min_prefix_overlap}")
        .selectExpr("*", f"explode({size_bands}) AS band")
        .select(*columns("node", "size", block="xxhash64(lowest, band)"))
        .distinct()
    )


def _collect_candidate_blocks(
    memberships: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Collect each row's ``blocks`` with their panel counts, excluding singleton blocks."""
    required_panels = (
        f"greatest(count(*) / {config.panel_rows}, sum(size) / {config.panel_entries})"
    )
    blocks = memberships.groupBy("block").agg(
        *columns(members="count(*)", panels=f"least(ceil({required_panels}), count(*))")
    )
    return (
        memberships.join(checkpoint_to_parquet(blocks.filter("members > 1")), "block")
        .groupBy("node")
        .agg(*columns(blocks="collect_list(struct(block, panels))"))
    )


def _with_text(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Add a representative text to each row. Texts are cheaper to shuffle than shingle sets."""
    candidates, _ = split_by_key_bitmap(texts, members)
    return (
        candidates.join(members, DOC_KEY)
        .dropDuplicates(["node"])
        .drop(*DOC_KEY, "doc_id")
    )


def _assign_panels(members: DataFrame) -> DataFrame:
    """Explode to one row per node and ``block``, adding its ``panel`` and ``lower_blocks``."""
    return members.selectExpr("*", "inline(blocks)").select(
        *columns(
            "node", "copies", "text", "block", "panels", panel="pmod(node, panels)"
        ),
        *columns(lower_blocks="filter(blocks.block, other -> other < block)"),
    )


def _links(panel_members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Multiply each panel by its ``opposite`` panels, linking pairs only in their lowest shared block.

    For each row with links in a tile, returns the ``root`` of its tree in the spanning forest and
    the number of documents it is linked to in that tile.
    """
    shingle_words, (numerator, denominator) = config.shingle_words, config.ratio

    def find_tile_links(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes, panels, copies = (
            tile[name].to_numpy() for name in ("node", "panel", "copies")
        )
        shingle_sets = list(iter_shingle_sets(tile["text"], shingle_words))
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        _, left_panel, right_panel = key
        side_ids = nodes if left_panel == right_panel else panels

        adjacency = count_pairwise_overlaps(shingle_sets) * (
            numerator + denominator
        ) >= numerator * (sizes[:, None] + sizes)
        adjacency &= side_ids[:, None] != side_ids
        adjacency &= (
            count_pairwise_overlaps(
                [blocks.values.to_numpy() for blocks in tile["lower_blocks"]]
            )
            == 0
        )
        result = {
            "node": nodes,
            "root": nodes[label_components(adjacency)],
            "links": adjacency @ copies,
        }
        return pa.table(result).filter(adjacency.any(axis=1))

    return checkpoint_to_parquet(
        panel_members.selectExpr("* EXCEPT (opposite)", "explode(opposite) AS other")
        .select(
            *columns("*", left="least(panel, other)", right="greatest(panel, other)")
        )
        .groupBy("block", "left", "right")
        .applyInArrow(find_tile_links, "node long, root long, links long")
    )


def _merge_cross_panel_components(
    components: DataFrame, panel_members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Merge components that are linked only through panel pairs not yet compared.

    Two rows in a block's largest component need not be compared. The other rows are reassigned to
    the first panels of a new layout, and only those panels are multiplied by every panel.
    """
    large_blocks = panel_members.filter("panels > 2").join(components, "node", "left")
    large_blocks = large_blocks.withColumn("component", F.coalesce("component", "node"))
    layouts = (
        large_blocks.groupBy("block", "panels", "component")
        .agg(*columns(members="count(*)"))
        .groupBy("block")
        .agg(
            *columns(
                main="max(struct(members, component)).component",
                within="ceil(max(panels) * max(members) / sum(members))",
                apart="ceil(max(panels) * (sum(members) - max(members)) / sum(members))",
            )
        )
    )
    pending_layouts = checkpoint_to_parquet(layouts.filter("apart > 0"))
    if pending_layouts.isEmpty():
        return components

    panel = "if(component = main, apart + pmod(node, within), pmod(node, apart))"
    paired_panels = "sequence(0, if(component = main, apart, apart + within) - 1)"
    reassigned = large_blocks.join(pending_layouts, "block").select(
        *columns(
            "node",
            "copies",
            "text",
            "block",
            "lower_blocks",
            panel=panel,
            opposite=paired_panels,
        )
    )
    new_links = _links(reassigned, config).select("node", "root")
    return connected_components(components.union(new_links).toDF("a", "b"))


def _assign_document_groups(
    documents: DataFrame,
    distinct_sets: DataFrame,
    links: DataFrame,
    components: DataFrame,
) -> DataFrame:
    """Join each shingle set's group and link count back onto its documents."""
    link_counts = links.groupBy("node").agg(*columns(partners="sum(links)"))
    linked_sets = distinct_sets.select("node", "first").join(components, "node")
    representatives = checkpoint_to_parquet(
        linked_sets.groupBy("component").agg(*columns(head="min(first)"))
    )
    node_groups = components.join(representatives, "component").join(
        link_counts, "node", "left"
    )
    set_results = distinct_sets.join(node_groups, "node", "left").select(
        *columns(
            "node",
            head="coalesce(head, first)",
            links="copies - 1 + coalesce(partners, 0)",
        )
    )
    return documents.join(checkpoint_to_parquet(set_results), "node", "left").select(
        *columns(
            *DOC_KEY,
            "doc_id",
            n_shingles="size",
            component_id="if(size = 0, doc_id, head.doc_id)",
            n_links="coalesce(links, 0)",
            is_first="size = 0 OR (doc = head.doc AND text_hash = head.text_hash)",
        )
    )
