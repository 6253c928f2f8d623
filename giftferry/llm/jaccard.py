"""Exact Jaccard similarity self-join on word shingles, using T-occurrence search over an inverted index.

1. Index all shingles to get the length of each text's posting lists.
2. Apply prefix filtering. A match must share T of a text's n shingles, so the two co-occur in one of their n - T + 1
   shortest posting lists. Most texts are the only entry in all of those lists and are pruned. The rest are assigned to
   the candidate *neighbourhood* keyed by each such list's lowest id.
3. Search each neighbourhood with DivideSkip, in blocks of bounded size.

Identical sets are deduplicated before the search. Shingles are compared by 64-bit hashes and sets by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftferry.llm.bloom import BloomFilter
from giftferry.llm.divide_skip import InvertedIndex
from giftferry.llm.ragged import (
    lengths_to_offsets,
    pack,
    concat_ranges,
    run_offsets,
    unpack,
)
from giftferry.llm.tasks import Batches, select_id_and_text, broadcast_value, stage
from giftferry.llm.words import (
    hash_sequence,
    token_boundaries,
    split_batches,
    split_words,
)
from giftferry.operators.graph import connected_components
from giftferry.operators.lookups import keep_matching, lookup

# Target number of postings per bucket. A task builds posting lists one bucket at a time.
BUCKET_POSTINGS = 1 << 20
# Very long posting lists (hot keys) are detected from a 1-in-N sample of texts and never materialised. Their estimated
# length only determines the order in which lists are probed, so sampling does not affect the result.
SAMPLE_ONE_IN = 512
SAMPLE_HITS = 4
MAX_SAMPLED_LISTS = 1 << 20
# Per-text overhead added to the shingle count when sizing blocks. Bounds the number of very short texts per block.
TEXT_WEIGHT = 100
MAX_FILTER_BYTES = 64 << 20

_DOC_KEY_TYPE = "struct<id: long, text_hash: long>"
_LINKS_SCHEMA = f"head long, a {_DOC_KEY_TYPE}, b {_DOC_KEY_TYPE}, root {_DOC_KEY_TYPE}, intersection long, union long"
_IS_ELIGIBLE = "size > 0 AND doc.id IS NOT NULL"


@dataclass(frozen=True)
class JaccardConfig:
    """Texts are linked if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    ``block_shingles`` controls how many shingles one search holds in memory. It does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    block_shingles: int = 500_000

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.block_shingles) < 1
        ):
            raise ValueError(
                f"{self} needs positive sizes and a percentage from 1 to 100"
            )

    def needed_overlap(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        return -(-self.percent * (size + other_sizes) // (100 + self.percent))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes as a ragged array. Texts under ``width`` words get one hash."""
    words = split_words(texts)
    lengths = np.diff(words.offsets)
    starts = words.offsets[:-1] + width * np.arange(len(lengths))
    padded = np.zeros(len(words.codes) + width * (len(lengths) + 1), np.uint64)
    padded[concat_ranges(starts, lengths)] = words.hashes()[words.codes]

    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    shingles = hash_sequence(
        *(padded[shift : shift - width] for shift in range(width))
    )[concat_ranges(starts, counts)]
    shingles = shingles.view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    unique_indices = token_boundaries(shingles, offsets)[:-1]
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def _with_doc_key(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select ``text`` and a composite key ``doc`` that sorts by id and distinguishes different texts sharing an id."""
    doc_key = F.struct("id", F.xxhash64("text").alias("text_hash"))
    return select_id_and_text(docs, id_column, text_column).select(
        doc_key.alias("doc"), "text"
    )


def _group_identical_sets(texts: DataFrame, config: JaccardConfig) -> DataFrame:
    """Return each row's ``doc``, shingle set ``size`` and set ``representative`` (itself if the set is empty)."""

    def fingerprint_sets(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            shingles, offsets = shingle_sets(batch["text"], config.shingle_words)
            digests = [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets.tolist())
            ]
            yield pa.record_batch(
                {"doc": batch["doc"], "size": np.diff(offsets), "digest": digests}
            )

    fingerprints = stage(
        texts.mapInArrow(
            fingerprint_sets, f"doc {_DOC_KEY_TYPE}, size long, digest binary"
        )
    )
    is_eligible = F.expr(_IS_ELIGIBLE)
    first_docs = (
        fingerprints.filter(is_eligible)
        .groupBy("digest")
        .agg(F.min("doc").alias("first"))
    )
    representative = (
        F.when(is_eligible, F.col("first"))
        .otherwise(F.col("doc"))
        .alias("representative")
    )
    return stage(
        lookup(fingerprints, first_docs, "digest").select("doc", "size", representative)
    )


def _postings(
    batches: Batches, config: JaccardConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in split_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], config.shingle_words)
        yield shingles, np.repeat(batch["id"].to_numpy(), np.diff(offsets))


def _sample_posting_lists(
    texts: DataFrame, config: JaccardConfig
) -> dict[str, np.ndarray]:
    """Return the ``shingle``, estimated ``length`` and a ``head`` of the longest posting lists, sorted by shingle."""

    def emit_postings(batches: Batches) -> Batches:
        return (
            pa.record_batch({"shingle": shingles, "id": ids})
            for shingles, ids in _postings(batches, config)
        )

    sample = texts.filter(F.xxhash64("id") % SAMPLE_ONE_IN == 0).mapInArrow(
        emit_postings, "shingle long, id long"
    )
    stats = sample.groupBy("shingle").agg(
        (F.count("*") * SAMPLE_ONE_IN).alias("length"), F.min("id").alias("head")
    )
    longest = stats.filter(F.col("length") >= SAMPLE_HITS * SAMPLE_ONE_IN).orderBy(
        F.desc("length"), "shingle"
    )
    table = longest.limit(MAX_SAMPLED_LISTS).toArrow().sort_by("shingle")
    return {name: table[name].to_numpy() for name in table.column_names}


def _shared_posting_lists(
    texts: DataFrame, config: JaccardConfig, n_postings: int
) -> DataFrame:
    """Count each ``id``'s non-singleton posting lists as ``weight``, grouped by ``length`` and lowest id (``head``).

    Shingles use 32-bit keys within a bucket. A hash collision merges two lists, which can only add candidates.
    """
    hot_lists = broadcast_value(
        texts.sparkSession, _sample_posting_lists(texts, config)
    )
    n_buckets = n_postings // BUCKET_POSTINGS + 1

    def assign_buckets(batches: Batches) -> Batches:
        hot_shingles = hot_lists.value["shingle"]
        for shingles, ids in _postings(batches, config):
            buckets = (shingles >> 32) % n_buckets
            keys = shingles.astype(np.uint32)
            if len(hot_shingles):
                # Avoid skew by hashing the postings of hot shingles by id into separate, negatively numbered buckets.
                indices = hot_shingles.searchsorted(shingles)
                hot = np.flatnonzero(
                    hot_shingles.take(indices, mode="clip") == shingles
                )
                buckets[hot], keys[hot] = (
                    -1 - hash_sequence(ids[hot], bits=32).view(np.int64) % n_buckets,
                    indices[hot],
                )
            order = np.sort(buckets << 32 | np.arange(len(ids))) & 0xFFFFFFFF
            offsets = run_offsets(buckets[order])
            columns = [
                buckets[order[offsets[:-1]]],
                pack(keys[order], offsets),
                pack(ids[order], offsets),
            ]
            yield pa.record_batch(columns, ["bucket", "keys", "ids"])

    def count_lists(bucket: pa.Table) -> pa.Table:
        keys = unpack(bucket["keys"], np.uint32)[0]
        ids = unpack(bucket["ids"], np.int64)[0]
        if bucket["bucket"][0].as_py() < 0:
            entries = pa.table(
                {
                    "id": ids,
                    **{
                        name: hot_lists.value[name][keys] for name in ("length", "head")
                    },
                }
            )
        else:
            by_key = np.sort(keys.astype(np.int64) << 31 | np.arange(len(keys)))
            ids = ids[by_key & 0x7FFFFFFF]
            offsets = run_offsets(by_key >> 31)
            lengths = np.diff(offsets)
            heads = np.minimum.reduceat(ids, offsets[:-1])
            shared = np.where(lengths > 1, lengths, 0)
            members = ids[concat_ranges(offsets[:-1], shared)]
            entries = pa.table(
                {
                    "id": members,
                    "length": np.repeat(lengths, shared),
                    "head": np.repeat(heads, shared),
                }
            )
        weights = entries.group_by(entries.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        return weights.rename_columns({"count_all": "weight"})

    bucketed = texts.mapInArrow(assign_buckets, "bucket long, keys binary, ids binary")
    counts = stage(
        bucketed.groupBy("bucket").applyInArrow(
            count_lists, "id long, length long, head long, weight long"
        )
    )
    return (
        counts.repartition("id")
        .groupBy("id", "length", "head")
        .agg(F.sum("weight").alias("weight"))
    )


def _candidate_neighbourhoods(
    texts: DataFrame, doc_sets: DataFrame, config: JaccardConfig
) -> DataFrame:
    """Return one row per neighbourhood (``head``) and representative (``doc``) that may have a match in it.

    ``reach`` counts the text's shingles from this posting list onwards, ordered by list length. It is an upper bound on
    the overlap with any text that first co-occurs with it here. Each neighbourhood is partitioned into ``blocks``
    blocks, and ``anchor`` is its most typical text.
    """
    indexed = texts.select("doc.id", "text").filter("id IS NOT NULL")
    posting_lists = _shared_posting_lists(
        indexed, config, doc_sets.agg(F.sum("size")).first()[0] or 0
    )
    longest_first_window = Window.partitionBy("id").orderBy(
        F.desc("length"), F.desc("head")
    )
    members = stage(
        posting_lists.withColumn("reach", F.sum("weight").over(longest_first_window))
        .join(
            doc_sets.filter("doc = representative AND size > 0").select(
                "doc.id", "doc", "size"
            ),
            "id",
        )
        .filter(100 * F.col("reach") >= config.percent * F.col("size"))
        .groupBy("id", "doc", "size", "head")
        .agg(F.least(F.max("reach"), "size").alias("reach"))
        .drop("id")
    )
    neighbourhood_stats = members.groupBy("head").agg(
        F.count("*").alias("texts"),
        F.min("size").alias("smallest"),
        F.ceil(F.sum(F.col("size") + TEXT_WEIGHT) / config.block_shingles).alias(
            "blocks"
        ),
        F.expr("min(struct(size - 2 * reach, doc)).doc").alias("anchor"),
    )
    can_meet_threshold = (100 + config.percent) * F.col(
        "reach"
    ) >= config.percent * F.expr("size + smallest")
    eligible = lookup(
        members, neighbourhood_stats.filter("texts > 1"), "head", "inner"
    ).filter(can_meet_threshold)
    return stage(
        eligible.selectExpr(
            "head",
            "doc",
            "reach",
            "anchor",
            "blocks",
            "pmod(xxhash64(doc), blocks) AS block",
        )
    )


def _search_block(
    rows: list[dict], config: JaccardConfig, every_link: bool
) -> list[dict]:
    """Find links from each query row (``asks``) to earlier candidate rows (``answers``).

    Unless ``every_link`` is set, rows that are already connected are not compared, so a group of near-duplicates needs
    one link per member. A link's ``root`` is the earliest row known to be in the same component.
    """
    index = InvertedIndex([row["set"] for row in rows])
    sizes = np.array([len(row["set"]) for row in rows])
    max_overlap, is_candidate = (
        np.array([row[name] for row in rows]) for name in ("reach", "answers")
    )
    roots, links = np.arange(len(rows)), []
    for query in (i for i, row in enumerate(rows) if row["asks"] and i > 0):
        min_overlap = config.needed_overlap(sizes[query], sizes)
        candidate_mask = bytearray(
            is_candidate & (np.minimum(max_overlap, max_overlap[query]) >= min_overlap)
        )
        mask_view = np.frombuffer(candidate_mask, bool)
        mask_view[query:] = False
        for match, overlap in index.divide_skip(query, min_overlap, candidate_mask):
            links.append((match, query, overlap))
            if not every_link:
                connected = (roots == roots[match]) | (roots == roots[query])
                roots[connected], mask_view[connected] = (
                    min(roots[match], roots[query]),
                    False,
                )
    docs = [row["doc"] for row in rows]
    head = rows[0]["head"]
    return [
        dict(
            head=head,
            a=docs[a],
            b=docs[b],
            root=docs[roots[b]],
            intersection=overlap,
            union=sizes[a] + sizes[b] - overlap,
        )
        for a, b, overlap in links
    ]


def _search_blocks(
    assignments: DataFrame, texts: DataFrame, config: JaccardConfig, every_link: bool
) -> DataFrame:
    """Search each ``(head, block, visit)`` group of ``assignments`` independently, with ``settled`` texts first."""

    def iter_rows(batches: Batches) -> Iterator[dict]:
        for batch in split_batches(batches):
            shingles, offsets = shingle_sets(batch["text"], config.shingle_words)
            for row, shingle_set in zip(
                batch.drop_columns("text").to_pylist(),
                np.split(shingles, offsets[1:-1]),
            ):
                yield {**row, "set": shingle_set}

    def search_partition(batches: Batches) -> Batches:
        for _, block in groupby(
            iter_rows(batches), lambda row: (row["head"], row["block"], row["visit"])
        ):
            if links := _search_block(list(block), config, every_link):
                yield pa.RecordBatch.from_pylist(links)

    blocks = lookup(assignments, texts, "doc", "inner").repartition(
        "head", "block", "visit"
    )
    sorted_blocks = blocks.sortWithinPartitions(
        "head", "block", "visit", F.desc("settled"), "doc"
    )
    return stage(sorted_blocks.mapInArrow(search_partition, _LINKS_SCHEMA))


def _assign_to_blocks(
    members: DataFrame, block: Column, salt: Column, asks: bool, answers: bool
) -> DataFrame:
    assigned = members.withColumn("block", block).withColumn("visit", salt)
    role_flags = {"asks": F.lit(asks), "answers": F.lit(answers)}
    return assigned.select(
        "head", "block", "visit", "doc", "reach", "settled"
    ).withColumns(role_flags)


def _find_links(
    texts: DataFrame, doc_sets: DataFrame, config: JaccardConfig, every_link: bool
) -> DataFrame:
    """Find links between representatives: all if ``every_link`` is set, else enough to give the same components.

    The first pass searches each block together with its neighbourhood's anchor. Texts connected to the anchor are
    marked ``settled``, since further links among them cannot change the components. The second pass queries the
    remaining texts against every other block. This keeps the cost linear for a very large group of near-duplicates,
    without missing links when the group is not uniform.
    """
    members = _candidate_neighbourhoods(texts, doc_sets, config)
    # Few texts belong to a neighbourhood, so use a Bloom filter to drop the rest before the join's shuffle.
    bloom = BloomFilter.build(
        members.select(F.xxhash64("doc")), bits_per_key=16, max_bytes=MAX_FILTER_BYTES
    )
    texts = stage(keep_matching(bloom.filter(texts, F.xxhash64("doc")), members, "doc"))
    all_blocks = "sequence(0, blocks - 1)"

    block_id = F.explode(F.expr(f"if(doc = anchor, {all_blocks}, array(block))"))
    first_pass = _assign_to_blocks(
        members.withColumn("settled", F.expr("doc = anchor")),
        block_id,
        F.lit(0),
        True,
        True,
    )
    links = _search_blocks(first_pass, texts, config, every_link)

    multi_block = members.filter("blocks > 1 AND doc <> anchor")
    if multi_block.isEmpty():
        return links
    roots = links.select(
        "head", F.col("root").alias("anchor"), F.explode(F.array("a", "b")).alias("doc")
    ).distinct()
    multi_block = multi_block.join(
        roots.withColumn("settled", F.lit(True)), roots.columns, "left"
    ).fillna({"settled": False})
    salt_counts = multi_block.groupBy("head").agg(
        F.expr("ceil(max(blocks) * count_if(NOT settled) / count(*)) AS visits")
    )
    multi_block = stage(
        lookup(multi_block, salt_counts.filter("visits > 0"), "head", "inner")
    )

    other_blocks = F.explode(F.expr(f"array_remove({all_blocks}, block)"))
    queries = _assign_to_blocks(
        multi_block.filter("NOT settled"),
        other_blocks,
        F.expr("pmod(hash(doc), visits)"),
        True,
        False,
    )
    candidates = _assign_to_blocks(
        multi_block,
        F.col("block"),
        F.explode(F.expr("sequence(0, visits - 1)")),
        False,
        True,
    )
    return links.unionByName(
        _search_blocks(queries.unionByName(candidates), texts, config, every_link)
    )


def _count_links(doc_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the per-row ``n_links`` of each ``representative``. Duplicates are counted without enumerating pairs."""
    group_sizes = (
        doc_sets.filter(_IS_ELIGIBLE)
        .groupBy("representative")
        .agg(F.count("*").alias("n_links"))
    )
    edges_expr = "inline(array(struct(a AS representative, b AS partner), struct(b AS representative, a AS partner)))"
    symmetric_edges = links.filter("a <> b").selectExpr(edges_expr).distinct()
    cross_group = lookup(
        symmetric_edges, group_sizes, {"partner": "representative"}, "inner"
    ).drop("partner")
    within_group = group_sizes.withColumn("n_links", F.col("n_links") - 1)
    return (
        within_group.unionByName(cross_group)
        .groupBy("representative")
        .agg(F.sum("n_links").alias("n_links"))
    )


def near_duplicate_groups(
    docs: DataFrame,
    config: JaccardConfig = JaccardConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    count_links: bool = False,
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id``, the lowest id in its connected component.

    Words are split on ASCII whitespace, and A-Z is lower-cased. A text with fewer words than the shingle width forms a
    single shingle. Rows with a null id, null text or no words have no links and form their own component. The
    similarity threshold is inclusive. Rows that share an id are each compared by their own text. Empty input gives an
    empty result. Very long texts are not truncated, and all their shingles count towards the block size.

    ``count_links`` adds ``n_links``, the number of other rows that a row is linked to. This requires comparing every
    pair of distinct texts in a group, whereas grouping alone needs about one comparison per member.
    """
    texts = _with_doc_key(docs, id_column, text_column)
    doc_sets = _group_identical_sets(texts, config)
    links = _find_links(texts, doc_sets, config, every_link=count_links)
    root_edges = links.select("root", F.explode(F.array("a", "b")).alias("doc"))
    labelled = lookup(
        doc_sets,
        connected_components(root_edges, "root", "doc"),
        {"representative": "node"},
    )
    output_columns = {
        "n_shingles": doc_sets["size"],
        "component_id": F.coalesce("component", "representative")["id"],
    }
    if count_links:
        labelled = lookup(
            labelled, stage(_count_links(doc_sets, links)), "representative"
        )
        output_columns["n_links"] = F.coalesce("n_links", F.lit(0))
    return labelled.select("doc.id", *output_columns.values()).toDF(
        id_column, *output_columns
    )


def similar_pairs(
    docs: DataFrame,
    config: JaccardConfig = JaccardConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping that expands them to all documents.

    The first DataFrame has ``left_id <= right_id``, ``intersection`` and ``union``. Its ids are representatives: the
    lowest id among texts with identical sets. The second maps every row to its ``representative_id``. Edge cases are
    handled as in ``near_duplicate_groups``, which is far cheaper for large groups if individual pairs are not needed.
    """
    texts = _with_doc_key(docs, id_column, text_column)
    doc_sets = _group_identical_sets(texts, config)
    links = _find_links(texts, doc_sets, config, every_link=True).filter("a <> b")
    id_exprs = ("least(a.id, b.id) AS left_id", "greatest(a.id, b.id) AS right_id")
    pairs = links.selectExpr(*id_exprs, "intersection", "union").distinct()
    return pairs, doc_sets.select("doc.id", "representative.id").toDF(
        id_column, "representative_id"
    )
