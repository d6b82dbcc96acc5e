"""Pack documents into training sequences using best-fit bin packing with conflict constraints.

A document is split into multiple pieces only if it exceeds the sequence capacity. Open sequences
are sorted by remaining capacity, and each tracks its sources and duplicate clusters in two bitmaps.
The search starts at the fullest sequence that fits the piece and scans forward until it finds one
with no conflicts.

Pieces are sorted by length times cluster size, descending. Each duplicate in a large cluster needs
a separate sequence, and placing them early lets other pieces fill the remaining capacity.

Pieces are hash-partitioned into pools of a fixed expected size, which are packed independently.
This distributes a dominant source or cluster evenly, at the cost of at most a few partially filled
sequences per pool.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorgauge.llm.arrays import distinct
from floorgauge.llm.corpus import text_key, text_or_empty
from floorgauge.llm.tokens import Tokenizer
from floorgauge.sources.scratch import materialize

POOL_PIECES = 8192

_PIECE_SCHEMA = (
    "doc_id long, text_key long, source string, cluster long, "
    "piece long, token_start long, n_tokens long"
)


@dataclass(frozen=True)
class PackingConstraints:
    """Per-sequence constraints, in addition to the limit of one piece per duplicate cluster.

    A sequence holds up to ``capacity`` tokens from up to ``max_sources`` sources. Each pair of
    sources in ``apart`` is mutually exclusive. A source paired with itself appears at most once.
    """

    capacity: int = 4096
    max_sources: int = 3
    apart: tuple[tuple[str | None, str | None], ...] = ()

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.max_sources < 1:
            raise ValueError(
                "a sequence needs room for at least one token and one source"
            )


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    constraints: PackingConstraints = PackingConstraints(),
    cluster: str | None = None,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Build a packing plan: one row per document piece, with its ``sequence_id`` and ``offset``.

    Each ``piece`` covers ``n_tokens`` tokens starting at ``token_start``, and every token belongs
    to exactly one piece. ``cluster`` names an integer column of duplicate cluster ids; if it is
    omitted or the value is null, identical texts form a cluster. Sequence ids are unique but not
    contiguous.

    A null or empty text yields only the end-of-text token. A null source counts as a distinct
    source. Rows are deduplicated by id and text, using their minimum source and cluster. Ties
    between pieces are broken by id, and ties between equally full sequences by creation order.
    """
    cluster_id = F.col(cluster).cast("long") if cluster else F.lit(None)
    lengths = materialize(
        docs.select(
            F.col("doc_id").cast("long"),
            text_key().alias("text_key"),
            F.col("source").cast("string"),
            F.coalesce(cluster_id, text_key()).alias("cluster"),
            tokenizer.count(text_or_empty()).alias("length"),
        )
        .groupBy("doc_id", "text_key", "length")
        .agg(F.min("source").alias("source"), F.min("cluster").alias("cluster"))
    )
    capacity = F.lit(constraints.capacity).cast("long")
    starts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, capacity)
    n_pools = (lengths.agg(F.sum(F.size(starts))).first()[0] or 0) // pool_pieces + 1
    pieces = lengths.select(
        "*", F.posexplode(starts).alias("piece", "token_start")
    ).withColumns(
        {
            "piece": F.col("piece").cast("long"),
            "n_tokens": F.least(capacity, F.col("length") - F.col("token_start")),
            "pool": F.pmod(F.xxhash64("doc_id", "text_key", "piece"), F.lit(n_pools)),
        }
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        tiebreakers = [(name, "ascending") for name in ("doc_id", "text_key", "piece")]
        cluster_codes = distinct(pool["cluster"].to_numpy())[0]
        demand = pool["n_tokens"].to_numpy() * np.bincount(cluster_codes)[cluster_codes]
        pool = pool.append_column("demand", [demand]).sort_by(
            [("demand", "descending"), *tiebreakers]
        )
        items = zip(
            *(pool[name].to_pylist() for name in ("n_tokens", "source", "cluster"))
        )
        bin_ids, offsets = zip(*best_fit(items, constraints))
        sequence_ids = [
            bin_id * n_pools + pool["pool"][0].as_py() for bin_id in bin_ids
        ]
        packed = pool.drop_columns(["pool", "demand"]).append_column(
            "sequence_id", [sequence_ids]
        )
        return packed.append_column("offset", [offsets])

    pieces_by_pool = pieces.drop("length").groupBy("pool")
    return pieces_by_pool.applyInArrow(
        pack_pool, f"{_PIECE_SCHEMA}, sequence_id long, offset long"
    )


def best_fit(
    items: Iterable[tuple[int, Hashable, Hashable]], constraints: PackingConstraints
) -> Iterator[tuple[int, int]]:
    """Yield the assigned bin id and offset for each (size, source, cluster) item in input order."""
    source_bits: dict[Hashable, int] = defaultdict(lambda: 1 << len(source_bits))
    cluster_bits: dict[Hashable, int] = defaultdict(lambda: 1 << len(cluster_bits))
    conflict_masks: dict[Hashable, int] = defaultdict(int)
    for source_a, source_b in constraints.apart:
        conflict_masks[source_a] |= source_bits[source_b]
        conflict_masks[source_b] |= source_bits[source_a]

    # Open bins as (remaining capacity, bin id, source bitmap, cluster bitmap), sorted ascending.
    bins: list[tuple[int, int, int, int]] = []
    next_bin_id = 0
    for size, source, cluster in items:
        source_bit = source_bits[source]
        cluster_bit = cluster_bits[cluster]
        for index in range(bisect_left(bins, (size,)), len(bins)):
            remaining, bin_id, sources, clusters = bins[index]
            too_many_sources = (
                sources | source_bit
            ).bit_count() > constraints.max_sources
            if not (
                too_many_sources
                or sources & conflict_masks[source]
                or clusters & cluster_bit
            ):
                del bins[index]
                break
        else:
            remaining = constraints.capacity
            bin_id = next_bin_id
            sources = 0
            clusters = 0
            next_bin_id += 1
        if remaining > size:
            insort(
                bins,
                (
                    remaining - size,
                    bin_id,
                    sources | source_bit,
                    clusters | cluster_bit,
                ),
            )
        yield bin_id, constraints.capacity - remaining


def build_packed_sequences(
    docs: DataFrame, plan: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Apply a plan, returning ``input_ids``, ``doc_ids`` and ``offsets`` per ``sequence_id``.

    The offsets mark document boundaries for attention masking. Sequences are not padded.
    """
    join_key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), "text_key").alias(
        "document"
    )
    texts = docs.withColumn("text_key", text_key()).select(
        join_key, text_or_empty().alias("text")
    )
    placements = plan.groupBy(join_key).agg(
        F.collect_list(
            F.struct("sequence_id", "offset", "token_start", "n_tokens")
        ).alias("places")
    )

    def add_token_slice(placement: Column) -> Column:
        start = (placement.token_start + 1).cast("int")
        length = placement.n_tokens.cast("int")
        return placement.withField("tokens", F.slice("tokens", start, length))

    pieces = (
        texts.dropDuplicates(["document"])
        .join(placements, "document")
        .withColumn("tokens", tokenizer.ids(F.col("text")))
        .select(
            "document.doc_id", F.inline_outer(F.transform("places", add_token_slice))
        )
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "tokens")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.flatten("pieces.tokens").alias("input_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
