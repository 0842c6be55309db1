"""Upserts and deduplicated appends for stored tables of game reports."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.core.workspace import checkpoint
from courtcast.functions.identifiers import unordered_pair
from courtcast.operators.games import GAME_KEY
from courtcast.sources.stored import Delivery, StoredTable, resolve_delivery

# Reports arrive by league and day, so bucketing by these columns limits a delivery to a few buckets.
LEAGUE_DAY = ("league", "day_num")

# Maximum number of 64-bit words in the bitmap of duplicate hashes. Bounds the broadcast size for any delivery.
_BITMAP_WORDS = 1 << 18


def split_into_deliveries(
    backlog: DataFrame, count: int, order: str = "game_seq"
) -> dict[str, DataFrame]:
    """Split a backlog into consecutive ranges of `order`. Each is named after its range, so reruns get the same names."""
    min_seq, max_seq = (
        bound or 0 for bound in backlog.agg(F.min(order), F.max(order)).first()
    )
    boundaries = [
        min_seq + (max_seq - min_seq + 1) * index // count for index in range(count + 1)
    ]
    ranges = [(start, next_start - 1) for start, next_start in pairwise(boundaries)]
    return {
        f"{order}-{low}-to-{high}": backlog.where(F.col(order).between(low, high))
        for low, high in ranges
    }


def upsert_games(table: StoredTable, deliveries: Mapping[str, DataFrame]) -> None:
    """Upsert named deliveries into a table of each game's latest report, skipping deliveries already merged.

    The report with the highest game_seq replaces the entire row, so the order of deliveries does not matter.
    first_game_seq preserves the sequence number of the game's first report.
    """
    for name, reports in deliveries.items():
        keyed_df = reports.withColumns(
            {
                **unordered_pair("w_team_id", "l_team_id"),
                "first_game_seq": F.col("game_seq"),
            }
        )
        table.merge(keyed_df, _get_latest_reports, resolve_delivery(name, reports))


def _get_latest_reports(reports: DataFrame) -> DataFrame:
    value_cols = [
        name for name in reports.columns if name not in (*GAME_KEY, "first_game_seq")
    ]
    latest_df = reports.groupBy(*GAME_KEY).agg(
        F.max_by(F.struct(*value_cols), "game_seq").alias("newest"),
        F.min("first_game_seq").alias("first_game_seq"),
    )
    return latest_df.select(*GAME_KEY, "newest.*", "first_game_seq")


def append_new_reports(
    table: StoredTable, reports: DataFrame, delivery: Delivery | str
) -> None:
    """Append the reports that are not yet in the table, deduplicating on all columns except game_seq."""
    delivery = resolve_delivery(delivery, reports)
    if table.has_merged(delivery):
        return
    dedup_cols = [name for name in reports.columns if name != "game_seq"]
    combined_df = reports.withColumn("is_stored", F.lit(False))
    if table.exists():
        combined_df = combined_df.unionByName(
            table.read(table.parts_of(reports)).withColumn("is_stored", F.lit(True))
        )
    # Hashes only prefilter candidates for the exact comparison. All other rows are unique and skip its shuffle.
    digest = F.col("digest")
    word_index = F.pmod(F.shiftright(digest, 6), F.lit(_BITMAP_WORDS))
    bit_mask = F.expr("shiftleft(1L, int(digest & 63))")
    hashed_df = combined_df.withColumn("digest", F.xxhash64(*dedup_cols))
    duplicate_hashes_df = (
        hashed_df.select(digest)
        .repartition(digest)
        .groupBy(digest)
        .count()
        .where("count > 1")
    )
    bitmap_df = checkpoint(
        duplicate_hashes_df.groupBy(word_index.alias("word")).agg(
            F.bit_or(bit_mask).alias("bits")
        )
    )
    joined_df = hashed_df.withColumn("word", word_index).join(
        F.broadcast(bitmap_df), "word", "left"
    )
    is_candidate = F.coalesce("bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    candidate_groups = joined_df.where(is_candidate).groupBy(*dedup_cols)
    deduped_candidates_df = candidate_groups.agg(
        F.min("game_seq").alias("game_seq"), F.max("is_stored").alias("is_stored")
    )
    deduped_df = (
        joined_df.where(~is_candidate)
        .select(*combined_df.columns)
        .unionByName(deduped_candidates_df)
    )
    table.append(deduped_df.where(~F.col("is_stored")).drop("is_stored"), delivery)
