"""Runnable ledger queries over a folder of captured feed tables.

Each function takes a SparkSession and the folder holding ``head_frames`` and
``txn_frames`` and returns a DataFrame.  Jobs that publish results write them
under a fresh folder of the shared checkpoint location and return what they
wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockpulse.operators import addresses, blocks, chain, decode, feeds, forks, ledger, market, profile, settlement
from blockpulse.session import configure, fresh_dir, materialize, table_path
from blockpulse.sinks import text as text_sink
from blockpulse.sources import read_frames, read_peer_heads

HEAD_TABLE = "head_frames"
TXN_TABLE = "txn_frames"
PEER_TABLE = "peer_heads"


def head_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_frames(configure(spark), table_path(tables_dir, HEAD_TABLE))


def txn_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_frames(configure(spark), table_path(tables_dir, TXN_TABLE))


def heads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.decode_block_heads(head_frames(spark, tables_dir))


def txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.decode_transactions(txn_frames(spark, tables_dir))


def sse_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data payload of every event of both feeds."""
    return feeds.sse_payloads(head_frames(spark, tables_dir), txn_frames(spark, tables_dir))


def oversize_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events breaking the feed's line or event size limit."""
    return feeds.oversize_frames(head_frames(spark, tables_dir), txn_frames(spark, tables_dir))


def decode_block_heads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed block heads."""
    return heads(spark, tables_dir)


def decode_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed transactions."""
    return txns(spark, tables_dir)


def decode_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the reject table (raw payload and reason) and return it."""
    out = out_dir or fresh_dir(spark, "decode_rejects")
    rejects = decode.decode_rejects(head_frames(spark, tables_dir), txn_frames(spark, tables_dir))
    rejects.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def contract_creations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract-creation transactions the strict decoder rejects."""
    return decode.contract_creations(txn_frames(spark, tables_dir))


def value_to_decimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact integer of each accepted transaction's value, with a validity flag."""
    return ledger.value_to_decimal(txns(spark, tables_dir))


def txn_block_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction delivery paired with every matching head delivery."""
    return ledger.txn_block_join(txns(spark, tables_dir), heads(spark, tables_dir))


def block_value_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact value total per block number: the flagship query."""
    return ledger.block_value_total(txns(spark, tables_dir), heads(spark, tables_dir))


def join_changelog(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the join changelog (rows and printed lines) and return its rows."""
    out = out_dir or fresh_dir(spark, "join_changelog")
    log = ledger.join_changelog(txns(spark, tables_dir), heads(spark, tables_dir))
    return text_sink.write_changelog(spark, log, out)


def block_value_changelog(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the retracting totals changelog (rows and printed lines) and return its rows."""
    out = out_dir or fresh_dir(spark, "block_value_changelog")
    log = ledger.block_value_changelog(txns(spark, tables_dir), heads(spark, tables_dir))
    return text_sink.write_changelog(spark, log, out)


def txn_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of accepted transaction deliveries."""
    return ledger.txn_count(txns(spark, tables_dir))


def tumbling_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries per 16-second arrival window."""
    return ledger.tumbling_count(txns(spark, tables_dir))


def sliding_txn_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries per one-minute arrival window sliding by 15 seconds."""
    return ledger.sliding_txn_count(txns(spark, tables_dir))


def block_totals_by_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-block totals counting each distinct transaction once."""
    return blocks.block_totals_by_hash(txns(spark, tables_dir), heads(spark, tables_dir))


def competing_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heights at which two or more different block heads arrived."""
    return blocks.competing_blocks(heads(spark, tables_dir))


def orphan_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted transactions whose block head never arrived."""
    return blocks.orphan_transactions(txns(spark, tables_dir), heads(spark, tables_dir))


def empty_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block heads that no accepted transaction names."""
    return blocks.empty_blocks(txns(spark, tables_dir), heads(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads delivered more than once per feed, with copies, time span and connections."""
    return blocks.duplicate_deliveries(sse_payloads(spark, tables_dir))


def txn_reinclusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions that appear in more than one block."""
    return blocks.txn_reinclusion(txns(spark, tables_dir))


def missing_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heads whose parent head is not in the data."""
    return blocks.missing_parents(heads(spark, tables_dir))


def block_height_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of block numbers with no head between the lowest and highest received."""
    return blocks.block_height_gaps(heads(spark, tables_dir))


def head_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per block, head arrival against its transactions' arrivals."""
    return blocks.head_arrival_lag(txns(spark, tables_dir), heads(spark, tables_dir))


def miner_block_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct blocks per miner and its share of all blocks."""
    return blocks.miner_block_counts(heads(spark, tables_dir))


def chain_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root, root height and hops of every head along its parent links."""
    return chain.chain_segments(heads(spark, tables_dir))


def childless_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heads below the top height that no received head builds on."""
    return chain.childless_blocks(heads(spark, tables_dir))


def peer_heads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_peer_heads(configure(spark), table_path(tables_dir, PEER_TABLE))


def reorg_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fork of the chain: how long its losing branch grew, and which branch won."""
    return forks.reorg_depth(heads(spark, tables_dir), peer_heads(spark, tables_dir))


def transaction_finality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction: settled, lost or unknown, with the block that holds it and its confirmations."""
    fates = forks.head_fates(heads(spark, tables_dir), peer_heads(spark, tables_dir))
    return forks.transaction_finality(txns(spark, tables_dir), fates)


def ledger_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrected totals per block number beside the published ones, written as a table."""
    moved = txns(spark, tables_dir)
    restated = settlement.ledger_restatement(moved, transaction_finality(spark, tables_dir), ledger.block_value_total(moved, heads(spark, tables_dir)))
    return materialize(spark, restated, "ledger_restatement")


def funds_trace(spark: SparkSession, tables_dir: str, source: str | None = None) -> DataFrame:
    """Where money from the address ``source`` can have gone; by default the busiest sender's."""
    transfers = settlement.ordered_transfers(txn_frames(spark, tables_dir), transaction_finality(spark, tables_dir))
    return settlement.funds_trace(transfers, source)


def payload_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field that the feeds' payloads hold, with its types, counts and times."""
    return profile.payload_schema_profile(sse_payloads(spark, tables_dir))


def hourly_gas_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour: how full blocks were, the range of base fees, and the amount burned."""
    return market.hourly_gas_market(head_frames(spark, tables_dir))


def token_holder_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per token and holder: what it received and sent."""
    return market.token_holder_flows(market.token_transfers(txn_frames(spark, tables_dir)))


def head_txn_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour: approximate median and 99th percentile of the lag between a head and its transactions."""
    return blocks.head_txn_lag_quantiles(txns(spark, tables_dir), heads(spark, tables_dir))


def address_value_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per address: distinct transactions and exact value sent and received."""
    return addresses.address_value_totals(txns(spark, tables_dir))


def top_receivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 addresses receiving the most distinct transactions."""
    return addresses.top_receivers(txns(spark, tables_dir))


def heavy_hitter_receivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receivers taking a large share of all distinct transactions."""
    return addresses.heavy_hitter_receivers(txns(spark, tables_dir))


def address_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First arrival and distinct transactions per address."""
    return addresses.address_first_seen(txns(spark, tables_dir))


def value_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct transactions and exact value per number of value digits."""
    return addresses.value_histogram(txns(spark, tables_dir))


def hourly_value_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct transactions and exact value per hour of first arrival."""
    return addresses.hourly_value_volume(txns(spark, tables_dir))


def approx_distinct_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct senders per hour of arrival."""
    return addresses.approx_distinct_senders(txns(spark, tables_dir))


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of join values per block number."""
    return addresses.approx_value_quantiles(
        ledger.txn_block_join(txns(spark, tables_dir), heads(spark, tables_dir))
    )


def feed_connection_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads, events, accepted and rejected payloads and time span per feed connection.

    Each feed is framed and decoded once (every event with its outcome); the
    read counts come from a second, cheap aggregate over the reads.
    """
    parts = []
    for feed, frames in (
        (feeds.HEAD_FEED, head_frames(spark, tables_dir)),
        (feeds.TXN_FEED, txn_frames(spark, tables_dir)),
    ):
        reads = frames.groupBy("conn_id").agg(
            F.count(F.lit(1)).alias("reads"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        events = decode.classify_events(frames, feed, check_value=False).groupBy("conn_id").agg(
            F.count(F.when(F.col("error").isNull() | (F.col("error") != decode.OVERSIZE), True)).alias("events"),
            F.count(F.when(F.col("error").isNull(), True)).alias("accepted"),
            F.count(F.when(F.col("error").isNotNull(), True)).alias("rejected"),
        )
        joined = reads.join(events, "conn_id", "left")
        parts.append(
            joined.select(
                F.lit(feed).alias("feed"),
                "conn_id",
                "reads",
                F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
                F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
                F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
                "first_received_at",
                "last_received_at",
            )
        )
    return parts[0].unionByName(parts[1])
