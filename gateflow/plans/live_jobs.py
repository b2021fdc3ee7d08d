"""Jobs over the live message feed: decoding, streaming ingest, capture and summaries.

Each job takes ``(spark, data_dir)``; ``position_messages`` under ``data_dir`` is the
landed feed. Streaming jobs read it as a stream (``availableNow``: every file present
when the query starts, then stop), land their output under a fresh run folder with its
own checkpoint, and return the landed table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow.operators import decode as D
from gateflow.operators import vessels as V
from gateflow.session import run_folder
from gateflow.sources import tables as T
from gateflow.streaming import positions as S


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.position_messages(spark, data_dir)


def decode_location_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.decode_location_messages(_messages(spark, data_dir))


def normalize_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.normalize_event_time(_messages(spark, data_dir))


def bbox_filter(spark: SparkSession, data_dir: str, box: D.Box = D.DEFAULT_BOX) -> DataFrame:
    positions = D.timed_positions(_messages(spark, data_dir)).drop("received_at")
    return D.bbox_filter(positions, box)


def message_decode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.message_decode_audit(_messages(spark, data_dir))


# --- streaming ingest ----------------------------------------------------------------

def ingest_positions(spark: SparkSession, data_dir: str, folder: str | None = None,
                     keep_received_at: bool = False, box: D.Box = D.DEFAULT_BOX) -> str:
    """Run the position stream over the feed until consumed; return the landed path."""
    folder = folder or run_folder(spark, "live-positions")
    stream = S.message_stream(spark, T.table_path(data_dir, "position_messages"))
    query = S.start_position_ingest(stream, f"{folder}/landed", f"{folder}/checkpoint",
                                    box=box, keep_received_at=keep_received_at)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return f"{folder}/landed"


def position_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land live positions of the location topics; the landed table read back."""
    return S.read_landed_positions(spark, ingest_positions(spark, data_dir))


def capture_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed positions and exact distinct vessels over the landed table."""
    return S.capture_summary(S.read_landed_positions(spark, ingest_positions(spark, data_dir)))


def positions_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export landed positions as headered CSV and read the files back by header."""
    folder = run_folder(spark, "positions-csv")
    landed = S.read_landed_positions(spark, ingest_positions(spark, data_dir, f"{folder}/ingest"))
    S.export_positions_csv(landed, f"{folder}/csv")
    return S.read_positions_csv(spark, f"{folder}/csv")


def bounded_capture(spark: SparkSession, data_dir: str, seconds: float = 60.0,
                    print_summary: bool = True) -> DataFrame:
    """Ingest for at most ``seconds`` (or until the feed is consumed), stop, export, summarise."""
    folder = run_folder(spark, "bounded-capture")
    stream = S.message_stream(spark, T.table_path(data_dir, "position_messages"))
    query = S.start_position_ingest(stream, f"{folder}/landed", f"{folder}/checkpoint")
    S.run_bounded(query, seconds)
    landed = S.read_landed_positions(spark, f"{folder}/landed")
    S.export_positions_csv(landed, f"{folder}/csv")
    summary = S.capture_summary(landed)
    if print_summary:
        print(S.summary_json(summary.first()))
    return summary


def live_positions_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed positions deduplicated per (mmsi, observed_at), merged batch by batch."""
    folder = run_folder(spark, "live-dedup")
    stream = S.message_stream(spark, T.table_path(data_dir, "position_messages"))
    table = f"{folder}/dedup"
    query = (
        D.landed_positions(stream, keep_received_at=True).writeStream
        .foreachBatch(lambda batch, _epoch: S.merge_dedup_batch(batch, table))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return S.read_dedup(spark, table)


def stream_capture_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day on the stream: positions and approximate distinct vessels."""
    folder = run_folder(spark, "live-daily-summary")
    stream = S.message_stream(spark, T.table_path(data_dir, "position_messages"))
    table = f"{folder}/summary"
    query = (
        S.daily_capture_summary(D.landed_positions(stream)).writeStream
        .outputMode("complete")
        .foreachBatch(lambda batch, _epoch: batch.write.mode("overwrite").parquet(table))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(table).select(
        "observed_date", F.col("observations").cast("long"),
        F.col("approx_distinct_vessels").cast("long"),
    )


def live_positions_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed positions with the static vessel data valid at each position's time."""
    landed = S.read_landed_positions(spark, ingest_positions(spark, data_dir))
    return V.positions_with_vessel(landed, T.vessel_reports(spark, data_dir))


def live_crossings_stream(spark: SparkSession, data_dir: str,
                          gate_name: str = "gulf_east_line") -> DataFrame:
    """Crossings of one gate detected on the landed live positions read as a stream.

    Late positions (out of order by up to hours) are folded into per-vessel histories,
    and the affected events are recomputed batch by batch.
    """
    from gateflow.operators import energy as E
    from gateflow.streaming import crossings_stream as CS

    folder = run_folder(spark, "live-crossings")
    landed = ingest_positions(spark, data_dir, f"{folder}/ingest")
    gates = T.gates(spark, data_dir).where(F.col("name") == gate_name)
    lookup = E.energy_lookup(T.class_commodities(spark, data_dir), T.commodity_factors(spark, data_dir))
    positions = S.file_stream(spark, landed, S.schemas.LIVE_POSITIONS)
    tables = CS.CrossingTables(f"{folder}/crossings")
    query = CS.start_crossing_stream(CS.positions_as_reports(positions, gate_name), tables,
                                     gates, lookup)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    from gateflow.sources import event_dataset as ds

    return ds.read_event_dataset(spark, tables.events).select(
        "gate", "timestamp", "event_date", "mmsi", "direction", "laden")


def streaming_daily_flux(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily flux kept current while telemetry arrives as a stream; the final table."""
    from gateflow import schemas
    from gateflow.operators import energy as E
    from gateflow.streaming import crossings_stream as CS

    folder = run_folder(spark, "streaming-flux")
    gates = T.gates(spark, data_dir)
    lookup = E.energy_lookup(T.class_commodities(spark, data_dir), T.commodity_factors(spark, data_dir))
    reports = S.file_stream(spark, T.table_path(data_dir, "telemetry"), schemas.TELEMETRY)
    tables = CS.CrossingTables(folder)
    query = CS.start_crossing_stream(reports, tables, gates, lookup, with_flux=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return CS.read_flux(spark, tables)


def vessel_report_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land static vessel reports of the metadata topics; the landed table read back."""
    folder = run_folder(spark, "live-vessel-reports")
    query = S.start_report_ingest(
        S.message_stream(spark, T.table_path(data_dir, "position_messages")),
        f"{folder}/landed", f"{folder}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(S.schemas.VESSEL_REPORTS).parquet(f"{folder}/landed")


def live_energy_flux(spark: SparkSession, data_dir: str, print_error: bool = True) -> DataFrame:
    """Daily flux with estimated energy from live positions.

    Prints how far estimated deadweights are off for vessels left out of learning.
    """
    from gateflow.operators import live_energy as L

    folder = run_folder(spark, "live-energy")
    reports = T.vessel_reports(spark, data_dir)
    L.known_vessels(
        T.telemetry(spark, data_dir), reports, T.class_commodities(spark, data_dir),
        T.commodity_factors(spark, data_dir)).write.parquet(f"{folder}/known")
    known = spark.read.parquet(f"{folder}/known")
    L.estimate_vessels(reports, known).write.parquet(f"{folder}/estimates")
    estimates = spark.read.parquet(f"{folder}/estimates")
    if print_error:
        print(L.deadweight_error(estimates, known).toJSON().first())
    return L.live_energy_flux(live_crossings_stream(spark, data_dir), estimates)
