"""Registry and launcher for streaming jobs. Each job has its own folder under `<root>/streams`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from paystrata.models.classifier import train_fraud_model
from paystrata.plans.lake import Lake
from paystrata.sources import files
from paystrata.sources.arrivals import parquet_stream
from paystrata.sources.scratch import materialize, new_folder, unique_name
from paystrata.streaming import alerts, layers, monitors
from paystrata.streaming.job import StreamJob
from paystrata.streaming.lateness import LateRowRouting
from paystrata.streaming.replay import replay
from paystrata.streaming.sessions import SenderSessions

# Creates a job from the lake and the job's folder.
JobFactory = Callable[[Lake, str], StreamJob]


def _create_screening_job(lake: Lake, folder: str) -> StreamJob:
    """Create the screening job, rebuilding the watchlist from Silver each time the stream starts."""
    watchlist = materialize(alerts.fraud_watchlist(lake.silver.read()), "watchlist")
    return alerts.WatchlistScreening(lake.spark, folder, watchlist)


def _create_scoring_job(lake: Lake, folder: str) -> StreamJob:
    """Create the scoring job. The model is trained on Silver on first start and reused to keep scores comparable."""
    model_folder = f"{folder}/model"
    if not files.exists(lake.spark, model_folder):
        temp_path = f"{folder}/{unique_name('model')}"
        train_fraud_model(lake.silver.read()).save(temp_path)
        files.publish(lake.spark, temp_path, model_folder)
    return alerts.FraudScoring(lake.spark, folder, model_folder, lake.settings.rules)


LAYER_STREAMS: dict[str, JobFactory] = {
    "ingest": layers.FileIngest,
    "validate": layers.ValidateAndRoute,
    "silver": layers.SilverUpsert,
    "gold": layers.GoldSummary,
}
BRONZE_MONITORS: dict[str, JobFactory] = {
    "high-risk": lambda lake, folder: alerts.HighRiskAlerts(
        lake.spark, folder, rules=lake.settings.rules
    ),
    "watchlist": _create_screening_job,
    "scoring": _create_scoring_job,
    "late-rows": lambda lake, folder: LateRowRouting(lake.spark, folder),
}
SILVER_MONITORS: dict[str, JobFactory] = {
    "fraud-rate": lambda lake, folder: monitors.SlidingFraudRate(lake.spark, folder),
    "sessions": lambda lake, folder: SenderSessions(lake.spark, folder),
    "daily-limit": lambda lake, folder: monitors.DailyLimit(lake.spark, folder),
    "cashouts": lambda lake, folder: alerts.CashoutPairing(lake.spark, folder),
}
MONITORS = BRONZE_MONITORS | SILVER_MONITORS
STREAMS = LAYER_STREAMS | MONITORS


def open_job(lake: Lake, name: str) -> StreamJob:
    """Return the named job, with any state and output persisted by previous runs."""
    return STREAMS[name](lake, f"{lake.settings.root}/streams/{name}")


def start_stream(
    lake: Lake, name: str, source: str | None = None, interval: str | None = None
) -> StreamingQuery:
    """Start a job on the Parquet files that arrive in `source`.

    By default, jobs that consume accepted payments read the payment feed, and all others read the landing folder.
    """
    max_batch_bytes = lake.settings.max_bytes_per_batch
    if source is None and name in ("gold", *SILVER_MONITORS):
        source = lake.settings.payment_feed
        if source is None:
            raise ValueError(
                f"The {name} stream needs a source folder, or a payment feed in the settings"
            )
        files.make_folder(lake.spark, source)
    job = open_job(lake, name)
    if source is None:
        return job.start(lake.landing.stream(lake.spark, max_batch_bytes), interval)
    return job.start(
        parquet_stream(lake.spark, source, job.input_layout, max_batch_bytes), interval
    )


def backtest(lake: Lake, name: str, num_chunks: int = 2) -> DataFrame:
    """Replay historical data through a monitor and return its output. Uses scratch space to isolate the live job."""
    history_df = lake.silver.read() if name in SILVER_MONITORS else lake.bronze_rows()
    return replay(
        MONITORS[name](lake, new_folder(lake.spark, name)), history_df, num_chunks
    )
