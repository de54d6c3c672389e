"""The landing zone, where the payment system delivers one CSV file per day."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.functions.identity import transaction_id
from paystrata.schemas import LONG, PAYMENT, SUCCESS, TEXT, make_schema
from paystrata.sources import files
from paystrata.sources.arrivals import file_stream_reader
from paystrata.sources.payment_csv import read_payment_files, stream_payment_files
from paystrata.sources.records import from_records

# Marker file that Spark and Hadoop writers create once all part files in a directory are written.
COMPLETION_MARKER = "_SUCCESS"

_LISTING_SCHEMA = make_schema(
    file_path=TEXT, file_name=TEXT, mod_time=LONG, uri_name=TEXT
)


@dataclass(frozen=True)
class LandingZone:
    """A landing directory and the naming convention of its payment files.

    A day's data that is too large for one writer may arrive as a directory of CSV part files, each with a header.
    The directory follows the same naming convention and is treated as one file once its completion marker exists.

    Attributes:
        path: Path of the landing directory.
        label: Directory name recorded in the tracker and in `source_file`. Defaults to `path`. A fixed label lets
            the directory move to another bucket or mount without every file being treated as new.
        marker: Substring that a payment file's path must contain.
        prefix: File name prefix before the date.
        suffix: File name suffix.
    """

    path: str
    label: str | None = None
    marker: str = "wallet"
    prefix: str = "wallet_transactions_"
    suffix: str = ".csv"

    def __post_init__(self) -> None:
        if self.path.rstrip("/").endswith(self.suffix):
            raise ValueError(
                f"The landing folder must not be named like a payment file: {self.path}"
            )

    def is_payment_file(self, file_path: Column | None = None) -> Column:
        """Check whether `file_path` is directly in the landing directory, contains `marker` and ends with `suffix`."""
        path = F.col("file_path") if file_path is None else file_path
        is_direct_child = path.startswith(self._folder) & (
            F.locate("/", path, len(self._folder) + 1) == 0
        )
        return is_direct_child & path.contains(self.marker) & path.endswith(self.suffix)

    def file_date(self, file_name: Column | str = "file_name") -> Column:
        """Parse `file_name` as a yyyyMMdd date after removing the prefix and suffix. Invalid dates become null."""
        digits = F.replace(F.replace(file_name, F.lit(self.prefix)), F.lit(self.suffix))
        iso_date = F.concat_ws(
            "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
        )
        return F.when(digits.rlike(r"\A(?!0000)\d{8}\z"), iso_date.try_cast("date"))

    def list_files(self, spark: SparkSession) -> DataFrame:
        """Return one row per landing file. Spark's binaryFile source is unsuitable because it skips empty files."""
        if not files.exists(spark, self.path):
            raise FileNotFoundError(f"The landing folder is missing: {self.path}")
        records = [
            {
                "file_path": self._folder + name,
                "file_name": name,
                "mod_time": mod_time,
                "uri_name": uri_name,
            }
            for name, uri_name, mod_time, is_file in files.list_entries(
                spark, self.path
            )
            if is_file or self._is_complete(spark, name)
        ]
        return from_records(spark, records, _LISTING_SCHEMA)

    def new_files(
        self, listing: DataFrame, tracker: DataFrame | None = None
    ) -> DataFrame:
        """Return the listed payment files that are not loaded yet, with their tracker status as `previous_status`.

        Files are matched by path only, so a file that is replaced after a successful load is not reloaded.
        """
        payment_files = listing.where(self.is_payment_file())
        if tracker is None:
            return payment_files.withColumn("previous_status", F.lit(None).cast(TEXT))
        statuses = tracker.select("file_path", F.col("status").alias("previous_status"))
        return payment_files.join(statuses, "file_path", "left").where(
            ~F.col("previous_status").eqNullSafe(SUCCESS)
        )

    def read(self, spark: SparkSession, file_names: Sequence[str]) -> DataFrame:
        """Read payments from the named files in a single parallel scan, adding the listing's `uri_name`."""
        return read_payment_files(spark, self._paths(file_names)).withColumn(
            "uri_name", self._uri_name()
        )

    def read_text(self, spark: SparkSession, file_names: Sequence[str]) -> DataFrame:
        """Read every `line` of the named files, including headers. `position` orders lines within a `file_uri`."""
        text_df = spark.read.text(
            [files.escape_glob(path) for path in self._paths(file_names)]
        )
        lines = text_df.select(
            F.col("_metadata.file_path").alias("file_uri"),
            F.struct(
                "_metadata.file_block_start", F.monotonically_increasing_id()
            ).alias("position"),
            F.col("value").alias("line"),
        )
        return lines.withColumn("uri_name", self._uri_name())

    def has_rows(self, spark: SparkSession, file_name: str) -> bool:
        """Return whether the file has a non-blank line after its header. Only the start of the file is read."""
        path = f"{self.path}/{file_name}"
        parts = [path]
        if files.is_folder(spark, path):
            entries = files.list_entries(spark, path)
            parts = [
                f"{path}/{part.name}"
                for part in entries
                if part.is_file and not part.name.startswith(("_", "."))
            ]
        for part in parts:
            with files.open_lines(spark, part) as lines:
                if any(islice((line for line in lines if line.strip(" ")), 1, None)):
                    return True
        return False

    def unfinished_folders(self, spark: SparkSession) -> list[str]:
        """Return the `file_path` of each subdirectory that ends with `suffix` but has no completion marker yet."""
        folders = [
            name
            for name, _, _, is_file in files.list_entries(spark, self.path)
            if not is_file
        ]
        candidates = (name for name in folders if name.endswith(self.suffix))
        return [
            self._folder + name
            for name in candidates
            if not self._is_complete(spark, name)
        ]

    def stream(
        self, spark: SparkSession, max_bytes_per_batch: int | None = None
    ) -> DataFrame:
        """Stream Bronze rows from payment files as they arrive, skipping nested files and names without a date.

        Spark's file source ignores completion markers, so each part file in a directory is read as it arrives.
        """
        root = files.uri_path(spark, self.path).rstrip("/") + "/"
        segments = F.split(
            F.substr(
                F.regexp_replace("file_uri", r"\A[^/]*(//[^/]*)?", ""),
                F.lit(len(root) + 1),
            ),
            "/",
        )
        file_name = F.url_decode(F.replace(segments[0], F.lit("+"), F.lit("%2B")))
        path = F.concat(F.lit(self._folder), file_name)
        file_date = self.file_date(file_name)
        file_filter = (
            (F.size(segments) <= 2) & self.is_payment_file(path) & file_date.isNotNull()
        )
        payments = stream_payment_files(
            lambda: file_stream_reader(spark, max_bytes_per_batch),
            self.path,
            file_filter,
        )
        return to_bronze(
            payments.withColumns({"file_path": path, "ingestion_date": file_date}),
            F.current_timestamp(),
        )

    def _is_complete(self, spark: SparkSession, folder_name: str) -> bool:
        return files.exists(spark, f"{self.path}/{folder_name}/{COMPLETION_MARKER}")

    @property
    def _folder(self) -> str:
        return (self.label or self.path).rstrip("/") + "/"

    def _paths(self, file_names: Sequence[str]) -> list[str]:
        return [f"{self.path}/{name}" for name in file_names]

    def _uri_name(self) -> Column:
        """Extract the URI-encoded file name from `file_uri`, or the parent directory name for a part file."""
        parent = F.substring_index(F.substring_index("file_uri", "/", -2), "/", 1)
        return F.when(parent.endswith(self.suffix), parent).otherwise(
            F.substring_index("file_uri", "/", -1)
        )


def to_bronze(payments: DataFrame, loaded_at: Column) -> DataFrame:
    """Convert payments with `file_path` and `ingestion_date` columns to the Bronze schema."""
    return payments.select(
        transaction_id().alias("transaction_id"),
        *PAYMENT.names,
        loaded_at.alias("ingestion_timestamp"),
        loaded_at.alias("processing_timestamp"),
        F.col("file_path").alias("source_file"),
        "ingestion_date",
    )
