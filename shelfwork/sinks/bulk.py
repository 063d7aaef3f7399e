"""Read and write newline-delimited JSON files for a search index's `_bulk` endpoint.

An action is a (doc_id, body) row. With a null id the index generates one, so retrying the action
creates a duplicate document; a null body deletes the document with that id. An entry is a
serialized action: the action line followed, except for deletes, by the document line.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwork.operators.ranking import latest_per_key
from shelfwork.sinks.stages import (
    SUCCESS_MARKER_OPTIONS,
    QUARANTINE,
    list_committed_dirs,
    write_once,
    write_stage,
)

MAX_PAYLOAD_DOCUMENTS = 1000
MAX_PAYLOAD_BYTES = 1 << 20
# Captures each entry of a payload.
ENTRY_PATTERN = r'(\{"delete"[^\n]*+|[^\n]++\n[^\n]*+)\n'

# The bulk format accepts CRLF line endings. Delimiting entries with CRLF keeps files splittable
# without separating an action line from its document line.
_ENTRY_DELIMITER = "\r\n"
_ACTION_SCHEMA = "map<string,struct<_index:string,_type:string,_id:string>>"
_BATCH_PREFIX = "sending-"


def rows_to_actions(df: DataFrame, id_col: Column | str | None = None) -> DataFrame:
    """Convert rows to actions, keeping arrays and structs nested and omitting null fields."""
    return json_to_actions(
        df, F.to_json(F.struct("*"), {"ignoreNullFields": "true"}), id_col
    )


def maps_to_actions(
    df: DataFrame, map_col: Column | str, id_col: Column | str | None = None
) -> DataFrame:
    """Convert maps to actions. Each document has only its map's keys, including null values."""
    return json_to_actions(df, F.to_json(map_col), id_col)


def json_to_actions(
    df: DataFrame, json_col: Column | str, id_col: Column | str | None = None
) -> DataFrame:
    """Convert JSON strings to actions, replacing line breaks (always whitespace) with spaces."""
    actions = df.select(F.lit(None) if id_col is None else id_col, json_col).toDF(
        "doc_id", "body"
    )
    json_line = F.replace(
        F.replace("body", F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )
    return actions.select(F.col("doc_id").cast("string"), json_line.alias("body"))


def build_bulk_entries(actions: DataFrame, target: str) -> DataFrame:
    """Serialize each action to an `entry`. `target` has the form `index` or `index/type`."""
    index, _, doc_type = target.partition("/")
    if not index:
        raise ValueError(f"the target {target!r} names no index")
    metadata = F.struct(
        F.lit(index).alias("_index"),
        F.lit(doc_type or None).cast("string").alias("_type"),
        F.col("doc_id").alias("_id"),
    )
    op_type = F.when(F.col("body").isNull(), "delete").otherwise("index")
    action_line = F.to_json(
        F.create_map(op_type, metadata), {"ignoreNullFields": "true"}
    )
    is_invalid = F.col("body").isNull() & F.col("doc_id").isNull()
    entry = F.when(
        is_invalid, F.raise_error("a bulk action needs a document or an id")
    ).otherwise(F.concat_ws("\n", action_line, "body"))
    return actions.select(entry.alias("entry"))


def parse_entries(entries: DataFrame) -> DataFrame:
    """Parse the `entry` column into `action`, `target`, `doc_id` and `body`, then drop it."""
    action_line = F.from_json(F.substring_index("entry", "\n", 1), _ACTION_SCHEMA)
    op_type = F.col("_line.key")
    metadata = F.col("_line.value")
    columns = {
        "action": op_type,
        "target": F.concat_ws("/", metadata["_index"], metadata["_type"]),
        "doc_id": metadata["_id"],
        "body": F.when(op_type != "delete", F.substring_index("entry", "\n", -1)),
    }
    parsed = entries.withColumn("_line", F.map_entries(action_line)[0])
    return parsed.withColumns(columns).drop("_line", "entry")


class BulkFolder:
    """A directory of numbered bulk batches, applied in order. Only `send` requires `target`."""

    def __init__(self, spark: SparkSession, path: str, target: str = ""):
        self.spark = spark
        self.path = path
        self.target = target

    def sendings(self) -> list[int]:
        """Return the committed batch numbers."""
        names = list_committed_dirs(self.spark, self.path)
        return [
            int(name.removeprefix(_BATCH_PREFIX))
            for name in names
            if name.startswith(_BATCH_PREFIX)
        ]

    def send(
        self,
        actions: DataFrame,
        number: int | None = None,
        rejects: DataFrame | None = None,
    ) -> int:
        """Append the actions as a new batch and return its number.

        Passing `number` makes the write idempotent across restarts: an existing batch is skipped.
        Actions within a batch are unordered, so each id should appear at most once.
        `rejects` are quarantined rows that produced no action; they are written to `rejects_path`.
        """
        if number is None:
            number = max(self.sendings(), default=0) + 1
        if rejects is not None:
            write_once(
                self.spark, self.rejects_path(number), lambda p: write_stage(rejects, p)
            )
        writer = build_bulk_entries(actions, self.target).write.options(
            **SUCCESS_MARKER_OPTIONS
        )
        write_once(
            self.spark,
            self._folder(number),
            lambda p: writer.text(p, lineSep=_ENTRY_DELIMITER),
        )
        return number

    def rejects_path(self, number: int) -> str:
        """Return the quarantine path for a batch's rejected rows."""
        return f"{self.path}/{QUARANTINE}/{_BATCH_PREFIX}{number:09d}"

    def entries(self, number: int | None = None) -> DataFrame:
        """Read (sending, entry) rows from one batch, or from all batches if `number` is None."""
        batch_dirs = [
            self._folder(n) for n in (self.sendings() if number is None else [number])
        ]
        batch_number = F.regexp_extract(
            "_metadata.file_path", rf"/{_BATCH_PREFIX}(\d+)/[^/]*$", 1
        )
        return self.spark.read.text(batch_dirs, lineSep=_ENTRY_DELIMITER).select(
            batch_number.cast("bigint").alias("sending"), F.col("value").alias("entry")
        )

    def actions(self) -> DataFrame:
        """Read all written actions as (sending, action, target, doc_id, body)."""
        return parse_entries(self.entries())

    def last_actions(self) -> DataFrame:
        """Return the latest action for each document id across all batches."""
        return latest_per_key(
            self.actions().dropna(subset=["doc_id"]), ["doc_id"], ["sending"]
        )

    def documents(self, schema: StructType | str) -> DataFrame:
        """Parse all written documents into columns using `schema`."""
        return (
            self.actions()
            .select(F.from_json("body", schema).alias("row"))
            .select("row.*")
        )

    def _folder(self, number: int) -> str:
        return f"{self.path}/{_BATCH_PREFIX}{number:09d}"


def pack_payloads(
    entries: DataFrame,
    max_documents: int = MAX_PAYLOAD_DOCUMENTS,
    max_bytes: int = MAX_PAYLOAD_BYTES,
) -> DataFrame:
    """Pack entries into request bodies within both limits, returning (batch, documents, payload).

    Payloads are built per partition to avoid a shuffle. An entry larger than `max_bytes` gets its
    own payload.
    """

    def chunk_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[list[str]]:
        chunk: list[str] = []
        chunk_bytes = 0
        for batch in batches:
            sizes = pc.binary_length(batch["entry"]).to_pylist()
            for entry, size in zip(batch["entry"].to_pylist(), sizes, strict=True):
                if chunk and (
                    len(chunk) == max_documents or chunk_bytes + size > max_bytes
                ):
                    yield chunk
                    chunk, chunk_bytes = [], 0
                chunk.append(entry)
                chunk_bytes += size
        if chunk:
            yield chunk

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for chunk_index, chunk in enumerate(chunk_entries(batches)):
            payload_id = f"{partition_id:06d}-{chunk_index:06d}"
            yield pa.record_batch(
                {
                    "batch": [payload_id],
                    "documents": [len(chunk)],
                    "payload": ["".join(chunk)],
                }
            )

    # Aim for several payloads per partition, since the last one in each is usually underfilled.
    num_partitions = max(1, entries.count() // (4 * max_documents))
    terminated = entries.select(F.concat("entry", F.lit("\n")).alias("entry")).coalesce(
        num_partitions
    )
    return terminated.mapInArrow(
        pack_partition, "batch string, documents bigint, payload string"
    )


def unpack_payloads(payloads: DataFrame) -> DataFrame:
    """Explode packed payloads into one (batch, entry) row per entry."""
    entries = F.regexp_extract_all("payload", F.lit(ENTRY_PATTERN), 1)
    return payloads.select("batch", F.explode(entries).alias("entry"))
