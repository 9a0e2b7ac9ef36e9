"""Starting and finishing streaming queries.

Append streams go to the built-in parquet file sink.  Its metadata log
commits each micro-batch once, and a batch reader or a downstream stream on
the same folder sees only committed files.  Streams that need more than an
append (landing with de-duplication, running counts) use ``foreachBatch``;
see ``landing`` and ``live``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_append(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
    trigger: dict | None = None,
) -> StreamingQuery:
    """Appends a stream to a parquet folder.  ``trigger`` defaults to
    processing everything available now and stopping; pass e.g.
    ``{"processingTime": "30 seconds"}`` for a continuously running job."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(**(trigger or {"availableNow": True})).start(path)


def finish(*queries: StreamingQuery) -> None:
    """Waits for queries started with an ``availableNow`` trigger; a failed
    query raises its error here."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")
