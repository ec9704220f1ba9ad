"""Write streams to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from itertools import count
from time import sleep

from pyspark.sql import DataFrame

from kerbline.functions.columns import with_columns
from kerbline.functions.text import sql_string
from kerbline.sinks.store import Store
from kerbline.streaming.arrivals import InputSource


def run_stream(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame], object],
    *,
    then: Callable[[DataFrame], object] | None = None,
    output_mode: str = "append",
    every: str | None = None,
) -> None:
    """Process each micro-batch of ``stream`` in a single store commit, and call ``then`` after the commit succeeds.

    The checkpoint is kept in the store's folder. After a restart Spark replays the last batch, and the store
    reports whether it was already committed. If ``every`` sets a trigger interval, such as ``"1 minute"``, the
    stream runs until stopped; otherwise it ends once all available data is processed.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not store.has_batch(batch_id):
            with store.commit(batch_id):
                process_batch(batch_df)
        elif output_mode == "update":
            # Force evaluation: a streaming aggregation only saves its state when its rows are consumed.
            batch_df.count()
        if then:
            then(batch_df)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    writer.start(
        checkpointLocation=f"{store.folder.location}/_progress"
    ).awaitTermination()
    if store.is_new:
        # No data has arrived yet, so process an empty batch to create the tables.
        with store.commit():
            process_batch(store.spark.createDataFrame([], stream.schema))


def consume_sources(
    sources: list[InputSource],
    store: Store,
    process_batch: Callable[..., object],
    get_processed_names: Callable[[], DataFrame] | None = None,
    every: str | None = None,
) -> None:
    """Poll the sources and process all available data, once or at the interval ``every``.

    ``process_batch`` receives one DataFrame per source. After each commit, the objects listed by
    ``get_processed_names`` are cleared from the first source.
    """
    streams = [source.stream() for source in sources]
    tagged_streams = (
        with_columns(df, source=str(index)) for index, df in enumerate(streams)
    )
    stream = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_streams
    )

    def select_source_rows(batch_df: DataFrame, index: int) -> DataFrame:
        return batch_df.where(f"source = {index}").select(*streams[index].columns)

    def dispatch_batch(batch_df: DataFrame) -> None:
        process_batch(
            *(
                source.take(select_source_rows(batch_df, index))
                for index, source in enumerate(sources)
            )
        )

    def clear_processed(batch_df: DataFrame) -> None:
        sources[0].clear(select_source_rows(batch_df, 0), get_processed_names())

    poll_interval = (
        every and store.spark.sql(f"SELECT INTERVAL {sql_string(every)}").first()[0]
    )
    for iteration in count():
        # Always run on the first iteration to finish any backlog from a previous run.
        if any([source.poll() for source in sources]) or iteration == 0:
            run_stream(
                stream,
                store,
                dispatch_batch,
                then=clear_processed if get_processed_names else None,
            )
        if not every:
            return
        sleep(poll_interval.total_seconds())
