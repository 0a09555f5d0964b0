"""Run streaming queries that write each micro-batch to the warehouse exactly once."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from martwright.operators.broadcasts import sparing_broadcasts
from martwright.operators.frames import empty_frame
from martwright.session import session_options
from martwright.settings import Settings
from martwright.storage.warehouse import Transaction, Warehouse


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    apply_batch: Callable[[Transaction, DataFrame], object],
    options: Mapping[str, str] | None = None,
    may_watch: bool = True,
    then: Callable[[], None] | None = None,
) -> None:
    """Apply each micro-batch of a stream in its own transaction.

    The batch ID is committed with the batch's changes, so a batch that Spark replays after a
    restart is either skipped or fully reprocessed. Returns once all available input is processed,
    unless ``spark.martwright.triggerInterval`` keeps the query running.

    Args:
        warehouse: stores the tables, the committed batch IDs and the stream's checkpoint.
        name: identifies the stream across restarts.
        stream: a streaming DataFrame.
        apply_batch: writes the changes for one micro-batch.
        options: Spark options that apply only to this stream.
        may_watch: whether to use the trigger interval, if one is configured.
        then: callback for downstream processing of the output. It runs at the end, and also after
            each micro-batch when a trigger interval is in use.
    """
    spark = warehouse.spark
    checkpoint = warehouse.root / "checkpoints" / name
    interval = may_watch and Settings.of(spark).trigger_interval
    if name in warehouse.progress and not checkpoint.exists():
        # Batch IDs would restart from 0, so new batches would be skipped as already committed.
        raise FileNotFoundError(
            f"stream {name} has run before, but {checkpoint} is gone"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > warehouse.progress.get(name, -1):
            with sparing_broadcasts(spark), warehouse.transaction() as transaction:
                apply_batch(transaction, batch)
                transaction.progress[name] = batch_id
        else:
            # A stateful stream saves its state only when the batch is consumed.
            batch.write.format("noop").mode("append").save()
            # The previous run may have stopped between the commit and the catalog update.
            warehouse.attach()
        if then and interval:
            then()

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", str(checkpoint))
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    # A streaming query copies the session options when it starts.
    with sparing_broadcasts(spark), session_options(spark, options or {}):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

    if name not in warehouse.progress:
        # No data has arrived yet. Create empty tables so that readers can still query them.
        with warehouse.transaction() as transaction:
            apply_batch(transaction, empty_frame(spark, stream.schema))
    if then:
        then()
