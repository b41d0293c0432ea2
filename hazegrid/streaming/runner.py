"""Run streaming queries with an available-now or processing-time trigger."""

from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter

from hazegrid.storage.workspace import Workspace


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming query.

    By default the query processes all available files and stops, so a scheduler can restart it. With an
    ``interval`` such as '10 minutes' it runs indefinitely. ``files_per_batch`` limits the size of a
    micro-batch; remaining files are deferred to the next one.
    """

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = Pace()


def run_streams(workspace: Workspace, pace: Pace, **writers: DataStreamWriter) -> None:
    """Run the queries until all terminate or one fails. Each resumes from its own checkpoint in the workspace."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    queries = []
    try:
        for name, writer in writers.items():
            queries.append(
                writer.trigger(**trigger).start(
                    checkpointLocation=workspace.path("checkpoints", name)
                )
            )
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
