"""Message sinks: publish one message per row to topics or a queue from the executors.

A client is built once per partition by a picklable factory, so credentials and connections
never leave the executor. ``FolderClient`` delivers into a shared folder (one subfolder per
topic or queue, JSON lines), which downstream jobs read with ``spark.read.json``.

Delivery is at least once: a retried task sends its partition again. ``FolderClient`` with
``replace_on_retry`` names its files by partition, so a retry replaces the earlier attempt's
file and each message is delivered exactly once per successful job.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable, Iterable
from typing import Protocol

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailflow.runtime import ship_package


class Client(Protocol):
    def send(self, destination: str, message: str, message_id: object) -> None: ...

    def close(self) -> None:
        """Deliver what has been sent."""

    def discard(self) -> None:
        """Clean up after a failed task, delivering nothing more."""


class FolderClient:
    """Deliver messages as JSON lines under ``root/<destination>/``, streamed to a staging file
    per destination and moved into place when the task's client is closed."""

    def __init__(self, root: str, replace_on_retry: bool = False, run: str = "") -> None:
        import pyarrow.fs as pafs

        self._fs, self._base = pafs.FileSystem.from_uri(root)
        self._replace = replace_on_retry
        self._run = run
        self._open: dict[str, tuple] = {}

    def _stream(self, destination: str):
        if destination not in self._open:
            ctx = TaskContext.get()
            part = ctx.partitionId() if ctx else 0
            stage = ctx.stageId() if ctx else 0
            folder = posixpath.join(self._base, destination)
            self._fs.create_dir(folder, recursive=True)
            name = f"part-{self._run}-{stage:05d}-{part:05d}"
            if not self._replace:
                name += f"-{uuid.uuid4().hex[:8]}"
            final = posixpath.join(folder, name + ".jsonl")
            staging = posixpath.join(folder, f".{name}.{uuid.uuid4().hex[:8]}.tmp")
            self._open[destination] = (self._fs.open_output_stream(staging), staging, final)
        return self._open[destination][0]

    def send(self, destination: str, message: str, message_id: object) -> None:
        record = json.dumps({"id": message_id, "message": message}, ensure_ascii=False)
        self._stream(destination).write((record + "\n").encode("utf-8"))

    def close(self) -> None:
        for out, staging, final in self._open.values():
            out.close()
            self._fs.move(staging, final)
        self._open = {}

    def discard(self) -> None:
        for out, staging, _ in self._open.values():
            out.close()
            self._fs.delete_file(staging)
        self._open = {}


def folder_clients(root: str, replace_on_retry: bool = False) -> Callable[[], Client]:
    """A picklable factory of ``FolderClient`` for ``root``.

    Its clients put an id of their own into file names, so that a later run adds to a queue.
    """
    run = uuid.uuid4().hex[:12]

    def make() -> Client:
        return FolderClient(root, replace_on_retry, run)

    return make


def publish(
    df: DataFrame,
    client_factory: Callable[[], Client],
    message: str = "message",
    message_id: str = "msg_id",
    destination: str | None = "topic",
    fixed_destination: str | None = None,
) -> None:
    """Send every row's ``message`` to its ``destination`` column (or ``fixed_destination``).

    A NULL message fails its task (and the job) when it is reached; callers filter unusable
    messages out first. A client error fails the task; Spark retries it and the job fails if
    the error persists, so no message is silently skipped. Tasks stream their rows, so no
    partition is held in memory.
    """
    if (destination is None) == (fixed_destination is None):
        raise ValueError("give exactly one of destination or fixed_destination")
    ship_package(df.sparkSession)
    dest = F.col(destination) if destination else F.lit(fixed_destination)
    rows = df.select(dest.alias("_dest"), F.col(message).alias("_msg"), F.col(message_id).alias("_id"))

    def send_all(part: Iterable) -> None:
        client = client_factory()
        try:
            for row in part:
                if row["_msg"] is None:
                    raise ValueError("messages must not be NULL")
                client.send(row["_dest"], row["_msg"], row["_id"])
        except BaseException:
            client.discard()
            raise
        client.close()

    rows.foreachPartition(send_all)
