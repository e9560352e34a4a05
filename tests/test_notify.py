from __future__ import annotations

import collections
import glob
import json
import os

import pyarrow.parquet as pq
import pytest

from trailflow.plans import notify
from trailflow.sources.messaging import folder_clients, publish


def _delivered(root: str, destination: str) -> list[dict]:
    out = []
    for path in glob.glob(os.path.join(root, destination, "*.jsonl")):
        with open(path, encoding="utf-8") as fh:
            out += [json.loads(line) for line in fh if line.strip()]
    return out


def test_publish_two_messages(spark, scratch_dir):
    df = spark.createDataFrame([("message1",), ("message2",)], "message string").selectExpr("message", "monotonically_increasing_id() AS msg_id")
    publish(df, folder_clients(scratch_dir), destination=None, fixed_destination="topic-a")
    assert sorted(m["message"] for m in _delivered(scratch_dir, "topic-a")) == ["message1", "message2"]


def test_publish_refuses_null_and_surfaces_client_errors(spark, scratch_dir):
    nulls = spark.createDataFrame([(1, None)], "msg_id bigint, message string")
    with pytest.raises(Exception, match="messages must not be NULL"):
        publish(nulls, folder_clients(scratch_dir), destination=None, fixed_destination="t")
    assert not os.path.exists(os.path.join(scratch_dir, "t"))

    class Broken:
        def send(self, destination, message, message_id):
            raise RuntimeError("refused")

        def close(self):
            pass

        def discard(self):
            pass

    ok = spark.createDataFrame([(1, "m")], "msg_id bigint, message string")
    with pytest.raises(Exception):
        publish(ok, Broken, destination=None, fixed_destination="t")


def test_outbox_publish_and_queue(spark, sf01, scratch_dir):
    report = notify.publish_outbox(spark, sf01, folder_clients(f"{scratch_dir}/topics")).collect()
    raw = pq.read_table(f"{sf01}/outbox.parquet").to_pandas().drop_duplicates("msg_id")
    assert len(report) == len(raw)
    sent = {r.msg_id for r in report if r.status == "sent"}
    accepted = raw[raw.message.notna() & (raw.message != "")]
    assert sent == set(accepted.msg_id)
    delivered = {}
    for topic in accepted.topic.unique():
        for m in _delivered(f"{scratch_dir}/topics", topic):
            delivered[m["id"]] = (topic, m["message"])
    assert delivered == {r.msg_id: (r.topic, r.message) for r in accepted.itertuples()}

    queue = f"{scratch_dir}/queue"
    notify.send_outbox_to_queue(spark, sf01, "q", folder_clients(queue, replace_on_retry=True)).collect()
    drained = _delivered(queue, "q")
    assert collections.Counter(m["message"] for m in drained) == collections.Counter(accepted.message)


def test_conversion_alerts(spark, sf01, scratch_dir):
    out = notify.conversion_alerts(spark, sf01, folder_clients(scratch_dir)).collect()
    delivered = _delivered(scratch_dir, notify.ALERT_TOPIC)
    assert len(out) == len({(r.customer_id, r.session) for r in out})
    assert {m["id"] for m in delivered} == {f"{r.customer_id}:{r.session}" for r in out}
