from tests.support.compare import collect_rows
from tests.support.rows import utc
from tillflow.sinks.heartbeat_log import HeartbeatLog


def test_latest_heartbeats_include_long_inactive_streams(spark, folder):
    log = HeartbeatLog(spark, f"{folder}/heartbeats")
    assert collect_rows(log.latest()) == []
    heartbeats = [(1, day, utc(f"2026-04-0{day}T23:59")) for day in (1, 2, 3)]
    heartbeats.append((2, 0, utc("2026-01-01")))

    for heartbeat in heartbeats:
        log.beat(*heartbeat)

    assert collect_rows(log.read()) == heartbeats
    assert collect_rows(log.latest()) == heartbeats[1:]
