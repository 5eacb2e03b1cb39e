"""JSON array files are loaded whole or set aside whole."""

import datetime as dt

from shoplytics.session import new_run_dir
from shoplytics.sources.array_files import load_array_files, read_files


def test_files_of_every_kind(spark, tmp_path):
    # Deliberately damaged and odd files, made up for the test.
    texts = {
        "sessions_1.json": '[{"session_id": "a", "start_time": "2026-03-01T10:00:00", "duration_seconds": "long", "new": 1},\n'
                           ' {"session_id": "b", "start_time": "soon", "cart_contents": {"p": 2}}, {}]',
        "sessions_2.json": '[{"session_id": "c"}, {"session_id": "d"', "sessions_3.json": "[]",
        "sessions_4.json": '[{"session_id": "e"}] ]', "sessions_5.json": '[{"session_id": "f"}, null]',
        "orders_1.json": '[{"transaction_id": "t", "timestamp": "2026-03-01 10:00:00.5", "total": 3.5, "items": [{"product_id": "p"}]}]',
        "orders_2.json": '{"transaction_id": "u"}', "orders_3.json": '[{"transaction_id": "v"}, "{}"]', "orders_4.json": "[{'a': 1}]"}
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    out = new_run_dir(spark, "array-files-test")
    got = {r.file_name: tuple(r)[1:] for r in load_array_files(read_files(spark, str(tmp_path)), out).collect()}
    loaded = {"sessions_1.json": ("session", "loaded", 3, 2), "sessions_3.json": ("session", "loaded", 0, 0),
              "orders_1.json": ("transaction", "loaded", 1, 0)}
    assert got == {n: loaded.get(n, ("session" if n.startswith("s") else "transaction", "quarantined", 0, 0)) for n in texts}
    sessions = {r.session_id: r for r in spark.read.parquet(f"{out}/sessions").collect()}
    assert sessions["a"].start_time == dt.datetime(2026, 3, 1, 10) and sessions["a"].duration_seconds is None
    assert sessions["b"].start_time is None and sessions["b"].cart_contents == {"p": "2"} and set(sessions) == {"a", "b", None}
    order = spark.read.parquet(f"{out}/orders").first()
    assert order.timestamp.microsecond == 500_000 and order["items"][0].product_id == "p"
    kept = {r.file_name: r.text for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert kept == {n: t for n, t in texts.items() if n not in loaded}
