"""Loading landed files once each, over several runs."""

from pyspark.sql import functions as F

from logbeam.streaming import landing

GOOD = '{"log_id": "%s", "ip_address": "10.0.0.1", "timestamp": "2026-11-02T03:04:05Z", "endpoint": "/home", "status_code": 200}'


def land(folder, name, text):
    """Files appear whole, as a collector would rename them into place; their lines are made up for the tests."""
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    hidden = path.with_name("_" + path.name)
    hidden.write_bytes(text.encode())
    hidden.rename(path)


def ledger(spark, folder, root, **options):
    return {r.file_path: tuple(r)[1:] for r in landing.load_landed_files(spark, str(folder), str(root), **options).collect()}


def test_each_file_is_loaded_once_over_all_runs(spark, tmp_path):
    folder, root = tmp_path / "in", tmp_path / "out"
    first, second = "year=2026/month=11/a b.json", "year=2026/month=12/b+é.json"
    land(folder, first, f"{GOOD % 'x1'}\n\n{GOOD % 'x2'}\r\nnot json\n")
    assert ledger(spark, folder, root) == {first: (4, 2, 2)}
    assert ledger(spark, folder, root) == {first: (4, 2, 2)}, "a run without new files changes nothing"
    land(folder, second, f'{GOOD % "x1"}\n{{"endpoint": "/home"}}\n{(GOOD % "cut off")[:20]}')
    assert ledger(spark, folder, root) == {first: (4, 2, 2), second: (3, 1, 2)}
    rows = landing.loaded_rows(spark, str(root))
    assert sorted((r.log_id, r.year, r.month) for r in rows.collect()) == [("x1", 2026, 11), ("x1", 2026, 12), ("x2", 2026, 11)]
    held = landing.loading_quarantine(spark, str(root)).groupBy("file_path").agg(F.array_sort(F.collect_list("reason")).alias("why"))
    assert {r.file_path: r.why for r in held.collect()} == {first: ["blank", "malformed"], second: ["malformed", "missing_log_id"]}


def test_one_run_or_many_batches_give_the_same(spark, tmp_path):
    for i in range(7):
        land(tmp_path / "in", f"year=2026/month=11/{i}.json", "\n".join([GOOD % f"y{i}"] * i + ["{"]))
    expected = {f"year=2026/month=11/{i}.json": (i + 1, i, 1) for i in range(7)}
    assert ledger(spark, tmp_path / "in", tmp_path / "one") == expected
    assert ledger(spark, tmp_path / "in", tmp_path / "many", files_per_batch=2) == expected


def test_a_replayed_batch_replaces_its_rows(spark, tmp_path):
    """As after a stop between storing a batch and noting it as done."""
    folder, root = tmp_path / "in", tmp_path / "out"
    land(folder, "year=2026/month=11/a.json", GOOD % "z1")
    before = ledger(spark, folder, root)
    for name in ("0", ".0.crc"):
        (root / "_checkpoint" / "commits" / name).rename(tmp_path / f"gone{name}")
    assert ledger(spark, folder, root) == before == {"year=2026/month=11/a.json": (1, 1, 0)}
