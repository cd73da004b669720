"""Saved datasets that switch as a whole, refreshes that resume, and hooks that change tables."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from kiln.session import run_id
from kiln.sinks import dataset


def test_a_stopped_save_leaves_the_last_one(spark, monkeypatch):
    name = "made-" + run_id()
    one = spark.createDataFrame([(1, "a")], "id int, v string")
    dataset.save_dataset(spark, name, {"a": one, "b": one, "old": one})
    write = dataset.changed

    def stop(table: str, df: DataFrame) -> DataFrame:
        if table == "b":
            raise InterruptedError("stopped")
        return write(table, df)
    monkeypatch.setattr(dataset, "changed", stop)
    two = spark.createDataFrame([(2, 3.0), (4, None)], "id int, w double")
    with pytest.raises(InterruptedError):
        dataset.save_dataset(spark, name, {"a": two, "b": two})
    assert {t: df.collect() for t, df in dataset.read_dataset(spark, name).items()} == dict.fromkeys(("a", "b", "old"), [(1, "a")])
    monkeypatch.undo()

    # Stopped between the switch and the catalog: readers of the dataset see the new save, and the catalog can be mended.
    monkeypatch.setattr(dataset, "show_in_catalog", lambda *a, **k: None)
    dataset.save_dataset(spark, name, {"a": two, "b": two})
    monkeypatch.undo()
    assert {t: df.count() for t, df in dataset.read_dataset(spark, name).items()} == {"a": 2, "b": 2}
    dataset.show_in_catalog(spark, name, gone={"old"})
    table = f"{dataset.database_name(name)}."
    assert spark.table(table + "a").columns == ["id", "w"] and not spark.catalog.tableExists(table + "old")
