"""Versioned tables: a rerun replaces, an unfinished write stays invisible, nothing is deleted."""

from __future__ import annotations

import os

from cohortcraft.plans.refresh import run_together
from cohortcraft.plans.store import TableStore


def test_newest_complete_version_wins_and_partial_writes_stay_hidden(spark, scratch):
    store = TableStore(spark, f"{scratch}/tables")
    assert not store.has("cells")
    store.replace("cells", spark.range(3).toDF("n"))
    first = store.current("cells")
    store.replace("cells", spark.range(5).toDF("n"))
    assert store.read("cells").count() == 5
    assert len(store.versions("cells")) == 2 and os.path.isdir(first)

    # A write that stopped half way: data files but no completion marker, newest by name.
    unfinished = f"{scratch}/tables/cells/v-99991231T000000000000-stopped"
    spark.range(100).toDF("n").write.parquet(unfinished)
    os.remove(f"{unfinished}/_SUCCESS")
    assert store.read("cells").count() == 5
    assert store.current_all() == {"cells": store.current("cells")}


def test_independent_writes_run_together(spark, scratch):
    store = TableStore(spark, f"{scratch}/tables")
    run_together({
        name: (lambda name=name, n=n: store.replace(name, spark.range(n).toDF("n")))
        for name, n in (("a", 1), ("b", 2), ("c", 3))
    })
    assert {name: store.read(name).count() for name in "abc"} == {"a": 1, "b": 2, "c": 3}
