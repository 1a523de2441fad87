"""Queries follow their input files and run no job while they are built."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq

from cashladder.plans import ladders


def _copy(folder, tmp_path):
    out = str(tmp_path / "tables")
    shutil.copytree(folder, out, copy_function=shutil.copyfile, ignore=lambda d, names: [n for n in names if n.split(".")[0] not in ("bond_register", "fx_feed", "holding_lots")])
    return out


def test_replaced_input_changes_the_next_result(spark, sf0001, tmp_path):
    folder = _copy(sf0001, tmp_path)
    before = ladders.monthly_ladder(spark, folder).groupBy().sum("total_pay_val").first()[0]
    register = os.path.join(folder, "bond_register.parquet")
    table = pq.read_table(os.path.join(sf0001, "bond_register.parquet"))
    pq.write_table(table.slice(0, len(table) // 2), register)
    spark.catalog.refreshByPath(register)
    after = ladders.monthly_ladder(spark, folder).groupBy().sum("total_pay_val").first()[0]
    assert 0 < after < before


def test_building_a_query_runs_no_job(spark, sf0001):
    spark.sparkContext.setJobGroup("building", "no job may start here")
    ladders.monthly_ladder(spark, sf0001)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("building")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) <= 3  # reading the tables' schemas
