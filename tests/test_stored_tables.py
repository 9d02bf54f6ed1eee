"""Stored tables that change together, the journal, the mart, guarded loads and the audit registry."""

import json

import pytest
from pyspark.sql import functions as F
from bazaar.sources.stored import SmallFiles, StoredTables


def test_readers_see_tables_change_together(spark, tmp_path):
    tables = StoredTables(spark, str(tmp_path))
    assert tables.read("a") is None and tables.rows("a") == 0
    tables.write("a", spark.range(3))
    tables.write("b", spark.range(4).withColumn("part", F.lit("2021_01")), ["part"])
    assert StoredTables(spark, str(tmp_path)).read("a") is None  # stopped before the end
    tables.publish()
    tables.write("a", spark.range(0))
    assert (tables.rows("a"), tables.read("a").count()) == (3, 3)
    tables.publish()
    assert (tables.rows("a"), tables.read("a").count(), tables.rows("b")) == (0, 0, 4)
    assert tables.read("b").dtypes == [("id", "bigint"), ("part", "string")]


def test_two_writers_cannot_publish_the_same_version(spark, tmp_path):
    files = SmallFiles(spark, str(tmp_path))
    files.write("1.json", json.dumps({"a": "ğ"}))
    with pytest.raises(FileExistsError):
        files.write("1.json", "{}")
    assert files.names() == ["1.json"] and files.read("1.json") == '{"a": "\\u011f"}'
