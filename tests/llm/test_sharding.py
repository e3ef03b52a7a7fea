import os

import zlib

from pyspark.sql import functions as F

from ledgerlift.llm.sharding import balance_slots, read_slot_map, shard_of_documents, with_shards, write_slot_map


def test_shards_of_documents(docs, no_docs, scratch_dir):
    placed = shard_of_documents(docs.where("n_chars is null or n_chars < 10000"), os.path.join(scratch_dir, "map"), n_shards=4).toPandas()
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    assert all(s == len(texts[i]) + 8 and c == zlib.crc32(texts[i]) for i, s, c in zip(placed["doc_id"], placed["size"], placed["text_crc32"]))
    by_shard = placed.groupby("shard")
    assert by_shard["size"].sum().max() - by_shard["size"].sum().min() < 60
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in by_shard["slot"])
    assert shard_of_documents(no_docs, os.path.join(scratch_dir, "none")).count() == 0


def test_repeated_keys_and_clashing_names(spark, docs, scratch_dir):
    same = spark.createDataFrame([(None if i % 2 else 1, None if i % 3 else "x" * i, i) for i in range(300)], "doc_id long, text string, shard int")
    assert shard_of_documents(same, os.path.join(scratch_dir, "same"), n_shards=3).count() == 300
    sharded = with_shards(same, os.path.join(scratch_dir, "named"), n_shards=3)
    assert sharded.columns == ["doc_id", "text", "shard"] and sharded.agg(F.max("shard")).first()[0] == 2


def test_rebalancing_moves_few_slots(spark, scratch_dir):
    sizes = spark.range(1000).select(F.col("id").cast("int").alias("virtual_slot"), (1000 + F.col("id") % 7).alias("bytes"))
    path = os.path.join(scratch_dir, "map")
    first = write_slot_map(balance_slots(sizes, 9), path, 1)
    second = write_slot_map(balance_slots(sizes, 10, first), path, 2)
    loads = [r[0] for r in sizes.join(second, "virtual_slot").groupBy("shard").agg(F.sum("bytes")).collect()]
    assert len(loads) == 10 and max(loads) - min(loads) < 2100
    assert first.join(second.withColumnRenamed("shard", "new"), "virtual_slot").where("shard != new").count() < 130
    assert read_slot_map(spark, path, 1).count() == 1000
