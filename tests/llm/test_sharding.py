from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from footfall.llm import queries
from footfall.llm.sharding import assign_shards, rendezvous_shard, write_shards
from footfall.session import settings
from tests.llm.corpus import read_table_rows
from tests.support import to_multiset


def count_shard_transitions(spark, old_shards, new_shards):
    shard_cols = (
        rendezvous_shard(F.col("id"), weights) for weights in (old_shards, new_shards)
    )
    return Counter(map(tuple, spark.range(20_000).select(*shard_cols).collect()))


def test_keys_are_distributed_by_weight_and_move_only_to_new_shard(spark):
    counts = count_shard_transitions(spark, [1, 2, 0, 5], [1, 2, 0, 5, 2])
    assert all(new in (old, 4) for old, new in counts)
    shares = [
        sum(n for (_, new), n in counts.items() if new == s) / 20_000 for s in range(5)
    ]
    assert shares == pytest.approx([0.1, 0.2, 0, 0.5, 0.2], abs=0.012)


def test_removing_shard_moves_only_its_keys(spark):
    assert all(
        (old == new) == (old != 1)
        for old, new in count_shard_transitions(spark, 3, [1, 0, 1])
    )


@pytest.mark.parametrize("shards", [0, [], [0, 0], [1, -1], [1, float("nan")]])
def test_rejects_invalid_weights(spark, shards):
    with pytest.raises(ValueError):
        rendezvous_shard(F.col("id"), shards)


def test_slots_are_contiguous_when_hot_key_spans_partitions(spark):
    skewed_df = spark.range(0, 6000, 1, 12).selectExpr(
        "if(id % 4 = 0, id, 7) AS doc_id"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assigned_df = assign_shards(skewed_df, 3)
    rows = sorted(assigned_df.collect(), key=lambda row: (row.shard, row.slot))
    for shard in range(3):
        keys, _, slots = zip(*(row for row in rows if row.shard == shard))
        assert (list(keys), list(slots)) == (sorted(keys), list(range(len(slots))))
    assert (
        assigned_df.filter("doc_id = 7")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_write_shards_handles_edge_cases(spark, documents, tmp_path):
    rows = [(None, "a"), (None, None), (1, ""), (1, ""), (2, "x" * 2_000_000)]
    write_shards(documents(rows, ["shard", "slot", "part"]), str(tmp_path / "out"), 4)
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert to_multiset(written_df.select("doc_id", "text", "part")) == to_multiset(
        [(*row, "mine") for row in rows]
    )
    assert written_df.select("doc_id", "shard").distinct().count() == 3
    assert written_df.select("shard", "slot").distinct().count() == 5
    assert assign_shards(documents([]), 4).isEmpty()


def test_document_shards_query(spark, small_tables):
    result = queries.document_shards(spark, small_tables).collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(small_tables, "documents")
    }
    expected = [
        (doc_id, len(text) + 8, crc32(text), "key") for doc_id, text in texts.items()
    ]
    assert to_multiset([row[:4] for row in result]) == to_multiset(expected)
    shard_sizes = Counter(row.shard for row in result)
    assert {row[4:6] for row in result} == {
        (s, n) for s in range(24) for n in range(shard_sizes[s])
    }
    assert {row.grown_shard for row in result if row.grown_shard != row.shard} == {24}
