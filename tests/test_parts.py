"""Tables replaced part by part, and ids looked up part by part."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from contrail import streaming
from contrail.operators.revenue import EVENT_COLUMNS
from contrail.plans import revenue
from contrail.sources.parts import PartedTable


def test_only_touched_parts_are_written(spark, scratch):
    table = PartedTable(spark, f"{scratch}/table", "month DATE, n INT", "month")
    assert table.read().count() == 0 and table.parts() == {}
    jan, feb = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    first = table.add(spark.createDataFrame([(jan, 1), (feb, 2), (None, 3)], "month DATE, n INT"))
    before = table.read()
    second = table.add(spark.createDataFrame([(jan, 4), (jan, 4)], "month DATE, n INT"))
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(
        [(jan, 1, second), (jan, 4, second), (jan, 4, second), (feb, 2, first), (None, 3, first)], key=str)
    assert before.count() == 3  # a reader that had begun keeps what it saw
    # what a write leaves behind that broke off before it was recorded
    spark.createDataFrame([(5, feb)], "n INT, month DATE").write.partitionBy("month").parquet(f"{scratch}/table/rows/version=9")
    assert table.read().count() == 5
    third = table.add(spark.createDataFrame([(None, 6)], "month DATE, n INT"))
    assert {part: version for part, version in table.parts().items()} == {"2025-01-01": second, "2025-02-01": first, "__HIVE_DEFAULT_PARTITION__": third}


def test_refreshed_fact_equals_a_full_build(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    events = revenue.stage_subscription_events(spark, root, keep_source=True)
    settings = revenue.stage_clients(spark, root), revenue.monthly_fx_rates(spark, root)
    early = F.coalesce(F.col("file_name") < "events/dt=2025-06-01", F.lit(True))
    first = revenue.refresh_mrr_fact(events.where(early), *settings, f"{scratch}/fact")
    second = revenue.refresh_mrr_fact(events, *settings, f"{scratch}/fact")
    assert first < second and revenue.refresh_mrr_fact(events, *settings, f"{scratch}/fact") is None
    stored = revenue.stored_mrr_fact(spark, f"{scratch}/fact").read()
    whole = revenue.mrr_fact_frame(spark, root)
    assert stored.select(whole.columns).schema.simpleString() == whole.schema.simpleString()
    assert Counter(map(str, stored.select(whole.columns).collect())) == Counter(map(str, whole.collect()))


def test_a_batch_reads_only_the_ids_it_may_share(spark, scratch):
    # Made-up events whose ids are numbers.
    events = spark.range(400).select(F.col("id").cast("string").alias("eventId"))
    for part in (events.where("eventId < 300"), events.where("eventId >= 200")):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        out = streaming.dedupe_events_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint", parts=8)
    assert sorted(int(r.event_id) for r in out.collect()) == list(range(400))
    assert out.columns == EVENT_COLUMNS
    ids = streaming.stored_ids(spark, f"{scratch}/out", [3])
    assert 0 < ids.count() < 100
    scan = ids._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in scan and "id_part" in scan.split("PartitionFilters")[1].split("]")[0]
