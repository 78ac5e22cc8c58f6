"""Later extracts folded into stored borrower records."""

import os
import uuid

from pyspark.sql import functions as F

from riskloom.plans import borrowers
from riskloom.sources import store


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_extracts_merge_alike_in_any_order(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.001", "borrowers.parquet"))
    ids = [r[0] for r in borrowers.ingest_borrower_records(spark, os.path.join(data_dir, "sf0.001")).select("borrower_id").limit(40).collect()]
    # Invented restatements: half of them carry an income that ingest rejects.
    later = raw.filter(F.col("borrower_id").isin(ids)).withColumns({
        "updated_at": F.col("updated_at") + F.expr("INTERVAL 400 DAYS"),
        "monthly_income": F.when(F.col("borrower_id").isin(ids[:20]), F.lit(-1.0)).otherwise(F.col("monthly_income") + 1),
    })
    merged = []
    for first, second in [(raw, later), (later, raw), (raw.unionByName(later), later.limit(0))]:
        folder = os.path.join(store.shared_dir(spark), uuid.uuid4().hex)
        first.write.parquet(os.path.join(folder, "borrowers.parquet"))
        borrowers.ingest_borrower_records(spark, folder)
        merged.append(_rows(borrowers.merge_borrower_extract(spark, folder, second)))
    assert merged[0] == merged[1] == merged[2]
    assert not any(i in row for i in ids[:20] for row in merged[0])
