import pytest
from pyspark.sql import functions as F

from cardrisk.operators import reports, totals
from cardrisk.sources.tables import read_table


@pytest.mark.parametrize("data", ["sf_dir", "odd_dir"])
def test_totals_kept_in_steps_answer_the_reports(spark, request, data, tmp_path):
    store, path = read_table(spark, request.getfixturevalue(data), "txn_store"), str(tmp_path / "totals")
    times = [r[0] for r in store.select("processed_at").distinct().orderBy("processed_at").collect()]
    for upto in (times[len(times) // 3], times[len(times) // 2], times[-1]):
        kept = totals.update_totals(store.where(F.col("processed_at") <= F.lit(upto)), path)
    assert 0 < kept.agg(F.sum("new_rows")).first()[0] < store.count()
    whole = totals.totals_of(store)
    kept = kept.drop("new_rows")
    assert kept.exceptAll(whole.select(*kept.columns)).count() == 0 and kept.count() == whole.count()
    again = totals.update_totals(store, path)
    assert again.where("new_rows <> 0").count() == 0 and again.drop("new_rows").exceptAll(kept).count() == 0
    for name in ("overall_stats", "label_distribution", "top_merchants", "top_countries"):
        assert getattr(totals, name)(kept).collect() == getattr(reports, name)(store).collect(), name


def test_an_empty_store_gives_empty_totals(spark, sf_dir, tmp_path):
    store, path = read_table(spark, sf_dir, "txn_store"), str(tmp_path / "totals")
    assert totals.update_totals(store.where("false"), path).count() == 0
    assert totals.update_totals(store, path).agg(F.sum("new_rows")).first()[0] == store.count()
