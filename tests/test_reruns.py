"""Jobs and queries that run again in one session after their input has grown."""

from pyspark.sql import functions as F

from ordermill.operators import trends
from ordermill.operators.approx import stratified_order_sample
from ordermill.plans import jobs
from ordermill.sources import feed


def line(no, country="Valmora", price="2.50", item="Fruits", channel="Online"):
    # A made-up order line.
    return f"{no},Europe,{country},{item},{channel},H,2020-03-04 05:06:07,{no},,3,{price},1.00,7.50,3.00,4.50"


def parsed(spark, *lines):
    rows = [("f.csv", i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_every_run_ingests_the_new_file_only(spark, tmp_path):
    inbox, table = tmp_path / "inbox", str(tmp_path / "table")
    inbox.mkdir()
    for run in range(1, 6):
        (inbox / f"day {run}.csv").write_text(line(run) + "\n")
        assert jobs.ingest_path(spark, str(inbox), table)
        assert jobs.committed(spark, table, "orders").count() == run
    assert jobs.ingest_path(spark, str(inbox), table) is None
    # A stop before the manifest leaves rows that nobody sees; the file is loaded again.
    (inbox / "late.csv").write_text(line(9) + "\n")
    jobs.committed(spark, table, "orders").limit(1).withColumn("load_batch", F.lit("stopped")).write.mode(
        "append").partitionBy("load_batch").parquet(f"{table}/orders")
    jobs.ingest_path(spark, str(inbox), table)
    assert sorted(r.order_id for r in jobs.committed(spark, table, "orders").collect()) == [1, 2, 3, 4, 5, 9]


def test_publishing_again_includes_new_files(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for run in (1, 2):
        (inbox / f"{run}.csv").write_text(line(run) + "\n")
        reports = jobs.run_report_job(spark, str(inbox), str(tmp_path / "out"))
        assert reports[2].first().total_units_sold == 3 * run
        assert reports[4].count() == run
        assert spark.read.text(str(tmp_path / "out-que-2")).first().value.endswith(str(3 * run))


def test_the_sample_covers_a_new_country(spark, tmp_path):
    path = str(tmp_path / "orders")
    for country in ("Valmora", "Ostrava"):
        spark.range(5).select(
            F.xxhash64("id", F.lit(country)).alias("record_no"), F.lit(country).alias("country"), F.col("id").alias("order_id"),
            F.lit("2020-01-01").cast("timestamp_ntz").alias("order_date")).write.mode("append").parquet(path)
        drawn = stratified_order_sample(spark.read.parquet(path))
        assert country in {r.country for r in drawn.collect()}


def test_odd_quotes_and_line_ends(spark):
    good = parsed(spark, line(1, country='5" A', item='6" B'), line(2) + "\r", line(3, country='"Valmora, North"'))
    assert [r.country for r in feed.sales_csv_scan(good).orderBy("order_id").collect()] == ['5" A', "Valmora", "Valmora, North"]
    bad = parsed(spark, line(1) + "\r\r", line(2).replace("05:06:07", "05:06:07 "))
    assert {r.reason for r in feed.sales_csv_rejects(bad).collect()} == {"total_profit", "order_date"}


def test_mean_price_keeps_fractions_and_large_prices(spark, tmp_path):
    for price, mean in (("2.505", 2.505), ("12345678901234567890", 12345678901234567890.0), ("1e2", None)):
        lines = parsed(spark, line(1, price=price), line(2, price=price))
        report = jobs.publish_reports(spark, lines, str(tmp_path / price), (1,))[1].first()
        assert (report and report.avg_unit_price) == mean


def test_units_by_channel_spelling(spark):
    orders = spark.createDataFrame(
        [("Asia", " ONLINE", 2, 1.5), ("Asia", "online ", None, 2.25), ("Asia", None, -1, None), (None, "Offline", 4, 0.1)],
        "region string, sales_channel string, units_sold int, total_revenue double").withColumn(
        "order_date", F.lit("2020-02-03").cast("timestamp_ntz"))
    got = {(r.region, r.sales_channel): (r.order_year, r.total_units_sold, r.total_revenue)
           for r in trends.units_total_by_region_channel(orders).collect()}
    assert got == {("Asia", "online"): (2020, 2, 3.75), ("Asia", None): (2020, -1, None), (None, "offline"): (2020, 4, 0.1)}
