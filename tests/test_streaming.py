"""Streaming jobs stopped and restarted while files arrive end equal to batch."""

import os

from pyspark.sql import functions as F

from clicklens import schemas
from clicklens.operators import enrich as E
from clicklens.operators import reports as R
from clicklens.plans import site, streams
from clicklens.sources import ingest as I
from clicklens.streaming import clicks as SC
from tests.conftest import as_multiset, data_root

SITE = "www.nordavis.example"


def land_parts(df, landing, parts):
    """Write ``df`` split into ``parts`` Parquet files, one arrival each."""
    chunks = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        (chunks.where(F.col("_part") == i).drop("_part").coalesce(1)
         .write.mode("append").parquet(landing))


def test_click_streams_survive_restarts(spark, scratch):
    folder = os.path.join(data_root(), "odd")
    articles = spark.read.parquet(f"{folder}/article_reads.parquet")
    clicks = spark.read.parquet(f"{folder}/click_log.parquet").select(*schemas.CLICK_COLUMNS)
    landing = os.path.join(scratch, "landing")
    halves = clicks.randomSplit([0.5, 0.5], seed=3)
    out = {name: os.path.join(scratch, name) for name in ("enriched", "profiles", "hourly")}

    def run_all():
        stream = spark.readStream.schema(schemas.CLICKS).option("maxFilesPerTrigger", 1).parquet(landing)
        SC.start_enriched_sink(SC.enrich_click_stream(stream, articles, SITE),
                               out["enriched"] + "/t", out["enriched"] + "/cp").awaitTermination()
        SC.start_totals(stream, lambda batch: SC.batch_profiles(batch, articles, SITE),
                        out["profiles"] + "/t", out["profiles"] + "/cp").awaitTermination()
        SC.start_totals(stream, lambda batch: SC.batch_hourly_channels(batch, articles, SITE),
                        out["hourly"] + "/t", out["hourly"] + "/cp").awaitTermination()

    land_parts(halves[0], landing, 2)
    run_all()
    run_all()  # a restart with nothing new changes nothing
    land_parts(halves[1], landing, 3)
    run_all()

    batch = E.enrich_clicks(clicks, articles, SITE)
    got = SC.read_enriched_table(spark, out["enriched"] + "/t")
    assert as_multiset(got.collect()) == as_multiset(batch.select(*schemas.ENRICHED_COLUMNS).collect())
    profiles = SC.total_rows(spark, out["profiles"] + "/t", ("session_id",), SC.PROFILE_VALUES)
    assert as_multiset(profiles.collect()) == as_multiset(R.session_profiles(batch).collect())
    hourly = SC.total_rows(spark, out["hourly"] + "/t", ("hour_start", "channel"), ("clicks",))
    assert as_multiset(hourly.collect()) == as_multiset(R.hourly_channel_traffic(batch).collect())


def test_line_file_ingest_survives_restarts(spark, scratch):
    folder = os.path.join(data_root(), "sf0.001")
    lines = spark.read.parquet(f"{folder}/click_lines.parquet")
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    texts = {}
    for r in lines.orderBy("file_name", "line_no").collect():
        texts.setdefault(r.file_name, []).append(r.line)
    table, quarantine, checkpoint = (os.path.join(scratch, n) for n in ("t", "q", "cp"))

    def run():
        stream = SC.read_line_files_stream(spark, landing, max_files_per_trigger=2)
        for query in SC.start_click_ingest(stream, table, quarantine, checkpoint):
            query.awaitTermination()

    for i, name in enumerate(files):
        with open(os.path.join(landing, name), "w") as fh:
            fh.write("\n".join(texts[name]) + "\n")
        if i in (len(files) // 3, len(files) // 2):
            run()
    run()
    parsed = I.parse_click_lines(lines.select("file_name", "line_no", "line"))
    expected = I.good_rows(parsed, I.CLICK_INGEST_COLUMNS)
    got = spark.read.parquet(table).select(*I.CLICK_INGEST_COLUMNS)
    assert as_multiset(got.collect()) == as_multiset(expected.collect())
    bad = spark.read.parquet(quarantine).select(*I.QUARANTINE_COLUMNS)
    assert as_multiset(bad.collect()) == as_multiset(I.bad_rows(parsed).collect())


def test_replayed_batch_changes_nothing(spark, scratch):
    table = os.path.join(scratch, "profiles")
    write = SC.batch_totals(lambda batch: batch, table)
    first = spark.createDataFrame([("a", 1, 1, 0, 0, 0), (None, 2, 0, 2, 0, 0)],
                                  "session_id string, total_views long, facebook long, direct long, "
                                  "internal long, external long")
    second = spark.createDataFrame([("a", 3, 1, 2, 0, 0)], first.schema)
    write(first, 0)
    write(second, 1)
    expected = as_multiset(SC.total_rows(spark, table, ("session_id",), SC.PROFILE_VALUES).collect())
    write(second, 1)  # the same batch again, as after a failure before its commit
    again = as_multiset(SC.total_rows(spark, table, ("session_id",), SC.PROFILE_VALUES).collect())
    assert again == expected == as_multiset([("a", 4, 2, 2, 0, 0), (None, 2, 0, 2, 0, 0)])


def test_hourly_counts_of_a_stream(spark, scratch):
    folder = os.path.join(data_root(), "sf0.001")
    articles = spark.read.parquet(f"{folder}/article_reads.parquet")
    clicks = spark.read.parquet(f"{folder}/click_log.parquet").select(*schemas.CLICK_COLUMNS)
    landing = os.path.join(scratch, "landing")
    land_parts(clicks, landing, 2)
    stream = spark.readStream.schema(schemas.CLICKS).parquet(landing)
    SC.start_totals(stream, lambda batch: SC.batch_hourly_channels(batch, articles, SITE),
                    scratch + "/t", scratch + "/cp").awaitTermination()
    got = SC.total_rows(spark, scratch + "/t", ("hour_start", "channel"), ("clicks",))
    batch = R.hourly_channel_traffic(E.enrich_clicks(clicks, articles, SITE))
    assert as_multiset(got.collect()) == as_multiset(batch.collect())


def test_table_stream_reads_a_folder_table(spark, scratch):
    folder = os.path.join(data_root(), "sf0.001")
    clicks = spark.read.parquet(f"{folder}/click_log.parquet").select(*schemas.CLICK_COLUMNS)
    data = os.path.join(scratch, "data")
    clicks.repartition(3).write.parquet(os.path.join(data, "click_log.parquet"))
    for source_dir in (data, folder):
        stream = SC.read_table_stream(spark, source_dir, "click_log", schemas.CLICKS)
        out = os.path.join(scratch, "copy-" + str(abs(hash(source_dir))))
        query = (stream.writeStream.format("parquet").option("path", out + "/t")
                 .option("checkpointLocation", out + "/cp").trigger(availableNow=True).start())
        query.awaitTermination()
        assert as_multiset(spark.read.parquet(out + "/t").collect()) == as_multiset(clicks.collect())


def test_table_stream_opened_on_an_empty_folder_reads_later_files(spark, scratch):
    data = os.path.join(scratch, "data")
    table = os.path.join(data, "click_log.parquet")
    os.makedirs(table)
    stream = SC.read_table_stream(spark, data, "click_log", schemas.CLICKS)
    clicks = spark.read.parquet(os.path.join(data_root(), "sf0.001", "click_log.parquet")).select(*schemas.CLICK_COLUMNS)
    clicks.limit(20).write.mode("append").parquet(table)
    query = (stream.writeStream.format("parquet").option("path", scratch + "/t")
             .option("checkpointLocation", scratch + "/cp").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.read.parquet(scratch + "/t").count() == 20


def test_jobs_continue_their_target(spark, scratch):
    folder = os.path.join(data_root(), "odd")
    data = os.path.join(scratch, "data")
    articles = spark.read.parquet(f"{folder}/article_reads.parquet")
    articles.write.parquet(f"{data}/article_reads.parquet")
    clicks = spark.read.parquet(f"{folder}/click_log.parquet").select(*schemas.CLICK_COLUMNS)
    jobs = {streams.stream_enrich_clicks: lambda e: e.select(*schemas.ENRICHED_COLUMNS),
            streams.stream_session_profiles: R.session_profiles,
            streams.stream_hourly_channel_counts: R.hourly_channel_traffic}
    for half in clicks.randomSplit([0.5, 0.5], seed=4):
        half.coalesce(1).write.mode("append").parquet(f"{data}/click_log.parquet")
        got = {job: job(spark, data, os.path.join(scratch, job.__name__)) for job in jobs}
    batch = E.enrich_clicks(clicks, articles, site.SITE_HOST)
    for job, report in jobs.items():
        assert as_multiset(got[job].collect()) == as_multiset(report(batch).collect()), job.__name__


def test_totals_of_many_batches_are_read_from_few_summaries(spark, scratch, monkeypatch):
    monkeypatch.setattr(SC, "MERGE_EVERY", 3)
    schema, expected = "key string, clicks long", {}
    write = SC.batch_totals(lambda batch: batch, scratch, keys=("key",))
    for i in range(20):
        rows = [("a", 1), (None, i), (f"k{i % 2}", 10 * i)]
        for key, n in rows:
            expected[key] = expected.get(key, 0) + n
        for _ in range(2 if i in (4, 8, 18) else 1):  # some batches are replayed, one of them after its merge
            write(spark.createDataFrame(rows, schema), i)
        total = SC.total_rows(spark, scratch, ("key",), ("clicks",))
        assert dict(map(tuple, total.collect())) == expected
    # Batches 0-8, 9-17, 18 and 19.
    assert len({f.rsplit("/", 1)[0] for f in SC._summaries(spark, scratch, ("key",)).inputFiles() if "_merged" in f}) == 2


def test_files_larger_than_a_block_keep_their_line_numbers(spark, scratch):
    landing, table = os.path.join(scratch, "landing"), os.path.join(scratch, "t")
    os.makedirs(landing)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        expected = set()
        for k, lines in enumerate((700, 1, 3000)):
            with open(os.path.join(landing, f"log{k}.txt"), "w", newline="") as file:
                file.write("header\n")
                for n in range(2, lines + 2):  # made-up lines, some blank, some bad
                    bad = n % 10 == 0
                    file.write("\r\n" if n % 7 == 0 else f"{'x' if bad else n} s{n} {k} .\r\n")
                    if n % 7:
                        expected.add((f"log{k}.txt", n, not bad))
            SC.start_text_ingest(spark, landing, table, os.path.join(scratch, "cp")).awaitTermination()
        good, bad = SC.ingested_clicks(spark, table)
        found = [(r.file_name, r.line_no, True) for r in good.collect()] + [(r.file_name, r.line_no, False) for r in bad.collect()]
        assert len(found) == len(expected) and set(found) == expected
        assert good.where("article_id <> line_no").count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
