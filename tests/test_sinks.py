"""Written tables come back as they went in."""

import datetime as dt

from riskloom.plans import jobs
from riskloom.sources.sinks import write_json_records, write_table


def test_times_keep_microseconds(spark, tmp_path):
    at = dt.datetime(2024, 5, 6, 7, 8, 9, 123456)
    df = spark.createDataFrame([(at, None)], "at timestamp_ntz, gone double")
    assert write_json_records(df, str(tmp_path / "json")).collect() == [(at, None)]


def test_all_digit_partition_values_stay_text(spark, tmp_path):
    df = spark.createDataFrame([("007", 1)], "dataset_id string, n int")
    back = write_table(df, str(tmp_path / "table"), partition_by="dataset_id")
    assert back.columns == df.columns and back.collect() == [("007", 1)]


def test_summaries_keep_every_character(spark, tmp_path):
    texts = ["abc\n", "\n\nabc\n\n", "a\r\nb", "", "100%0A %25", "tab\there"]  # made-up summaries
    usage = ("struct<prompt_tokens:int,completion_tokens:int,total_tokens:int,prompt_time:double,"
             "completion_time:double,queue_time:double,total_time:double>")
    rows = [(i, "042", i, "summary", dt.datetime(2024, 1, 1), "m", "p", t, 1.0, None)
            for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "call_id bigint, dataset_id string, cik bigint, stage string, "
                          "called_at timestamp_ntz, model string, prompt string, response string, "
                          f"latency double, token_usage {usage}").write.parquet(
        str(tmp_path / "model_calls.parquet"))
    back = jobs.export_summaries_text(spark, str(tmp_path)).collect()
    assert {(r.dataset_id, r.cik): r.summary for r in back} == {("042", i): t for i, t in enumerate(texts)}
