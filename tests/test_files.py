import csv

from opsanalytics.sources.files import load_csv_folder, read_csv, table_name_for


def write(path, header, rows):
    with open(path, "w", encoding="utf-8-sig", newline="") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_ALL)
        w.writerow(header)
        w.writerows(rows)


def test_table_names():
    assert table_name_for("weekly open-order.csv") == "weekly_open_order"


def test_read_csv_keeps_codes_as_text_and_quotes(spark, tmp_path):
    write(tmp_path / "a.csv", ["Part No", "Description"], [["007445568", 'HOUSING, "FILTER"'], ["LF 84686", ""]])
    df = read_csv(spark, str(tmp_path / "a.csv"))
    assert df.columns == ["Part No", "Description"]
    assert [tuple(r) for r in df.collect()] == [("007445568", 'HOUSING, "FILTER"'), ("LF 84686", None)]


def test_folder_load_reports_every_file(spark, tmp_path):
    src, dst = tmp_path / "in", tmp_path / "out"
    src.mkdir()
    write(src / "purchase lines.csv", ["Document Date", "In Transfer (Plant)"], [["45002", "1"], ["04/03/2024", "2"]])
    write(src / "broken.csv", ["Qty Open", "Qty_Open"], [["1", "2"]])
    (src / "notes.txt").write_text("not an extract")
    status = {r.file_name: r for r in load_csv_folder(spark, str(src), str(dst), ["Document_Date"]).collect()}
    assert set(status) == {"purchase lines.csv", "broken.csv"}
    assert (status["purchase lines.csv"].ok, status["purchase lines.csv"].row_count) == (True, 2)
    assert status["broken.csv"].ok is False
    assert status["broken.csv"].row_count is None and "clean to" in status["broken.csv"].error
    loaded = spark.read.parquet(str(dst / "purchase_lines"))
    assert loaded.columns == ["Document_Date", "In_Transfer_Plant"]
    assert dict(loaded.dtypes)["Document_Date"] == "timestamp_ntz"
    again = {r.file_name: r.row_count for r in load_csv_folder(spark, str(src), str(dst), ["Document_Date"]).collect()}
    assert again["purchase lines.csv"] == 2


def test_failed_reload_keeps_the_earlier_table(spark, tmp_path):
    src, dst = tmp_path / "in", tmp_path / "out"
    src.mkdir()
    write(src / "stock.csv", ["Plant", "Qty"], [["A", "1"], ["B", "2"]])
    assert load_csv_folder(spark, str(src), str(dst)).first().ok
    (src / "stock.csv").write_text("Plant,Qty\nA,1\nB,2,3,4\n")
    assert not load_csv_folder(spark, str(src), str(dst)).first().ok
    assert spark.read.parquet(str(dst / "stock")).count() == 2


def test_files_for_one_table_all_fail(spark, tmp_path):
    for name in ("a b.csv", "a-b.csv"):
        write(tmp_path / name, ["x"], [["1"]])
    assert [r.ok for r in load_csv_folder(spark, str(tmp_path), str(tmp_path / "out")).collect()] == [False, False]


def test_line_breaks_are_read_and_plain_files_are_split(spark, tmp_path):
    write(tmp_path / "breaks.csv", ["id", "note"], [["1", "two\nlines"], ["2", 'a "quoted" word']])
    assert [r.note for r in read_csv(spark, str(tmp_path / "breaks.csv")).orderBy("id").collect()] == [
        "two\nlines", 'a "quoted" word']
    write(tmp_path / "plain.csv", ["id", "note"], [[str(i), "x" * 90] for i in range(20_000)])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "262144")
    try:
        plain = read_csv(spark, str(tmp_path / "plain.csv"))
        assert plain.rdd.getNumPartitions() > 1 and plain.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_the_caller_can_say_that_values_hold_line_breaks(spark, tmp_path):
    write(tmp_path / "breaks.csv", ["id", "note"], [["1", "two\nlines"]])
    assert read_csv(spark, str(tmp_path / "breaks.csv"), line_breaks=True).first().note == "two\nlines"


def test_json_fields_may_change_their_type(spark, tmp_path):
    from pyspark.sql import types as T

    from opsanalytics.operators.reshape import flatten_listings
    from opsanalytics.sources.files import read_json_lines
    (tmp_path / "homes.json").write_text("\n".join([  # made up for this test
        '{"id": 1, "price": 250000, "agent\'s note": "new", "brokers": [{"name": "Ann", "office": {"city": "Hue"}}, {"name": "Bo"}]}',
        '{"id": "2", "price": "on request", "brokers": {"name": 7, "office": "none"}}',
        '{"id": 3, "price": null, "brokers": []}',
        '{"id": 4, "extra": [1, 2], "brokers": null}',
        '{"id": [5], "price": 1.5, "brokers": [null]}']) + "\n")
    schema = T.StructType.fromDDL("id bigint, price double, `agent's note` string, brokers array<struct<name: string, office: struct<city: string>>>")
    homes = read_json_lines(spark, str(tmp_path / "homes.json"), schema)
    assert homes.schema.simpleString() == schema.simpleString()
    flat = flatten_listings(homes, ["id", "price", "agent's note"], "brokers")
    assert flat.columns == ["id", "price", "agent's note", "brokers.name", "brokers.office.city"]
    assert sorted(map(tuple, flat.collect()), key=str) == sorted([
        (1, 250000.0, "new", "Ann", "Hue"), (1, 250000.0, "new", "Bo", None), (2, None, None, "7", None),
        (3, None, None, None, None), (4, None, None, None, None), (None, 1.5, None, None, None)], key=str)
    assert read_json_lines(spark, str(tmp_path / "homes.json")).dtypes == [("record", "variant")]


def test_views_staging_and_export(spark, tmp_path):
    from pyspark.sql import types as T

    from opsanalytics.sources.catalog import drop_view, publish_view, stage_table
    from opsanalytics.sources.files import export_report, read_json_lines
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    assert publish_view(df, "people").count() == 2 and spark.table("people").count() == 2
    assert drop_view(spark, "people")
    schema = T.StructType([T.StructField("key", T.LongType()), T.StructField("label", T.StringType())])
    staged = stage_table(df, "staged_people", str(tmp_path / "staged"), schema)
    assert staged.dtypes == [("key", "bigint"), ("label", "string")]
    export_report(df, str(tmp_path / "report"), "csv")
    back = read_csv(spark, str(tmp_path / "report"))
    assert back.columns == ["id", "name"] and sorted(r.name for r in back.collect()) == ["a", "b"]
    (tmp_path / "lines.json").write_text('{"id": 1, "tags": [{"k": "x"}]}\n{"id": 2, "tags": []}\n')
    assert read_json_lines(spark, str(tmp_path / "lines.json")).count() == 2
