"""Tests for CSV loading and export against Python's csv module. Malformed files are synthetic."""

import csv
import io
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import regexp_extract

from reelmart.ingest.crawl import get_csv_export
from reelmart.operators.lineage import materialize
from reelmart.plans.csv import export_clean_table, load_csv_files, read_playlist_files
from reelmart.plans.warehouse import build_bronze_layer, refresh_warehouse_wide
from reelmart.session import temporary_settings
from reelmart.sources import csv_files
from reelmart.sources.inputs import read_input
from reelmart.sources.schemas import RAW_TABLES, SCHEMAS
from reelmart.sources.tables import MissingTableError, Store
from tests.comparison import assert_rows
from tests.inputs import comment, create_dataframe

EDGE_CASE_FIELDS = ["", " a ", "a,b", '"', 'say "hi"', "x\n\ny", "x\r\ny", "\\", '\\"']
EDGE_CASE_FIELDS += ["null", "NA", "🔥"]


def generate_csv_files() -> list[dict]:
    rng, files = Random(4), []
    for file_id in range(60):
        table = rng.choice([*RAW_TABLES, "other"])
        columns = [*SCHEMAS.get(table, SCHEMAS["channels"]).names, "extra,column"]
        header = [
            rng.choice([name, name.upper()])
            for name in rng.sample(columns, len(columns) - 1)
        ]
        buffer = io.StringIO()
        newline = rng.choice(["\n", "\r\n"])
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.writer(buffer, quoting=quoting, lineterminator=newline)
        writer.writerow(header)
        for _ in range(rng.choice([0, 1, 12])):
            field_count = len(header) + rng.choice([0, 0, 0, 0, -1, 1])
            writer.writerow(rng.choices(EDGE_CASE_FIELDS, k=field_count))
            buffer.write(newline * rng.choice([0, 0, 2]))
        content = (
            buffer.getvalue()
            if file_id % 2
            else buffer.getvalue().removesuffix(newline)
        )
        files.append({"file_id": file_id, "table_name": table, "csv_text": content})
    return [*files, {"file_id": 99, "table_name": "channels", "csv_text": ""}]


def parse_csv_files(files: list[dict], table: str) -> tuple[list[tuple], int]:
    """Return a table's valid rows, each prefixed with its file ID, and the rejected row count."""
    rows, rejected_count = [], 0
    for file in files:
        records = [
            row for row in csv.reader(io.StringIO(file["csv_text"], newline="")) if row
        ]
        if file["table_name"] != table or not records:
            continue
        header = [name.lower() for name in records[0]]
        valid_rows = [
            dict(zip(header, row)) for row in records[1:] if len(row) == len(header)
        ]
        columns = SCHEMAS[table].names
        rows += [
            (file["file_id"], *(row.get(name) or None for name in columns))
            for row in valid_rows
        ]
        rejected_count += len(records) - 1 - len(valid_rows)
    return rows, rejected_count


@pytest.fixture(params=["random", "sample"])
def csv_dir(request, make_input, medium_dir) -> str:
    return (
        make_input(csv_files=generate_csv_files())
        if request.param == "random"
        else medium_dir
    )


def test_load_csv_files(spark, csv_dir, output):
    files = read_input(spark, csv_dir, "csv_files").collect()
    report_df = load_csv_files(spark, csv_dir, output)
    expected_report = []
    for table in RAW_TABLES:
        rows, rejected_count = parse_csv_files(files, table)
        assert_rows(Store(spark, output).table(table).read(), [row[1:] for row in rows])
        for column_index, name in enumerate(SCHEMAS[table].names, start=1):
            values = [row[column_index] for row in rows]
            char_count = sum(len(value or "") for value in values)
            expected_report.append(
                (table, name, len(rows), rejected_count, values.count(None), char_count)
            )
    assert len(expected_report) == 42
    assert_rows(report_df, expected_report)


def test_read_playlist_files(spark, csv_dir, output):
    rows, rejected_count = parse_csv_files(
        read_input(spark, csv_dir, "csv_files").collect(), "playlists"
    )
    playlists_df = read_playlist_files(spark, csv_dir, output)
    expected = [(*row[:4], *row[5:7]) for row in rows]
    assert_rows(playlists_df.drop("published_at", "item_count"), expected)
    assert (
        Store(spark, output).table("rejected_playlist_records").read().count()
        == rejected_count
    )


def test_read_playlist_files_casts_columns(spark, make_input):
    text = "ITEM_COUNT,published_at\n2.5,2024-05-06 07:08:09+00:00\nmany,soon\n"
    data_dir = make_input(
        csv_files=[{"file_id": 1, "table_name": "playlists", "csv_text": text}]
    )
    typed_df = read_playlist_files(spark, data_dir).selectExpr(
        "item_count", "string(published_at)"
    )
    assert_rows(typed_df, [(3, "2024-05-06 07:08:09"), (None, None)])


def test_loads_csv_directory_and_builds_bronze_layer(spark, tmp_path, output):
    long_text = 'a "quoted" line\n' * 40_000
    input_dir = tmp_path / "delivery"
    (input_dir / "video_comments").mkdir(parents=True)
    comments_csv = 'comment_text,comment_id\n"' + long_text.replace('"', '""') + '",m1'
    (input_dir / "channels.csv").write_text(
        "\ufeffchannel_id,customUrl\nc1,@đỉnh\nc2\n", "utf-8"
    )
    (input_dir / "video_comments" / "1.csv").write_text(comments_csv, "utf-8")
    (input_dir / "notes.csv").write_text("channel_id\nignored\n", "utf-8")

    load_csv_files(spark, str(input_dir), output)
    store = Store(spark, output)
    assert_rows(
        store.table("channels").read().select("channel_id", "customurl"),
        [("c1", "@đỉnh")],
    )
    assert store.table("video_comments").read().first().comment_text == long_text
    [rejected_row] = store.table("rejected_records").read().collect()
    assert rejected_row.file_id.endswith("channels.csv")
    assert (rejected_row.record_no, rejected_row.rejected_record) == (2, "c2")

    failed_checks_df = build_bronze_layer(spark, output).filter("failures > 0")
    assert_rows(failed_checks_df, [("video_comments", "not_null", "video_id", 1, 1)])


def test_empty_directory_raises_without_writing_tables(spark, tmp_path, output):
    with pytest.raises(MissingTableError, match="no CSV files"):
        load_csv_files(spark, str(tmp_path), output)
    assert not Store(spark, output).table("channels").exists()


def read_in_splits(spark, input_dir: Path, files: list[dict], split_bytes: str):
    for file in files:
        path = input_dir / file["table_name"] / f"{file['file_id']}.csv"
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(file["csv_text"].encode("utf-8-sig"))
    settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.maxPartitionNum": "8",
    }
    with temporary_settings(spark, settings):
        records_df = csv_files.read_folder_records(spark, str(input_dir))
    return materialize(records_df)


@pytest.mark.parametrize("split_bytes", ["150", "128m"])
def test_unbalanced_quote_does_not_affect_other_records(spark, tmp_path, split_bytes):
    titles = ["plain", 'my 27" screen', '"two\r\n\r\nlines"'] * 15 + [
        '"never closed',
        "last",
    ]
    text = "channel_id,title\r\n" + "".join(
        f"c{n},{title}\r\n" for n, title in enumerate(titles)
    )
    files = [{"file_id": 1, "table_name": "channels", "csv_text": text}]
    channels_df = csv_files.to_raw_table(
        read_in_splits(spark, tmp_path, files, split_bytes), "channels"
    )
    expected = [
        (f"c{n}", title[1:-1] if title.endswith('"') else title)
        for n, title in enumerate(titles)
    ]
    assert_rows(channels_df.select("channel_id", "title"), expected)


def test_split_reads_match_whole_file_parsing(spark, tmp_path):
    rng = Random(6)
    fragments = ['"', '"', '""', ",", "a", "bé", "\n", "\r\n", "\n\n"]
    texts = ["".join(rng.choices(fragments, k=4 * i)) for i in range(80)]
    files = [
        {"file_id": n, "table_name": "channels", "csv_text": t}
        for n, t in enumerate(texts)
    ]
    files_df = create_dataframe(
        spark, SCHEMAS["csv_files"].toDDL(), [file.values() for file in files]
    )
    file_id_col = regexp_extract("file_id", r"(\d+)\.csv", 1).cast("long")
    records_df = read_in_splits(spark, tmp_path, files, "150").withColumn(
        "file_id", file_id_col
    )
    assert_rows(records_df, csv_files.parse_csv_texts(files_df).collect())


def test_wide_playlist_items_are_loaded_for_wide_refresh(spark, tmp_path, output):
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    (input_dir / "playlist_items_wide.csv").write_text(
        "playlistItem_id,video_id\ni1,v1\ni2,v2\n"
    )
    assert load_csv_files(spark, str(input_dir), output, wide_items=True).count() == 52
    row_counts_df = refresh_warehouse_wide(spark, output).filter(
        "table_name = 'silver_videos'"
    )
    assert row_counts_df.first().n_rows == 2


def test_splitting_large_files_across_partitions_preserves_records(
    spark, tmp_path, many_partitions
):
    files = generate_csv_files()
    records_df = read_in_splits(spark, tmp_path, files, "300")
    for table in RAW_TABLES:
        rows, rejected_count = parse_csv_files(files, table)
        assert_rows(
            csv_files.to_raw_table(records_df, table), [row[1:] for row in rows]
        )
        table_records_df = records_df.filter(records_df["table_name"] == table)
        assert csv_files.rejected_records(table_records_df).count() == rejected_count


def test_export_quotes_all_fields_and_overwrites_previous_export(
    spark, odd_dir, make_input, output
):
    export_clean_table(spark, odd_dir, output)
    data_dir = make_input(video_comments=[comment("m1", text=' a\r\n"b", c\\ ')])
    assert (
        export_clean_table(spark, data_dir, output).first().comment_text == 'a "b", c\\'
    )
    [file] = Path(get_csv_export(Store(spark, output), "video_comments").folder()).glob(
        "*.csv"
    )
    header = ",".join(f'"{name}"' for name in SCHEMAS["video_comments"].names)
    record = '"m1","v1","@a1","a1","a ""b"", c\\","0","","","0"'
    assert file.read_bytes().decode() == f"{header}\n{record}\n"


@pytest.mark.parametrize("table", ["channels", "video_stats", "video_comments"])
def test_export_is_idempotent(spark, odd_dir, output, table):
    exported_df = export_clean_table(spark, odd_dir, output, table)
    csv_export = get_csv_export(Store(spark, output), table)
    csv_export.overwrite(exported_df)
    assert exported_df.count() == read_input(spark, odd_dir, table).count()
    assert_rows(csv_export.read(), exported_df.collect())


def test_export_preserves_control_characters(spark, make_input):
    rng = Random(5)
    texts = [
        "".join(rng.choices('"\\,\0#\ufeff\uffffa', k=rng.randint(1, 5)))
        for _ in range(600)
    ]
    data_dir = make_input(video_comments=[comment(text, text=text) for text in texts])
    exported_df = export_clean_table(spark, data_dir).select(
        "comment_id", "comment_text"
    )
    assert_rows(exported_df, [(text, text) for text in texts])
