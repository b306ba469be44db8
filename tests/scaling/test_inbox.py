from pyspark.sql import functions as F

from tallyhouse.sources.folder import list_folder
from tallyhouse.sources.headers import normalize_header
from tests.support import make_df, rows_of


def test_file_metadata_is_read_by_multiple_tasks(spark, tmp_path):
    for size in range(50):
        (tmp_path / f"{size:02}.csv").write_text("x" * size)
    (tmp_path / "folder.csv").mkdir()
    (tmp_path / "link.csv").symlink_to(tmp_path / "nowhere")
    files = rows_of(
        list_folder(spark, str(tmp_path)).select(
            "file_name", "size_bytes", F.spark_partition_id()
        )
    )
    assert [(name, size) for name, size, _ in files] == [
        (f"{size:02}.csv", size) for size in range(50)
    ]
    assert len({partition_id for *_, partition_id in files}) > 1


def test_headers_are_normalized_with_and_without_special_characters(spark):
    cases = {
        "Unit  Price": "unit__price",
        " QTY": "qty",
        "qty \n": "qty",
        "Qté": "qte",
        "a\tB": "a\tb",
        "": "",
    }
    headers = make_df(spark, [(name,) for name in cases], "name string")
    assert (
        dict(rows_of(headers.select("name", normalize_header(F.col("name"))))) == cases
    )
