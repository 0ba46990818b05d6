from __future__ import annotations

from pyspark.sql.functions import spark_partition_id, substring

from playmart.session import create_local_df
from playmart.sources import archives, listing


def test_partitioning_colocates_files_from_same_folder(spark, tmp_path):
    def count_folder_partition_pairs(df, path_col):
        return (
            df.select(substring(path_col, 1, 1), spark_partition_id())
            .distinct()
            .count()
        )

    records = [
        (f"{folder}/{n}.json", 1, "{}") for folder in "abcdef" for n in range(10)
    ]
    archive_df = create_local_df(
        spark, records, "file_path string, line_no bigint, record string"
    )
    folder = archives.restore_files(archive_df, str(tmp_path / "songs"))
    contents_df = listing.read_contents(listing.list_files(spark, folder), folder)
    num_boundaries = spark.sparkContext.defaultParallelism - 1
    assert (
        count_folder_partition_pairs(archives._split_into_parts(archive_df, 10), "name")
        <= 6 + num_boundaries
    )
    assert (
        count_folder_partition_pairs(contents_df, "stored_path") <= 6 + num_boundaries
        and contents_df.count() == 60
    )
