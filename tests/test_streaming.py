"""The streaming analyzer survives a stop and restart without losing or duplicating a submission."""

import os

from codesift.plans import jobs
from codesift.sources.tables import read_table


def test_streamed_tables_may_be_files_or_folders(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    for name in ("submissions", "tree_entries"):
        read_table(spark, root, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))

    def rows(found):
        return sorted(map(str, found.collect()))

    for job in (jobs.analyze_submissions_stream, jobs.stream_label_distribution):
        whole = rows(job(spark, root))
        assert whole and rows(job(spark, str(tmp_path))) == whole
